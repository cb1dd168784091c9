"""Where jobs keep their tables when the caller names no location.

Tables must live in storage every executor can reach.  The shared folder a
cluster names in ``spark.checkpoint.dir`` is used; only a local session
without that setting gets a fresh local folder (as in tests).
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only for local sessions."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (remote clients) must name the folder.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    current = sc.getCheckpointDir() or configured
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, label: str = "lake") -> str:
    """A new, unused folder name under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), f"strata-{label}-{uuid.uuid4().hex[:12]}")
