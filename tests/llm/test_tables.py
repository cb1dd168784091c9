"""Intermediate tables do not keep the shuffles that made them."""

import time

from strata.llm.tables import SHUFFLE_CLEANUP, stored


def test_shuffles_behind_a_stored_table_are_removed(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {str(x) for x in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in x}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP)
    table = stored(spark.range(1000).repartition(3, "id"), "numbers")
    deadline = time.monotonic() + 20
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == setting
