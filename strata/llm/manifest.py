"""Merkle manifest of a document table: prove that a document belongs to a published data set.

Every document is a leaf.  The leaves of one group (a language, say) form a
tree in order of their ids, and the groups' subroots form a tree of their own,
whose top names the whole table.  A document's proof is the list of sibling
digests on its way up; whoever holds the root can check a document with its
proof alone.

Trees grow by pivoting: conditional aggregates spread the children of a
parent into one column per slot, concatenating neighbouring columns and
hashing them gives the parent, and leaving out a child's own column gives its
siblings.  One aggregate spreads ``WIDTH`` columns, which are joined in runs
of ``FANOUT`` until one is left, so a billion documents need eight shuffles,
each a sixteenth of the one before.

Nulls have a digest of their own, repeated ids are ordered by their leaf, a
lone node of a longer row is hashed alone, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

FANOUT = 2
LEVELS = 4
WIDTH = FANOUT**LEVELS
# A task number and a row number share one generated id, 33 bits for the latter.
ROW_BITS = 33
MOST_RUNS_SENT = 100_000
PATH = "array<struct<before:string,after:string>>"


def leaf(*columns: str | Column) -> Column:
    """Digest of some values: each as its length in bytes, a colon and its text, or ``-`` if null."""
    fields = []
    for c in columns:
        value = F.col(c) if isinstance(c, str) else c
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def folded(hashed: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, hashed, lambda node, run: F.sha2(F.concat(run.before, node, run.after), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on the way up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run.before, run.after)), ""), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows (tree, ...) with their ``place`` in the tree by ``order`` and the tree's ``size``.

    Ranges of the order are numbered side by side; only one line per range and
    tree is then summed up, so a tree with most of the rows burdens no task.
    """
    ordered = stored(rows.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("part", F.shiftright("at", ROW_BITS))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    runs = runs.select(
        "tree",
        "part",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    runs = stored(runs, "ranges")
    if runs.count() <= MOST_RUNS_SENT:
        runs = F.broadcast(runs)
    return ordered.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "part", "shift"
    )


def _spread(nodes: DataFrame) -> DataFrame:
    """One row per group of ``WIDTH`` neighbours, each in a column of its own."""
    slots = [
        F.expr(f"first(if(place % {WIDTH} = {i}, struct(hash, item), null), true) AS slot{i}") for i in range(WIDTH)
    ]
    parent = F.floor(F.col("place") / WIDTH).alias("place")
    return nodes.groupBy("tree", parent).agg(F.first("size").alias("size"), *slots)


def _text(columns: list[str]) -> str:
    """SQL for some digests in a row, absent ones left out."""
    return f"concat_ws('', {', '.join(columns)})" if columns else "''"


def _joined(groups: DataFrame) -> DataFrame:
    """Add the nodes above the slots: ``node{level}_{i}``, from the slots themselves to one node."""
    groups = groups.selectExpr("*", *[f"slot{i}.hash AS node0_{i}" for i in range(WIDTH)])
    for level in range(LEVELS):
        above = []
        for i in range(WIDTH // FANOUT ** (level + 1)):
            run = [f"node{level}_{i * FANOUT + j}" for j in range(FANOUT)]
            parent = f"if({run[0]} IS NULL, NULL, sha2({_text(run)}, 256))"
            above.append(f"if(size > {FANOUT**level}, {parent}, {run[0]}) AS node{level + 1}_{i}")
        groups = groups.selectExpr("*", *above)
    return groups


def _siblings(slot: int) -> str:
    """SQL for what is left of and right of a slot on each level inside its group."""
    steps = []
    for level in range(LEVELS):
        run, own = divmod(slot // FANOUT**level, FANOUT)
        names = [f"node{level}_{run * FANOUT + j}" for j in range(FANOUT)]
        step = f"named_struct('before', {_text(names[:own])}, 'after', {_text(names[own + 1:])})"
        steps.append(f"if(size > {FANOUT**level}, {step}, NULL)")
    return f"array_compact(array({', '.join(steps)}))"


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Groups of every step from the leaves up, and each tree's top as (tree, hash)."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    steps = []
    while True:
        steps.append(stored(_spread(nodes), "merkle"))
        above = _joined(steps[-1]).select(
            "tree", "place", F.ceil(F.col("size") / WIDTH).alias("size"), F.col(f"node{LEVELS}_0").alias("hash")
        )
        largest = -(-largest // WIDTH)
        if largest <= 1:
            return steps, above.select("tree", "hash")
        nodes = above.withColumn("item", F.lit(None).cast("boolean"))


def _descended(steps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves (hash, item, above, path) of trees whose tops come as (tree, above, path)."""
    ways = tops.withColumn("place", F.lit(0).cast("bigint"))
    for groups in reversed(steps):
        children = [
            f"named_struct('place', place * {WIDTH} + {i}, 'hash', slot{i}.hash, 'item', slot{i}.item,"
            f" 'path', concat({_siblings(i)}, path))"
            for i in range(WIDTH)
        ]
        ways = _joined(groups).join(ways, ["tree", "place"]).select("tree", "above", F.expr(f"inline(array({', '.join(children)}))"))
        ways = ways.where(F.col("hash").isNotNull())
    return ways


def manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "lang",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Leaf, subroot, root and path to the root of every document (doc_id, ...).

    ``columns`` enter the leaf.  ``group`` deals the documents to trees, null
    being a group of its own before all others; ``carry`` names columns to
    return as they are.
    """
    name = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    item = F.struct("doc_id", *[c for c in carry if c != "doc_id"])
    leaves = stored(docs.select(name.alias("tree"), leaf(*columns).alias("hash"), item.alias("item")), "leaves")
    steps, subroots = _grown(numbered(leaves, ["item.doc_id", "hash"]))

    top = subroots.select(F.lit("").alias("tree"), "hash", F.struct(F.col("tree").alias("name")).alias("item"))
    top_steps, root = _grown(numbered(top, ["item.name"]))
    roots = root.select("tree", F.struct(F.col("hash").alias("root")).alias("above"), F.array().cast(PATH).alias("path"))
    tops = _descended(top_steps, roots).select(
        F.col("item.name").alias("tree"),
        F.struct(F.col("hash").alias("subroot"), F.col("above.root").alias("root")).alias("above"),
        "path",
    )
    found = _descended(steps, stored(tops, "subroots"))
    return found.select("item.doc_id", F.col("hash").alias("leaf"), "above.*", "path", *[f"item.{c}" for c in carry])
