"""Near-duplicate documents by a chosen-path set similarity join.

Every document's set of word shingles is reduced to a sketch of minwise
tokens.  In each of several independent trees a document follows a path: the
path so far chooses the token that decides the next branch.  Similar documents
tend to stay together.  Documents that meet in a small node are compared with
each other; a large node first links its members to one of them and then
branches on.  Candidate links are confirmed on the full shingle sets.

The deeper a tree, the more similar documents it separates.  Families that
still fill large nodes after a few steps are therefore compared as a whole, on
their full sets and in blocks spread over tasks.

Documents with equal sets are one representative throughout, so copies cost
nothing beyond their own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.tables import stored
from strata.llm.words import mix, shingles, word_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH = 64
# The first trees join most groups; the others look for links that are still missing.
FIRST_TREES = range(2)
TREES = range(2, 32)
DEPTHS = (4, 7)
NODE = 128
# Documents and shingles in a block of a family.
BLOCK_ROWS = 2000
BLOCK_SHINGLES = 2_000_000
# Sketches agree by chance a little less or more often than the sets do: four standard deviations of room.
_ROOM = 4.0
_SURE = 58

_SEEDS = np.random.default_rng(11).integers(1, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sketch(members: np.ndarray) -> bytes:
    """One byte of the smallest hash under each of the sketch's hash functions."""
    low = np.full(SKETCH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(members), 4096):
        low = np.minimum(low, (members[at : at + 4096, None] * _SEEDS).min(0))
    return (mix(low) >> np.uint64(56)).astype(np.uint8).tobytes()


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit key of the shingle set, and its sketch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, rows = batch["doc_id"].tolist(), []
            for block in word_blocks(batch["text"].tolist(), lower=True):
                for i, (a, b) in enumerate(zip(block.first[:-1], block.first[1:])):
                    members = shingles(block.hashes[a:b], words)
                    key = members.sum(), mix(members ^ _SEEDS[0]).sum()
                    high, low = np.array(key, dtype=np.uint64).astype(np.int64).tolist()
                    sketch = _sketch(members) if len(members) else None
                    rows.append((ids[block.start + i], len(members), high, low, sketch))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "high", "low", "sketch"])

    schema = "doc_id long, n_shingles long, high long, low long, sketch binary"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def _matrix(sketch: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketch), dtype=np.uint8).reshape(-1, SKETCH)


def _paths(sketch: np.ndarray, tree: np.ndarray, depth: int) -> np.ndarray:
    """Node that each document reaches: at every step the path chooses the token to branch on."""
    path = mix(tree.astype(np.uint64) + np.uint64(1))
    rows = np.arange(len(sketch))
    for step in range(depth):
        token = sketch[rows, (path >> np.uint64(40)) % np.uint64(SKETCH)]
        path = mix(path * np.uint64(31) + token + np.uint64(step << 10))
    return path.astype(np.int64)


def _nodes(members: DataFrame, depth: int, every: range) -> DataFrame:
    """Members (id, home, tree, sketch) with their node at a depth; a null tree stands for every one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketch = _matrix(batch["sketch"])
            known = batch["tree"].notna().all()
            for tree in [batch["tree"].to_numpy()] if known else every:
                trees = np.broadcast_to(np.asarray(tree, dtype=np.int64), len(batch))
                yield batch.assign(tree=trees, node=_paths(sketch, trees, depth))

    return members.mapInPandas(run, "id long, home long, tree int, sketch binary, node long")


def _similar(
    ids: np.ndarray, homes: np.ndarray, nodes: np.ndarray, sketch: np.ndarray, least: int, every: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Links among similar rows of a node with different homes (rows sorted by node and id).

    Without ``every``, only as many as connect them if the clearly similar ones prove to be so.
    """
    left, right, same = [], [], []
    at, step = np.arange(len(ids)), 1
    while len(at):
        at = at[at + step < len(ids)]
        at = at[nodes[at] == nodes[at + step]]
        agree = (sketch[at] == sketch[at + step]).sum(1)
        close = (agree >= least) & (homes[at] != homes[at + step])
        left.append(at[close])
        right.append(at[close] + step)
        same.append(agree[close])
        step += 1
    a, b, agree = (np.concatenate([np.empty(0, dtype=np.int64), *x]) for x in (left, right, same))
    if every:
        return ids[a], ids[b]
    # The first clearly similar row leads each row; other links count only between different leaders.
    leader = np.arange(len(ids))
    sure = agree >= _SURE
    np.minimum.at(leader, b[sure], a[sure])
    root = leader
    while (root != root[root]).any():
        root = root[root]
    across = root[a] != root[b]
    led = np.flatnonzero(leader != np.arange(len(ids)))
    return ids[np.concatenate([leader[led], a[across]])], ids[np.concatenate([led, b[across]])]


def _compare(least: int, every: bool):
    """Compare small nodes exhaustively; link large ones to one member and pass them on with its home."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["a", "b", "home", "tree", "sketch", "lead"]
        held, lead = None, None  # rows of the node that is still open; its number and leader once it is large

        def large(rows: pd.DataFrame) -> pd.DataFrame:
            agree = (_matrix(rows["sketch"]) == np.frombuffer(lead[2], dtype=np.uint8)).sum(1) >= least
            apart = rows[agree & (rows["home"] != lead[3]).to_numpy()]
            links = apart[["home"]].assign(a=lead[1], b=apart["id"], tree=None, sketch=None, lead=lead[3])
            onward = rows[["id", "home", "tree", "sketch"]].rename(columns={"id": "a"}).assign(b=None, lead=lead[3])
            numbers = {"a": "Int64", "b": "Int64", "home": "Int64", "tree": "Int32", "lead": "Int64"}
            return pd.concat([onward[columns].astype(numbers), links[columns].astype(numbers)])

        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if lead and len(rows):
                inside = rows["node"] == lead[0]
                yield large(rows[inside])
                rows = rows[~inside].reset_index(drop=True)
            if not len(rows):
                held = None
                continue
            nodes = rows["node"].to_numpy()
            start = np.concatenate(([0], np.flatnonzero(np.diff(nodes)) + 1, [len(nodes)]))
            sizes = np.diff(start)
            for group in np.flatnonzero(sizes > NODE):
                part = rows.iloc[start[group] : start[group + 1]]
                middle = part.iloc[len(part) // 2]
                lead = (middle["node"], middle["id"], middle["sketch"], middle["home"])
                yield large(part)
            if sizes[-1] > NODE:
                held = None
            else:
                lead, held = None, rows.iloc[start[-2] :]
            small = np.repeat((sizes > 1) & (sizes <= NODE), sizes)
            small[start[-2] :] = False
            yield from links(rows[small])
        if held is not None:
            yield from links(held)

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) > 1:
            ids, homes, nodes = (rows[c].to_numpy() for c in ("id", "home", "node"))
            a, b = _similar(ids, homes, nodes, _matrix(rows["sketch"]), least, every)
            pairs = pd.DataFrame({"a": a, "b": b, "home": None, "tree": None, "sketch": None, "lead": None})
            yield pairs.astype({"home": "Int64", "tree": "Int32", "lead": "Int64"})

    return run


def candidates(
    members: DataFrame, similarity: float, trees: range, every: bool
) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of members (id, home, sketch) with different homes that any tree finds similar by their sketches.

    Also returns links (a, b) between homes whose members are similar to the same one of a large node, or share a
    node that is large even at the last depth.
    """
    room = _ROOM * (similarity * (1 - similarity) * SKETCH) ** 0.5
    least = int(similarity * SKETCH - room)
    schema = "a long, b long, home long, tree int, sketch binary, lead long"
    current = members.select("id", "home", F.lit(None).cast("int").alias("tree"), "sketch")
    found, crowded = None, None
    for depth in DEPTHS:
        nodes = _nodes(current, depth, trees).repartition("node").sortWithinPartitions("node", "id")
        met = stored(nodes.mapInPandas(_compare(least, every), schema), "nodes")
        pairs = met.where("b IS NOT NULL").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        found = pairs if found is None else found.union(pairs)
        near = met.where("home <> lead").where(F.lit(depth == DEPTHS[-1]) | F.col("b").isNotNull())
        near = near.select(F.col("home").alias("a"), F.col("lead").alias("b"))
        crowded = near if crowded is None else crowded.union(near)
        current = met.where("b IS NULL").select(F.col("a").alias("id"), "home", "tree", "sketch")
        if current.isEmpty():
            break
    return found.distinct(), crowded.distinct()


def _grouped(members: DataFrame, links: DataFrame, by: str, label: str) -> DataFrame:
    """Members with the smallest number that the links connect with the one in column ``by``."""
    joined = components(links).select(F.col("id").alias(by), F.col("component").alias(label))
    return members.join(joined, by, "left").withColumn(label, F.coalesce(label, by))


def _blocks(rows: DataFrame) -> DataFrame:
    """Members (id, home, family, n_shingles) of families with several homes, once for each pair of blocks to compare.

    A family's largest home needs no comparison in itself, so its blocks only meet those of the other homes.
    """
    share = F.sum(F.lit(1 / BLOCK_ROWS) + F.col("n_shingles") / BLOCK_SHINGLES)
    homes = rows.groupBy("family", "home").agg(share.alias("share"))
    main = homes.groupBy("family").agg(
        F.max(F.struct("share", "home")).alias("main"), F.sum("share").alias("share")
    )
    main = main.where("share > main.share + 1e-9").select(
        "family",
        F.col("main.home").alias("main"),
        F.ceil(F.col("share") - F.col("main.share")).alias("others"),
        F.ceil("main.share").alias("own"),
    )
    rows = rows.join(main, "family").withColumn("inner", F.col("home") == F.col("main"))
    salt = F.xxhash64("id")
    block = F.when(F.col("inner"), F.col("others") + F.pmod(salt, "own")).otherwise(F.pmod(salt, "others"))
    last = F.col("others") - 1 + F.when(F.col("inner"), 0).otherwise(F.col("own"))
    rows = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return rows.select("id", "home", "family", "block", low, high)


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common members of each set on the left and each on the right."""
    members, code = np.unique(np.concatenate(left + right), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    on_left = np.arange(len(code)) < sum(map(len, left))
    # Only members that both sides have count.
    both = np.bincount(code[on_left], minlength=len(members)) * np.bincount(code[~on_left], minlength=len(members)) > 0
    place = np.cumsum(both) - 1
    row, code = row[both[code]], place[code[both[code]]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(both.sum()), 2048):
        part = slice(*np.searchsorted(code, (first, first + 2048)))
        has = np.zeros((len(left) + len(right), 2048), dtype=np.float32)
        has[row[part], code[part] - first] = 1
        total += has[: len(left)] @ has[len(left) :].T
    return total.astype(np.int64)


def _connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """First row that each of n rows reaches over the links between rows a and b."""
    first = np.arange(n)
    while (first[a] != first[b]).any():
        low = np.minimum(first[a], first[b])
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
        first = first[first]
    return first


def family_links(members: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar members (id, home, family, n_shingles) of a family with different homes."""
    percent = round(100 * similarity)

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for block in word_blocks(batch["text"].tolist(), lower=True):
                found += [shingles(block.hashes[a:b], words).tobytes() for a, b in zip(block.first[:-1], block.first[1:])]
            yield pd.DataFrame({"id": batch["id"], "members": found})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sides = [np.flatnonzero(rows["block"] == block) for block in key[1:]]
        sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["members"]]
        ids, homes, size = rows["id"].to_numpy(), rows["home"].to_numpy(), np.array([len(x) for x in sets])
        if not all(map(len, sides)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        left, right = sides
        common = _common([sets[i] for i in left], [sets[i] for i in right])
        similar = 100 * common >= percent * (size[left][:, None] + size[right] - common)
        a, b = np.nonzero(similar & (common > 0) & (homes[left][:, None] != homes[right]))
        first = _connected(len(rows), left[a], right[b])
        led = np.flatnonzero(first != np.arange(len(rows)))
        return pd.DataFrame({"a": ids[first[led]], "b": ids[led]})

    rows = stored(_blocks(members), "families")
    texts = docs.select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"])
    sets = texts.join(rows.select("id"), "id", "left_semi").mapInPandas(full_sets, "id long, members binary")
    found = rows.join(sets, "id").groupBy("family", "low", "high").applyInPandas(compare, "a long, b long")
    return stored(found, "family-links")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    percent = round(100 * similarity)
    # Each a is read once per salt and compared with the bs that follow it.
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(8)))
    wanted = salted.select("a", "salt", F.col("b").alias("doc_id")).union(
        salted.select("a", "salt", F.col("a").alias("doc_id")).distinct()
    )
    texts = docs.select("doc_id", "text").dropDuplicates(["doc_id"])
    groups = (
        wanted.join(texts, "doc_id")
        .repartition("a", "salt")
        .sortWithinPartitions("a", "salt", (F.col("doc_id") != F.col("a")))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, members = None, None
        for batch in batches:
            first, second, out = batch["a"].tolist(), batch["doc_id"].tolist(), []
            for block in word_blocks(batch["text"].tolist(), lower=True):
                for i, (start, end) in enumerate(zip(block.first[:-1], block.first[1:]), block.start):
                    found = shingles(block.hashes[start:end], words)
                    if first[i] == second[i]:
                        own, members = first[i], found
                        continue
                    assert own == first[i]
                    common = len(np.intersect1d(members, found, assume_unique=True))
                    if common and 100 * common >= percent * (len(members) + len(found) - common):
                        out.append((first[i], second[i]))
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return groups.select("a", "doc_id", "text").mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents linked by similar sets of word shingles (A-Z folded to small letters).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether that is the document itself).  Documents with
    fewer words than a shingle have their whole sequence as one; those without
    words or text are linked with nothing.  Rows are expected to have distinct
    ids; other columns are ignored.
    """
    sets = stored(sketches(docs, words), "sketches")
    full = sets.where("n_shingles > 0")
    owners = full.groupBy("high", "low", "n_shingles").agg(F.min("doc_id").alias("owner"))
    owned = stored(full.join(owners, ["high", "low", "n_shingles"]).select("doc_id", "owner", "sketch", "n_shingles"), "owners")
    members = owned.where("doc_id = owner").select(F.col("doc_id").alias("id"), "sketch", "n_shingles")
    members = members.dropDuplicates(["id"])

    # One link per document joins most groups.  Where links prove false, the family they span is compared as a whole.
    pairs, crowded = candidates(members.withColumn("home", F.col("id")), similarity, FIRST_TREES, every=False)
    first = stored(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "pairs")
    links = stored(confirmed(first, docs, words, similarity), "confirmed")
    settled = _grouped(_grouped(members, links, "id", "home"), first.union(crowded), "id", "family")
    settled = stored(settled, "homes")
    links = links.union(family_links(settled, docs, words, similarity))

    # Within a family all is settled now: the other trees look for pairs across.
    settled = settled.drop("home").withColumnRenamed("family", "home")
    apart, crowded = candidates(settled, similarity, TREES, every=True)
    links = links.union(confirmed(stored(apart, "pairs"), docs, words, similarity))
    if not crowded.isEmpty():
        links = links.union(family_links(_grouped(settled, crowded, "home", "family"), docs, words, similarity))
    joined = components(links)

    groups = owned.select("doc_id", "owner").join(joined.withColumnRenamed("id", "owner"), "owner", "left")
    groups = groups.select("doc_id", F.coalesce("component", "owner").alias("component_id")).distinct()
    whole = sets.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return whole.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
