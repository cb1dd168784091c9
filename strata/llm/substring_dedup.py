"""Removal of passages that occur more than once in a corpus, word for word.

A window of consecutive words is repeated if the same words also start
anywhere else.  Every window is assigned to the rarest-hashed short phrase
inside it, so equal windows always share their phrase.  Phrases that occur once
are done with.  The stretches around the others are dealt into shards by phrase;
each shard builds a compressed index of its stretches and searches every
window in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.fm_index import FmIndex
from strata.llm.words import mix, word_blocks

WINDOW = 35
PHRASE = 10
SHARDS_PER_PARTITION = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C17)


def _stretches(hashes: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same phrase.

    Returns each run's phrase hash, first window, number of windows, and
    whether the phrase occurs again in the text.
    """
    n = len(hashes) - phrase + 1
    phrases = np.zeros(n, dtype=np.uint64)
    for i in range(phrase):
        phrases = phrases * _FACTOR + hashes[i : i + n]
    phrases = mix(phrases)
    # Minimum over all phrases of a window, by doubling.
    span, width, lowest = window - phrase + 1, 1, phrases
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < span:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    first = np.concatenate(([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1))
    chosen, ranked = lowest[first], np.sort(phrases)
    again = np.searchsorted(ranked, chosen, "right") - np.searchsorted(ranked, chosen) > 1
    return chosen.astype(np.int64), first, np.diff(np.append(first, len(lowest))), again


def _phrases(window: int, phrase: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in word_blocks(batch["text"].tolist()):
                out = []
                for i, (a, b) in enumerate(zip(block.first[:-1], block.first[1:]), block.start):
                    if b - a >= window:
                        found = _stretches(block.hashes[a:b], window, phrase)
                        out.append((*found, np.full(len(found[0]), ids[i])))
                if out:
                    columns = [np.concatenate(x) for x in zip(*out)]
                    yield pd.DataFrame(dict(zip(["phrase", "first", "windows", "again", "doc_id"], columns)))

    return run


def _with_words(window: int, shards: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in word_blocks(batch["text"].tolist()):
                symbols, rows = (block.hashes >> np.uint64(32)).astype(np.uint32), []
                for i, a in enumerate(block.first[:-1], block.start):
                    doc_id = batch["doc_id"].iat[i]
                    for part in batch["parts"].iat[i]:
                        start = a + part["first"]
                        words = symbols[start : start + part["windows"] + window - 1].tobytes()
                        rows.append((part["phrase"] % shards, doc_id, part["first"], words))
                yield pd.DataFrame(rows, columns=["shard", "doc_id", "first", "words"])

    return run


def _search(window: int):
    """Windows of a shard that occur at least twice in it, as runs (doc_id, start, end) of words to remove."""

    def run(shard: pd.DataFrame) -> pd.DataFrame:
        number, distinct = pd.factorize(shard["words"])
        times = np.bincount(number)
        parts = [np.frombuffer(words, dtype=np.uint32) for words in distinct]
        index = FmIndex(parts, window)
        text = np.concatenate(parts)
        lengths = np.array([len(p) for p in parts])
        begins = np.cumsum(lengths) - lengths
        counts = lengths - window + 1
        starts = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        # Stretches that occur several times as a whole need no search.
        repeated = np.repeat(times > 1, counts)
        alone = np.flatnonzero(~repeated)
        repeated[alone] = index.at_least_twice(text, starts[alone], starts[alone] + window)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], repeated.astype(np.int8), [0]))))
        # Cut runs where one stretch ends and the next begins.
        owner = np.repeat(np.arange(len(parts)), counts)
        cuts = np.cumsum(counts)[:-1]
        cuts = cuts[repeated[cuts - 1] & repeated[cuts]]
        low, high = np.sort(np.concatenate([edges[0::2], cuts])), np.sort(np.concatenate([edges[1::2], cuts]))
        runs = pd.DataFrame({"number": owner[low], "low": starts[low] - begins[owner[low]], "size": high - low})
        found = pd.DataFrame({"number": number, "doc_id": shard["doc_id"], "first": shard["first"]}).merge(runs, on="number")
        start = found["first"] + found["low"]
        return pd.DataFrame({"doc_id": found["doc_id"], "start": start, "end": start + found["size"] + window - 1})

    return run


def repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Word ranges (doc_id, start, end) covered by repeated windows; ranges may overlap."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")
    rows = texts.mapInPandas(_phrases(window, phrase), "phrase long, first int, windows int, again boolean, doc_id long")
    times = F.count("*").over(Window.partitionBy("phrase"))
    shared = rows.withColumn("times", times).where("times > 1 OR again")
    parts = shared.groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "first", "windows")).alias("parts"))
    stretches = texts.join(parts, "doc_id").mapInPandas(
        _with_words(window, partitions * SHARDS_PER_PARTITION), "shard long, doc_id long, first int, words binary"
    )
    return stretches.groupBy("shard").applyInPandas(_search(window), "doc_id long, start int, end int")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word that a repeated window covers, in all places where it occurs.

    Words are runs of characters other than ASCII white space, compared as they
    are.  Returns doc_id, n_words, n_removed, text (the kept words joined by
    single spaces) and kept_sha256.  Null texts have no words; texts shorter
    than a window stay whole.  Ids are expected to be distinct; other columns
    are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(batch["doc_id"], batch["text"], batch["ranges"]):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                kept = words
                if ranges is not None and len(ranges):
                    kept, at = [], 0
                    for start, end in sorted((r["start"], r["end"]) for r in ranges):
                        kept += words[at:start] if start > at else []
                        at = max(at, end)
                    kept += words[at:]
                joined = b" ".join(kept)
                digest = hashlib.sha256(joined).hexdigest()
                rows.append((doc_id, len(words), len(words) - len(kept), joined.decode("utf-8", "surrogatepass"), digest))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text", "kept_sha256"])

    ranges = repeated_passages(docs, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    return (
        docs.select("doc_id", "text")
        .join(ranges, "doc_id", "left")
        .mapInPandas(run, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")
    )
