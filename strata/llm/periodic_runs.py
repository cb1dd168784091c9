"""Find passages that repeat themselves over and over, and keep one turn of each.

A run is a longest stretch of words that repeats with some smallest period, at
least ``LEAST_TURNS`` times over and ``LEAST_WORDS`` words long: a stuck
generator, a pasted banner, padding.

Every run contains a Lyndon word one period long that is the longest one to
start at its place, in the order of words or in its reverse.  So each place
offers two periods to try, and the lengths to which both ends of such a root
extend tell whether it is part of a run.  These lengths come from suffix trees
(Ukkonen) of the words and of their reversal: a tour of the leaves notes the
depth at which neighbours part, and the common length of any two suffixes is
the least depth between their leaves, found in constant time.

In a run every three neighbouring words occur elsewhere in the document, too.
Trees are built of the stretches that consist of such words; no run crosses
their borders.  Null and empty texts have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import WordBlock, mix, word_blocks

LEAST_WORDS = 6
LEAST_TURNS = 4
# Proven for the two figures above: each word of a run is in a repeated sequence of this length.
_LINK = 3


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], dict[int, int]]:
    """Suffix tree of words that end with one that occurs nowhere else.

    Returns where the text of each node's edge begins and ends, and the child
    under each (node, first word), packed into one number.  Node 0 is the root.
    """
    n = len(words)
    begin, end, link, edges = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, word in enumerate(words):
        waiting += 1
        inner = 0
        while waiting:
            if not length:
                edge = i
            key = node << 32 | words[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begin)
                begin.append(i)
                end.append(n)
                link.append(0)
                if inner:
                    link[inner] = node
                inner = 0
            else:
                at = begin[child]
                span = end[child] - at
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if words[at + length] == word:
                    length += 1
                    if inner:
                        link[inner] = node
                    break
                split = len(begin)
                begin += (at, i)
                end += (at + length, n)
                link += (0, 0)
                edges[key] = split
                begin[child] = at + length
                edges[split << 32 | words[at + length]] = child
                edges[split << 32 | word] = split + 1
                if inner:
                    link[inner] = split
                inner = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return begin, end, edges


def tour(
    tree: tuple[list[int], list[int], dict[int, int]], size: int, backward: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their leaves, and the depth at which each parts from the one before.

    Higher words come first if ``backward``; word 0, the end of the text, always comes before all others.
    """
    begin, end, edges = tree
    keys = np.fromiter(edges.keys(), np.int64, len(edges))
    if backward:
        word = keys & 0xFFFFFFFF
        keys += np.where(word > 0, (1 << 32) - 2 * word, 0)
    children = np.fromiter(edges.values(), np.int64, len(edges))
    order = np.argsort(keys)[::-1]
    children = children[order].tolist()
    parents = -(keys[order] >> 32)
    first, last = (np.searchsorted(parents, -np.arange(len(begin)), side=s).tolist() for s in ("left", "right"))
    leaves, parted = [], []
    todo, depths, borders = [0], [0], [0]
    border = 0
    while todo:
        node, depth, above = todo.pop(), depths.pop(), borders.pop()
        if above >= 0:
            border = above
        if node and end[node] == size:
            leaves.append(size - depth - (size - begin[node]))
            parted.append(border)
            continue
        depth += end[node] - begin[node]
        below = children[first[node] : last[node]]
        todo += below
        depths += [depth] * len(below)
        borders += [depth] * (len(below) - 1) + [-1]
    return np.array(leaves), np.array(parted)


class CommonLengths:
    """How far two suffixes of a text agree, for many pairs at a time."""

    def __init__(self, words: np.ndarray):
        closed = [*(words + 1).tolist(), 0]
        self.tree = suffix_tree(closed)
        leaves, parted = tour(self.tree, len(closed))
        self.place = np.argsort(leaves)
        self.least = [parted]
        while 2 << len(self.least) - 1 <= len(parted):
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes at ``a`` and at ``b``; the two differ in each pair."""
        low = np.minimum(self.place[a], self.place[b]) + 1
        high = np.maximum(self.place[a], self.place[b]) + 1
        step = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for s in np.unique(step).tolist():
            of = step == s
            found[of] = np.minimum(self.least[s][low[of]], self.least[s][high[of] - (1 << s)])
        return found


def _next_lower(rank: list[int]) -> np.ndarray:
    """For each place, the next one of lower rank, or the end."""
    after = [len(rank)] * len(rank)
    for i in range(len(rank) - 2, -1, -1):
        j, own = i + 1, rank[i]
        while j < len(rank) and rank[j] > own:
            j = after[j]
        after[i] = j
    return np.array(after)


def _stretch_runs(words: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) of a stretch of words, numbered from 0 up."""
    n = len(words)
    right = CommonLengths(words)
    left = CommonLengths(words[::-1])
    backward = np.argsort(tour(right.tree, n + 1, backward=True)[0])
    found = []
    for place in (right.place, backward):
        rank = place[:n]
        start = np.arange(n)
        stop = _next_lower(rank.tolist())
        inside = stop < n
        start, stop = start[inside], stop[inside]
        ahead = right(start, stop)
        behind = np.zeros(len(start), dtype=np.int64)
        later = start > 0
        behind[later] = left(n - start[later], n - stop[later])
        found.append(np.stack([start - behind, stop - start + ahead + behind, stop - start], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_TURNS * runs[:, 2])]
    return np.unique(runs, axis=0)


def runs_of(words: np.ndarray) -> np.ndarray:
    """All runs (start, length, period) of a sequence of word numbers or hashes, by start and period."""
    n = len(words)
    if n < LEAST_WORDS:
        return np.empty((0, 3), dtype=np.int64)
    _, repeated = np.unique(_linked(words), return_inverse=True)
    again = np.bincount(repeated)[repeated] > 1
    return _runs_within(words, again)


def _linked(words: np.ndarray) -> np.ndarray:
    """One hash per sequence of ``_LINK`` neighbouring words."""
    joined = np.zeros(len(words) - _LINK + 1, dtype=np.uint64)
    for i in range(_LINK):
        joined = mix(joined + words[i : len(joined) + i].astype(np.uint64))
    return joined


def _runs_within(words: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Runs of a document, given which of its short sequences occur more than once."""
    covered = np.zeros(len(words) + 2, dtype=bool)
    for i in range(_LINK):
        covered[1 + i : 1 + i + len(again)] |= again
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    found = []
    for begin, stop in zip(edges[0::2].tolist(), edges[1::2].tolist()):
        if stop - begin >= LEAST_WORDS:
            _, numbers = np.unique(words[begin:stop], return_inverse=True)
            runs = _stretch_runs(numbers)
            runs[:, 0] += begin
            found.append(runs)
    return np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)


def _collapsed(block: WordBlock, text: int, runs: np.ndarray) -> str:
    """A text's words joined by spaces, without those that only repeat a run's first turn."""
    low, high = block.first[text], block.first[text + 1]
    if not len(runs):
        whole = block.data[block.begins[low] : block.ends[high - 1]] if high > low else b""
        return b" ".join(whole.split()).decode("utf-8", "surrogatepass")
    keep = np.ones(high - low, dtype=bool)
    for start, length, period in runs.tolist():
        keep[start + period : start + length] = False
    kept = low + np.flatnonzero(keep)
    parts = zip(block.begins[kept].tolist(), block.ends[kept].tolist())
    return b" ".join([block.data[a:b] for a, b in parts]).decode("utf-8", "surrogatepass")


def _block_runs(block: WordBlock) -> Iterator[np.ndarray]:
    """Runs of every text of a block."""
    texts = len(block.first) - 1
    again = np.zeros(len(block.hashes), dtype=bool)
    if len(block.hashes) >= _LINK:
        owner = np.repeat(np.arange(texts), np.diff(block.first))
        same = np.flatnonzero(owner[_LINK - 1 :] == owner[: 1 - _LINK])
        keys = mix(_linked(block.hashes)[same] + owner[same].astype(np.uint64))
        order = np.argsort(keys)
        equal = keys[order][1:] == keys[order][:-1]
        again[same[order[1:][equal]]] = True
        again[same[order[:-1][equal]]] = True
    for i in range(texts):
        low, high = block.first[i], block.first[i + 1]
        here = again[low : max(low, high - _LINK + 1)]
        yield _runs_within(block.hashes[low:high], here) if here.any() else np.empty((0, 3), dtype=np.int64)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with their runs (start, length, period; in words) and the text without them.

    ``text`` comes back as its words joined by single spaces; of each run only
    the first turn is left.  Null texts come back empty.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("start", "length", "period")
        for batch in batches:
            for block in word_blocks(batch["text"].tolist()):
                runs = list(_block_runs(block))
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[block.start : block.start + len(runs)].to_numpy(),
                        "runs": [[dict(zip(names, r)) for r in found.tolist()] for found in runs],
                        "text": [_collapsed(block, i, found) for i, found in enumerate(runs)],
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    )


def most_repeated(runs: Column) -> Column:
    """The run that repeats most often, by exact length over period; the first one of several, null of none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
