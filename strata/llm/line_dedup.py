"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words (A-Z folded to small letters).  Ordering the
words of all lines from rare to frequent, two sets with a Jaccard similarity
of at least t must share a word among the first few of both.  Lines therefore
meet under those words only, and length, position and bitmap filters discard
most pairs before the sets themselves are compared.

Frequent words would gather too many lines.  Lines that share no rare word of
their prefixes must share three frequent ones in slightly longer prefixes, so
frequent words serve in threes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from strata.llm.tables import stored
from strata.llm.words import WordBlock, mix, word_blocks

SIMILARITY = 0.8
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
FREQUENT = 4000
LISTED = 2
LONG = 48
KEY_BITS = 22
ROWS_AT_ONCE = 200_000
POSTINGS_AT_ONCE = 400_000
GROUPS_PER_PARTITION = 4
WORDS_PER_GROUP = 1 << 21
_CHUNKS = 16
_WHITE_SPACE = " \t\n\v\f\r"


def _word_counts(sets: DataFrame) -> np.ndarray:
    """Numbers of sets that have each word, summed over a fixed number of hash buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_bucket(_unpacked(batch.column("words"))[0]), minlength=BUCKETS)
        parts = [x.tobytes() for x in total.reshape(_CHUNKS, -1)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(_CHUNKS), pa.int32()), "counts": parts})

    def add(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS // _CHUNKS, dtype=np.int64)
        for batch in rows:
            for counts in batch["counts"]:
                total += np.frombuffer(counts, dtype=np.int64)
        yield pd.DataFrame({"part": [key[0]], "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    parts = sets.select("words").mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    total = np.zeros((_CHUNKS, BUCKETS // _CHUNKS), dtype=np.int64)
    for row in parts:
        total[row["part"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return total.ravel()


def _tokens(block: WordBlock) -> np.ndarray:
    return (block.hashes >> np.uint64(32)).astype(np.uint32)


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return tokens & np.uint32(BUCKETS - 1)


class Ranking(NamedTuple):
    """Place of every bucket from rare to frequent, and the first place that counts as frequent."""

    place: np.ndarray
    frequent: int

    @classmethod
    def of(cls, counts: np.ndarray) -> Ranking:
        order = np.argsort(counts, kind="stable")
        place = np.empty(BUCKETS, dtype=np.uint32)
        place[order] = np.arange(BUCKETS, dtype=np.uint32)
        limit = max(FREQUENT, 4 * int(counts.sum()) // BUCKETS)
        return cls(place, int(np.searchsorted(counts[order], limit, side="right")))

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Tokens renumbered one to one, so that rarer words have smaller numbers."""
        return self.place[_bucket(tokens)] << np.uint32(32 - BUCKET_BITS) | tokens >> np.uint32(BUCKET_BITS)

    def ordered(self, tokens: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Codes of consecutive sets of tokens, ascending within each set."""
        row = np.repeat(np.arange(len(size), dtype=np.uint64), size)
        return np.sort(row << np.uint64(32) | self.codes(tokens)).astype(np.uint32)

    def often(self, codes: np.ndarray) -> np.ndarray:
        return codes >> np.uint32(32 - BUCKET_BITS) >= self.frequent


class LineSets(NamedTuple):
    """Word sets of lines: line i of text ``text[i]`` has ``size[i]`` ascending numbers in ``words``."""

    text: np.ndarray
    line: np.ndarray
    size: np.ndarray
    words: np.ndarray


def line_sets(block: WordBlock, words: np.ndarray) -> LineSets:
    """Lines of a block that have words; ``words`` numbers the block's words."""
    feeds = np.flatnonzero(np.frombuffer(block.data, dtype=np.uint8) == 10)
    line = np.searchsorted(feeds, block.begins).astype(np.uint64)
    both = np.sort(line << np.uint64(32) | words)
    both = both[np.diff(both, prepend=~both[:1]) != 0]
    line = both >> np.uint64(32)
    size = np.diff(np.flatnonzero(np.diff(line, prepend=~line[:1], append=~line[-1:])))
    line = line[np.cumsum(size) - 1].astype(np.int64)
    # Texts are joined by line feeds, so a text's lines count on from the feeds before it.
    last = np.searchsorted(feeds, block.text_ends)
    text = np.searchsorted(last, line)
    before = np.concatenate(([0], last + 1))
    return LineSets(text + block.start, line - before[text], size, both.astype(np.uint32))


def _packed(numbers: np.ndarray, size: np.ndarray) -> pa.Array:
    """A binary column whose values hold ``size`` consecutive numbers each."""
    offsets = np.concatenate(([0], np.cumsum(numbers.itemsize * size))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and sizes of the sets in a binary column."""
    if not len(packed):
        return np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int32)
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[packed.offset :][: len(packed) + 1]
    size = np.diff(offsets) // 4
    return np.frombuffer(data, dtype=np.uint32, offset=offsets[0], count=size.sum()), size


def _first_lines(docs: DataFrame) -> DataFrame:
    """Distinct word sets with the place of the first line that has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in word_blocks(batch.column("text").to_pylist(), lower=True):
                sets = line_sets(block, _tokens(block))
                if not len(sets.size):
                    continue
                begins = np.cumsum(sets.size) - sets.size
                wide = mix(sets.words.astype(np.uint64) + np.uint64(1))
                high, low = np.add.reduceat(wide, begins), np.add.reduceat(mix(wide), begins)
                columns = [high.view(np.int64), low.view(np.int64), ids[sets.text], sets.line.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), _packed(sets.words, sets.size)],
                    ["high", "low", "doc_id", "line", "words"],
                )

    sets = docs.select("doc_id", "text").mapInArrow(
        run, "high long, low long, doc_id long, line int, words binary"
    )
    return sets.groupBy("high", "low").agg(F.min(F.struct("doc_id", "line", "words")).alias("s")).select("s.*")


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (half a megabyte) that has the bits of all keys set."""
    at = F.pmod("key", F.lit(1 << KEY_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
    )
    found = np.zeros((1 << KEY_BITS - 15, 4096), dtype=np.uint8)
    for row in parts.collect():
        found[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found.ravel()


# What is known of a line under a key.  ``n`` is its number of words, ``place`` the position of the key's
# first word and ``before`` the word in front of it (0: none).  ``bits0`` tells for 64 groups of words
# whether the line has an odd number of them: two lines differ in at least as many words as in bits.
# Lines of LONG words or more have 256 groups, whose other three quarters are in bits1 to bits3; bits0 is
# the sum of all four, so that it can be compared with that of any line.  Partners are sought for lines
# that are ``open``.
POSTING = {
    "key": np.uint64,
    "doc_id": np.int64,
    "line": np.int32,
    "n": np.int32,
    "place": np.int32,
    "before": np.uint32,
    "bits0": np.uint64,
    "bits1": np.uint64,
    "bits2": np.uint64,
    "bits3": np.uint64,
    "open": np.int32,
}
# Fields are stored in parts of 16 bits, a column for each: the upper ones are mostly 0, which compresses well.
_COLUMNS = {name: [f"{name}_{i}" for i in range(np.dtype(kind).itemsize // 2)] for name, kind in POSTING.items()}


def _threes(row: np.ndarray, words: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys of all threes of the words of a line; lines with equally many words at a time."""
    count = np.bincount(row)
    begins = np.cumsum(count) - count
    hashed = mix(words.astype(np.uint64))
    for many in np.unique(count[count >= 3]).tolist():
        chosen = np.array(list(itertools.combinations(range(many), 3)))
        lines = np.flatnonzero(count == many)
        for some in np.array_split(lines, 1 + len(lines) * len(chosen) // ROWS_AT_ONCE):
            a, b, c = (begins[some][:, None] + x for x in chosen.T)
            keys = mix(mix(hashed[a] + words[b]) + words[c]).ravel()
            yield np.repeat(some, len(chosen)), keys, place[a].ravel(), np.zeros(len(keys), dtype=np.uint32)


def _keys(words: np.ndarray, size: np.ndarray, ranking: Ranking, similarity: float) -> tuple[np.ndarray, ...]:
    """The keys under which lines meet: line, key, place and word before, as in POSTING.

    ``words`` are ranked, the rarest of each line first.  A rare word is its
    own key.  Lines so short that one word more or less makes them dissimilar
    have no keys, as the sets given are distinct.
    """
    begins = np.cumsum(size) - size
    common = np.ceil(similarity * size - 1e-9).astype(np.int64)  # with any similar line, at least
    spare = np.where(np.floor(size / similarity + 1e-9) > size, size - common, -3)
    row, place = np.repeat(np.arange(len(size)), size), np.arange(len(words)) - np.repeat(begins, size)
    often = ranking.often(words)
    # Where fewer than three common words can do, frequent words serve alone, too.
    at = np.flatnonzero((place <= spare[row]) & (~often | (common[row] < 3)))
    before = np.where(place[at] > 0, words[at - 1], np.uint32(0))
    parts = [(row[at], words[at].astype(np.uint64), place[at], before)]
    wide = np.flatnonzero(often & (place < spare[row] + 3))
    parts.extend(_threes(row[wide], words[wide], place[wide]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _open_keys(sets: DataFrame, ranking: Ranking, similarity: float) -> DataFrame:
    """All keys of the given lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, size = _unpacked(batch.column("words"))
            keys = _keys(ranking.ordered(words, size), size, ranking, similarity)[1]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    return sets.select("words").mapInArrow(run, "key long")


def _postings(
    sets: DataFrame, ranking: Ranking, similarity: float, groups: int, only: np.ndarray | None = None
) -> DataFrame:
    """Lines under each of their keys, dealt into groups by key.

    A row has many lines of one group, with the fields of POSTING in packed
    columns.  ``only`` is a bitmap of the keys that matter.
    """

    def found(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        words, size = _unpacked(batch.column("words"))
        words = ranking.ordered(words, size)
        row, keys, place, before = _keys(words, size, ranking, similarity)
        if only is not None:
            at = keys % np.uint64(1 << KEY_BITS)
            hit = np.flatnonzero(only[at >> np.uint64(3)] >> (at % np.uint64(8)).astype(np.uint8) & 1)
            row, keys, place, before = row[hit], keys[hit], place[hit], before[hit]
        hashed, begins = mix(words.astype(np.uint64) + np.uint64(1)), np.cumsum(size) - size
        bit, quarter = np.uint64(1) << (hashed >> np.uint64(58)), hashed >> np.uint64(56) & np.uint64(3)
        quarter[np.repeat(size < LONG, size)] = 0
        bits = [np.bitwise_xor.reduceat(bit, begins)]
        bits += [np.bitwise_xor.reduceat(np.where(quarter == i, bit, np.uint64(0)), begins) for i in (1, 2, 3)]
        ids, lines = batch.column("doc_id").to_numpy(), batch.column("line").to_numpy()
        is_open = batch.column("open").to_numpy(zero_copy_only=False)
        columns = [keys, ids[row], lines[row], size[row], place, before, *(x[row] for x in bits), is_open[row]]
        return {name: x.astype(POSTING[name], copy=False) for name, x in zip(POSTING, columns)}

    def dealt(held: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        group = np.concatenate([x["key"] for x in held]) % np.uint64(groups)
        order = np.argsort(group)
        number, size = np.unique(group[order], return_counts=True)
        columns = {"group": pa.array(number.astype(np.int32))}
        for name, parts in _COLUMNS.items():
            values = np.concatenate([x[name] for x in held])[order].view(np.uint16).reshape(len(order), -1)
            columns |= {part: _packed(values[:, i].copy(), size) for i, part in enumerate(parts)}
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(found(batch))
                size += len(held[-1]["key"])
            if size >= POSTINGS_AT_ONCE:
                yield dealt(held)
                held, size = [], 0
        if size:
            yield dealt(held)

    schema = ", ".join(["group int", *(f"{part} binary" for part in itertools.chain(*_COLUMNS.values()))])
    return sets.select("doc_id", "line", "words", "open").mapInArrow(run, schema)


def _differing(a: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many of 256 groups of words the long lines i and j differ."""
    total, *parts = (a[f"bits{k}"][i] ^ a[f"bits{k}"][j] for k in range(4))
    first = total ^ parts[0] ^ parts[1] ^ parts[2]
    return sum(np.bitwise_count(x).astype(np.int64) for x in (first, *parts))


def _by_key(group: pa.Table) -> dict[str, np.ndarray]:
    """The lines of a group that share a key with others, by key and then from the first to the last."""
    rows = {}
    for name, parts in _COLUMNS.items():
        values = [np.frombuffer(b"".join(group.column(part).to_pylist()), np.uint16) for part in parts]
        rows[name] = np.stack(values, axis=1).view(POSTING[name]).ravel()
    order = np.argsort(rows["key"])
    keys = rows["key"][order]
    same = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
    order = order[same[1:] | same[:-1]]
    order = order[np.lexsort([rows[name][order] for name in ("n", "line", "doc_id", "key")])]
    return {name: x[order] for name, x in rows.items()}


def _meet(similarity: float, every: bool):
    """Pairs of an open line and an earlier line under the same key that pass all filters.

    Lines that also share the word in front of the key have met there already.
    A line lists its first few partners; ``more`` tells that it has others.
    With ``every``, all partners are listed.
    """

    def run(group: pa.Table) -> pa.Table:
        rows = _by_key(group)
        keys, n, before, bits = rows["key"], rows["n"].astype(np.int64), rows["before"], rows["bits0"]
        # Similar lines have at least ``share`` of their numbers of words together in common, none before the key.
        share = similarity / (1 + similarity)
        part = share * n
        left = n - rows["place"] - part + 1e-9
        first = np.searchsorted(keys, keys)
        listed = np.zeros(len(keys), dtype=np.int64)
        later = np.flatnonzero((rows["open"] > 0) & (np.arange(len(keys)) > first))
        earlier, out = first[later], [(later[:0], later[:0])]
        while len(later):
            fits = np.flatnonzero((left[earlier] >= part[later]) & (left[later] >= part[earlier]))
            a, b = earlier[fits], later[fits]
            fits = (before[b] == 0) | (before[b] != before[a])
            a, b = a[fits], b[fits]
            both = n[a] + n[b]
            most = both - 2 * np.ceil(share * both - 1e-9)
            near = np.bitwise_count(bits[a] ^ bits[b]) <= most
            a, b, most = a[near], b[near], most[near]
            near = (n[a] < LONG) | (n[b] < LONG) | (_differing(rows, a, b) <= most)
            a, b = a[near], b[near]
            listed[b] += 1
            if not every:
                a, b = a[listed[b] <= LISTED], b[listed[b] <= LISTED]
            out.append((a, b))
            earlier = earlier + 1
            rest = (earlier < later) & (every | (listed[later] <= LISTED))
            earlier, later = earlier[rest], later[rest]
        a, b = (np.concatenate(x) for x in zip(*out))
        columns = [rows["doc_id"][b], rows["line"][b], rows["doc_id"][a], rows["line"][a], listed[b] > LISTED]
        return pa.table(dict(zip(["doc_id", "line", "of_doc", "of_line", "more"], map(pa.array, columns))))

    return run


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Later lines (doc_id, line) of the pairs whose word sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, size), (b, of_size) = _unpacked(batch.column("words")), _unpacked(batch.column("of_words"))
            pair = np.concatenate((np.repeat(np.arange(len(size)), size), np.repeat(np.arange(len(size)), of_size)))
            both = np.sort(pair.astype(np.uint64) << np.uint64(32) | np.concatenate((a, b)))
            shared = both[1:][both[1:] == both[:-1]] >> np.uint64(32)
            common = np.bincount(shared.astype(np.int64), minlength=len(size))
            keep = common >= similarity * (size + of_size - common) - 1e-9
            yield batch.select(["doc_id", "line"]).filter(pa.array(keep))

    place, of_place = ["doc_id", "line"], ["of_doc", "of_line"]
    needed = pairs.select(place).union(pairs.select(of_place))
    sets = stored(sets.join(needed, place, "left_semi"), "compared-lines")
    joined = pairs.distinct().join(sets.toDF(*of_place, "of_words"), of_place).join(sets, place)
    similar = joined.select(*place, "words", "of_words").mapInArrow(run, "doc_id long, line int").distinct()
    return stored(similar, "repeats")


def kept_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines (doc_id, line) that no earlier line resembles, among those that have words."""
    sets = stored(_first_lines(docs), "lines")
    counts = _word_counts(sets)
    ranking = Ranking.of(counts)
    # The number of groups grows with the corpus, so that each of them fits in memory.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(GROUPS_PER_PARTITION * partitions, int(counts.sum()) // WORDS_PER_GROUP)
    schema = "doc_id long, line int, of_doc long, of_line int, more boolean"
    place = ["doc_id", "line"]

    def met(lines: DataFrame, every: bool, only: np.ndarray | None = None) -> DataFrame:
        postings = _postings(lines, ranking, similarity, groups, only)
        return stored(postings.groupBy("group").applyInArrow(_meet(similarity, every), schema), "line-pairs")

    pairs = met(sets.withColumn("open", F.lit(True)), False)
    repeats = _verified(pairs.drop("more"), sets, similarity)
    # Lines with more partners than they listed, none of them similar: look at all the others.
    undecided = stored(pairs.where("more").select(place).distinct().join(repeats, place, "left_anti"), "undecided")
    if not undecided.isEmpty():
        keys = _key_filter(_open_keys(sets.join(undecided, place, "left_semi"), ranking, similarity))
        marked = sets.join(undecided.withColumn("open", F.lit(True)), place, "left").fillna(False, ["open"])
        repeats = repeats.union(_verified(met(marked, True, keys).drop("more"), sets, similarity))
    return sets.select(place).join(repeats, place, "left_anti")


def deduplicate_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Remove every line that resembles an earlier one, by document id and then line number.

    Lines without words always stay.  A line counts as a repeat even if the
    earlier one is a repeat itself.  Returns all columns, ``text`` with the
    kept lines only (null stays null), and adds n_lines and removed_lines
    (their numbers from 0), which replace columns of the same names.  Rows
    without an id are left out; ids are expected to be distinct.  Words are
    compared by 32-bit hashes.
    """
    docs = docs.where("doc_id IS NOT NULL").drop("n_lines", "removed_lines")
    kept = kept_lines(docs.select("doc_id", "text"), similarity)
    kept = kept.groupBy("doc_id").agg(F.collect_list("line").alias("_kept_lines"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = batch.column("text").to_pylist(), [], []
            for i, kept_here in enumerate(batch.column("_kept_lines").to_pylist()):
                lines, stay = (texts[i] or "").split("\n"), set(kept_here or ())
                removed = [n for n, x in enumerate(lines) if n not in stay and x.strip(_WHITE_SPACE)]
                if removed:
                    drop = set(removed)
                    texts[i] = "\n".join([x for n, x in enumerate(lines) if n not in drop])
                counts.append(len(lines))
                gone.append(removed)
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            rest = [batch.column(name) for name in docs_columns]
            added = [pa.array(counts, pa.int64()), pa.array(gone, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*rest, *added], [*docs_columns, "n_lines", "removed_lines"])

    docs_columns = docs.columns
    schema = StructType(docs.schema.fields).add("n_lines", "long").add("removed_lines", ArrayType(IntegerType()))
    return docs.join(kept, "doc_id", "left").mapInArrow(run, schema)
