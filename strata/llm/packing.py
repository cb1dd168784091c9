"""Packing of tokenised documents into training sequences of a fixed length.

Only lengths decide where a piece goes, so the plan is made from the histogram
of lengths, which has at most one entry per possible length however many
documents there are.  Pieces above a third of the capacity are matched first,
two to a sequence at most; smaller ones then go where they leave the least
room.  The plan says, per length, which sequences the first, second, ... piece
of that length goes to; pieces find their place by their rank.
"""

from __future__ import annotations

import json
import os
import re
import sys
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.tables import stored

CAPACITY = 2048
END_ID = 0
KEPT_WORDS = 500_000
GROUP_CHARS = 1 << 23
SIDE_BY_SIDE = 2000
LONG_WORD = 64
UP_TO_PUNCTUATION = f"(?s)^.*[^{re.escape(punctuation)}]"
NOTHING = pa.scalar(b"", pa.large_binary())


def stays_letters(word: str) -> bool:
    """Whether a word is all letters in normal form; some letters become a letter and a mark there.

    A tokenizer takes such a mark together with the punctuation behind it.
    """
    return normalize("NFC", word.lower()).isalpha()


class WordTokenizer:
    """Ids of whole texts; each distinct word is tokenised once and its ids kept as little-endian bytes.

    That needs a tokenizer whose tokens stay within a word, marks the last one
    of each, and takes punctuation behind a word apart.  Any other tokenizer is
    given the texts as they are.
    """

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.known: dict[str, bytes] = {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        letters = filter(str.isalpha, map(chr, range(sys.maxunicode + 1)))
        self.marked = f"[{''.join(letter for letter in letters if not stays_letters(letter))}]"
        self.by_word = bool(suffix) and all(
            b"".join(self._ids(parts)) == self._ids([text])[0]
            for text, parts in (
                ("Some, words\nand\tmore?!", ["some", ",", "words", "and\tmore", "?!"]),
                (" two  gaps. ", ["two", "gaps", "."]),
                *((f"Word{mark}{mark}. and", ["word", f"{mark}{mark}.", "and"]) for mark in punctuation),
            )
        )

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _letters(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters only, tokenised side by side and cut after each word's last token."""
        found = []
        for at in range(0, len(words), SIDE_BY_SIDE):
            group = words[at : at + SIDE_BY_SIDE]
            ids = self._ids([" ".join(group)])[0]
            ends = (4 * np.flatnonzero(self.last[np.frombuffer(ids, dtype="<u4")]) + 4).tolist()
            if len(ends) == len(group):
                found += [ids[i:j] for i, j in zip([0, *ends], ends)]
            else:  # a letter that the tokenizer does not take for one
                found += self._ids(group)
        return found

    def _of_parts(self, parts: pa.Array) -> pa.Array:
        """Ids of words, or of letters or punctuation alone; each distinct one is looked up once."""
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [part for part in distinct if part not in self.known]
        letters = [part for part in new if stays_letters(part)]
        other = list(set(new).difference(letters))
        self.known.update(zip(letters, self._letters(letters)))
        self.known.update(zip(other, self._ids(other)))
        ids = [self.known[part] for part in distinct]
        if len(self.known) > KEPT_WORDS:
            self.known = {part: own for part, own in zip(distinct, ids) if len(part) <= LONG_WORD}
        else:
            for part in new:
                if len(part) > LONG_WORD:
                    del self.known[part]
        return pa.array(ids, pa.large_binary()).take(coded.indices)

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Ids of words; letters and the punctuation behind them are looked up apart."""
        cores = pc.utf8_rtrim(words, punctuation)
        plain = pc.and_not(pc.utf8_is_alpha(cores), pc.match_substring_regex(cores, self.marked))
        ends = pc.if_else(plain, pc.replace_substring_regex(words, UP_TO_PUNCTUATION, ""), "")
        cores = pc.if_else(plain, pc.ascii_lower(cores), words)
        return pc.binary_join_element_wise(self._of_parts(cores), self._of_parts(ends), NOTHING)

    def _of_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of texts, put together from those of their distinct words."""
        lines = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        words = pc.split_pattern(lines, " ")
        coded = words.flatten().dictionary_encode()
        ids = self._of_words(coded.dictionary).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), NOTHING)
        return joined.to_numpy(zero_copy_only=False).tolist()

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as unsigned 32-bit little-endian integers."""
        if not self.by_word:
            for text in texts:
                yield self._ids([text])[0]
            return
        held: list[str] = []
        size = 0
        for i, text in enumerate(texts):
            held.append(text)
            size += len(text)
            if size >= GROUP_CHARS or i == len(texts) - 1:
                yield from self._of_texts(held)
                held, size = [], 0


@lru_cache(maxsize=2)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    """One tokenizer per worker process, so that known words outlive a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> bytes:
    """A tokenizer file of the tokenizer folder (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts, end each document with id 0 and cut only what exceeds the capacity.

    Returns doc_id, piece, start, length and ids_crc32 per piece.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, end, step = word_tokenizer(tokenizer), END_ID.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows = []
            texts = [text or "" for text in batch["text"]]
            for doc_id, ids in zip(batch["doc_id"], own.encode_all(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[pd.DataFrame, int]:
    """Where the pieces of each length go, and how many sequences that takes.

    A row (length, first_rank, sequence, each, offset) sends pieces of that
    length, from ``first_rank`` on, to the sequences from ``sequence`` on,
    ``each`` to a sequence, the first at ``offset``.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    left = {size: n for size, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room -> runs of (first sequence, sequences)
    rooms: list[int] = []  # the free rooms in order
    total = 0

    def put(size: int, sequence: int, each: int, offset: int, n: int) -> None:
        plan.append((size, placed[size], sequence, each, offset))
        placed[size] += n
        left[size] -= n

    def free(room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((sequence, n))

    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        if not left[size]:
            large.pop()
            continue
        at = bisect_left(large, capacity - size + 1) - 1
        while at >= 0 and not left[large[at]]:
            del large[at]
            at -= 1
        mate = large[at] if at >= 0 else 0
        if mate == size and left[size] == 1:
            mate = large[at - 1] if at > 0 and left[large[at - 1]] else 0
        if not mate:
            n = left[size]
            put(size, total, 1, 0, n)
        elif mate == size:
            n = left[size] // 2
            put(size, total, 2, 0, 2 * n)
        else:
            n = min(left[size], left[mate])
            put(size, total, 1, 0, n)
            put(mate, total, 1, size, n)
        free(capacity - size - mate, total, n)
        total += n

    for size in sorted((s for s in left if left[s]), reverse=True):
        while left[size]:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                first, n = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                room, first = capacity, total
                n = -(-left[size] // (capacity // size))
                total += n
            each = room // size
            full = min(n, left[size] // each)
            if full:
                put(size, first, each, capacity - room, full * each)
                free(room - each * size, first, full)
            rest = left[size] if full < n else 0
            if rest:
                put(size, first + full, rest, capacity - room, rest)
                free(room - rest * size, first + full, 1)
            free(room, first + full + bool(rest), n - full - bool(rest))
    columns = ["length", "first_rank", "sequence", "each", "offset"]
    return pd.DataFrame(plan, columns=columns).sort_values(["length", "first_rank"]), total


def pack(docs: DataFrame, tokenizer: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document (null text: empty, just the end id) into sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset per
    piece.  Repeated rows are packed as often as they occur; other columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer, capacity), "pieces")
    # Ranks within a length: count hash buckets first, so that no length is ranked in one task.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    counts = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "ranks")
    sizes = {row["length"]: row["n"] for row in offsets.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, _ = packing_plan(sizes, capacity)
    bounds = {size: rows.drop(columns="length").to_numpy() for size, rows in plan.groupby("length")}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence = np.zeros(len(batch), dtype=np.int64)
            offset = np.zeros(len(batch), dtype=np.int64)
            for size, at in batch.groupby("length").indices.items():
                rules, rank = bounds[size], batch["rank"].to_numpy()[at]
                first, start, each, base = rules[np.searchsorted(rules[:, 0], rank, side="right") - 1].T
                sequence[at] = start + (rank - first) // each
                offset[at] = base + (rank - first) % each * size
            yield batch.drop(columns="rank").assign(sequence_id=sequence, offset=offset)

    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (
        pieces.withColumn("own", F.row_number().over(order))
        .join(offsets.drop("n"), ["length", "bucket"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("rank"))
    )
    return ranked.mapInPandas(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
