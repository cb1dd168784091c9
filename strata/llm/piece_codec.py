"""SentencePiece encoding that maps every piece back to the bytes it came from.

The normaliser walks the text with the model's compiled character map, always
taking the longest prefix that has a replacement, and records for each
normalised character which source bytes it stands for.  White space becomes
the visible space mark, so pieces never reach over the start of the next word:
each distinct chunk (spaces and the characters after them) is normalised and
segmented once and kept with its alignment, and a text's pieces are the pieces
of its chunks.  Where normalisation depends on what is around a chunk, the
whole text is one chunk.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
CHUNK = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+")
KEPT_CHUNKS = 300_000
KEPT_CHARS = 64
GROUP_CHARS = 1 << 20


class Segment(NamedTuple):
    """A chunk's pieces: their number, comma-joined ids and decoded text.

    ``begin`` is the byte of the chunk at which the first piece starts, and
    ``widths`` holds how many source bytes each piece covers (64-bit numbers).
    """

    count: int
    ids: str
    text: str
    begin: int
    widths: bytes


class CharacterMap:
    """The compiled character map of a model: a double-array trie and its replacements."""

    def __init__(self, blob: bytes):
        self.units: tuple[int, ...] = ()
        self.replacements = b""
        if blob:
            size = struct.unpack_from("<I", blob)[0]
            self.units = struct.unpack_from(f"<{size // 4}I", blob, 4)
            self.replacements = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length in bytes and replacement of the longest mapped prefix of ``data[at:]``."""
        if not self.units:
            return None
        found, node = None, self._offset(self.units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if not found:
            return None
        end = self.replacements.index(b"\0", found[1])
        return found[0], self.replacements[found[1] : end]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


@dataclass(frozen=True)
class Piece:
    """A piece id and the source bytes ``start:end`` it stands for."""

    id: int
    start: int
    end: int


class PieceCodec:
    """Encoder and decoder for one serialised model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.by_chunk = not (self.map.units or self.trim)
        if not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must mark white space before words")
        if any(MARK in p.piece.lstrip(MARK) for p in proto.pieces):
            raise ValueError("the model has pieces that reach over several words")
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], dtype=np.int64)
        self.names = [str(i) for i in range(len(proto.pieces))]
        # The text is already normalised when it is segmented.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = self.segmenter.unk_id()
        self.lead_text = "a"
        self.lead = self.decoder.piece_to_id(self.lead_text)
        self.chunks: dict[str, Segment] = {}

    def normalize(self, text: str, prefix: bool) -> tuple[str, list[int]]:
        """Normalised text and, for each of its bytes plus its end, the source byte it starts at.

        With ``prefix``, a space that stands for no source byte comes first.
        """
        data = text.encode()
        at, out, source = 0, bytearray(), []
        while at < len(data):
            hit = self.map.longest(data, at)
            if hit:
                length, new = hit
            else:
                first = data[at]
                length = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
                new = data[at : at + length]
            if self.trim and new.startswith(b" ") and (not out or out.endswith(b" ")):
                new = new.lstrip(b" ")
            out += new
            source += [at] * len(new)
            at += length
        end = len(data)
        if self.trim:
            while out.endswith(b" "):
                out.pop()
                end = source.pop()
        if prefix and out:
            out[:0] = b" "
            source[:0] = source[:1]
        marked, starts, mark = bytearray(), [], MARK.encode()
        for byte, start in zip(out, source):
            marked += mark if byte == 32 else bytes((byte,))
            starts += [start] * (len(mark) if byte == 32 else 1)
        return marked.decode(), [*starts, end]

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text, after the added first space, that can be normalised on their own."""
        if not text:
            return []
        return CHUNK.findall(" " * self.prefix + text) if self.by_chunk else [text]

    def _normalized(self, chunks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Chunks in normalised form, with the source byte that each byte and each end of them stands for.

        Source bytes are counted through all chunks.  The last array tells
        where each chunk begins in the one before.
        """
        if not self.by_chunk:
            normal = [self.normalize(x, self.prefix) for x in chunks]
            source = [np.array(x, dtype=np.int64) for _, x in normal]
            before = np.cumsum([0, *[len(x.encode()) + 1 for x in chunks]])
            begins = np.cumsum([0, *map(len, source)])
            return [x for x, _ in normal], np.concatenate([x + n for x, n in zip(source, before)]), begins[:-1]
        # Every character stands for itself, but a space becomes a mark.
        encoded = [x.encode() for x in chunks]
        data = np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)
        character = np.maximum.accumulate(np.where(data & 0xC0 == 0x80, 0, np.arange(len(data))))
        widths = np.where(data == 32, len(MARK.encode()), 1)
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
        begins = np.concatenate(([0], np.cumsum(widths)[ends[:-1] - 1]))
        return [x.replace(" ", MARK) for x in chunks], np.repeat(character, widths), begins

    def _learn(self, chunks: set[str]) -> dict[str, Segment]:
        """Segments of the given chunks; short ones are kept for later texts."""
        new = list(chunks)
        if not new:
            return {}
        forms, source, begins = self._normalized(new)
        found = self.segmenter.encode(forms, num_threads=1)
        # A leading piece keeps the decoder from trimming the space of the chunk itself.
        decoded = self.decoder.decode([[self.lead, *x] for x in found], num_threads=1)

        count = np.fromiter(map(len, found), np.int64, len(found))
        last = np.cumsum(count)
        ids = np.fromiter(itertools.chain.from_iterable(found), np.int64, last[-1])
        sizes = self.sizes[ids]
        # An unknown piece is as long as the text it stands for.
        for i in np.unique(np.searchsorted(last, np.flatnonzero(ids == self.unknown), side="right")).tolist():
            pieces = self.segmenter.encode(forms[i], return_type="proto").pieces
            sizes[last[i] - count[i] : last[i]] = [len(p.surface.encode()) for p in pieces]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ends = ends[1:] + np.repeat(begins - ends[last - count], count)
        widths = (source[ends] - source[ends - sizes]).astype("<i8").tobytes()
        first = np.zeros(len(new), dtype=np.int64)
        if not self.by_chunk:
            first = source[begins] - np.cumsum([0, *[len(x.encode()) + 1 for x in new[:-1]]])

        names, skip = self.names, len(self.lead_text)
        segments = {
            chunk: Segment(len(own), ",".join([names[i] for i in own]), text[skip:], begin, widths[8 * (end - len(own)) : 8 * end])
            for chunk, own, text, begin, end in zip(new, found, decoded, first.tolist(), last.tolist())
        }
        if len(self.chunks) + len(new) > KEPT_CHUNKS:
            self.chunks.clear()
        self.chunks.update((x, segments[x]) for x in segments if len(x) <= KEPT_CHARS)
        return segments

    def encode_all(self, texts: list[str]) -> Iterator[list[Segment]]:
        """Segments of each text, in order; texts are handled in groups of about a megabyte."""
        held: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            held.append(self._chunks(text))
            size += len(text)
            if size >= GROUP_CHARS or i == len(texts) - 1:
                needed = set().union(*held)
                known = {x: self.chunks[x] for x in needed if x in self.chunks}
                known.update(self._learn(needed - known.keys()))
                for chunks in held:
                    yield [known[x] for x in chunks]
                held, size = [], 0

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text."""
        return [piece.id for piece in self.encode_spans(text)]

    def decoded(self, segments: list[Segment]) -> str:
        """What decoding all ids of a text gives: its segments' texts without the added first space."""
        text = "".join([x.text for x in segments])
        return text.removeprefix(" ") if self.prefix else text

    def bounds(self, segments: list[Segment]) -> np.ndarray:
        """Source bytes at which a text's first piece starts and each piece ends."""
        if not segments:
            return np.zeros(0, dtype="<i8")
        widths = np.frombuffer(b"".join([x.widths for x in segments]), dtype="<i8")
        ends = np.cumsum(np.concatenate(([segments[0].begin], widths)), dtype="<i8")
        return np.maximum(ends - (self.prefix and self.by_chunk), 0)

    def pieces(self, segments: list[Segment]) -> list[Piece]:
        """A text's pieces with the source bytes each one covers."""
        ids = [int(i) for x in segments if x.count for i in x.ids.split(",")]
        return [Piece(i, *span) for i, span in zip(ids, itertools.pairwise(self.bounds(segments).tolist()))]

    def encode_spans(self, text: str) -> list[Piece]:
        """Pieces of a text with the source bytes each one covers."""
        return self.pieces(next(self.encode_all([text])))


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per worker process and model, so that known chunks outlive a task."""
    return PieceCodec(model)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of the tokenizer folder (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, with_pieces: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (digest of the comma-joined ids),
    decoded_sha256 and bounds_sha256 (digest of the source bytes at which the
    first piece starts and each piece ends, as little-endian 64-bit numbers),
    plus ``pieces`` (id, start, end in source bytes) on request.  A null text counts as empty: no tokens and an empty decoded text.
    Repeated rows give repeated rows; other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, bounds_sha256 string"
    if with_pieces:
        schema += ", pieces array<struct<id: int, start: long, end: long>>"

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "bounds_sha256"] + ["pieces"] * with_pieces

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            rows = []
            for doc_id, segments in zip(batch["doc_id"], own.encode_all(texts)):
                ids = ",".join([x.ids for x in segments if x.count])
                row = [
                    doc_id,
                    sum([x.count for x in segments]),
                    hashlib.sha256(ids.encode()).hexdigest(),
                    hashlib.sha256(own.decoded(segments).encode()).hexdigest(),
                    hashlib.sha256(own.bounds(segments).tobytes()).hexdigest(),
                ]
                if with_pieces:
                    row.append([(p.id, p.start, p.end) for p in own.pieces(segments)])
                rows.append(row)
            yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", "text").mapInPandas(run, schema)
