"""Toxicity of texts by a support vector machine on a gapped subsequence kernel.

The kernel compares two words by the short character sequences they share in
order, gaps allowed and discounted, so an insult still matches with characters
put in ("id*iot") or spaced out ("i d i o t").  Landmark words turn the kernel
into a linear model (Nystroem's method), which in turn is one weight per
subsequence: a whole text is scored by table look-ups over its characters.

Labels belong to whole texts.  A toxic text needs one toxic word only, so
training alternates between picking the most telling word of each toxic text
and separating those words from the words of clean texts.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import where_texts

SAMPLE_TOXIC = 1000
SAMPLE_CLEAN = 2000
LANDMARKS = 200
LETTERS = 40
LENGTH = 3
SPAN = 5
DECAY = 0.7
MOST_LETTERS = 64
ROUNDS = 4
GROUP_CHARS = 1 << 20

_PATTERNS = [(*inner, last) for last in range(LENGTH - 1, SPAN) for inner in itertools.combinations(range(1, last), LENGTH - 2)]


class Alphabet:
    """Codes of characters: 0 a word boundary, 1 any rare character, then the frequent ones."""

    def __init__(self, texts: list[str]):
        counts = Counter()
        for text in texts:
            counts.update(text.lower())
        letters = sorted((-n, c) for c, n in counts.items() if c.isalpha() and ord(c) < 65536)
        self.size = LETTERS + 2
        self.codes = np.ones(65536, dtype=np.uint8)
        self.codes[[ord(c) for c in " \t\n\v\f\r"]] = 0
        for code, (_, letter) in enumerate(letters[:LETTERS], 2):
            self.codes[ord(letter)] = code

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the texts, each between boundaries, and where each text starts."""
        joined = " " + " ".join(texts) + " "
        points = np.frombuffer(joined.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        # Lower-casing can lengthen a text by a character; its own length decides then.
        lengths = [len(t) for t in texts] if len(points) == len(joined) else [len(t.lower()) for t in texts]
        starts = np.cumsum([0] + [n + 1 for n in lengths])
        codes = self.codes[np.minimum(points, 65535)]
        # A boundary between two single letters is a gap, not a boundary: "i d i o t".
        gap = codes == 0
        single = np.zeros(len(codes), dtype=bool)
        single[1:-1] = gap[:-2] & ~gap[1:-1] & gap[2:]
        inner = np.zeros(len(codes), dtype=bool)
        inner[1:-1] = gap[1:-1] & single[:-2] & single[2:]
        inner[starts] = False
        codes = np.where(inner, np.uint8(1), codes)
        return codes, starts


def subsequences(codes: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Gapped subsequences within words: positions of their first character, their numbers and weight."""
    walls = np.cumsum(codes == 0)
    wide = codes.astype(np.int32)
    for pattern in _PATTERNS:
        last = pattern[-1]
        if len(codes) <= last:
            continue
        n = len(codes) - last
        number = wide[:n].copy()
        for step in pattern:
            number *= size
            number += wide[step : step + n]
        inside = walls[last - 1 : last - 1 + n] == walls[:n]
        yield number, inside, DECAY ** (last - LENGTH + 1)


def word_scores(codes: np.ndarray, size: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins (at its leading boundary) and its normalised weight."""
    total = np.zeros(len(codes), dtype=np.float32)
    for number, inside, weight in subsequences(codes, size):
        total[: len(number)] += weights[number] * inside * np.float32(weight)
    walls = np.flatnonzero(codes == 0)
    begins = walls[:-1][np.diff(walls) > 1]
    if not len(begins):
        return begins, np.empty(0, dtype=np.float32)
    lengths = np.diff(walls)[np.diff(walls) > 1] - 1
    return begins, np.add.reduceat(total, begins) / _NORMS[np.minimum(lengths, MOST_LETTERS)]


def _norm(letters: int) -> float:
    """Length of a word's kernel vector if no subsequence occurs twice."""
    places = letters + 2
    return max(sum(max(places - p[-1], 0) * DECAY ** (2 * (p[-1] - LENGTH + 1)) for p in _PATTERNS), 1.0) ** 0.5


_NORMS = np.array([_norm(n) for n in range(MOST_LETTERS + 1)], dtype=np.float32)


@dataclass
class ToxicityModel:
    """Weights per subsequence, and the curve that turns a text's highest word score into 0 to 1."""

    alphabet: Alphabet
    weights: np.ndarray
    slope: float
    offset: float

    def best_words(self, texts: list[str]) -> np.ndarray:
        """Highest word score of each text; minus infinity without words."""
        codes, starts = self.alphabet.encode(texts)
        begins, scores = word_scores(codes, self.alphabet.size, self.weights)
        first = np.searchsorted(begins, starts)
        best = np.full(len(texts), -np.inf)
        full = first[:-1] < first[1:]
        if full.any():
            best[full] = np.maximum.reduceat(scores, first[:-1][full])
        return best

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1; a text without words gets 0."""
        out, held, size = [], [], 0
        for i, text in enumerate(texts):
            held.append(text)
            size += len(text)
            if size >= GROUP_CHARS or i == len(texts) - 1:
                out.append(self.best_words(held))
                held, size = [], 0
        margin = np.concatenate(out) if out else np.empty(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.maximum(margin, -1e6) + self.offset, -50, 50)))


def _kernel(words: list[str], landmarks: list[str], alphabet: Alphabet) -> np.ndarray:
    """Normalised kernel of every word with every landmark."""
    codes, _ = alphabet.encode(words)
    out = np.empty((len(words), len(landmarks)))
    for j, landmark in enumerate(landmarks):
        out[:, j] = word_scores(codes, alphabet.size, _vector(landmark, alphabet))[1]
    return out


def _vector(word: str, alphabet: Alphabet) -> np.ndarray:
    vector = np.zeros(alphabet.size**LENGTH, dtype=np.float32)
    for number, inside, weight in subsequences(alphabet.encode([word])[0], alphabet.size):
        np.add.at(vector, number[inside], np.float32(weight))
    return vector / max(np.linalg.norm(vector), 1e-9)


def _separate(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * importance[active, None]
        new = np.linalg.solve(a.T @ x[active] + ridge * np.eye(len(w)), a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _words(text: str) -> set[str]:
    return {w for w in re.findall(r"[^\W\d_]+", text.lower()) if 3 <= len(w) <= 24}


def disguise(word: str) -> str:
    """A word with a character put in."""
    middle = len(word) // 2
    return f"{word[:middle]}*{word[middle:]}"


def _stems(word: str) -> set[str]:
    return {word + "$"} | {word[:n] for n in range(4, min(len(word), 8) + 1)}


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit on labelled texts; with labels of one kind only, every score is that kind's."""
    alphabet = Alphabet(texts)
    labels = np.array(toxic, dtype=int)
    if len(set(toxic)) < 2:
        level = 4.0 if len(labels) and labels[0] else -4.0
        return ToxicityModel(alphabet, np.zeros(alphabet.size**LENGTH, dtype=np.float32), 0.0, level)
    bags = [_words(t) for t in texts]
    marks = [Counter(), Counter()]
    for bag, label in zip(bags, toxic):
        marks[label].update(set().union(*map(_stems, bag)))
    share = labels.sum() / (len(labels) - labels.sum())

    def telling(word: str) -> float:
        return max(
            marks[1][s] * np.log((marks[1][s] + 0.5) / (marks[0][s] * share + 0.5)) for s in _stems(word)
        )

    rng = np.random.default_rng(7)
    clean = sorted(set().union(*(b for b, t in zip(bags, toxic) if not t)))
    clean = [clean[i] for i in rng.permutation(len(clean))[:20000]]
    found = Counter()
    for bag, label in zip(bags, toxic):
        if label and bag:
            found[max(sorted(bag), key=telling)] += 1
    hard: set[str] = set()
    model = None
    for turn in range(ROUNDS):
        insults = [w for w, _ in sorted(found.items(), key=lambda x: (-x[1], x[0]))]
        others = sorted((set(clean) | hard) - set(insults))
        landmarks = insults[: LANDMARKS // 2]
        near = sorted(hard - set(insults)) or others
        landmarks += [near[i] for i in rng.permutation(len(near))[: LANDMARKS - len(landmarks)]]
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks, alphabet))
        keep = values > 1e-6 * values.max()
        root = vectors[:, keep] / np.sqrt(values[keep])
        # Disguises are learned last, from words that are settled by then.
        hidden = [disguise(w) for w in insults] if turn == ROUNDS - 1 else []
        words = insults + hidden + others
        y = np.array([1.0] * (len(insults) + len(hidden)) + [-1.0] * len(others))
        times = np.array([float(found[w]) for w in insults])
        importance = np.concatenate([times, times[: len(hidden)] / 5, np.ones(len(others))])
        importance[y > 0] *= max(1.0, 0.2 * len(others) / importance[y > 0].sum())
        w = _separate(_kernel(words, landmarks, alphabet) @ root, y, importance)
        combined = root @ w[:-1]
        weights = sum(c * _vector(m, alphabet) for c, m in zip(combined, landmarks)).astype(np.float32)
        model = ToxicityModel(alphabet, weights, 1.0, 0.0)
        # The word that speaks most for toxicity: of toxic texts the new witness, of clean ones a hard case.
        found = Counter()
        for text_words, label in zip(bags, toxic):
            if not text_words:
                continue
            listed = sorted(text_words)
            codes, _ = alphabet.encode(listed)
            scores = word_scores(codes, alphabet.size, weights)[1]
            top = int(scores.argmax())
            if not label:
                hard.add(listed[top])
            elif scores[top] + w[-1] > -0.5:
                found[listed[top]] += 1
        if not found:
            break
    margins = np.maximum(model.best_words(texts), -1e6)
    model.slope, model.offset = _curve(margins, labels)
    return model


def _curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve through the threshold that makes the fewest errors on the training texts."""
    order = np.argsort(margins)
    ranked = labels[order]
    errors = np.concatenate(([0], np.cumsum(ranked))) + np.concatenate((np.cumsum((1 - ranked)[::-1])[::-1], [0]))
    lowest = np.flatnonzero(errors == errors.min())
    at = int(lowest[len(lowest) // 2])
    values = margins[order]
    low = values[at - 1] if at else values[0] - 1
    high = values[at] if at < len(values) else values[-1] + 1
    slope = 4 / max(np.std(values[values > -1e5]), 1e-3)
    return float(slope), float(-slope * (low + high) / 2)


def held_out(doc_id: int) -> bool:
    """Whether a labelled row is kept for testing and never learned from."""
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def train_on(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, clean: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents that are not held out.

    ``toxic`` and ``clean`` bound the rows of either label; a hash of the id
    chooses them.  Rows with a null label, id or text are left out.
    """
    usable = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
        .select("doc_id", "toxic")
        .dropDuplicates(["doc_id"])
    )
    order = F.xxhash64("doc_id")
    rows = usable.where("toxic = 1").orderBy(order).limit(toxic)
    rows = rows.unionByName(usable.where("toxic = 0").orderBy(order).limit(clean))
    found = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").where("text IS NOT NULL")
    sample = found.toPandas().sort_values(["doc_id", "text"])
    return train(sample["text"].tolist(), sample["toxic"].astype(int).tolist())


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    Null and empty texts get a low score; repeated rows give repeated rows;
    other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = model.score([text or "" for text in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score, "predicted": (score >= 0.5).astype("int32")})

    scored = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, predicted int")
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    return scored.select("doc_id", held.alias("held_out"), "score", "predicted")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Documents that the model does not predict to be toxic, unchanged and with all columns."""
    return where_texts(docs, lambda texts: model.score([text or "" for text in texts]) < 0.5)
