"""Secrets in texts: fixed patterns, and formats learned from labelled credentials.

Credentials are read as strings of character classes.  Spark counts how often
all of them step from one class to the next at each place; places and last
classes are the first states.  These are folded by state merging: two states
become one when the frequencies of ending and of every next class do not differ
by more than a Hoeffding bound allows, there and in all states after them.  The
result is a probabilistic automaton for each kind of credential.  Every long mixed token of a text is then scored by
how much likelier an automaton makes it than the classes of ordinary tokens.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import with_texts

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]+")
KINDS = ("assign", "access", "hex", "format")

# Steps from this place of a token on are counted together.
LAST_PLACE = 40
MERGE_CONFIDENCE = 0.05
# A token is a secret if an automaton makes it likelier than ordinary text by this many nats a character.
MARGIN = 0.35

Span = tuple[int, int, str]


def patterns(text: str) -> list[Span]:
    """Spans (start, end, kind) that the fixed patterns find, by start and kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX_RUN.finditer(text)]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


_CLASSES = str.maketrans(
    {c: "x" for c in "abcdef"}
    | {c: "z" for c in "ghijklmnopqrstuvwxyz"}
    | {c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    | {c: "9" for c in "0123456789"}
)


def classes(token: str) -> str:
    """Character classes of a token: hex letters, other small letters, capitals, digits, or itself."""
    return token.translate(_CLASSES)


def steps(shape: str) -> Iterator[tuple[int, str, str]]:
    """Place, last class and next class of every step through a token's classes; its end is an empty class."""
    return zip((min(i, LAST_PLACE) for i in range(len(shape) + 1)), ["", *shape], [*shape, ""])


@dataclass
class State:
    """A state: how often tokens pass and end here, and where each class leads."""

    passed: int = 0
    ended: int = 0
    next: dict[str, int] = field(default_factory=dict)
    counts: Counter = field(default_factory=Counter)


class Automaton:
    """A probabilistic automaton inferred by state merging from how often tokens take each step."""

    def __init__(self, taken: dict[tuple[int, str, str], int], confidence: float = MERGE_CONFIDENCE):
        self.states = [State()]
        self.slack = math.sqrt(math.log(2 / confidence) / 2)
        known = {(0, ""): 0}
        for (place, last, symbol), n in sorted(taken.items()):
            ends = [(place, last)] + [(min(place + 1, LAST_PLACE), symbol)] * bool(symbol)
            for end in ends:
                if end not in known:
                    known[end] = len(self.states)
                    self.states.append(State())
            state = self.states[known[ends[0]]]
            state.passed += n
            if symbol:
                state.counts[symbol] += n
                state.next[symbol] = known[ends[1]]
            else:
                state.ended += n
        self._merge_states()

    def _differ(self, a: State, b: State) -> bool:
        most = self.slack * (a.passed**-0.5 + b.passed**-0.5)
        return abs(a.ended / a.passed - b.ended / b.passed) > most or any(
            abs(a.counts[x] / a.passed - b.counts[x] / b.passed) > most for x in a.next.keys() | b.next.keys()
        )

    def _differing(self) -> set[tuple[int, int]]:
        """Pairs of states that differ themselves or lead to such a pair by the same classes."""
        pairs = [(a, b) for b in range(len(self.states)) for a in range(b)]
        leads: dict[tuple[int, int], list[tuple[int, int]]] = {}
        waiting = []
        for a, b in pairs:
            one, two = self.states[a], self.states[b]
            if self._differ(one, two):
                waiting.append((a, b))
            for symbol in one.next.keys() & two.next.keys():
                to = tuple(sorted((one.next[symbol], two.next[symbol])))
                leads.setdefault(to, []).append((a, b))
        found = set(waiting)
        while waiting:
            for pair in leads.get(waiting.pop(), ()):
                if pair not in found:
                    found.add(pair)
                    waiting.append(pair)
        return found

    def _merge_states(self) -> None:
        differing, groups = self._differing(), {s: [s] for s in range(len(self.states))}
        of = list(range(len(self.states)))

        def joined(a: int, b: int) -> dict[int, int] | None:
            """Groups that become one with a and b, as the same class must lead to one state; None if any differ."""
            into = {}

            def root(s: int) -> int:
                s = of[s]
                while s in into:
                    s = into[s]
                return s

            members, pairs = {}, [(a, b)]
            while pairs:
                a, b = sorted(map(root, pairs.pop()))
                if a == b:
                    continue
                one, two = (members.get(g, groups[g]) for g in (a, b))
                if any((min(x, y), max(x, y)) in differing for x in one for y in two):
                    return None
                into[b], members[a] = a, one + two
                first = {x: to for s in one for x, to in self.states[s].next.items()}
                pairs += [(first[x], to) for s in two for x, to in self.states[s].next.items() if x in first]
            return into

        for state in range(1, len(self.states)):
            for target in range(state):
                if of[state] != state:
                    break
                if of[target] == target and (target, state) not in differing and (into := joined(target, state)):
                    for b in sorted(into, reverse=True):
                        groups[into[b]] = groups[into[b]] + groups.pop(b)
                    of = [g for _, g in sorted((s, g) for g, held in groups.items() for s in held)]
        merged = {g: State() for g in groups}
        for s, state in enumerate(self.states):
            one = merged[of[s]]
            one.passed += state.passed
            one.ended += state.ended
            one.counts.update(state.counts)
            one.next |= {x: of[to] for x, to in state.next.items()}
        self.states = [merged.get(s, State()) for s in range(len(self.states))]

    def log_likelihood(self, token: str) -> float:
        """Log probability of a token's classes; unseen steps get a small share."""
        at, total = 0, 0.0
        for symbol in classes(token):
            state = self.states[at]
            total += math.log((state.counts[symbol] + 0.01) / (state.passed + 1))
            if symbol not in state.next:
                return -math.inf
            at = state.next[symbol]
        state = self.states[at]
        return total + math.log((state.ended + 0.01) / (state.passed + 1))


@dataclass
class SecretModel:
    """Automata of the credential kinds and the class frequencies of ordinary tokens."""

    automata: list[Automaton]
    pairs: dict[str, float]
    least: float

    def score(self, token: str) -> float:
        """Gain in log likelihood per character over ordinary tokens; above MARGIN: a secret."""
        symbols = " " + classes(token) + " "
        ordinary = sum(self.pairs.get(symbols[i : i + 2], self.least) for i in range(len(symbols) - 1))
        best = max((a.log_likelihood(token) for a in self.automata), default=-math.inf)
        return (best - ordinary) / len(token)


def _mixed(token: str) -> bool:
    """Has digits and letters, and not only as a word with a number at its end."""
    return bool(re.search(r"\d.*[A-Za-z].*\d|[A-Za-z].*\d.*[A-Za-z]", token))


def train(taken: dict[str, dict[tuple[int, str, str], int]]) -> SecretModel:
    """Infer an automaton per kind from the steps its credentials take; those of ordinary words (kind "") give the contrast."""
    counts: Counter = Counter()
    for (_, last, symbol), n in taken.get("", {}).items():
        counts[(last or " ") + (symbol or " ")] += n
    starts = Counter()
    for pair, n in counts.items():
        starts[pair[0]] += n
    pairs = {pair: math.log((n + 0.1) / (starts[pair[0]] + 3)) for pair, n in counts.items()}
    return SecretModel([Automaton(taken[kind]) for kind in sorted(taken) if kind], pairs, math.log(1e-4))


def find(text: str, model: SecretModel) -> list[Span]:
    """All secrets of a text: what the patterns find, and tokens that look like learned formats."""
    found = patterns(text)
    covered = list(found)
    for m in CANDIDATE.finditer(text):
        token = m[0].strip("=-_/+")
        if len(token) < 16 or not _mixed(token):
            continue
        start = m.start() + m[0].index(token)
        end = start + len(token)
        if all(end <= a or b <= start for a, b, _ in covered) and model.score(token) > MARGIN:
            found.append((start, end, "format"))
    return sorted(found, key=_order)


def spans_text(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def labelled_credentials(docs: DataFrame) -> SecretModel:
    """Train on all credentials that the patterns label, against all words of the texts.

    Every different credential and word counts once.  Only the numbers of their
    steps are collected, which are bounded by places and character classes.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column("text").to_pylist():
                found.update(("assign", m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6)
                found.update(("access", m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20)
                found.update(("hex", m[0]) for m in HEX_RUN.finditer(text))
                found.update(("", word) for word in set(WORD.findall(text)))
            kinds, words = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(words, pa.string())], ["kind", "token"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken: Counter = Counter()
        for batch in batches:
            for (kind, shape), n in Counter(zip(batch["kind"], map(classes, batch["token"]))).items():
                for place, last, symbol in steps(shape):
                    taken[(kind, place if kind else 0, last, symbol)] += n
        yield pd.DataFrame([(*step, n) for step, n in taken.items()], columns=["kind", "place", "last", "symbol", "n"])

    found = docs.where("text IS NOT NULL").select("text").mapInArrow(tokens, "kind string, token string").distinct()
    counted = found.mapInPandas(count, "kind string, place int, last string, symbol string, n long")
    taken: dict[str, dict[tuple[int, str, str], int]] = {}
    for kind, place, last, symbol, n in counted.groupBy("kind", "place", "last", "symbol").agg(F.sum("n")).collect():
        taken.setdefault(kind, {})[(place, last, symbol)] = n
    return train(taken)


def secret_spans(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Secrets of every whole text.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the
    pattern spans as text), n_format and spans (all of them as text; code
    points, end exclusive).  A null text counts as empty; repeated rows give
    repeated rows; other columns are ignored.
    """
    schema = (
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, n_format long, spans string"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                spans = find(text or "", model)
                kinds = Counter(kind for *_, kind in spans)
                base = spans_text([s for s in spans if s[2] != "format"])
                digest = hashlib.sha256(base.encode()).hexdigest()
                rows.append(
                    (doc_id, kinds["assign"], kinds["access"], kinds["hex"], digest, kinds["format"], spans_text(spans))
                )
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in schema.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(run, schema)


def redact(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Documents with every secret in ``text`` replaced by ``[KIND]``; null texts stay null."""
    return with_texts(docs, lambda texts: [text and _masked(text, find(text, model)) for text in texts])


def _masked(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)  # what overlaps an earlier secret goes with it
    return "".join([*parts, text[at:]])
