"""Operators on documents against plain brute-force versions, with odd rows included."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import fingerprints, line_dedup, near_dedup, substring_dedup
from strata.llm.components import components
from strata.llm.words import shingles, word_blocks

WORDS = [f"w{i}" for i in range(400)] + ["the", "of"] * 40
# The extra column bears a name that the operators use themselves.
SCHEMA = "doc_id long, text string, words string"


def made_up_texts():
    """Invented texts: copies, near copies, shared passages and lines, and odd rows."""
    rng = random.Random(5)
    prose = lambda n: [rng.choice(WORDS) for _ in range(n)]
    base, passage = prose(120), prose(45)
    texts = [" ".join(base)] * 3
    for _ in range(150):
        near = list(base)
        near[rng.randrange(120)] = "changed"
        texts.append(" ".join(near))
    for _ in range(40):
        words = prose(rng.randrange(1, 90))
        lines = [" ".join(words[i : i + 9]) for i in range(0, len(words), 9)]
        texts.append("\n".join(lines + [" ".join(passage)] * rng.randrange(2) + lines[:1]))
    texts += [None, "", " \t\n", "one", "One", "é   ü", "In. " * 300, "In. " * 300, " ".join(prose(40_000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()


def test_equal_words_have_equal_hashes(texts):
    seen = {}
    for block in word_blocks(texts):
        for begin, end, value in zip(block.begins, block.ends, block.hashes.tolist()):
            assert seen.setdefault(block.data[begin:end], value) == value
    assert len(set(seen.values())) == len(seen)
    assert set(seen) == {w for t in texts for w in (t or "").encode().split()}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, texts, size):
    sets = []
    for words in map(lower, texts):
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_dedup.near_duplicates(docs, words=size).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))
    ]


def test_large_family_that_resembles_only_its_original(spark):
    # Each made-up copy has 82 % in common with the original and 68 % with any other copy.
    rng, copies = random.Random(6), 2500
    original = [f"o{i}" for i in range(300)]
    rows = []
    for i in range(copies):
        words = list(original)
        for at in rng.sample(range(300), 30):
            words[at] = f"c{i}-{at}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (copies, " ".join(original))], "doc_id long, text string").repartition(8)
    got = near_dedup.near_duplicates(docs, words=1).groupBy("component_id").count().collect()
    assert [tuple(r) for r in got] == [(0, copies + 1)]


def test_pair_whose_sketches_both_agree_with_a_dissimilar_text(spark):
    def sketch(words):
        (block,) = word_blocks([" ".join(words)])
        return np.frombuffer(near_dedup._sketch(shingles(block.hashes, 1)), dtype=np.uint8)

    rng, base = random.Random(8), [f"o{i}" for i in range(300)]
    for i in range(20_000):
        # Made-up words: 264 of 336 in common with the first text are 78.6 %.
        near = rng.sample(base, 264) + [f"n{i}-{k}" for k in range(36)]
        pair = [near, near[:-1] + ["other"]]
        if all((sketch(words) == sketch(base)).sum() >= 58 for words in pair):
            break
    else:
        pytest.fail("no such pair")
    docs = spark.createDataFrame(list(enumerate(map(" ".join, [base, *pair]))), "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, words=1).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == [0, 1, 1]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 102), (101, 102), (7, 7)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {**dict.fromkeys(range(1, 61), 0), 101: 100, 102: 100}


@pytest.mark.parametrize(
    "links, expected",
    [
        ([(1, 5), (2, 5)], {2: 1, 5: 1}),
        ([(1, 10), (3, 10), (3, 11), (2, 11)], {2: 1, 3: 1, 10: 1, 11: 1}),
        ([(1, 10), (3, 10), (3, 11), (2, 11), (20, 21), (21, 22)], {2: 1, 3: 1, 10: 1, 11: 1, 21: 20, 22: 20}),
    ],
)
def test_components_of_ids_with_two_smaller_neighbours(spark, links, expected):
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.id, r.component) for r in got) == sorted(expected.items())


def test_repeated_passages_equal_brute_force(docs, texts):
    split = [(t or "").encode().split() for t in texts]
    times = collections.Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    for row in substring_dedup.remove_repeats(docs).collect():
        words = split[row.doc_id]
        gone = {i + k for i in range(len(words) - 34) if times[tuple(words[i : i + 35])] > 1 for k in range(35)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.text.encode() == kept and row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_removed_lines_equal_brute_force(docs, texts):
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        expected[i] = []
        for n, line in enumerate((text or "").split("\n")):
            words = set(lower(line))
            if words:
                if any(5 * len(words & e) >= 4 * len(words | e) for e in earlier):
                    expected[i].append(n)
                earlier.append(words)
    for row in line_dedup.deduplicate_lines(docs).collect():
        assert row.removed_lines == expected[row.doc_id]
        kept = [x for n, x in enumerate((texts[row.doc_id] or "").split("\n")) if n not in expected[row.doc_id]]
        assert row.text == (None if texts[row.doc_id] is None else "\n".join(kept))


@pytest.mark.parametrize("frequent", [0, 4000])
@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_repeats_of_short_lines(spark, monkeypatch, frequent, similarity):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    rng = random.Random(4)
    lines = ["All rights reserved.", "a b c d", "a b c d e", "a b c", "", "all rights reserved.", " ", "", "}", "}"]
    lines += [" ".join(rng.sample([f"c{i}" for i in range(12)], rng.randrange(1, 7))) for _ in range(60)]
    docs = spark.createDataFrame([(7, "\n".join(lines))], "doc_id long, text string")
    sets = [set(lower(x)) for x in lines]
    expected = [i for i, s in enumerate(sets) if any(len(s & e) >= similarity * len(s | e) > 0 for e in sets[:i])]
    assert line_dedup.deduplicate_lines(docs, similarity).first().removed_lines == expected


def test_lines_of_frequent_words_only(spark, monkeypatch):
    # With every word counted as frequent, lines meet under three words at a time.
    monkeypatch.setattr(line_dedup, "FREQUENT", 0)
    monkeypatch.setattr(line_dedup, "LISTED", 1)
    rng = random.Random(3)
    lines = [" ".join(rng.sample([f"c{i}" for i in range(14)], rng.randrange(5, 11))) for _ in range(250)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [set(x.split()) for x in lines]
    expected = {i for i, s in enumerate(sets) if any(5 * len(s & e) >= 4 * len(s | e) for e in sets[:i])}
    assert {r.doc_id for r in line_dedup.deduplicate_lines(docs).collect() if r.removed_lines} == expected


def test_repeated_lines_of_far_apart_ids(spark):
    ids = [-(2**63), -5, 0, 2**16, 2**33, 2**63 - 1]
    lines = ["one two three four five six", "a line of its own", "one two three four five seven six"]
    docs = spark.createDataFrame([(i, lines[n % 3]) for n, i in enumerate(ids)], "doc_id long, text string")
    got = line_dedup.deduplicate_lines(docs).where("size(removed_lines) > 0").collect()
    assert {r.doc_id for r in got} == set(ids) - {ids[0], ids[1]}


def test_lines_are_compared_in_groups_of_many(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat_ws(' ', sequence(id, id + 19)) AS text")
    sets = line_dedup._first_lines(docs.coalesce(1)).coalesce(1).withColumn("open", F.lit(True))
    ranking = line_dedup.Ranking.of(line_dedup._word_counts(sets))
    rows = line_dedup._postings(sets, ranking, 0.8, 10).select("group", F.length("n_0").alias("size")).collect()
    # Each line is listed under its five rarest words, in parts of two bytes.
    assert len(rows) == 10 and sum(r["size"] for r in rows) == 3000 * 5 * 2


def test_fingerprints_estimate_and_merge(spark):
    part = lambda a, b: " ".join(f"t{i}" for i in range(a, b))
    rows = [(part(0, 3000), part(1000, 4000), part(2996, 4000), part(0, 4000)), ("", None, "a b", "a b")]
    df = spark.createDataFrame(rows, "a string, b string, rest string, whole string")
    a, b, rest, whole = (fingerprints.fingerprint(F.col(c)) for c in df.columns)
    got = df.select(
        fingerprints.resemblance(a, b),
        fingerprints.containment(a, whole),
        fingerprints.distinct_shingles(whole),
        fingerprints.merge(a, rest) == whole,
        fingerprints.resemblance(a, a),
    ).collect()
    assert abs(got[0][0] - 0.5) < 0.15 and got[0][1] > 0.75 and abs(got[0][2] / 3996 - 1) < 0.3
    assert got[0][3] and got[0][4] == 1.0
    assert tuple(got[1]) == (1.0, 1.0, 1.0, True, 1.0)


def test_empty_tables(empty):
    assert near_dedup.near_duplicates(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert line_dedup.deduplicate_lines(empty).count() == 0


def test_index_counts_patterns():
    from strata.llm.fm_index import FmIndex

    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 4, rng.integers(6, 40)).astype(np.uint32) for _ in range(30)]
    index, text = FmIndex(parts, 6), np.concatenate(parts)
    starts = np.concatenate([s + np.arange(len(p) - 5) for s, p in zip(np.cumsum([0] + [len(p) for p in parts]), parts)])
    times = collections.Counter(text[s : s + 6].tobytes() for s in starts)
    assert index.at_least_twice(text, starts, starts + 6).tolist() == [times[text[s : s + 6].tobytes()] > 1 for s in starts]
