"""The URL filter, the Merkle manifest and periodic runs against plain versions, with odd rows included."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import manifest, periodic_runs, url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Top of a tree and each leaf's siblings on the way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            run = range(own // 2 * 2, min(own // 2 * 2 + 2, len(nodes)))
            ways[i].append("".join(nodes[j] for j in run if j != own))
            at[i] = own // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


@pytest.mark.parametrize("langs", [["a"], ["b", None, "é", "", "b", "b"]])
def test_manifest_equals_plain_trees(spark, langs):
    rows = [(i * 37 % 211 - 40, langs[i % len(langs)], None if i % 9 == 0 else f"é {i}", "extra") for i in range(211)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, hash string").repartition(7)
    got = manifest.manifest(docs, ("doc_id", "text"), carry=("hash",))
    top = manifest.folded(F.col("leaf"), F.col("path")).alias("top")
    got = {r.doc_id: r for r in got.select("*", top, manifest.proof_digest(F.col("path")).alias("proof")).collect()}

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, lang, text, _ in sorted(rows):
        groups.setdefault(lang, []).append((doc_id, digest(field(doc_id), field(text))))
    order = sorted(groups, key=lambda lang: b"" if lang is None else b"+" + lang.encode())
    trees = {lang: plain_tree([leaf for _, leaf in groups[lang]]) for lang in order}
    root, tops = plain_tree([trees[lang][0] for lang in order])
    assert len(got) == len(rows)
    for lang, above in zip(order, tops):
        for (doc_id, leaf), way in zip(groups[lang], trees[lang][1]):
            row = got[doc_id]
            assert (row.leaf, row.subroot, row.root, row.top) == (leaf, trees[lang][0], root, root)
            assert row.proof == digest(*way, *above) and row.hash == "extra"


def test_manifest_of_repeated_ids_and_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y")], "doc_id long, lang string, text string")
    rows = manifest.manifest(docs, ("doc_id", "text")).withColumn("top", manifest.folded(F.col("leaf"), F.col("path")))
    assert [r.top == r.root for r in rows.collect()] == [True] * 3
    assert manifest.manifest(docs.limit(0), ("doc_id", "text")).count() == 0


def plain_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            own = words[i : i + length]
            shorter = any(own[p:] == own[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.add((i, length, period))
            i = max(j, i + 1)
    return sorted(found)


def test_runs_equal_a_plain_search():
    rng = random.Random(11)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.5:
            root = words[: rng.randrange(1, 7)]
            words = words[:9] + root * rng.randrange(3, 9) + words[9:]
        got = periodic_runs.runs_of(np.array(words, dtype=np.uint64)).tolist()
        assert [tuple(r) for r in got] == plain_runs(words)


def test_collapsed_texts(spark):
    # Made-up texts: a stuck phrase, a very long one, and odd rows.
    rows = [
        (1, "so\tit goes on  and on and on and on and on and off"),
        (2, None),
        (3, ""),
        (4, "é " * 60_000 + "end"),
        (5, "a b c"),
        (5, "a b c"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs).withColumn("top", periodic_runs.most_repeated(F.col("runs")))
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.text, r.top and tuple(r.top)) for r in found.collect())
    assert got == [
        (1, [(3, 10, 2)], "so it goes on and off", (3, 10, 2)),
        (2, [], "", None),
        (3, [], "", None),
        (4, [(0, 60_000, 1)], "é end", (0, 60_000, 1)),
        (5, [], "a b c", None),
        (5, [], "a b c", None),
    ]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def made_up_pages(spark):
    """Invented addresses: plain sites, gambling sites under changing names, and odd rows."""
    rng = random.Random(2)
    site = lambda: "".join(rng.choice(["ba", "lo", "mi", "ter", "gan", "su"]) for _ in range(4))
    urls = [f"https://www.{site()}.example.com/news/{i}" for i in range(600)]
    urls += [f"http://{rng.choice(['casino', 'poker'])}-{site()}.example.com/play/{i}" for i in range(60)]
    urls += [None, "", "no address", "http://", "ftp://CASINO-X.Example.NET/en/é?x=://y#z", urls[0], "http://a.net/" + "x" * 50_000]
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, row string")


def test_addresses_are_taken_apart_and_judged(spark):
    pages = made_up_pages(spark)
    rows = sorted(url_filter.judged(pages, url_filter.labelled_by_words(pages), RULES).collect())
    assert [r.page_id for r in rows] == list(range(667))
    wrong = [r for r in rows[:660] if (r.verdict == "block") != (r.page_id >= 600)]
    assert len(wrong) <= 3
    odd = [(r.host, r.path[:6], r.rule, r.verdict) for r in rows[660:]]
    assert odd[:4] == [("", "", None, "allow")] * 4
    assert odd[4] == ("casino-x.example.net", "/en/é", "example.net/en/", "allow")
    assert odd[5][3] == "allow" and odd[6] == ("a.net", "/xxxxx", "net/", "block")


def test_models_judge_names_they_were_not_given(spark):
    pages = made_up_pages(spark)
    # Made-up sites that avoid the listed words.
    new = spark.createDataFrame([(1, "http://cas1no-balo.example.com/play/7"), (2, "http://www.sulomi.example.com/news/7")], "page_id long, url string")
    found = url_filter.judged(new, url_filter.labelled_by_words(pages), {})
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "allow"}


def test_no_pages(spark):
    pages = made_up_pages(spark).limit(0)
    assert url_filter.judged(pages, url_filter.labelled_by_words(pages), RULES).count() == 0
