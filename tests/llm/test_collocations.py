"""Collocations against a brute-force count of all phrases, on made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyrelay.llm import collocations

RNG = np.random.default_rng(5)
WORDS = ["New", "york", "CITY", "the", "of", "é", "É", "a-b", "x"] + [f"w{i}" for i in range(20)]


def sentence():
    words = RNG.choice(WORDS, RNG.integers(1, 12)).tolist()
    if RNG.random() < 0.5:
        words[1:1] = ["new", "York", "city", "hall"][:RNG.integers(2, 5)]
    return "".join(w + RNG.choice([" ", "  ", "\t", ". ", "\n", "\r", ", "], p=[.7, .1, .05, .05, .04, .03, .03])
                   for w in words)


ROWS = [(i, "".join(sentence() for _ in range(RNG.integers(0, 12))), RNG.choice(["en", "de"]), "x")
        for i in range(600)]
ROWS += [(None, None, "en", "x"), (7, "", None, "x"), (8, "only here " * 40, None, "x"), ROWS[0],
         (9, "the end", "und", "x"), (10, "very long " * 20_000, "fr", "x")]


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    found = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in common.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[inner] = max(around[inner], a)
        best = []
        for p, a in common.items():
            if 100 * around[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return set(found)


@pytest.mark.parametrize("limits", [{}, {"TOP": 7, "PHRASES_A_TRIE": 40, "TEXT_BYTES": 500,
                                         "WORDS_KEPT": 30, "PLACES_KEPT": 100}])
def test_phrases_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, phrase string")
    got = collocations.mine_collocations(docs.repartition(3))
    want = brute_force(ROWS, collocations.MIN_COUNT, collocations.TOP)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 10


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "one two", "en")],
                                 "doc_id long, text string, lang string")
    assert collocations.mine_collocations(docs).count() == 0
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_huge_counts_keep_exact_scores(spark):
    phrases = spark.createDataFrame([("en", "a b", 6 * 10**18 // 2)], "lang string, phrase string, f long")
    counts = spark.createDataFrame([("en", "a", 3 * 10**18), ("en", "b", 3 * 10**18 + 1)],
                                   "lang string, phrase string, f long")
    assert collocations._scored(phrases, counts).first()["score"] == 999_999


def test_texts_are_read_twice_however_many_phrases_there_are(spark, monkeypatch):
    passes, over_texts = [], collocations._over_texts
    monkeypatch.setattr(collocations, "PHRASES_A_TRIE", 5)
    monkeypatch.setattr(collocations, "_over_texts", lambda *a: passes.append(a) or over_texts(*a))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, phrase string")
    assert collocations.mine_collocations(docs).count() > 10
    assert len(passes) == 2
