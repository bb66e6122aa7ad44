"""Ranked search against scoring every document."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from sluice.llm import search
from sluice.llm.decontamination import words_of


def ranked(docs, text, top):
    """Every document's score by the formula, one at a time."""
    words = [(i, Counter(words_of((t or "").encode()))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in words), sum(c.total() for _, c in words)
    scores = []
    for i, count in words:
        m = 25 + 75 * count.total() * n_docs // n_words
        score = 0
        for term in words_of(text.encode()):
            if count[term]:
                df = sum(term in c for _, c in words)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * count[term] // (1000 * count[term] + 8 * m))
        if score:
            scores.append((-score, i is None, i))
    return [(rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top])]


@pytest.mark.parametrize("postings, words", [(search.BLOCK_POSTINGS, search.QUERY_WORDS), (40, 8)])
def test_results_equal_brute_force(spark, monkeypatch, postings, words):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(search, "QUERY_WORDS", words)
    rnd = random.Random(4)
    vocabulary = [f"{c}{i}" for c in "aéx" for i in range(25)]
    word = lambda: vocabulary[min(int(rnd.expovariate(0.08)), 74)]
    docs = [(i, ", ".join(word() for _ in range(rnd.randrange(60))).title()) for i in range(150)]
    docs += [(1000 - i, docs[7][1]) for i in range(30)] + [docs[8], (200, None), (201, ""), (None, docs[9][1]), (202, "a1 " * 30_000)]
    items = {1: " ".join(word() for _ in range(12)), 2: "a1 A1 a2", 3: docs[7][1], 4: "unheard of", 5: docs[9][1], 6: ""}
    rows = [*items.items(), (2, items[2]), (7, None)]
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                          spark.createDataFrame(rows, "item_id int, text string"))
    got = {}
    for r in sorted(found.collect()):
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert got == {item: best for item, text in items.items() if (best := ranked(docs, text, 10))}


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [tuple(r)[:3] for r in search.search(docs, items).collect()] == [("q", 1, 1)]
    assert search.search(docs.limit(0), items).count() == search.search(docs, items.limit(0)).count() == 0


def test_range_maximum_of_every_range():
    values = np.random.default_rng(1).integers(0, 9, 37)
    start, end = np.triu_indices(38, 1)
    at = search.RangeMaximum(values, 37)(start, end)
    assert all(a <= p < b and values[p] == values[a:b].max() for a, b, p in zip(start, end, at, strict=True))
