"""Mixes of sources: targets against a one-by-one allotment, rates against the condition they solve."""

import math
import random
from collections import defaultdict

import pytest

from sluice.llm import mixing

DOCS = "doc_id long, text string, source string, copies string"


def allotted(sizes, weights, share, cap):
    """Targets by giving out words by weight and taking back what is over a limit, until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        per_weight = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * per_weight > cap * sizes[s]}
        if not full:
            return target | {s: weight[s] * per_weight for s in open_}
        target |= {s: cap * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def corpus(rnd, sources, most):
    rows = []
    for source in sources:
        for _ in range(rnd.randrange(*most)):
            n = int(rnd.lognormvariate(3.5, 1.2))
            rows.append((len(rows), " \t\n".join(["wörd"] * n), source, "x"))
    return rows


@pytest.mark.parametrize("cap", [2, 3])
def test_mix_meets_its_targets(spark, cap):
    rnd = random.Random(cap)
    rows = corpus(rnd, ["b", "a", None, "Z", "é", "\U0001F600", "￮"], (30, 90)) + corpus(rnd, ["big"], (900, 901))
    rows += [(None, "no id here", "a", None), (5000, None, "b", None), (5001, " \n", "only empty", None), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mixing_plan(docs, cap=cap)
    assert plan.count() == len(rows)
    by_source = defaultdict(list)
    for r in plan.collect():
        by_source[r.source].append(r)
    sizes = {s: sum(len((text or "").split()) for _, text, source, _ in rows if source == s) for s in by_source}
    targets = allotted(sizes, mixing.WEIGHTS, mixing.SHARE, cap)
    for source, found in by_source.items():
        assert {r.source_size for r in found} == {sizes[source]}
        assert [r.target for r in found] == pytest.approx([targets[source]] * len(found))
        assert sum(r.rate * r["size"] for r in found) == pytest.approx(targets[source], rel=1e-4)
        assert sum(r.copies * r["size"] for r in found) == pytest.approx(targets[source], rel=0.01)
        assert all(0 <= r.copies <= cap and abs(r.copies - r.rate) < 1 for r in found)
        tilts = [math.log(r.rate) / r["size"] for r in found if r["size"] and r.rate < cap]
        assert not tilts or max(tilts) - min(tilts) < 1e-9
    order = lambda df: sorted(map(str, df.collect()))
    assert order(mixing.mixing_plan(docs.repartition(7), cap=cap)) == order(plan)


def test_documents_of_the_mix_keep_their_columns(spark):
    rows = corpus(random.Random(1), ["a", None], (20, 40)) + [(None, "no id", "a", None)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mixing_plan(docs)
    mix = mixing.mixed_documents(docs, plan)
    assert mix.columns == docs.columns
    copies = {r.doc_id: r.copies for r in plan.collect()}
    assert sorted(map(str, mix.collect())) == sorted(str(r) for r in docs.collect() for _ in range(copies[r.doc_id]))


def test_corpora_without_words(spark):
    docs = spark.createDataFrame([(1, None, "a", None), (2, "", None, None)], DOCS)
    assert {(r.doc_id, r.target, r.copies) for r in mixing.mixing_plan(docs).collect()} == {(1, 0.0, 1), (2, 0.0, 1)}
    assert mixing.mixing_plan(docs.limit(0)).count() == 0
