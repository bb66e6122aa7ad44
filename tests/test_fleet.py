"""One readings table from several feeds: overlaps, order of feeds, restarts and rejects."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from sluice.plans.fleet import fleet_level_totals
from sluice.session import scratch_path
from sluice.streaming.merged import MergedReadings

AT = datetime.datetime(2026, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(1)
    return [(rnd.choice(["a", "A", ""]), 1000 + rnd.randrange(40), rnd.choice([None, 5, 20, 30])) for _ in range(160)] + [("a", -5, 30), ("a", 10**13, 30)]


def test_a_batch_repeated_after_a_later_feed_counts_once(spark):
    merged = MergedReadings(scratch_path(spark, "fleet-test"))
    batch = lambda *keys: spark.createDataFrame([(k, 1, 30, None, (k,)) for k in keys], "id string, ts long, vc int, reason string, record struct<id:string>")
    merged.add("one", batch("a", "b"), 0)
    merged.add("two", batch("b", "c"), 0)
    want = _rows(merged.totals(spark))
    merged.add("one", batch("a", "b"), 0)
    merged.add("two", batch("b", "c"), 0)
    assert _rows(merged.totals(spark)) == want and [r[2] for r in want] == [1, 1, 1]
    assert merged.readings(spark).count() == 3


def test_first_batch_is_not_compared_with_an_empty_table(spark, monkeypatch):
    asked = []
    known = MergedReadings._known
    monkeypatch.setattr(MergedReadings, "_known", lambda self, spark, fresh, feed, batch: asked.append(batch) or known(self, spark, fresh, feed, batch))
    merged = MergedReadings(scratch_path(spark, "first-batch"))
    rows = spark.createDataFrame([("a", 10, 20)], "id string, ts bigint, vc int").select(
        "*", F.lit(None).cast("string").alias("reason"), F.struct("id").alias("record"))
    merged.add("readings", rows, 0)
    assert asked == []
    merged.add("readings", rows, 1)
    assert asked == [1] and [(r.ct, r.sum_vc) for r in merged.totals(spark).collect()] == [(1, 20)]
