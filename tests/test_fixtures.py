"""Small fixed inputs with known results: a few sensor readings, count windows and edge cases."""

import datetime as dt
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sluice.functions.timing import event_time
from sluice.operators import changelog, relational, windows
from sluice.operators import sequence as S

# Made up for the test: a gap of one second over five, neighbours across a window edge, a missing level.
READINGS = [("weir", 3, 12), ("lock", 4, 25), ("weir", 9, 31), ("weir", 10, None), ("lock", 17, 8)]


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(READINGS)], "seq long, id string, ts long, vc int")


def _secs(t):
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp())


def _windows(df):
    return {(r.id, _secs(r.window_start), _secs(r.window_end), r.ct) for r in df.collect()}


def test_running_and_row_frames(readings):
    run = S.running_totals(readings, ["id"], ["seq"], {"s": ("sum", F.col("vc").cast("long"))}, rows_per_block=2)
    assert [r.s for r in run.orderBy("seq").collect()] == [12, 25, 43, 43, 33]
    ranked = S.with_position(readings, ["id"], ["seq"], rows_per_block=2)
    framed = S.frame_aggregates(ranked, ["id"], "rn", 2, {"s": F.sum("vc"), "c": F.count(F.lit(1))}, rows_per_bucket=3)
    assert [(r.s, r.c) for r in framed.orderBy("seq").collect()] == [(12, 1), (25, 1), (43, 2), (43, 3), (33, 2)]


def test_filter_and_totals(readings):
    assert [r.seq for r in relational.filter_ge(readings, "vc", 25).orderBy("seq").collect()] == [2, 3]
    assert {(r.id, r.readings, r.sum_vc) for r in relational.key_totals(readings).collect()} == {("weir", 3, 43), ("lock", 2, 33)}


def test_sum_changelog(readings):
    log = changelog.sum_changelog(readings, ["id"], ["seq"], ["seq"], "vc")
    assert [(r.seq, r.is_add, r.sum_vc) for r in log.orderBy("seq", "is_add").collect()] == [
        (1, True, 12), (2, True, 25), (3, False, 12), (3, True, 43), (5, False, 25), (5, True, 33)]


def test_time_windows(readings):
    rt, ct = event_time(F.col("ts")), [F.count(F.lit(1)).alias("ct")]
    at = lambda size, weir, lock: ({("weir", s, s + size, n) for s, n in weir.items()}
                                   | {("lock", s, s + size, n) for s, n in lock.items()})
    assert _windows(windows.tumble(readings, ["id"], rt, 5, ct)) == at(5, {0: 1, 5: 1, 10: 1}, {0: 1, 15: 1})
    assert _windows(windows.hop(readings, ["id"], rt, 5, 2, ct)) == at(
        5, {0: 1, 2: 1, 6: 2, 8: 2, 10: 1}, {0: 1, 2: 1, 4: 1, 14: 1, 16: 1})
    assert _windows(windows.hop(readings, ["id"], rt, 6, 2, ct)) == at(
        6, {-2: 1, 0: 1, 2: 1, 4: 1, 6: 2, 8: 2, 10: 1}, {0: 1, 2: 1, 4: 1, 12: 1, 14: 1, 16: 1})
    assert _windows(windows.sessions(readings, ["id"], rt, 5, ct, rows_per_block=2)) == {
        ("weir", 3, 8, 1), ("weir", 9, 15, 2), ("lock", 4, 9, 1), ("lock", 17, 22, 1)}


def test_sessions_exactly_one_gap_apart(spark):
    df = spark.createDataFrame([(1, "k", 1), (2, "k", 6), (3, "k", 12)], "seq long, id string, ts long")
    got = _windows(windows.sessions(df, ["id"], event_time(F.col("ts")), 5, [F.count(F.lit(1)).alias("ct")]))
    assert got == {("k", 1, 11, 2), ("k", 12, 17, 1)}


def test_count_windows(spark):
    df = spark.createDataFrame([(i, "k", i) for i in range(1, 13)], "seq long, id string, vc int")
    ranked = S.with_position(df, ["id"], ["seq"], rows_per_block=4)
    groups = ranked.groupBy(F.floor((F.col("rn") - 1) / 5).alias("g")).agg(
        F.count(F.lit(1)).alias("ct"), F.sum("vc").alias("s")).where("ct = 5").orderBy("g")
    assert [(r.ct, r.s) for r in groups.collect()] == [(5, 15), (5, 40)]
    framed = S.frame_aggregates(ranked, ["id"], "rn", 4, {"c": F.count(F.lit(1)), "s": F.sum("vc")},
                                rows_per_bucket=5)
    every2 = framed.where(F.col("rn") % 2 == 0).orderBy("rn")
    assert [(r.c, r.s) for r in every2.collect()] == [(2, 3), (4, 10), (5, 20), (5, 30), (5, 40), (5, 50)]


def test_top_k_ties_by_id(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "a", "c", "c", "B"]], "id string")
    got = [(r.rank_no, r.id, r.readings) for r in relational.top_k_by_count(df, "id", 3).collect()]
    assert got == [(1, "a", 2), (2, "c", 2), (3, "B", 1)]


def test_first_of_each_null_keys(spark):
    df = spark.createDataFrame([(3, "a", None, 1, "x"), (1, "a", None, 1, "y"), (2, "a", 5, None, "z")],
                               "seq long, id string, ts long, vc int, pt string")
    got = sorted((r.seq, r.pt) for r in relational.first_of_each(df, ["id", "ts", "vc"], "seq").collect())
    assert got == [(1, "y"), (2, "z")]


def test_sliding_windows_are_grouped_by_their_start_alone(spark):
    """Groups hold one time each, as a task keeps several for every reading."""
    readings = spark.createDataFrame([("a", 1)], "id string, ts long")
    plan = windows.hop(readings, ["id"], F.timestamp_seconds("ts"), 5, 2, [F.count("*").alias("ct")])._jdf.queryExecution().optimizedPlan()
    grouped = next(line for line in plan.toString().splitlines() if "Aggregate" in line)
    assert "window_start" in grouped and "window#" not in grouped.split("]")[0]


@pytest.mark.parametrize("size, slide, most", [(5, 2, 1), (6, 2, 1), (20, 2, 3)])
def test_a_task_holds_a_share_of_the_sliding_windows(spark, size, slide, most):
    """A reading adds one group to a task where it lies in several windows, or few where it lies in many."""
    readings = spark.createDataFrame([("a", 9), ("a", -3), (None, 9)], "id string, ts long").coalesce(1)
    counts = windows.hop(readings, ["id"], F.timestamp_seconds("ts"), size, slide, [F.count("*").alias("ct")])
    want = Counter((key, s, s + size) for key, ts in [("a", 9), ("a", -3), (None, 9)] for s in range(-40, 40, slide) if s <= ts < s + size)
    assert _windows(counts) == {(*window, n) for window, n in want.items()}
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    per_task = windows.hop(readings.where("ts = 9 AND id = 'a'"), ["id"], F.timestamp_seconds("ts"), size, slide, [F.collect_set(task("ts")).alias("tasks")])
    held = Counter(task for row in per_task.collect() for task in row.tasks)
    assert len(held) > 1 and max(held.values()) <= most
