"""Sliding windows from panes, clock lines and phrase search, against direct computation."""

import datetime
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sluice.operators import clocks, levels
from sluice.operators.clocks import clock_drift
from sluice.operators.panes import sliding_totals
from sluice.operators.tokens import token_table
from sluice.plans.streams import phrase_search
from sluice.schemas import READINGS, SNIPPETS
from sluice.session import scratch_path
from sluice.streaming.phrases import PositionalIndex

AT = datetime.datetime(2026, 1, 1)


@pytest.mark.parametrize("size, slide, rows_per_block", [(3600, 5, None), (3600, 5, 40), (50, 20, None), (4, 6, None)])
def test_sliding_totals_equal_every_window(spark, size, slide, rows_per_block):
    rnd = random.Random(size)
    rows = [(i, rnd.choice("aab"), rnd.choice([None, rnd.randrange(-200, 9000)]), rnd.randrange(50), None) for i in range(300)]
    want = Counter()
    for _, key, ts, vc, _ in rows:
        if ts is not None:
            for start in range((ts - size) // slide * slide + slide, ts // slide * slide + 1, slide):
                want[key, start, "ct"] += 1
                want[key, start, "sum"] += vc
    found = sliding_totals(spark.createDataFrame(rows, READINGS), ["id"], "ts", size, slide, {"sum": F.col("vc")}, rows_per_block)
    got = found.select("id", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "ct", "sum").collect()
    assert {(r[0], r[1], r[3], r[4]) for r in got} == {(k, s, want[k, s, "ct"], want[k, s, "sum"]) for k, s, _ in want}
    assert len(got) == len({(k, s) for k, s, _ in want}) and {r[2] - r[1] for r in got} == {size}


def best_line(points):
    """Of the lines through two points with none below, that with the largest value at the mean and then the least slope."""
    mean = Fraction(sum(points), len(points))
    lines = set()
    for a in points:
        for b in points:
            if a < b:
                slope = Fraction(points[b] - points[a], b - a)
                if all(points[a] + slope * (t - a) <= lag for t, lag in points.items()):
                    lines.add((points[a] + slope * (mean - a), slope))
    top = max(value for value, _ in lines)
    slopes = [slope for value, slope in lines if value == top]
    return 0 if min(slopes) < 0 < max(slopes) else min(slopes, key=abs), top


def test_clock_lines_equal_a_search_of_all_pairs(spark):
    rnd = random.Random(6)
    points = {"example": {0: 2_000_000, 10: 1_000_000, 20: 3_000_000, 30: 2_000_000}, "one": {5: -7}, "vertex": {0: 9, 1: 0, 2: 9}}
    for i in range(12):
        points[f"s{i}"] = {t: rnd.randrange(40) * 100_000 + (t * i if i % 2 else 0) for t in rnd.sample(range(60), rnd.randrange(2, 25))}
    points["drifting"] = {t: 50 * t + rnd.choice([0, 1, 9]) * rnd.randrange(1_000_000) for t in range(0, 7200, 30)}
    epoch = datetime.datetime(1970, 1, 1)
    rows = [(0, key, t, 1, epoch + datetime.timedelta(seconds=t, microseconds=lag + extra))
            for key, some in points.items() for t, lag in some.items() for extra in (0, 0, 5_000_000)] + [(0, "one", None, 1, AT), (0, "one", -4, 1, AT)]
    got = {r.id: (r.n, r.drift_ppm, r.offset_s) for r in clock_drift(spark.createDataFrame(rows, READINGS)).collect()}
    assert got["example"] == (4, pytest.approx(50_000), pytest.approx(1.25)) and got["one"] == (1, 0, pytest.approx(-7e-6))
    assert got["drifting"][1] == pytest.approx(50, abs=1)
    for key, some in points.items():
        if key not in ("one", "drifting"):
            slope, value = best_line(some)
            assert got[key] == (len(some), pytest.approx(float(slope)), pytest.approx(float(value) / 1e6)), key
    assert len(got) == len(points)


def test_phrases_are_found_where_a_scan_finds_them(spark):
    rnd = random.Random(2)
    bodies = [rnd.choice(["", " ", "\n"]).join(rnd.choice(["if", "(", "a", "+", "b", "total", "=", "007", "7", "}"]) for _ in range(rnd.randrange(40))) for _ in range(80)]
    rows = [(i, body, AT) for i, body in enumerate([*bodies, None, "", "a\r+ b", "a+a+a+a", "A + b"])]
    phrases = ["a + b", "if (", "a+a+a", "= 7", "a", " ", "unknown"]
    folder = scratch_path(spark, "phrase-test")
    run = lambda root: sorted(map(tuple, phrase_search(spark, folder, phrases, root=f"{folder}/{root}").collect()))
    spark.createDataFrame(rows[:50], SNIPPETS).write.parquet(f"{folder}/source_snippets.parquet")
    run("extended")
    spark.createDataFrame(rows[50:], SNIPPETS).write.mode("append").parquet(f"{folder}/source_snippets.parquet")
    tokens = {}
    for r in token_table(spark.createDataFrame(rows, SNIPPETS)).union(
            token_table(spark.createDataFrame(list(enumerate(phrases, 1000)), "snippet_id long, body string"))).orderBy("pos").collect():
        tokens.setdefault(r.snippet_id, []).append((r.kind, r.lexeme))
    want = []
    for i, phrase in enumerate(phrases, 1000):
        for snippet, own in tokens.items():
            n = len(tokens.get(i, []))
            places = [p + 1 for p in range(len(own) - n + 1) if n and own[p:p + n] == tokens[i]]
            if snippet < 1000 and places:
                want.append((phrase, snippet, len(places), places[0]))
    assert run("extended") == run("at once") == sorted(want)
    assert PositionalIndex(f"{folder}/none").search(spark, phrases).count() == 0


def test_clock_lines_read_fewer_points_at_each_step(spark, monkeypatch):
    sizes = []

    def stored(df, name):
        out = df.localCheckpoint()
        sizes.extend([out.count()] if name == "clock-points" else [])
        return out

    monkeypatch.setattr(clocks, "stored", stored)
    rng = random.Random(3)
    start = datetime.datetime(2026, 3, 14, 8, tzinfo=datetime.timezone.utc)
    rows = [(i, f"s{i % 4}", int(start.timestamp()) + i, 1, start + datetime.timedelta(seconds=i + 3 * rng.random())) for i in range(2000)]
    assert clocks.clock_drift(spark.createDataFrame(rows, READINGS)).count() == 4
    assert sizes[0] == 2000 and len(sizes) > 2 and sum(sizes[1:]) < 2 * sizes[0]


def test_worst_window_groups_high_readings_only(spark, monkeypatch):
    seen = []
    by_second = levels.levels_by_second
    monkeypatch.setattr(levels, "levels_by_second", lambda df, last_ts: seen.append(df.agg(F.min("vc")).first()[0]) or by_second(df, last_ts))
    readings = spark.createDataFrame([(1, "a", 7200, 25, AT), (2, "a", 7200, 3, AT), (3, "b", 7200, 19, AT)], READINGS)
    assert [(r.id, r.ct, r.sum_vc) for r in levels.worst_window(readings).collect()] == [("a", 1, 25)]
    assert seen == [25]


@pytest.mark.parametrize("rows_per_block", [None, 7])
def test_worst_window_across_borders_of_time(spark, rows_per_block):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "", None]), rng.choice([None, -3, *range(2000)]), rng.choice([None, -1, 65535, 5, 20, 21, 90])) for _ in range(700)]
    rows += [("a", ts, 30) for ts in range(470, 490)] + [("b", ts, 30) for ts in (*range(100, 118), *range(1000, 1018))]  # a border at 480; a tie
    readings = spark.createDataFrame([(i, *r, AT) for i, r in enumerate(rows + rows[::3])], "seq long, id string, ts long, vc int, pt timestamp")
    want = set()
    for key in ("a", "b", "", None):
        high = {}
        for other, ts, vc in rows:
            if other == key and ts is not None and ts >= 0 and vc not in (None, -1, 65535) and vc >= 20:
                high[ts] = max(vc, high.get(ts, 0))
        windows = [(sum(s <= t < s + 20 for t in high), -s, sum(v for t, v in high.items() if s <= t < s + 20)) for s in range(-20, 2000, 5)]
        ct, start, total = max(windows)
        want.add((key, -start, ct, total))
    found = levels.worst_window(readings, size_s=20, rows_per_block=rows_per_block).select("id", F.unix_seconds("window_start"), "ct", "sum_vc")
    assert {tuple(r) for r in found.collect()} == want


def test_worst_window_is_planned_without_reading_anything(spark):
    readings = spark.createDataFrame([(1, "a", 7200, 25, AT)], READINGS)
    context = spark.sparkContext
    context.setJobGroup("plan-worst-window", "")
    try:
        worst = levels.worst_window(readings)
        assert not context.statusTracker().getJobIdsForGroup("plan-worst-window")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert [(r.id, r.ct, r.sum_vc) for r in worst.collect()] == [("a", 1, 25)]
