"""Block-prefix operators agree with a plain per-key computation even when keys span many blocks."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sluice.operators import sequence as S
from sluice.operators.lateness import late_readings


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    seq = 0
    for _ in range(600):
        seq += rng.randint(1, 9)
        # one hot sensor with about a third of the rows, a few others, some null levels
        key = "hot" if rng.random() < 0.35 else rng.choice(["a", "b", "c", "0001", "A"])
        vc = None if rng.random() < 0.1 else rng.randint(-1, 90)
        ts = None if rng.random() < 0.03 else 1000 + seq // 3 + rng.randint(-20, 3)
        out.append((seq, key, ts, vc))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "seq long, id string, ts long, vc int")


@pytest.fixture(scope="module")
def pdf(rows):
    return pd.DataFrame(rows, columns=["seq", "id", "ts", "vc"]).sort_values("seq")


def test_running_totals_across_blocks(df, pdf):
    out = S.running_totals(df, ["id"], ["seq"], {
        "s": ("sum", F.coalesce(F.col("vc"), F.lit(0)).cast("long")),
        "n": ("sum", F.lit(1).cast("long"))}, rows_per_block=17)
    got = {r.seq: (r.s, r.n) for r in out.collect()}
    g = pdf.assign(v=pdf.vc.fillna(0)).groupby("id")
    want_s, want_n = g.v.cumsum(), g.cumcount() + 1
    for i, r in pdf.iterrows():
        assert got[r.seq] == (int(want_s[i]), int(want_n[i]))


def test_frame_aggregates_across_buckets(df, pdf):
    ranked = S.with_position(df, ["id"], ["seq"], rows_per_block=13)
    out = S.frame_aggregates(ranked, ["id"], "rn", 2, {"s3": F.sum("vc"), "c3": F.count(F.lit(1))},
                             rows_per_bucket=5)
    got = {r.seq: (r.s3, r.c3) for r in out.collect()}
    assert len(got) == len(pdf)
    for _, grp in pdf.groupby("id"):
        vals = list(grp.vc)
        for j, seq in enumerate(grp.seq):
            frame = [v for v in vals[max(0, j - 2): j + 1]]
            nn = [v for v in frame if not pd.isna(v)]
            assert got[seq] == ((int(sum(nn)) if nn else None), len(frame))


def test_gap_sessions_across_blocks(df, pdf):
    timed = df.where(F.col("ts").isNotNull())
    out = S.gap_sessions(timed, ["id"], "ts", 5, tiebreak=["seq"], rows_per_block=11)
    got = {}
    for r in out.collect():
        got.setdefault(r.id, {}).setdefault(r.session_no, []).append(r.ts)
    for key, grp in pdf.dropna(subset=["ts"]).groupby("id"):
        ts = sorted(grp.ts)
        sessions, cur = [], [ts[0]]
        for t in ts[1:]:
            if t - cur[-1] > 5:
                sessions.append(cur)
                cur = [t]
            else:
                cur.append(t)
        sessions.append(cur)
        assert sorted(sorted(s) for s in got[key].values()) == sorted(sessions)


def test_late_readings_global_watermark(df, pdf):
    out = late_readings(df, rows_per_block=9)
    got = {r.seq: r.lag_s for r in out.collect()}
    want, best = {}, None
    for r in pdf.itertuples():
        if pd.isna(r.ts):
            continue
        if best is not None:
            wm = best - 2
            if (r.ts // 5) * 5 + 5 <= wm:
                want[r.seq] = wm - r.ts
        best = r.ts if best is None else max(best, r.ts)
    assert got == want


def test_blocks_stay_small_despite_a_wrong_clock(spark):
    """A busy key is cut into blocks of bounded size, other keys not at all."""
    rows = [(i, "hot" if i % 2 else f"k{i % 20}") for i in range(1000, 3000)] + [(0, "hot"), (None, "hot")]
    blocked = S.with_blocks(spark.createDataFrame(rows, "t long, id string"), ["id"], "t", rows_per_block=200)
    sizes = {(r.id, r._blk): r["count"] for r in blocked.groupBy("id", "_blk").count().collect()}
    assert {blk for key, blk in sizes if key != "hot"} == {None}
    assert max(n for (key, _), n in sizes.items() if key == "hot") <= 400
    assert sum(sizes.values()) == len(rows)


@pytest.mark.parametrize("keys", [["id"], []])
def test_bursts_are_cut_into_even_blocks(spark, keys):
    """Nearly all rows of the busy key lie in a hundredth of the range."""
    rows = [("busy", 50_000 + i // 7) for i in range(7000)] + [("busy", i * 100) for i in range(1000)] + [("other", i * 50) for i in range(150)]
    blocked = S.with_blocks(spark.createDataFrame(rows, "id string, t long"), keys, "t", 200)
    sizes = [r["count"] for r in blocked.groupBy(*keys, "_blk").count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) <= 400 and len(sizes) <= 90


@pytest.mark.parametrize("keys", [["id"], []])
def test_placing_a_row_takes_few_steps_among_many_blocks(spark, keys):
    """Rows are compared with a few block bounds each, not with all of them."""
    df = spark.range(2000).select(F.lit("busy").alias("id"), F.col("id").alias("t"))
    blocked = S.with_blocks(df, keys, "t", 20)
    assert blocked.select("_blk").distinct().count() >= 90
    plan = blocked._jdf.queryExecution().optimizedPlan().toString()
    assert "_blk" in plan and "filter(" not in plan.split("Aggregate")[0] and plan.count("CASE WHEN") <= 10


def test_busy_keys_are_found_in_one_pass(spark, monkeypatch):
    rows = [(i, None if i % 2 else f"k{i % 10}") for i in range(600)]
    df = spark.createDataFrame(rows, "t long, id string")
    asked, first = [], type(df).first
    monkeypatch.setattr(type(df), "first", lambda self: asked.append(self) or first(self))
    assert S.with_blocks(df, ["id"], "t", 400).where("_blk IS NOT NULL").isEmpty() and len(asked) == 1
    blocked = S.with_blocks(df, ["id"], "t", 100)
    assert len(asked) == 2
    assert {r.id: r.n for r in blocked.groupBy("id").agg(F.count_distinct("_blk").alias("n")).collect()} == {
        None: 3, "k0": 0, "k2": 0, "k4": 0, "k6": 0, "k8": 0}
    assert S.with_blocks(df.limit(0), ["id"], "t", 100).isEmpty()
