"""Levels of a sensor over time: its worst hour, and means that irregular reporting doesn't bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.episodes import FAULT_CODES
from sluice.operators.panes import window_steps
from sluice.operators.sequence import with_next

#: Length of a stretch of time in windows; one reading in so many is copied into a second stretch.
STRETCH = 24


def levels_by_second(df: DataFrame, last_ts: int) -> DataFrame:
    """Usable readings as ``id, ts, vc``, those of one second as one with their largest level."""
    usable = df.where(F.col("ts").between(0, last_ts) & F.col("vc").isNotNull() & ~F.col("vc").isin(*FAULT_CODES))
    return usable.groupBy("id", "ts").agg(F.max("vc").alias("vc"))


def worst_window(df: DataFrame, level: int = 20, size_s: int = 3600, slide_s: int = 5, rows_per_block: int | None = None) -> DataFrame:
    """Per sensor, the sliding window with the most readings of at least ``level``; of several, the earliest.

    Time is cut into stretches, and a reading goes to those in which a window that holds it starts: one, or two
    near a border. So a sensor has a bounded number of panes to sum in order, however many readings it sent. A window
    that starts outside a stretch may lack readings there; it is whole in its own and cannot win without them.
    """
    high = levels_by_second(df.where(F.col("vc") >= level), 253_402_300_799)
    stretch_s = STRETCH * size_s
    stretch = lambda second: F.floor(second / stretch_s)
    stretches = F.array_distinct(F.array(stretch(F.col("ts") - size_s + 1), stretch(F.col("ts"))))
    steps = window_steps(high.select("*", F.explode(stretches).alias("stretch")), ["id", "stretch"], "ts", size_s, slide_s,
                         {"sum_vc": F.col("vc")}, rows_per_block, span_s=stretch_s + size_s)
    worst = steps.groupBy("id").agg(F.max_by(F.struct("start", "ct", "sum_vc"), F.struct("ct", -F.col("start"))).alias("w"))
    return worst.select("id", F.timestamp_seconds("w.start").alias("window_start"), "w.ct", "w.sum_vc")


def time_weighted_means(df: DataFrame, window_s: int = 60, hold_s: int = 300, rows_per_block: int | None = None) -> DataFrame:
    """Mean level per sensor and window, each level weighted by the seconds it holds.

    A level holds until the sensor's next reading, but no longer than ``hold_s``.
    ``covered_s`` is the number of seconds of the window in which any level holds.
    """
    seconds = with_next(levels_by_second(df, 253_402_300_000), ["id"], "ts", "next", rows_per_block)
    end = F.least(F.coalesce("next", F.col("ts") + hold_s), F.col("ts") + hold_s)
    floor = lambda second: F.floor(second / window_s) * window_s
    held = seconds.withColumn("end", end).select("*", F.explode(
        F.sequence(floor(F.col("ts")), floor(F.col("end") - 1), F.lit(window_s).cast("long"))).alias("start"))
    share = F.least("end", F.col("start") + window_s) - F.greatest("ts", "start")
    totals = held.groupBy("id", "start").agg(F.sum(share).alias("covered_s"), F.sum(share * F.col("vc")).alias("sum"))
    return totals.select("id", F.timestamp_seconds("start").alias("window_start"), "covered_s", (F.col("sum") / F.col("covered_s")).alias("mean_vc"))
