"""Tumbling, hopping and session windows over event or processing time.

Windows are half-open ``[start, end)`` and aligned to the epoch. Grouping by
``(key, window)`` spreads a hot key over its windows, and each aggregate is
combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.timing import interval, seconds_to_micros
from sluice.operators.sequence import gap_sessions

#: Scans among which the windows of a sliding aggregate are dealt out.
MAX_TURNS = 4


def _bounds(window_col: str = "window") -> list[Column]:
    return [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]


def tumble(df: DataFrame, keys: Sequence[str], time: Column, size_s: float,
           aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate per key and fixed window of ``size_s`` seconds; rows with null time are left out."""
    w = F.window(time, interval(size_s))
    out = df.where(time.isNotNull()).groupBy(*keys, w.alias("window")).agg(*aggregates)
    return out.select(*keys, *_bounds(), *[c for c in out.columns if c not in (*keys, "window")])


def hop(df: DataFrame, keys: Sequence[str], time: Column, size_s: float, slide_s: float,
        aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate per key and sliding window (``size_s`` long, one starting every ``slide_s``).

    A task keeps a group for nearly every window of a reading. So that these groups stay
    small, they are told apart by the start alone, and windows are dealt out in turn to up to
    ``MAX_TURNS`` scans of the rows: each task then holds only its share of the windows.
    """
    starts = (df.where(time.isNotNull()).withColumn("_window", F.window(time, interval(size_s), interval(slide_s)))
              .withColumn("window_start", F.col("_window.start")).drop("_window"))
    slide = seconds_to_micros(slide_s)
    turns = min(-(-seconds_to_micros(size_s) // slide), MAX_TURNS)
    turn = F.pmod(F.unix_micros("window_start"), F.lit(turns * slide))
    out = reduce(DataFrame.unionAll, [starts.where(turn == i * slide) for i in range(turns)]).groupBy(*keys, "window_start").agg(*aggregates)
    end = F.timestamp_micros(F.unix_micros("window_start") + seconds_to_micros(size_s)).alias("window_end")
    return out.select(*keys, "window_start", end, *[c for c in out.columns if c not in (*keys, "window_start")])


def sessions(df: DataFrame, keys: Sequence[str], time: Column, gap_s: float,
             aggregates: Sequence[Column] = (), tiebreak: Sequence[str] = (),
             rows_per_block: int | None = None) -> DataFrame:
    """Gap sessions per key: ``window_start`` = first time, ``window_end`` = last time + gap.

    A reading more than ``gap_s`` after the previous one of its key starts a new
    session; exactly ``gap_s`` stays. Built on :func:`gap_sessions`, so a hot
    key's rows are numbered in bounded blocks, then each session is a partial
    aggregate.
    """
    gap = seconds_to_micros(gap_s)
    timed = df.where(time.isNotNull()).withColumn("_t", F.unix_micros(time))
    numbered = gap_sessions(timed, keys, "_t", gap, tiebreak=tiebreak, rows_per_block=rows_per_block)
    out = numbered.groupBy(*keys, "session_no").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), *aggregates)
    extra = [c for c in out.columns if c not in (*keys, "session_no", "_first", "_last")]
    return out.select(*keys, F.timestamp_micros("_first").alias("window_start"),
                      F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("window_end"), *extra)
