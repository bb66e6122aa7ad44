"""Sliding windows that overlap a lot, without copying rows into each of them.

Rows are first aggregated into panes as long as the greatest common divisor of
window size and slide, so that a pane lies wholly inside or outside any window.
From one window to the next, a few panes come in and a few drop out. Each pane is
added at the first window that holds it and taken away after the last, and a
running sum gives every window's totals. Two rows a pane are shuffled, however
many windows hold it.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.sequence import running_totals, with_next


def window_steps(df: DataFrame, keys: Sequence[str], ts: str, size_s: int, slide_s: int, sums: dict[str, Column],
                 rows_per_block: int | None = None, span_s: int | None = None) -> DataFrame:
    """Totals of sliding windows where they change: ``keys``, ``start`` in epoch seconds, ``ct`` and ``sums``.

    The totals hold for the windows from ``start`` up to the key's next ``start``. Windows are
    ``[start, start + size_s)`` for all multiples of ``slide_s``; rows without ``ts`` are left out.
    Where several panes come in or drop out at once, the same totals come as often. If all rows of a
    key are known to lie within ``span_s`` seconds, its changes need not be counted first.
    """
    pane_s = gcd(size_s, slide_s)
    pane = F.floor(F.col(ts) / pane_s) * pane_s
    panes = df.where(F.col(ts).isNotNull()).groupBy(*keys, pane.alias("_pane")).agg(
        F.count("*").alias("ct"), *[F.sum(value).cast("long").alias(name) for name, value in sums.items()])
    names = ["ct", *sums]
    after = lambda second: (F.floor(second / slide_s) + 1) * slide_s  # the first window that starts later
    moves = F.array(F.struct(after(F.col("_pane") - size_s).alias("start"), *names),
                    F.struct(after(F.col("_pane")).alias("start"), *[(-F.col(n)).alias(n) for n in names]))
    most = None if span_s is None else 2 * (span_s // pane_s + 2)
    totals = running_totals(panes.select(*keys, F.inline(moves)), keys, ["start"], {f"_{n}": ("sum", F.col(n)) for n in names},
                            rows_per_block=rows_per_block, most_rows=most, ties_together=True)
    return totals.select(*keys, "start", *[F.col(f"_{n}").alias(n) for n in names])


def sliding_totals(df: DataFrame, keys: Sequence[str], ts: str, size_s: int, slide_s: int, sums: dict[str, Column],
                   rows_per_block: int | None = None) -> DataFrame:
    """Every sliding window that holds a row: ``keys``, ``window_start``, ``window_end``, ``ct`` and ``sums``."""
    steps = window_steps(df, keys, ts, size_s, slide_s, sums, rows_per_block).distinct()
    steps = with_next(steps, keys, "start", "_next", rows_per_block)
    starts = F.explode(F.sequence("start", F.col("_next") - slide_s, F.lit(slide_s).cast("long")))
    windows = steps.where("ct > 0").select(*keys, starts.alias("_start"), "ct", *sums)
    return windows.select(*keys, F.timestamp_seconds("_start").alias("window_start"),
                          F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"), "ct", *sums)
