"""Retraction changelogs of running per-key aggregates.

An updating aggregate is written as appended rows: a key's first change emits
``(is_add=true, value)``; each later change emits ``(false, previous value)``
then ``(true, new value)``. Folding adds and withdrawals gives the current
aggregate. The batch form computes running values with skew-safe block
prefixes; the streaming form carries them from batch to batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.sequence import running_totals


def emit_changes(df: DataFrame, keep: Sequence[str], steps: dict[str, Column], position: str) -> DataFrame:
    """Rows with running values as changes: ``keep``, ``is_add`` and the values.

    ``steps`` names the running values and how much the row added to each;
    ``position`` is the row's number within its key.
    """
    add = F.struct(F.lit(True).alias("is_add"), *[F.col(v).cast("long").alias(v) for v in steps])
    withdraw = F.struct(F.lit(False).alias("is_add"),
                        *[(F.col(v) - step).cast("long").alias(v) for v, step in steps.items()])
    changes = F.when(F.col(position) == 1, F.array(add)).otherwise(F.array(withdraw, add))
    return df.select(*keep, F.explode(changes).alias("_c")).select(*keep, "_c.*")


def count_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                    value: str = "ct", rows_per_block: int | None = None) -> DataFrame:
    """Changelog of the running row count per key, one or two rows per input row."""
    running = running_totals(df, keys, order, {value: ("sum", F.lit(1).cast("long"))},
                             rows_per_block=rows_per_block)
    return emit_changes(running, [*keys, *carry], {value: F.lit(1)}, value)


def sum_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  measure: str, value: str = "sum_vc", rows_per_block: int | None = None) -> DataFrame:
    """Changelog of the running sum of non-null ``measure`` per key."""
    running = running_totals(
        df.where(F.col(measure).isNotNull()), keys, order,
        {value: ("sum", F.col(measure).cast("long")), "_first": ("sum", F.lit(1).cast("long"))},
        rows_per_block=rows_per_block)
    return emit_changes(running, [*keys, *carry], {value: F.col(measure)}, "_first")
