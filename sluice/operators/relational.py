"""Projection, filters, keyed aggregates, top-k and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, columns: dict[str, str | Column]) -> DataFrame:
    """Select columns under new names: ``{output_name: input column or expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def filter_eq(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals a string literal exactly (no trimming or case folding)."""
    return df.where(F.col(column) == F.lit(value))


def filter_ge(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose ``column`` is at least ``threshold``; null never passes."""
    return df.where(F.col(column) >= F.lit(threshold))


def key_totals(df: DataFrame, key: str = "id", value: str = "vc", time: str = "ts") -> DataFrame:
    """Per key: rows, non-null ``time`` count, and sum/min/max of ``value``.

    One hash aggregate with a map-side partial step, so a hot key is combined
    within each task before the shuffle.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(time).alias("ct_ts"),
        F.sum(value).cast("bigint").alias("sum_vc"),
        F.min(value).alias("min_vc"),
        F.max(value).alias("max_vc"),
    )


def top_k_by_count(df: DataFrame, key: str, k: int, count_name: str = "readings",
                   rank_name: str = "rank_no") -> DataFrame:
    """The ``k`` keys with the most rows, ties broken by key ascending.

    Counting is a partial aggregate; the top ``k`` is taken per partition and
    merged (``TakeOrderedAndProject``), so only ``k`` rows per task move.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias(rank_name), key, count_name)


def first_of_each(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """For each group of rows equal in ``keys`` (null equal to null), the row with the smallest ``order``.

    ``order`` is unique within a group, but for exact copies. The aggregate is
    partial per task, so a large group of copies never gathers in one place
    before it is reduced, and needs no sort when the other columns have a fixed width.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    out = df.groupBy(*keys).agg(F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in rest])
    return out.select(order, *keys, *rest)
