"""Approximate distinct counts and quantiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries),
so they aggregate map-side and never gather a key's values in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative accuracy parameter of the quantile summaries: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: Column, probabilities: Sequence[float],
                     names: Sequence[str], count_name: str = "n", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: exact count of non-null ``value`` and approximate quantiles of it."""
    v = value.alias("_v")
    qs = F.percentile_approx("_v", list(probabilities), accuracy)
    out = (df.select(*keys, v).where(F.col("_v").isNotNull()).groupBy(*keys)
           .agg(F.count("_v").alias(count_name), qs.alias("_q"), F.max("_v").alias("_max")))
    return out.select(*keys, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "_max")


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``pos, column_name, data_type, row_ct, null_ct``, also for a table without rows."""
    counts = df.agg(F.count("*").alias("row_ct"), *[F.count(F.col(f"`{name}`")).alias(f"_{i}") for i, name in enumerate(df.columns)])
    columns = [F.struct(F.lit(i + 1).alias("pos"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), "row_ct",
                        (F.col("row_ct") - F.col(f"_{i}")).alias("null_ct")) for i, (name, kind) in enumerate(df.dtypes)]
    return counts.select(F.inline(F.array(*columns)))
