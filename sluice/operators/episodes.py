"""High-water episodes: unbroken runs of high readings in event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.sequence import running_totals

#: Values that a sensor sends instead of a level when it is out of order.
FAULT_CODES = (-1, 65535)


def high_level_episodes(df: DataFrame, level: int = 20, rows_per_block: int | None = None) -> DataFrame:
    """Per sensor, each longest run of readings of at least ``level``, with its duration and peak.

    Readings without time or level and fault codes are left out; readings of one
    second count as one, with their largest level. The number of lower readings
    so far tells runs apart. An episode is open while no later reading ended it.
    """
    usable = df.where(F.col("ts").isNotNull() & F.col("vc").isNotNull() & ~F.col("vc").isin(*FAULT_CODES))
    seconds = usable.groupBy("id", "ts").agg(F.max("vc").alias("vc"))
    high = F.col("vc") >= level
    runs = running_totals(seconds, ["id"], ["ts"], {"run": ("sum", (~high).cast("long"))}, rows_per_block=rows_per_block)
    peak = F.min(F.when(high, F.struct((-F.col("vc")).alias("low"), "ts")))
    found = runs.groupBy("id", "run").agg(
        F.min(F.when(high, F.col("ts"))).alias("first"), F.max(F.when(high, F.col("ts"))).alias("last"),
        F.count(F.when(high, True)).alias("ct"), peak.alias("peak"))
    last = found.groupBy("id").agg(F.max("run").alias("last_run")).alias("l")
    ended = found.where("ct > 0").alias("f").join(last, F.col("f.id").eqNullSafe(F.col("l.id")))
    return ended.select(
        "f.id", F.timestamp_seconds("first").alias("start_time"), F.timestamp_seconds("last").alias("end_time"), "ct",
        (-F.col("peak.low")).cast("int").alias("peak"), F.timestamp_seconds("peak.ts").alias("peak_time"),
        (F.col("run") == F.col("last_run")).alias("is_open"))
