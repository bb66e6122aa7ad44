"""Late-data audit: which readings a watermark would drop, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.sequence import running_totals


def late_readings(df: DataFrame, order: str = "seq", ts: str = "ts", delay_s: int = 2, window_s: int = 5,
                  rows_per_block: int | None = None) -> DataFrame:
    """Readings whose tumbling window had closed when they arrived.

    The watermark before a reading is the largest event time among readings
    that arrived earlier, less ``delay_s``; it is one watermark for the whole
    stream, not per key. A reading is late when its window end is at or before
    that watermark. The running maximum is computed over blocks of arrival
    order, so no single task sees the whole stream.
    """
    timed = df.where(F.col(ts).isNotNull())
    marks = running_totals(timed, [], [order], {"_max_before": ("max", F.col(ts))},
                           inclusive=False, rows_per_block=rows_per_block)
    start = F.floor(F.col(ts) / window_s) * window_s
    watermark = F.col("_max_before") - delay_s
    late = marks.where(watermark.isNotNull() & (start + window_s <= watermark))
    return late.select(order, "id", ts, F.timestamp_seconds(start).alias("window_start"),
                       (watermark - F.col(ts)).cast("bigint").alias("lag_s"))


def delay_advice(df: DataFrame, percent: int = 99, order: str = "seq", ts: str = "ts",
                 rows_per_block: int | None = None) -> DataFrame:
    """Per sensor, the smallest watermark delay in seconds that keeps ``percent`` of its readings on time.

    A reading's lag is how far the largest event time before it, over all
    sensors, is ahead of its own. Lags are counted per sensor and second first,
    so that only these counts are put in order.
    """
    timed = df.where(F.col(ts).isNotNull())
    marks = running_totals(timed, [], [order], {"_before": ("max", F.col(ts))}, inclusive=False,
                           rows_per_block=rows_per_block)
    lag = F.greatest(F.coalesce(F.col("_before") - F.col(ts), F.lit(0)), F.lit(0)).cast("long")
    counts = marks.groupBy("id", lag.alias("lag")).agg(F.count(F.lit(1)).alias("ct"))
    sensor = Window.partitionBy("id")
    kept = counts.select("id", "lag", F.sum("ct").over(sensor).alias("n"),
                         F.sum("ct").over(sensor.orderBy("lag")).alias("kept"))
    return kept.where(F.col("kept") * 100 >= F.col("n") * percent).groupBy("id").agg(
        F.max("n").alias("n"), F.min("lag").alias("delay_s"), F.min("kept").alias("kept"))
