"""Windows that a stream has not closed yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current state of a stopped window aggregation: columns ``key`` and ``value``.

    A window is emitted once the watermark passes its end, so the last windows
    of a replay are still in the state store. Reading them there leaves the
    watermark alone: readings that come later are counted as usual.
    """
    return spark.read.format("statestore").load(checkpoint)
