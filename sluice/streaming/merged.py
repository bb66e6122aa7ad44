"""One readings table from several feeds, and totals that follow it.

Feeds overlap: a reading may come through any of them, more than once. Each
batch of a feed adds only the readings that the table does not hold yet, and
the totals of the windows that these fall into. Nothing else is computed again.

A batch lives in folders named by feed and batch. A repeated batch replaces its
own folders and does not count its earlier attempt as known, so a restart
neither loses nor repeats a reading. Feeds run one after another, in any order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.streaming.sinks import run_to_end

#: Event times that can be read as a date, in epoch seconds.
FIRST_TS, LAST_TS = 0, 253_402_300_799
NO_ID, NO_TS, BAD_TS = "no_id", "no_ts", "ts_out_of_range"

_READING = "id string, ts bigint, vc int"
_PLACE = "day bigint, feed string, batch bigint"
#: Days that a batch looks up one by one; a batch that spreads over more reads the whole table.
DAYS_AT_ONCE = 1_000


def _reject_reason() -> Column:
    """Why a row cannot be a reading: the reason it came with, or its id or event time; else null."""
    ts = F.col("ts")
    return (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("id").isNull(), NO_ID).when(ts.isNull(), NO_TS)
            .when((ts < FIRST_TS) | (ts > LAST_TS), BAD_TS))


class MergedReadings:
    """Distinct readings of all feeds, and count and sum of the high ones per sensor and window.

    Readings are equal if ``id``, ``ts`` and ``vc`` are; null equals null.
    """

    def __init__(self, path: str, at_least: int = 20, window_s: int = 5):
        self.path, self.at_least, self.window_s = path.rstrip("/"), at_least, window_s

    def _read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(f"{self.path}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # no batch has been written yet
                raise
            return spark.createDataFrame([], schema)

    def readings(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "readings", f"{_READING}, {_PLACE}")

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Rows that are no readings: ``feed``, ``reason`` and the row as it came, as JSON."""
        return self._read(spark, "rejects", "reason string, record string, feed string, batch bigint").drop("batch")

    def totals(self, spark: SparkSession) -> DataFrame:
        parts = self._read(spark, "totals", "id string, start bigint, ct bigint, sum_vc bigint, feed string, batch bigint")
        return parts.groupBy("id", F.timestamp_seconds("start").alias("window_start")).agg(
            F.sum("ct").alias("ct"), F.sum("sum_vc").alias("sum_vc"))

    def _known(self, spark: SparkSession, fresh: DataFrame, feed: str, batch_id: int) -> DataFrame:
        """Readings of earlier batches on the days of a batch."""
        known = self.readings(spark).where(~((F.col("feed") == feed) & (F.col("batch") >= batch_id)))
        days = [r.day for r in fresh.select("day").distinct().limit(DAYS_AT_ONCE + 1).collect()]
        return known.where(F.col("day").isin(days)) if len(days) <= DAYS_AT_ONCE else known

    def add(self, feed: str, rows: DataFrame, batch_id: int) -> None:
        """Take in a batch: ``id, ts, vc``, ``reason`` (null if the row could be decoded) and ``record`` (the row as it came)."""
        spark = rows.sparkSession
        place = f"feed={feed}/batch={batch_id}"
        rows = rows.withColumn("reason", _reject_reason())
        rows = rows.select("id", "ts", "vc", "reason", F.when(F.col("reason").isNotNull(), F.to_json("record")).alias("record")).persist()
        rows.where("reason IS NOT NULL").select("reason", "record").write.mode("overwrite").parquet(f"{self.path}/rejects/{place}")
        fresh = rows.where("reason IS NULL").select("id", "ts", "vc").distinct().withColumn("day", F.floor(F.col("ts") / 86_400))
        same = ((F.col("n.id") == F.col("k.id")) & (F.col("n.ts") == F.col("k.ts")) & F.col("n.vc").eqNullSafe(F.col("k.vc")))
        earlier = not self.readings(spark).isEmpty()
        added = fresh.alias("n").join(self._known(spark, fresh, feed, batch_id).alias("k"), same, "left_anti") if earlier else fresh
        # Evenly sized files, few for a day of few readings.
        added.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/readings/{place}")
        rows.unpersist()
        high = (spark.read.schema(f"{_READING}, day bigint").parquet(f"{self.path}/readings/{place}")
                .where(F.col("vc") >= self.at_least))
        start = (F.floor(F.col("ts") / self.window_s) * self.window_s).alias("start")
        high.groupBy("id", start).agg(F.count("*").alias("ct"), F.sum("vc").alias("sum_vc")).write.mode("overwrite").parquet(
            f"{self.path}/totals/{place}")

    def follow(self, feed: str, rows: DataFrame) -> None:
        """Take in all input of a feed that is available now."""
        run_to_end(rows.writeStream.foreachBatch(lambda batch, batch_id: self.add(feed, batch, batch_id))
                   .option("checkpointLocation", f"{self.path}/_checkpoints/{feed}"))
