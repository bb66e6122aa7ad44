"""Running values and row frames of each key, continued from batch to batch.

A micro-batch is handled like a batch table, by the block operators of
:mod:`sluice.operators.sequence`, so a busy key is never processed whole. What
earlier batches contribute comes in as rows: for each key, its last few rows,
the oldest of which stands for everything before it.

These are looked up, and written anew, for the keys of the batch only, whatever
the number of keys known.

Each batch writes its rows and its keys' new carry-over to folders named by batch
id. A repeated batch reads the same carry-over and replaces its own earlier
output, so a restart neither loses nor repeats a row, and the way the input is cut
into batches does not change the result as long as it arrives in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.sequence import frame_buckets, running_totals
from sluice.streaming.sinks import BATCH_COLUMN, UpsertLog, run_to_end


class RunningRows:
    """A table of stream rows with values that run along each ``key`` in ``order``.

    ``result`` turns rows into the table's rows, which ``schema`` describes. It sees
    the input columns and, for each row: ``n`` (its number within the key), ``total``
    and ``known`` (sum and number of the non-null ``value`` so far), ``step`` (its own
    share of ``total``), and over the row and the ``preceding`` ones before it
    ``frame_sum`` and ``frame_count``. The first ``order`` column is an integer.
    """

    def __init__(self, path: str, key: str, order: Sequence[str], value: Column,
                 result: Callable[[DataFrame], DataFrame], schema: str, preceding: int = 0,
                 rows_per_block: int | None = None):
        self.path, self.key, self.order, self.value = path.rstrip("/"), key, list(order), value
        self.result, self.schema, self.preceding, self.rows_per_block = result, schema, preceding, rows_per_block

    def _state(self, batch: DataFrame) -> UpsertLog:
        """What the next batch needs of each key: running values, and its last rows."""
        schema = StructType([batch.schema[self.key], *StructType.fromDDL(
            "n long, total long, known long, recent array<struct<v:bigint>>").fields])
        return UpsertLog(f"{self.path}/carry", [self.key], schema)

    def _carried(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The last rows before a batch of every key in it."""
        state = self._state(batch).lookup(batch.select(self.key), batch_id)
        later = F.slice("recent", 2, self.preceding + 1)
        left = lambda total, part: F.col(total) - F.aggregate(later, F.lit(0).cast("long"), lambda a, x: a + part(x["v"]))
        rows = state.select(self.key, F.posexplode("recent").alias("_pos", "_r"), F.size("recent").alias("_size"),
                            left("total", lambda v: F.coalesce(v, F.lit(0))).alias("_total"),
                            left("known", lambda v: v.isNotNull().cast("long")).alias("_known"), "n")
        oldest = F.col("_pos") == 0
        value = F.col("_r.v")
        return rows.select(
            self.key, "_pos", value.alias("_v"), F.lit(False).alias("_new"),
            F.when(oldest, F.col("n") - F.col("_size") + 1).otherwise(1).cast("long").alias("_one"),
            F.when(oldest, F.col("_total")).otherwise(F.coalesce(value, F.lit(0))).alias("step"),
            F.when(oldest, F.col("_known")).otherwise(value.isNotNull().cast("long")).alias("_is"))

    def _framed(self, run: DataFrame) -> DataFrame:
        """Add sum and count of each row's frame, and its values as ``recent`` where no later row of the bucket follows.

        Frames are short, so their values are fetched from the rows before, which is much
        cheaper than to aggregate or to collect them anew for every row.
        """
        size = self.preceding + 1
        bucket = Window.partitionBy(self.key, "_bk").orderBy("n")
        names = [f"_v{i}" for i in range(self.preceding, 0, -1)]
        seen = frame_buckets(run, "n", self.preceding, self.rows_per_block).select(
            "*", *[F.lag("_v", int(name[2:])).over(bucket).alias(name) for name in names], F.lead("n").over(bucket).isNull().alias("_last"))
        values = [F.col(name) for name in [*names, "_v"]]
        total = reduce(add, [F.coalesce(v, F.lit(0)) for v in values])
        count = F.least("n", F.lit(size))
        frame = F.slice(F.array(*[F.struct(v.alias("v")) for v in values]), -count.cast("int"), size)
        return seen.where("NOT _halo").select(
            *run.columns, F.when(F.coalesce(*values).isNotNull(), total).alias("frame_sum"), count.alias("frame_count"),
            F.when(F.col("_last"), frame).alias("recent"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        value = self.value.cast("long")
        rows = batch.select("*", F.lit(0).alias("_pos"), value.alias("_v"), F.lit(True).alias("_new"),
                            F.lit(1).cast("long").alias("_one"), F.coalesce(value, F.lit(0)).alias("step"),
                            value.isNotNull().cast("long").alias("_is"))
        if batch_id:
            rows = rows.unionByName(self._carried(batch, batch_id), allowMissingColumns=True)
        run = running_totals(rows, [self.key], [*self.order, "_pos"],
                             {"n": ("sum", F.col("_one")), "total": ("sum", F.col("step")),
                              "known": ("sum", F.col("_is"))}, rows_per_block=self.rows_per_block).drop("_pos", "_one", "_is")
        run = (self._framed(run) if self.preceding else run).persist()
        self.result(run.where("_new")).write.mode("overwrite").parquet(f"{self.path}/rows/{BATCH_COLUMN}={batch_id}")
        last = run.where("recent IS NOT NULL") if self.preceding else run.withColumn("recent", F.array(F.struct(F.col("_v").alias("v"))))
        carry = last.groupBy(self.key).agg(F.max_by(F.struct("n", "total", "known", "recent"), "n").alias("s"))
        self._state(batch).write(carry.select(self.key, "s.*"), batch_id)
        run.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        try:
            return spark.read.schema(schema).parquet(f"{self.path}/rows").select(*schema.names)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # no batch has been written yet
                raise
            return spark.createDataFrame([], schema)

    def follow(self, stream: DataFrame) -> DataFrame:
        """Take in all input available now and return the whole table."""
        run_to_end(stream.writeStream.foreachBatch(self.write).option("checkpointLocation", f"{self.path}/_checkpoint"))
        return self.read(stream.sparkSession)
