"""Restartable sinks and a helper that runs a stream to the end of its input.

:class:`UpsertLog` merges each micro-batch into a keyed table. Every batch is
written to its own folder named by batch id, replacing any earlier attempt of
that batch, so replaying a batch after a failure changes nothing. The current
table is the latest row per key (merge on read): writes stay proportional to
the batch, not to the table, but for a fold now and then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sluice.sources.tables import folder_names

BATCH_COLUMN = "_batch"
_BUCKET = "_bucket"
#: Batches between two folds of an upserted table, and buckets of keys in a fold.
FOLD_EVERY, BUCKETS = 50, 256


class UpsertLog:
    """A keyed table maintained by upserting micro-batches.

    ``order`` decides which row of a key is current: the largest
    ``(order, batch id)``. Without ``order`` the latest batch wins.

    Every ``fold_every`` batches, all rows so far are folded into one current row
    per key, so reading never goes back further than that. Folds are kept in
    buckets of keys: looking up a few keys reads only theirs. Folders that a fold
    has made superfluous stay until someone removes them.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: StructType, order: str | None = None,
                 fold_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.order = order
        self.fold_every = fold_every or FOLD_EVERY

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(*self.schema.fieldNames()).write.mode("overwrite")
         .parquet(f"{self.path}/log/{BATCH_COLUMN}={batch_id}"))
        if (batch_id + 1) % self.fold_every == 0:
            current = self._latest(self._rows(batch.sparkSession, batch_id + 1))
            (current.withColumn(_BUCKET, self._bucket()).repartition(_BUCKET).write.mode("overwrite").partitionBy(_BUCKET)
             .parquet(f"{self.path}/folds/{batch_id}"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(BUCKETS)).cast("int")

    def _rows(self, spark: SparkSession, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Rows of the last fold and of all batches since, up to a batch; only those of some ``keys`` if given."""
        earlier = lambda n: before is None or n < before
        batches = [int(n.partition("=")[2]) for n in folder_names(spark, f"{self.path}/log")]
        folds = [int(n) for n in folder_names(spark, f"{self.path}/folds") if earlier(int(n))]
        done = max((n for n in folds if "_SUCCESS" in folder_names(spark, f"{self.path}/folds/{n}")), default=-1)
        schema = StructType(list(self.schema.fields)).add(BATCH_COLUMN, "long")
        paths = [f"{self.path}/log/{BATCH_COLUMN}={n}" for n in batches if n > done and earlier(n)]
        rows = (spark.read.schema(schema).option("basePath", f"{self.path}/log").parquet(*paths) if paths
                else spark.createDataFrame([], schema))
        if done >= 0:
            folded = spark.read.schema(StructType(list(schema.fields)).add(_BUCKET, "integer")).parquet(f"{self.path}/folds/{done}")
            if keys is not None:
                folded = folded.where(F.col(_BUCKET).isin([r[0] for r in keys.select(self._bucket()).distinct().collect()]))
            rows = rows.unionByName(folded.drop(_BUCKET))
        if keys is None:
            return rows
        same = [F.col(f"r.{k}").eqNullSafe(F.col(f"k.{k}")) for k in self.keys]
        return rows.alias("r").join(keys.select(*self.keys).distinct().alias("k"), same, "left_semi")

    def _latest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in self.schema.fieldNames() if c not in self.keys]
        rank = F.struct(*([F.col(self.order)] if self.order else []), F.col(BATCH_COLUMN))
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest, BATCH_COLUMN), rank).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in [*rest, BATCH_COLUMN]])

    def current(self, spark: SparkSession) -> DataFrame:
        return self._latest(self._rows(spark)).select(*self.schema.fieldNames())

    def lookup(self, keys: DataFrame, before: int) -> DataFrame:
        """Rows of some ``keys`` as they were before a batch."""
        return self._latest(self._rows(keys.sparkSession, before, keys)).select(*self.schema.fieldNames())


def run_to_end(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that processes all input available now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
