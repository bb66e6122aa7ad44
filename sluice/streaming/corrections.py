"""Window counts published when a window closes, and corrected for every reading that comes later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.sequence import running_totals, with_position
from sluice.session import stored
from sluice.sources.tables import folder_names
from sluice.streaming.sinks import BATCH_COLUMN, UpsertLog, run_to_end

_REVISION = "id string, start long, revision long, seq long, ct long"


class WindowCorrections:
    """Counts per ``id`` and event-time window with their revisions, over readings ``seq, id, ts`` in arrival order.

    The watermark before a reading is the largest ``ts`` that arrived earlier, less
    ``delay_s``; a reading is late if it has passed the window's end. That is so if it
    arrived after the reading that closed the window, which is the same for all sensors:
    one small table of closing readings tells late ones, and readings need no order. Carried
    from batch to batch are the watermark, the open windows, which are few, and the counts
    of closed ones, of which a batch looks up those that its late readings correct.
    """

    def __init__(self, path: str, delay_s: int = 2, window_s: int = 5):
        self.path, self.delay_s, self.window_s = path.rstrip("/"), delay_s, window_s
        self.closed = UpsertLog(f"{self.path}/closed", ["id", "start"], StructType.fromDDL("id string, start long, ct long, late long"))

    def _open(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Open windows after a batch, and a row without ``start`` that holds the largest event time as ``ct``."""
        schema = "id string, start long, ct long"
        return spark.read.schema(schema).parquet(f"{self.path}/open/{batch_id}") if batch_id >= 0 else spark.createDataFrame([], schema)

    def _start(self) -> Column:
        return F.floor(F.col("ts") / self.window_s) * self.window_s

    def _closed_by(self, newest: int | None) -> Column:
        """Whether a largest event time of ``newest`` closes the window at ``start``."""
        return F.coalesce(F.col("start") + self.window_s + self.delay_s <= F.lit(newest).cast("long"), F.lit(False))

    def _closing(self, first: DataFrame, earlier: DataFrame) -> DataFrame:
        """The reading ``closed_at`` after which the watermark reached each ``start``'s window end, from the first one of each ``ts``."""
        starts = first.select(self._start().alias("start")).union(earlier.select("start")).distinct()
        arrivals = first.select((-F.col("ts")).alias("back"), F.lit(0).alias("kind"), "seq", F.lit(None).cast("long").alias("start"))
        moments = starts.select((-F.col("start") - self.window_s - self.delay_s).alias("back"), F.lit(1), F.lit(None).cast("long"), "start")
        # From late to early event times, the smallest seq so far is the first to reach a moment.
        seen = running_totals(arrivals.union(moments), [], ["back", "kind"], {"earliest": ("max", -F.col("seq"))})
        return seen.where("kind = 1 AND earliest IS NOT NULL").select("start", (-F.col("earliest")).alias("closed_at"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = self._open(spark, batch_id - 1)
        before = carried.where("start IS NULL").agg(F.max("ct")).first()[0]
        earlier = carried.where("start IS NOT NULL")
        readings = batch.where("ts IS NOT NULL").select("seq", "id", "ts")
        first = stored(readings.groupBy("ts").agg(F.min("seq").alias("seq")), "first-arrivals")
        newest = first.agg(F.greatest(F.max("ts"), F.lit(before).cast("long"))).first()[0]
        closing = stored(self._closing(first, earlier), "window-closings")

        late = self._closed_by(before) | F.coalesce(F.col("seq") > F.col("closed_at"), F.lit(False))
        marked = readings.select("seq", "id", self._start().alias("start")).join(closing, "start", "left").select("seq", "id", "start", late.alias("is_late"))
        counted = marked.select("id", "start", (~F.col("is_late")).cast("long").alias("ct"), F.col("is_late").cast("long").alias("late"))
        windows = stored(counted.union(earlier.select("id", "start", "ct", F.lit(0).cast("long"))).groupBy("id", "start")
                         .agg(F.sum("ct").alias("ct"), F.sum("late").alias("late")), "window-counts")
        done = windows.where(self._closed_by(newest))
        revision_0 = done.where("ct > 0").join(closing, "start").select("id", "start", F.lit(0).cast("long").alias("revision"), F.col("closed_at").alias("seq"), "ct")

        # Only windows with late readings are looked up and joined.
        corrected = done.where("late > 0")
        known = self.closed.lookup(corrected.where(self._closed_by(before)), batch_id)
        none = F.lit(0).cast("long")
        totals = stored(corrected.select("id", "start", "ct", none.alias("known"), "late").union(known.select("id", "start", "ct", "late", none))
                        .groupBy("id", "start").agg(*[F.sum(c).alias(c) for c in ("ct", "known", "late")]), "corrected-windows")
        after = with_position(stored(marked.where("is_late").select("seq", "id", "start"), "late-readings"), ["id", "start"], ["seq"], "place")
        revision = F.col("t.known") + F.col("place")
        later = after.alias("a").join(totals.alias("t"), F.col("a.id").eqNullSafe(F.col("t.id")) & (F.col("a.start") == F.col("t.start"))).select(
            "a.id", "a.start", revision.alias("revision"), "seq", (F.col("t.ct") + revision).alias("ct"))
        revision_0.union(later).write.mode("overwrite").parquet(f"{self.path}/revisions/{BATCH_COLUMN}={batch_id}")
        self.closed.write(done.where("late = 0").union(totals.select("id", "start", "ct", F.col("known") + F.col("late"))), batch_id)
        mark = spark.createDataFrame([(None, None, newest)], "id string, start long, ct long")
        windows.where(~self._closed_by(newest)).select("id", "start", "ct").union(mark).write.mode("overwrite").parquet(f"{self.path}/open/{batch_id}")

    def follow(self, stream: DataFrame) -> DataFrame:
        """Take in all input available now; returns all revisions, and the counts of open windows without ``seq``."""
        run_to_end(stream.writeStream.foreachBatch(self.write).option("checkpointLocation", f"{self.path}/_checkpoint"))
        return self.read(stream.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        batches = [int(n) for n in folder_names(spark, f"{self.path}/open")]
        still_open = self._open(spark, max(batches, default=-1)).where("start IS NOT NULL").select(
            "id", "start", F.lit(0).cast("long").alias("revision"), F.lit(None).cast("long").alias("seq"), "ct")
        rows = spark.read.schema(_REVISION).parquet(f"{self.path}/revisions").drop(BATCH_COLUMN).union(still_open) if batches else still_open
        return rows.select("id", F.timestamp_seconds("start").alias("window_start"), "revision", "seq", "ct")
