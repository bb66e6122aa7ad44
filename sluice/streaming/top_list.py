"""The most frequent keys of a stream, kept current, with every change of the list.

A reading can only move its own key, and it moves up. So a list after many
readings is the list before them, merged with the latest counts of the best keys
among them. That gives the list at the start of every part of a batch, and with it
the few keys that can come into the list during a part: those that are not behind its
last entry at the part's end. Only their readings are put in order. They are cut into
blocks, the list at the start of each block is found in the same way, and then all
blocks are followed reading by reading at once.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.sequence import with_blocks, with_position
from sluice.session import stored
from sluice.streaming.sinks import BATCH_COLUMN, UpsertLog, run_to_end

#: Parts of a batch, readings of a block, and blocks whose lists are merged one after the other.
PARTS, BLOCK, BLOCKS = 64, 10_000, 1_000

#: Entries are sorted by falling count, then by key.
_LIST = "array<struct<back:bigint,id:string>>"
_CHANGE = "seq long, is_add boolean, rank_no int, id string, readings long"


def _followed(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Changes of the list by the readings of a block; the rows marked ``listed`` are the list at its start."""
    entries = [(-n, key is not None, key) for n, key in zip(rows["n"].tolist(), rows["id"].tolist(), strict=True)]
    listed = rows["listed"].tolist()
    ranked = sorted(entry for entry, is_listed in zip(entries, listed, strict=True) if is_listed)
    found = []
    for seq, is_listed, entry in sorted(zip(rows["seq"].tolist(), listed, entries, strict=True), key=lambda r: r[0]):
        if is_listed or len(ranked) == k and ranked[-1] < entry:
            continue
        before = (entry[0] + 1, *entry[1:])
        old = bisect_left(ranked, before)
        if old == len(ranked) or ranked[old] != before:
            old = len(ranked)
        new = bisect_left(ranked, entry, 0, old)
        moved = [entry, *ranked[new:old]][:k - new]
        found += [(seq, False, new + i + 1, e[2], -e[0]) for i, e in enumerate(ranked[new:old + 1])]
        found += [(seq, True, new + i + 1, e[2], -e[0]) for i, e in enumerate(moved)]
        ranked[new:old + 1] = moved
    return pd.DataFrame(found, columns=["seq", "is_add", "rank_no", "id", "readings"])


class TopList:
    """Changes of the list of the ``k`` keys with the most rows of a stream with ``seq`` and ``id``.

    The counts of a batch's keys and the list are carried from batch to batch. A
    repeated batch starts from the same ones and replaces its own changes.
    """

    def __init__(self, path: str, k: int = 10):
        self.path, self.k = path.rstrip("/"), k
        self.counts = UpsertLog(f"{self.path}/counts", ["id"], StructType.fromDDL("id string, n long"))

    def _best(self, entries: Column) -> Column:
        return F.slice(F.array_sort(entries), 1, self.k)

    def _merged(self, before: Column, later: Column) -> Column:
        """A list after readings whose best keys have the counts ``later``."""
        others = F.filter(before, lambda b: ~F.exists(later, lambda e: e["id"] == b["id"]))
        return self._best(F.concat(others, later))

    def _starts(self, parts: DataFrame, start: Column, group: list[str]) -> DataFrame:
        """The list at the start of each part; ``parts`` has ``part`` and ``best``, its best keys, in each ``group``."""
        in_order = F.array_sort(F.collect_list(F.struct("part", "best")))
        state = F.struct(start.alias("list"), F.expr(f"CAST(array() AS array<struct<part:bigint,list:{_LIST}>>)").alias("starts"))
        step = lambda s, p: F.struct(self._merged(s["list"], p["best"]).alias("list"),
                                     F.concat(s["starts"], F.array(F.struct(p["part"].alias("part"), s["list"].alias("list")))).alias("starts"))
        gathered = parts.groupBy(*group).agg(in_order.alias("parts"))
        return gathered.select(F.inline(F.aggregate("parts", state, step, lambda s: s["starts"])))

    def _best_of(self, counts: DataFrame) -> DataFrame:
        """The best keys of each ``part``, from the latest count ``n`` of every ``id`` in it."""
        rank = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("n"), "id"))
        top = counts.select("part", "id", "n", rank.alias("rank")).where(F.col("rank") <= self.k)
        return top.groupBy("part").agg(self._best(F.collect_list(F.struct((-F.col("n")).alias("back"), "id"))).alias("best"))

    def _contending(self, rows: DataFrame, counts: DataFrame, first: Column) -> DataFrame:
        """Readings of the keys that may be in the list during a part, with the key's count ``n`` after each."""
        starts = self._starts(self._best_of(counts), first, [])
        last = F.try_element_at("list", F.lit(self.k))
        behind = (last["back"] < -F.col("n")) | (last["back"] == -F.col("n")) & (last["id"] < F.col("id"))
        able = counts.join(starts, "part").where(~F.coalesce(behind, F.lit(False)))
        able = stored(able.select("id", "part", (F.col("n") - F.col("ct")).alias("earlier")), "contending-keys")
        same = F.col("r.id").eqNullSafe(F.col("a.id")) & (F.col("r.part") == F.col("a.part"))
        kept = stored(rows.alias("r").join(able.alias("a"), same).select("seq", "r.id", "r.part", "earlier"), "contending-readings")
        return with_position(kept, ["id", "part"], ["seq"], "own").select("seq", "id", (F.col("earlier") + F.col("own")).alias("n"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = spark.read.schema(f"list {_LIST}").parquet(f"{self.path}/lists/{batch_id - 1}").first()["list"] if batch_id else []
        first = F.array(*[F.struct(F.lit(e["back"]).alias("back"), F.lit(e["id"]).alias("id")) for e in start]).cast(_LIST)

        # Every key's count at the end of each part of the batch in which it has readings.
        rows = with_blocks(batch.select("seq", "id"), [], "seq", -(-batch.count() // PARTS)).withColumnRenamed("_blk", "part")
        shares = stored(rows.groupBy("id", "part").agg(F.count(F.lit(1)).alias("ct")), "part-counts")
        known = self.counts.lookup(shares.select("id"), batch_id)
        so_far = F.sum("ct").over(Window.partitionBy("s.id").orderBy("part"))
        counts = stored(shares.alias("s").join(known.alias("k"), F.col("s.id").eqNullSafe(F.col("k.id")), "left").select(
            "s.id", "part", "ct", (F.coalesce("k.n", F.lit(0)) + so_far).alias("n")), "running-counts")

        counted = with_position(self._contending(rows, counts, first), [], ["seq"], "place")
        counted = stored(counted.select("seq", "id", "n", F.floor((F.col("place") - 1) / BLOCK).alias("block")), "counted-readings")

        # The list at the start of every stretch of blocks, then of every block.
        latest = lambda unit: self._best_of(counted.groupBy(unit.alias("part"), "id").agg(F.max("n").alias("n")))
        stretch = F.floor(F.col("block") / BLOCKS)
        stretches = self._starts(latest(stretch), first, []).select(F.col("part").alias("stretch"), F.col("list").alias("first"))
        blocks = latest(F.col("block")).withColumn("stretch", F.floor(F.col("part") / BLOCKS)).join(stretches, "stretch")
        starts = self._starts(blocks, F.col("first"), ["stretch", "first"]).select("part", F.inline("list"))

        readings = counted.select("block", "seq", "id", "n", F.lit(False).alias("listed"))
        listed = starts.select("part", F.lit(0).cast("long"), "id", -F.col("back"), F.lit(True))
        k = self.k
        changes = readings.union(listed).groupBy("block").applyInPandas(lambda block: _followed(block, k), _CHANGE)
        changes.write.mode("overwrite").parquet(f"{self.path}/changes/{BATCH_COLUMN}={batch_id}")
        latest_counts = stored(counts.groupBy("id").agg(F.max("n").alias("n")), "latest-counts")
        best = latest_counts.orderBy(F.desc("n"), "id").limit(self.k).agg(F.collect_list(F.struct((-F.col("n")).alias("back"), "id")).alias("best"))
        best.select(self._merged(first, F.col("best")).alias("list")).write.mode("overwrite").parquet(f"{self.path}/lists/{batch_id}")
        self.counts.write(latest_counts, batch_id)

    def follow(self, stream: DataFrame) -> DataFrame:
        """Take in all input available now and return all changes so far."""
        run_to_end(stream.writeStream.foreachBatch(self.write).option("checkpointLocation", f"{self.path}/_checkpoint"))
        return self.read(stream.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_CHANGE).parquet(f"{self.path}/changes").drop(BATCH_COLUMN)
