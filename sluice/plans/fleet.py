"""Jobs over all feeds of the sensor fleet together: typed readings, raw lines and both topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.clocks import LAST_TS
from sluice.plans.lines import _PARSED_LINES_DUCKDB
from sluice.plans.topics import _DISTINCT_DECODED_DUCKDB
from sluice.session import scratch_path
from sluice.sources import topics as TP
from sluice.sources.lines import parse_lines
from sluice.sources.tables import read_table, stream_table, table_bytes, table_path
from sluice.streaming.merged import MergedReadings

_ROW = ("id", "ts", "vc", "reason")


def _table(spark: SparkSession, data_dir: str, name: str, files: int | None, streaming: bool) -> DataFrame:
    return stream_table(spark, data_dir, name, files) if streaming else read_table(spark, data_dir, name)


def _typed_readings(spark: SparkSession, data_dir: str, files: int | None = None, streaming: bool = True) -> DataFrame:
    readings = _table(spark, data_dir, "sensor_readings", files, streaming)
    return readings.select("id", "ts", "vc", F.lit(None).cast("string").alias("reason"), F.struct("*").alias("record"))


def _lines(spark: SparkSession, data_dir: str, files: int | None = None, streaming: bool = True) -> DataFrame:
    keep = ("seq", "line", "arrived_at")
    lines = _table(spark, data_dir, "sensor_lines", files, streaming)
    return parse_lines(lines, keep=keep).select(*_ROW, F.struct(*keep).alias("record"))


def _topic_records(spark: SparkSession, data_dir: str, files: int | None = None, streaming: bool = True) -> DataFrame:
    records = TP.read_topic(spark, table_path(data_dir, "topic_records"), [TP.CSV_TOPIC, TP.JSON_TOPIC], streaming=streaming,
                            max_files_per_trigger=files)
    keep = ("topic", *TP.COORDINATES, "value")
    decoded = (TP.decode_csv(records.where(F.col("topic") == TP.CSV_TOPIC), keep)
               .unionByName(TP.decode_json(records.where(F.col("topic") == TP.JSON_TOPIC), keep)))
    # A JSON record without a level is a reading all the same.
    return decoded.withColumn("reason", F.when(F.col("reason") != TP.MISSING_FIELD, F.col("reason"))).select(
        *_ROW, F.struct(*keep[:-1], TP.value_text().alias("value")).alias("record"))


FEEDS = {"readings": _typed_readings, "lines": _lines, "topics": _topic_records}
_FEED_TABLES = {"readings": "sensor_readings", "lines": "sensor_lines", "topics": "topic_records"}


def fleet_level_totals(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = tuple(FEEDS), *,
                       root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Count and sum of each sensor's readings of 20 or more in 5 s event-time windows, over all ``feeds``.

    A reading counts once, through whichever feed and however often it came.
    Run again with the same ``root``, the job reads what has arrived since.

    Each feed is compared with what the feeds before it brought, so the largest
    comes last: its readings are then looked at once, not again for every other feed.
    """
    merged = MergedReadings(root or scratch_path(spark, "fleet_level_totals"))
    for feed in sorted(feeds, key=lambda feed: table_bytes(spark, data_dir, _FEED_TABLES[feed])):
        merged.follow(feed, FEEDS[feed](spark, data_dir, files_per_batch))
    return merged.totals(spark)


def feed_overlap(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per sensor, how many distinct readings (``id``, ``ts``, ``vc``) there are and how many each feed lacks.

    ``in_all_feeds`` and ``in_one_feed`` count those that came through every feed and
    through a single one. A feed that lacks more than the others loses data.
    Repeats within a feed change nothing.
    """
    every = (1 << len(feeds)) - 1
    rows = None
    for i, feed in enumerate(feeds.values()):
        some = feed.select("id", "ts", "vc", F.lit(1 << i).alias("feed"))
        rows = some if rows is None else rows.union(some)
    readings = rows.groupBy("id", "ts", "vc").agg(F.bit_or("feed").alias("feeds"))
    return readings.groupBy("id").agg(
        F.count("*").alias("readings"), F.count_if(F.col("feeds") == every).alias("in_all_feeds"),
        F.count_if(F.bit_count("feeds") == 1).alias("in_one_feed"),
        *(F.count_if(F.col("feeds").bitwiseAND(1 << i) == 0).alias(f"missing_in_{name}") for i, name in enumerate(feeds)))


def feed_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feeds lose readings of which sensors: typed readings, raw lines and topics compared reading by reading."""
    usable = F.col("reason").isNull() & F.col("id").isNotNull() & F.col("ts").between(0, LAST_TS)
    return feed_overlap({name: feed(spark, data_dir, streaming=False).where(usable) for name, feed in FEEDS.items()})


# Reference statements for DuckDB over the same tables.
FEED_OVERLAP_REPORT_DUCKDB = f"""{_PARSED_LINES_DUCKDB},
{_DISTINCT_DECODED_DUCKDB.strip().removeprefix('WITH')},
feeds AS (
  SELECT id, ts, vc, 'readings' AS feed FROM sensor_readings
  UNION SELECT raw_id, raw_ts, raw_vc, 'lines' FROM parsed WHERE reason IS NULL
  UNION SELECT id, ts, vc, 'topics' FROM decoded WHERE reason IS NULL OR reason = 'missing_field'),
each AS (SELECT id, ts, vc, list(feed) AS f FROM feeds WHERE id IS NOT NULL AND ts BETWEEN 0 AND 253402300799 GROUP BY ALL)
SELECT id, count(*) AS readings, count(*) FILTER (len(f) = 3) AS in_all_feeds, count(*) FILTER (len(f) = 1) AS in_one_feed,
       count(*) FILTER (NOT list_contains(f, 'readings')) AS missing_in_readings,
       count(*) FILTER (NOT list_contains(f, 'lines')) AS missing_in_lines,
       count(*) FILTER (NOT list_contains(f, 'topics')) AS missing_in_topics
FROM each GROUP BY id
"""

FLEET_LEVEL_TOTALS_DUCKDB = f"""{_PARSED_LINES_DUCKDB},
{_DISTINCT_DECODED_DUCKDB.strip().removeprefix('WITH')},
feeds AS (
  SELECT id, ts, vc FROM sensor_readings
  UNION SELECT raw_id, raw_ts, raw_vc FROM parsed WHERE reason IS NULL
  UNION SELECT id, ts, vc FROM decoded WHERE reason IS NULL OR reason = 'missing_field')
SELECT id, make_timestamp(CAST(floor(ts / 5) * 5 AS BIGINT) * 1000000) AS window_start, count(*) AS ct,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM feeds WHERE id IS NOT NULL AND ts BETWEEN 0 AND 253402300799 AND vc >= 20
GROUP BY id, CAST(floor(ts / 5) * 5 AS BIGINT)
"""
