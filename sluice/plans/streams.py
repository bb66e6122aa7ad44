"""Jobs that maintain tables: streams replayed from the start, and batch jobs that write their output.

Each job takes ``(spark, data_dir)``, runs over everything available (streams
use ``availableNow``), and returns the table it wrote, read back. Checkpoints
and outputs live in ``root``, by default a fresh folder under ``spark.checkpoint.dir``;
a stream run again with the same ``root`` resumes from its checkpoint and reads only
what has arrived since. ``files_per_batch`` bounds the files of one micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.timing import event_time
from sluice.operators import ddl
from sluice.operators import tokens
from sluice.operators.changelog import emit_changes
from sluice.operators.stats import column_profile
from sluice.plans.lines import _PARSED_LINES_DUCKDB, SENSOR_VIEW
from sluice.plans.readings import (HOP_COUNT_DUCKDB, SESSION_EVENT_TIME_DUCKDB, TUMBLE_COUNT_DUCKDB,
                                   TUMBLE_PROC_TIME_DUCKDB)
from sluice.plans.topics import SOURCE_TOPIC_CSV_DUCKDB, SOURCE_TOPIC_JSON_DUCKDB
from sluice.schemas import READINGS, TABLES
from sluice.session import checkpoint_root, scratch_path
from sluice.sources import catalog as catalogs
from sluice.sources import topics as TP
from sluice.sources.lines import parse_lines as parse
from sluice.sources.tables import read_table, stream_table, table_path
from sluice.streaming.corrections import WindowCorrections
from sluice.streaming.phrases import PositionalIndex
from sluice.streaming.running import RunningRows
from sluice.streaming.silences import ALERTS, keyed_state_store, silence_alerts
from sluice.streaming.sinks import UpsertLog, run_to_end
from sluice.streaming.top_list import TopList
from sluice.streaming.windows import open_windows

DEFAULT_SENSOR = "hub-east-01"

# Reading fields as written to CSV folders: no header, no quoting, spaces kept.
CSV_OPTIONS = {
    "header": "false", "sep": ",", "lineSep": "\n", "quote": "", "escape": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "", "nullValue": "\u0001",
}

# Producer settings used when publishing to a broker: wait for all replicas, no retries, 1 ms batching.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "0", "kafka.linger.ms": "1"}


def _sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", mode: str = "append",
          options: dict | None = None):
    writer = (df.writeStream.format(fmt).outputMode(mode).option("path", path)
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer


def _quarantine_lines(lines: DataFrame, root: str) -> None:
    rejects = parse(lines, keep=("seq", "line")).where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    run_to_end(_sink(rejects, f"{root}/quarantine", f"{root}/_checkpoints/quarantine"))


# Readings -------------------------------------------------------------------

def running_sum_upsert(spark: SparkSession, data_dir: str, *,
                       root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per sensor count, sum and last seq of readings with vc >= 20, upserted into a table each micro-batch.

    The aggregate's state lives in the checkpoint; each batch's updated rows are
    merged into the table by sensor id, idempotently by batch id.
    """
    root = root or scratch_path(spark, "running_sum_upsert")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).where(F.col("vc") >= 20)
    totals = readings.groupBy("id").agg(F.count(F.lit(1)).alias("ct"), F.sum("vc").cast("bigint").alias("sum_vc"),
                                        F.max("seq").alias("last_seq"))
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("ct", T.LongType()),
                           T.StructField("sum_vc", T.LongType()), T.StructField("last_seq", T.LongType())])
    table = UpsertLog(f"{root}/table", ["id"], schema)
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(table.write)
               .option("checkpointLocation", f"{root}/_checkpoints/totals"))
    return table.current(spark)


def event_time_window_counts(spark: SparkSession, data_dir: str, *,
                             root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per sensor 5 s event-time window counts, each emitted once when a 2 s watermark closes it.

    Rows behind the watermark for a closed window are dropped. Windows still open
    at the end of the input are returned as they stand, and go on when it does.
    """
    root = root or scratch_path(spark, "event_time_window_counts")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).where(F.col("ts").isNotNull())
    timed = readings.withColumn("rt", event_time(F.col("ts"))).withWatermark("rt", "2 seconds")
    counts = timed.groupBy("id", F.window("rt", "5 seconds").alias("w")).agg(F.count(F.lit(1)).alias("ct"))
    out = counts.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ct")
    run_to_end(_sink(out, f"{root}/windows", f"{root}/_checkpoints/windows"))
    still_open = open_windows(spark, f"{root}/_checkpoints/windows").select(
        "key.id", F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
        F.col("value.count").alias("ct"))
    return spark.read.schema(out.schema).parquet(f"{root}/windows").union(still_open)


def late_window_corrections(spark: SparkSession, data_dir: str, *,
                            root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per sensor 5 s event-time window counts when a 2 s watermark closes them, and again for every later reading."""
    root = root or scratch_path(spark, "late_window_corrections")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).select("seq", "id", "ts")
    return WindowCorrections(f"{root}/windows").follow(readings)


def session_watermark_stream(spark: SparkSession, data_dir: str, *,
                             root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per sensor 5 s-gap event-time sessions, each emitted once after a 2 s watermark passes its end."""
    root = root or scratch_path(spark, "session_watermark_stream")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).where(F.col("ts").isNotNull())
    timed = readings.withColumn("rt", event_time(F.col("ts"))).withWatermark("rt", "2 seconds")
    sessions = timed.groupBy("id", F.session_window("rt", "5 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("ct"), F.max("rt").alias("last_rt"))
    end = lambda last: (last + F.expr("INTERVAL 5 SECONDS")).alias("window_end")
    out = sessions.select("id", F.col("w.start").alias("window_start"), end(F.col("last_rt")), "ct")
    run_to_end(_sink(out, f"{root}/sessions", f"{root}/_checkpoints/sessions"))
    still_open = open_windows(spark, f"{root}/_checkpoints/sessions").select(
        "value.id", F.col("value.session_window.start").alias("window_start"), end(F.col("value.max")),
        F.col("value.count").alias("ct"))
    return spark.read.schema(out.schema).parquet(f"{root}/sessions").union(still_open)


def sensor_silence_alerts(spark: SparkSession, data_dir: str, limit_s: int = 60, *,
                          root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Alerts ``silent`` and ``back`` for sensors not heard for more than ``limit_s`` seconds of event time.

    The watermark is 2 s behind the latest reading. A sensor still silent at the end
    of the input has no ``back`` yet; it comes when the input goes on.
    """
    root = root or scratch_path(spark, "sensor_silence_alerts")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).where(F.col("ts").isNotNull())
    timed = readings.withColumn("rt", event_time(F.col("ts"))).withWatermark("rt", "2 seconds")
    with keyed_state_store(spark):
        run_to_end(_sink(silence_alerts(timed, limit_s), f"{root}/alerts", f"{root}/_checkpoints/alerts"))
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")


def readings_count_changelog(spark: SparkSession, data_dir: str, *,
                             root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Withdraw/add changelog of each sensor's reading count, with the count carried from batch to batch."""
    root = root or scratch_path(spark, "readings_count_changelog")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).select("id", "seq")
    changes = lambda rows: emit_changes(rows.withColumn("ct", F.col("n")), ["id", "seq"], {"ct": F.lit(1)}, "n")
    return RunningRows(f"{root}/changelog", "id", ["seq"], F.lit(None), changes,
                       "id string, seq long, is_add boolean, ct long").follow(readings)


def top_sensors_changelog(spark: SparkSession, data_dir: str, k: int = 10, *,
                          root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Withdraw/add changelog of the list of the ``k`` sensors with the most readings, after every reading."""
    root = root or scratch_path(spark, "top_sensors_changelog")
    return TopList(f"{root}/top", k).follow(stream_table(spark, data_dir, "sensor_readings", files_per_batch).select("seq", "id"))


def over_running_stream(spark: SparkSession, data_dir: str, *,
                        root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """For each arriving reading, the sum of its sensor's ``vc`` so far; null until there is one."""
    root = root or scratch_path(spark, "over_running_stream")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).select("id", "seq", "vc")
    sums = lambda rows: rows.select("seq", "id", F.when(F.col("known") > 0, F.col("total")).alias("run_sum"))
    return RunningRows(f"{root}/sums", "id", ["seq"], F.col("vc"), sums,
                       "seq long, id string, run_sum long").follow(readings)


def tumble_count_stream(spark: SparkSession, data_dir: str, *,
                        root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each sensor's complete groups of 5 consecutive readings, emitted as soon as they fill."""
    root = root or scratch_path(spark, "tumble_count_stream")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).select("id", "seq", "vc")
    full = lambda rows: rows.where("n % 5 = 0").select(
        "id", (F.col("n") / 5 - 1).cast("long").alias("group_no"), F.col("seq").alias("last_seq"),
        F.col("frame_count").alias("ct"), F.col("frame_sum").alias("sum_vc"))
    return RunningRows(f"{root}/groups", "id", ["seq"], F.col("vc"), full,
                       "id string, group_no long, last_seq long, ct long, sum_vc long", preceding=4).follow(readings)


def hop_count_stream(spark: SparkSession, data_dir: str, *,
                     root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """At every second reading of a sensor, count and sum over its last five readings, as soon as it arrives."""
    root = root or scratch_path(spark, "hop_count_stream")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).select("id", "seq", "vc")
    frames = lambda rows: rows.where("n % 2 = 0").select(
        "id", F.col("seq").alias("end_seq"), F.col("frame_count").alias("ct"), F.col("frame_sum").alias("sum_vc"))
    return RunningRows(f"{root}/frames", "id", ["seq"], F.col("vc"), frames,
                       "id string, end_seq long, ct long, sum_vc long", preceding=4).follow(readings)


def over_rows_stream(spark: SparkSession, data_dir: str, *,
                     root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """For each arriving reading, sum and count over it and its sensor's two previous readings."""
    root = root or scratch_path(spark, "over_rows_stream")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch).select("id", "seq", "vc")
    frames = lambda rows: rows.select("seq", "id", F.col("frame_sum").alias("sum3"), F.col("frame_count").alias("cnt3"))
    return RunningRows(f"{root}/frames", "id", ["seq"], F.col("vc"), frames,
                       "seq long, id string, sum3 long, cnt3 long", preceding=2).follow(readings)


def insert_select_filtered(spark: SparkSession, data_dir: str, sensor: str = DEFAULT_SENSOR, *,
                           root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Continuously insert one sensor's readings into a declared table; the file sink's log makes it exactly-once."""
    root = root or scratch_path(spark, "insert_select_filtered")
    name = catalogs.declare_table(spark, catalogs.name_for("sensor_copies", root), f"{root}/table", READINGS, "parquet")
    selected = stream_table(spark, data_dir, "sensor_readings", files_per_batch).where(F.col("id") == F.lit(sensor))
    run_to_end(_sink(selected, f"{root}/table", f"{root}/_checkpoints/insert"))
    spark.catalog.refreshTable(name)
    return spark.table(name)


def proc_time_tumble_stream(spark: SparkSession, data_dir: str, *,
                            root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per sensor 5 s arrival-time window counts, updated as rows arrive and upserted into a table."""
    root = root or scratch_path(spark, "proc_time_tumble_stream")
    readings = stream_table(spark, data_dir, "sensor_readings", files_per_batch)
    counts = readings.groupBy("id", F.window("pt", "5 seconds").alias("w")).agg(F.count(F.lit(1)).alias("ct"))
    out = counts.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ct")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()), T.StructField("ct", T.LongType())])
    table = UpsertLog(f"{root}/table", ["id", "window_start"], schema)
    run_to_end(out.writeStream.outputMode("update").foreachBatch(table.write)
               .option("checkpointLocation", f"{root}/_checkpoints/counts"))
    return table.current(spark)


FLEET_DATABASE = "sensor_fleet"


def _register_tables(spark: SparkSession, data_dir: str, names: list[str], root: str | None) -> catalogs.SharedCatalog:
    """Register tables for later sessions, in the catalog of the shared folder unless ``root`` names another."""
    catalog = catalogs.SharedCatalog(spark, root or f"{checkpoint_root(spark)}/catalog")
    catalog.register(FLEET_DATABASE, {name: table_path(data_dir, name) for name in names}, TABLES, owner="sluice")
    return catalog


def catalog_table_scan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Register the readings table in a catalog that outlives the session, then resolve it by name and scan it."""
    _register_tables(spark, data_dir, ["sensor_readings"], root).open(FLEET_DATABASE)
    return catalogs.scan_table(spark, "spark_catalog", FLEET_DATABASE, "sensor_readings")


def catalog_column_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Register all tables in a catalog that outlives the session, then profile their columns by name."""
    return profile_registered_tables(spark, _register_tables(spark, data_dir, list(TABLES), root).path)


def profile_registered_tables(spark: SparkSession, root: str) -> DataFrame:
    """Type, rows and nulls of every column of the registered tables, with one pass over each table."""
    catalogs.SharedCatalog(spark, root).open(FLEET_DATABASE)
    profiles = [column_profile(catalogs.scan_table(spark, "spark_catalog", FLEET_DATABASE, name)).select(F.lit(name).alias("table_name"), "*")
                for name in TABLES]
    return reduce(DataFrame.unionAll, profiles)


def sink_topic_json(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish readings as JSON records keyed by sensor id (nulls kept), then decode what was published."""
    topic_dir = location or f"{scratch_path(spark, 'sink_topic_json')}/topic"
    readings = read_table(spark, data_dir, "sensor_readings")
    records = TP.with_headers(TP.encode_json(readings, ("id", "ts", "vc"), key="id"), {"seq": F.col("seq")})
    TP.write_topic(records, topic_dir, "sensors.readings", PRODUCER_OPTIONS)
    published = TP.read_topic(spark, topic_dir, ["sensors.readings"], with_headers=True)
    value = F.from_json(TP.value_text(), "id string, ts bigint, vc int")
    return published.select(TP.header("seq").cast("bigint").alias("seq"), F.col("key").cast("string").alias("key"),
                            value["id"].alias("id"), value["ts"].alias("ts"), value["vc"].alias("vc"))


# Lines ----------------------------------------------------------------------

def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line once; accepted readings and rejected lines go to a partition each, the latter with line and reason."""
    root = scratch_path(spark, "parse_lines")
    rejected = F.col("reason").isNotNull()
    parsed = parse(read_table(spark, data_dir, "sensor_lines"), keep=("seq", "line"))
    (parsed.select("seq", "id", "ts", "vc", "reason", F.when(rejected, F.col("line")).alias("line"), rejected.alias("rejected"))
     .write.partitionBy("rejected").parquet(f"{root}/lines"))
    return spark.read.schema("seq long, id string, ts long, vc int, reason string").parquet(f"{root}/lines").drop("rejected")


def lines_filtered_sum_changelog(spark: SparkSession, data_dir: str, *,
                                 root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Lines streamed and parsed; readings with vc >= 20 give a retraction changelog of each sensor's running sum."""
    root = root or scratch_path(spark, "lines_filtered_sum_changelog")
    lines = stream_table(spark, data_dir, "sensor_lines", files_per_batch)
    _quarantine_lines(lines, root)
    readings = parse(lines).where(F.col("reason").isNull() & (F.col("vc") >= 20)).select("id", "seq", "vc")
    changes = lambda rows: emit_changes(rows.withColumn("sum_vc", F.col("total")), ["id", "seq"],
                                        {"sum_vc": F.col("step")}, "n")
    return RunningRows(f"{root}/changelog", "id", ["seq"], F.col("vc"), changes,
                       "id string, seq long, is_add boolean, sum_vc long").follow(readings)


# Event times and levels of accepted lines, over the view of the parsed stream.
LINES_VIEW_READINGS = """
SELECT id, seq, vc FROM sensor WHERE ts IS NOT NULL
"""


def lines_view_changelog(spark: SparkSession, data_dir: str, *,
                         root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """SQL on the view ``sensor`` of the parsed line stream; changelog of each sensor's count and sum of ``vc``."""
    root = root or scratch_path(spark, "lines_view_changelog")
    lines = stream_table(spark, data_dir, "sensor_lines", files_per_batch)
    _quarantine_lines(lines, root)
    parse(lines).where(F.col("reason").isNull()).createOrReplaceTempView(SENSOR_VIEW)
    changes = lambda rows: emit_changes(rows.withColumn("ct", F.col("n")).withColumn("sum_vc", F.col("total")),
                                        ["id", "seq"], {"ct": F.lit(1), "sum_vc": F.col("step")}, "n")
    return RunningRows(f"{root}/changelog", "id", ["seq"], F.col("vc"), changes,
                       "id string, seq long, is_add boolean, ct long, sum_vc long").follow(spark.sql(LINES_VIEW_READINGS))


def lines_to_csv_folder(spark: SparkSession, data_dir: str, *,
                        root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Lines streamed and parsed; every valid reading written once to headerless CSV files, then read back."""
    root = root or scratch_path(spark, "lines_to_csv_folder")
    lines = stream_table(spark, data_dir, "sensor_lines", files_per_batch)
    _quarantine_lines(lines, root)
    readings = parse(lines).where(F.col("reason").isNull()).select("id", "ts", "vc")
    run_to_end(_sink(readings, f"{root}/csv", f"{root}/_checkpoints/csv", fmt="csv", options=CSV_OPTIONS))
    back = spark.read.schema("id string, ts bigint, vc int").options(**CSV_OPTIONS).csv(f"{root}/csv")
    return back.select(F.coalesce("id", F.lit("")).alias("id"), "ts", "vc")


def lines_to_topic_csv(spark: SparkSession, data_dir: str, location: str | None = None, *,
                       root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Lines streamed and parsed; each valid reading published as a CSV record; returns the published records."""
    root = root or scratch_path(spark, "lines_to_topic_csv")
    topic_dir = location or f"{root}/topic"
    lines = stream_table(spark, data_dir, "sensor_lines", files_per_batch)
    _quarantine_lines(lines, root)
    readings = parse(lines).where(F.col("reason").isNull())
    records = TP.with_headers(TP.encode_csv(readings, ("id", "ts", "vc")), {"seq": F.col("seq")})
    run_to_end(TP.stream_to_topic(records, topic_dir, "sensors.csv.out", f"{root}/_checkpoints/topic",
                                  PRODUCER_OPTIONS))
    published = TP.read_topic(spark, topic_dir, ["sensors.csv.out"], with_headers=True)
    return published.select(TP.header("seq").cast("bigint").alias("seq"), TP.value_text().alias("value"))


# Topics ---------------------------------------------------------------------

def _topic_stream(spark: SparkSession, data_dir: str, topics: list[str], files_per_batch: int | None = None) -> DataFrame:
    return TP.read_topic(spark, table_path(data_dir, "topic_records"), topics, streaming=True,
                         max_files_per_trigger=files_per_batch)


def _quarantine_records(decoded: DataFrame, root: str, allowed: tuple[str, ...] = ()) -> None:
    bad = decoded.where(F.col("reason").isNotNull() & ~F.col("reason").isin(*allowed) if allowed
                        else F.col("reason").isNotNull())
    run_to_end(_sink(bad, f"{root}/quarantine", f"{root}/_checkpoints/quarantine"))


def topic_csv_count_changelog(spark: SparkSession, data_dir: str, *,
                              root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """CSV topic consumed from the earliest offset; retraction changelog of each sensor's record count."""
    root = root or scratch_path(spark, "topic_csv_count_changelog")
    decoded = TP.decode_csv(_topic_stream(spark, data_dir, [TP.CSV_TOPIC], files_per_batch), (*TP.COORDINATES, *TP.RAW))
    _quarantine_records(decoded, root)
    ok = decoded.where(F.col("reason").isNull()).select("id", "partition", "offset", F.unix_micros("timestamp").alias("at"))
    changes = lambda rows: emit_changes(rows.withColumn("ct", F.col("n")), ["id", "partition", "offset"],
                                        {"ct": F.lit(1)}, "n")
    return RunningRows(f"{root}/changelog", "id", ["at", "partition", "offset"], F.lit(None), changes,
                       "id string, partition int, offset long, is_add boolean, ct long").follow(ok)


def topic_json_fanout(spark: SparkSession, data_dir: str, *,
                      root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """JSON topic consumed from the earliest offset and inserted into two JSON sinks, each with its own progress."""
    root = root or scratch_path(spark, "topic_json_fanout")
    records = _topic_stream(spark, data_dir, [TP.JSON_TOPIC], files_per_batch)
    records.createOrReplaceTempView("sensor_topic")
    decoded = TP.decode_json(spark.table("sensor_topic"), ("partition", "offset", *TP.RAW))
    _quarantine_records(decoded, root, (TP.MISSING_FIELD,))
    rows = TP.json_accepted(decoded).drop(*TP.RAW)
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                           T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
                           T.StructField("vc", T.IntegerType())])
    out = []
    for sink in ("sink_a", "sink_b"):
        path = f"{root}/{sink}"
        catalogs.declare_table(spark, catalogs.name_for(sink, root), path, schema, "json", {"ignoreNullFields": "false"})
        run_to_end(_sink(rows, path, f"{root}/_checkpoints/{sink}", fmt="json", options={"ignoreNullFields": "false"}))
        out.append(spark.read.schema(schema).json(path).select(F.lit(sink).alias("sink"), "*"))
    return out[0].unionByName(out[1])


def topic_readings_merge(spark: SparkSession, data_dir: str, *,
                         root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Both topics decoded and upserted into one readings table keyed by topic position; replays change nothing."""
    root = root or scratch_path(spark, "topic_readings_merge")
    records = _topic_stream(spark, data_dir, [TP.CSV_TOPIC, TP.JSON_TOPIC], files_per_batch)
    keep = ("topic", "partition", "offset")
    csv = TP.decode_csv(records.where(F.col("topic") == TP.CSV_TOPIC), (*keep, "key", "value"))
    js = TP.decode_json(records.where(F.col("topic") == TP.JSON_TOPIC), (*keep, "key", "value"))
    decoded = csv.unionByName(js)
    _quarantine_records(decoded, root, (TP.MISSING_FIELD,))
    ok = decoded.where(F.col("reason").isNull() | (F.col("reason") == TP.MISSING_FIELD)).drop("reason")
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("id", T.StringType()),
                           T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType())])
    table = UpsertLog(f"{root}/table", list(keep), schema)
    run_to_end(ok.writeStream.foreachBatch(lambda b, i: table.write(b.dropDuplicates(list(keep)), i))
               .option("checkpointLocation", f"{root}/_checkpoints/merge"))
    return table.current(spark)


# Change events --------------------------------------------------------------

def ddl_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unconvertible change events written to a reject table with schema, table, statement and reason."""
    root = scratch_path(spark, "ddl_dead_letter")
    ddl.dead_letter(ddl.read_events(read_table(spark, data_dir, "change_events"))).write.parquet(f"{root}/rejects")
    return spark.read.parquet(f"{root}/rejects")


def ddl_latest_table_schema(spark: SparkSession, data_dir: str, *,
                            root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per source table, the column catalog of its latest catalogued CREATE TABLE, merged batch by batch."""
    root = root or scratch_path(spark, "ddl_latest_table_schema")
    events = stream_table(spark, data_dir, "change_events", files_per_batch)
    column = T.StructType([T.StructField(n, t) for n, t in [
        ("pos", T.IntegerType()), ("name", T.StringType()), ("source_type", T.StringType()),
        ("length", T.IntegerType()), ("nullable", T.BooleanType()), ("default_value", T.StringType())]])
    schema = T.StructType([T.StructField("schema", T.StringType()), T.StructField("table_name", T.StringType()),
                           T.StructField("lsn", T.LongType()), T.StructField("columns", T.ArrayType(column))])
    table = UpsertLog(f"{root}/catalog", ["schema", "table_name"], schema, order="lsn")

    def merge(batch: DataFrame, batch_id: int) -> None:
        cat = ddl.column_catalog(ddl.read_events(batch))
        latest = ddl.latest_table_schema(cat)
        rows = latest.groupBy("schema", "table_name", "lsn").agg(
            F.array_sort(F.collect_list(F.struct(*column.fieldNames()))).alias("columns"))
        table.write(rows, batch_id)

    run_to_end(events.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoints/merge"))
    current = table.current(spark)
    return current.select("schema", "table_name", "lsn", F.explode("columns").alias("c")).select(
        "schema", "table_name", "lsn", "c.*")


def ddl_event_conversion(spark: SparkSession, data_dir: str, *,
                         root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Change events streamed; converted DDL and dead letters written to two tables, returned together.

    Repeated events are written again and count once by log position when the tables are read.
    """
    root = root or scratch_path(spark, "ddl_event_conversion")
    events = stream_table(spark, data_dir, "change_events", files_per_batch)
    read = ddl.read_events_stream(events)
    converted = ddl.render(read)
    rejects = ddl.dead_letter(read)
    run_to_end(_sink(converted, f"{root}/converted", f"{root}/_checkpoints/converted"))
    run_to_end(_sink(rejects, f"{root}/dead_letter", f"{root}/_checkpoints/dead_letter"))
    ok = spark.read.parquet(f"{root}/converted").select("lsn", "schema", "table_name", "ddl",
                                                        F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{root}/dead_letter").select("lsn", "schema", "table_name",
                                                           F.lit(None).cast("string").alias("ddl"), "reason")
    return ok.unionByName(bad).dropDuplicates(["lsn"])


# Snippets -------------------------------------------------------------------

def text_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snippet exploded to tokens and written as a token table, then read back."""
    root = scratch_path(spark, "text_token_table")
    tokens.token_table(read_table(spark, data_dir, "source_snippets")).write.parquet(f"{root}/tokens")
    return spark.read.parquet(f"{root}/tokens")


def snippet_tokenize(spark: SparkSession, data_dir: str, *,
                     root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Snippets streamed as they are submitted and appended to a token table for counts and search."""
    root = root or scratch_path(spark, "snippet_tokenize")
    snippets = stream_table(spark, data_dir, "source_snippets", files_per_batch)
    toks = tokens.token_table(snippets)
    run_to_end(_sink(toks, f"{root}/tokens", f"{root}/_checkpoints/tokens"))
    return spark.read.parquet(f"{root}/tokens")


DEFAULT_PHRASES = ("if (", "a + b", "} else {", "total = 0")


def phrase_search(spark: SparkSession, data_dir: str, phrases: Sequence[str] = DEFAULT_PHRASES, *,
                  root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Snippets indexed by token and position as they are submitted; those that hold each phrase, with its places."""
    index = PositionalIndex(root or scratch_path(spark, "phrase_search"))
    index.follow(stream_table(spark, data_dir, "source_snippets", files_per_batch))
    return index.search(spark, phrases)


# Reference statements for DuckDB over the same tables: the final tables of the
# jobs above, which equal batch computations when no row is late.

RUNNING_SUM_UPSERT_DUCKDB = """
SELECT id, count(*) AS ct, CAST(sum(vc) AS BIGINT) AS sum_vc, max(seq) AS last_seq
FROM sensor_readings WHERE vc >= 20 GROUP BY id
"""

EVENT_TIME_WINDOW_COUNTS_DUCKDB = """
SELECT id, make_timestamp(CAST(floor(ts / 5) * 5 AS BIGINT) * 1000000) AS window_start,
       make_timestamp((CAST(floor(ts / 5) * 5 AS BIGINT) + 5) * 1000000) AS window_end, count(*) AS ct
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY id, CAST(floor(ts / 5) * 5 AS BIGINT)
"""

SENSOR_SILENCE_ALERTS_DUCKDB = """
WITH w AS (SELECT max(ts) - 2 AS mark FROM sensor_readings),
r AS (SELECT DISTINCT id, ts FROM sensor_readings, w WHERE floor(ts / 5) * 5 + 5 <= mark),
g AS (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next FROM r)
SELECT id, 'silent' AS kind, make_timestamp((ts + 60) * 1000000) AS at, make_timestamp(ts * 1000000) AS last_heard
FROM g, w WHERE next - ts > 60 OR (next IS NULL AND ts + 65 < mark)
UNION ALL
SELECT id, 'back', make_timestamp(next * 1000000), make_timestamp(ts * 1000000) FROM g WHERE next - ts > 60
"""

SESSION_WATERMARK_STREAM_DUCKDB = SESSION_EVENT_TIME_DUCKDB

READINGS_COUNT_CHANGELOG_DUCKDB = """
WITH r AS (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings)
SELECT id, seq, true AS is_add, n AS ct FROM r
UNION ALL
SELECT id, seq, false AS is_add, n - 1 AS ct FROM r WHERE n > 1
"""

TUMBLE_COUNT_STREAM_DUCKDB = TUMBLE_COUNT_DUCKDB

HOP_COUNT_STREAM_DUCKDB = HOP_COUNT_DUCKDB

OVER_RUNNING_STREAM_DUCKDB = """
SELECT seq, id, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS run_sum
FROM sensor_readings
"""

OVER_ROWS_STREAM_DUCKDB = """
SELECT seq, id, CAST(sum(vc) OVER w AS BIGINT) AS sum3, count(*) OVER w AS cnt3
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

INSERT_SELECT_FILTERED_DUCKDB = """
SELECT seq, id, ts, vc, pt FROM sensor_readings WHERE id = 'hub-east-01'
"""

PROC_TIME_TUMBLE_STREAM_DUCKDB = TUMBLE_PROC_TIME_DUCKDB

CATALOG_TABLE_SCAN_DUCKDB = """
SELECT seq, id, ts, vc, pt FROM sensor_readings
"""

SINK_TOPIC_JSON_DUCKDB = """
SELECT seq, id AS key, id, ts, vc FROM sensor_readings
"""

LINES_FILTERED_SUM_CHANGELOG_DUCKDB = _PARSED_LINES_DUCKDB + """,
kept AS (SELECT raw_id AS id, seq, raw_vc AS vc FROM parsed WHERE reason IS NULL AND raw_vc >= 20),
r AS (SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
             sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s FROM kept)
SELECT id, seq, true AS is_add, CAST(s AS BIGINT) AS sum_vc FROM r
UNION ALL
SELECT id, seq, false AS is_add, CAST(s - vc AS BIGINT) AS sum_vc FROM r WHERE n > 1
"""

LINES_VIEW_CHANGELOG_DUCKDB = _PARSED_LINES_DUCKDB + """,
r AS (SELECT raw_id AS id, seq, raw_vc AS vc, row_number() OVER w AS n, sum(raw_vc) OVER w AS s
      FROM parsed WHERE reason IS NULL WINDOW w AS (PARTITION BY raw_id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT id, seq, true AS is_add, n AS ct, CAST(s AS BIGINT) AS sum_vc FROM r
UNION ALL
SELECT id, seq, false AS is_add, n - 1 AS ct, CAST(s - vc AS BIGINT) AS sum_vc FROM r WHERE n > 1
"""

CSV_COUNT_CHANGELOG_DUCKDB = _PARSED_LINES_DUCKDB + """,
r AS (SELECT raw_id AS id, seq, row_number() OVER (PARTITION BY raw_id ORDER BY seq) AS n
      FROM parsed WHERE reason IS NULL)
SELECT id, seq, true AS is_add, n AS ct FROM r
UNION ALL
SELECT id, seq, false AS is_add, n - 1 AS ct FROM r WHERE n > 1
"""

LINES_TO_CSV_FOLDER_DUCKDB = _PARSED_LINES_DUCKDB + """
SELECT raw_id AS id, raw_ts AS ts, raw_vc AS vc FROM parsed WHERE reason IS NULL
"""

LINES_TO_TOPIC_CSV_DUCKDB = _PARSED_LINES_DUCKDB + """
SELECT seq, raw_id || ',' || CAST(raw_ts AS VARCHAR) || ',' || CAST(raw_vc AS VARCHAR) AS value
FROM parsed WHERE reason IS NULL
"""

TOPIC_CSV_COUNT_CHANGELOG_DUCKDB = f"""
WITH src AS ({SOURCE_TOPIC_CSV_DUCKDB}),
r AS (SELECT id, "partition", "offset",
             row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS n FROM src)
SELECT id, "partition", "offset", true AS is_add, n AS ct FROM r
UNION ALL
SELECT id, "partition", "offset", false AS is_add, n - 1 AS ct FROM r WHERE n > 1
"""

TOPIC_JSON_FANOUT_DUCKDB = f"""
WITH src AS ({SOURCE_TOPIC_JSON_DUCKDB})
SELECT 'sink_a' AS sink, "partition", "offset", id, ts, vc FROM src
UNION ALL
SELECT 'sink_b' AS sink, "partition", "offset", id, ts, vc FROM src
"""
