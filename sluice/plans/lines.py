"""Batch jobs over raw sensor lines (``seq, line, arrived_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import scratch_path
from sluice.sources.lines import accepted, parse_lines as parse, quarantine_lines
from sluice.sources.tables import read_table

SENSOR_VIEW = "sensor"

# Count of event times and sum of levels per sensor over the parsed-lines view.
LINES_VIEW_COUNT_SUM = """
SELECT id, count(ts) AS ct, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM sensor
GROUP BY id
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as a typed reading, or with the reason it cannot be used."""
    return parse(_lines(spark, data_dir))


def time_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings with processing time ``pt`` recorded as the line's arrival time."""
    parsed = parse(_lines(spark, data_dir), keep=("seq", "arrived_at"))
    return accepted(parsed).select("seq", "id", "ts", "vc", F.col("arrived_at").alias("pt"))


def lines_view_count_sum(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parsed lines registered as the view ``sensor``; SQL gives count of ts and sum of vc per sensor.

    Lines that cannot be parsed go to ``quarantine`` under ``root``, with a reason.
    """
    lines = _lines(spark, data_dir)
    root = root or scratch_path(spark, "lines_view_count_sum")
    quarantine_lines(lines).write.mode("overwrite").parquet(f"{root}/quarantine")
    accepted(parse(lines)).createOrReplaceTempView(SENSOR_VIEW)
    return spark.sql(LINES_VIEW_COUNT_SUM)


# Reference statements for DuckDB over the same tables. Parsing splits on every
# comma and accepts a field as an integer only if it is a sign and digits.
_PARSED_LINES_DUCKDB = """
WITH split AS (SELECT seq, arrived_at, string_split(line, ',') AS f FROM sensor_lines),
typed AS (
  SELECT seq, arrived_at, f, len(f) AS n,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS vc
  FROM split),
parsed AS (
  SELECT seq, arrived_at, f[1] AS raw_id, ts AS raw_ts, vc AS raw_vc,
         CASE WHEN n < 3 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_ts' WHEN vc IS NULL THEN 'bad_vc' END AS reason
  FROM typed)
"""

PARSE_LINES_DUCKDB = _PARSED_LINES_DUCKDB + """
SELECT seq, CASE WHEN reason IS NULL THEN raw_id END AS id, CASE WHEN reason IS NULL THEN raw_ts END AS ts,
       CASE WHEN reason IS NULL THEN raw_vc END AS vc, reason
FROM parsed
"""

TIME_PROCESSING_DUCKDB = _PARSED_LINES_DUCKDB + """
SELECT seq, raw_id AS id, raw_ts AS ts, raw_vc AS vc, arrived_at AS pt FROM parsed WHERE reason IS NULL
"""

LINES_VIEW_COUNT_SUM_DUCKDB = _PARSED_LINES_DUCKDB + """
SELECT raw_id AS id, count(raw_ts) AS ct, CAST(sum(raw_vc) AS BIGINT) AS sum_vc
FROM parsed WHERE reason IS NULL GROUP BY raw_id
"""
