"""Jobs over folders of headerless CSV readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.changelog import count_changelog
from sluice.session import scratch_path
from sluice.sources.catalog import name_for
from sluice.sources.csv_files import declare_csv_readings, split_csv_readings

CSV_TABLE = "sensor_csv"


def csv_count_changelog(spark: SparkSession, csv_path: str, table: str | None = None) -> DataFrame:
    """Declare the CSV folder as a table, quarantine bad records, and emit each sensor's count changelog.

    The changelog is computed in arrival order with skew-safe block prefixes:
    ``(id, seq, is_add, ct)``, one add for a sensor's first record and a
    withdraw/add pair for each later one. Accepted records are written once
    and the changelog reads that copy: the prefix computation scans its input
    twice, and two differently pruned CSV scans need not agree on which
    records are malformed.
    """
    root = scratch_path(spark, "csv_count_changelog")
    table = table or name_for(CSV_TABLE, csv_path)
    declare_csv_readings(spark, table, csv_path)
    ok, rejected = split_csv_readings(spark.table(table))
    rejected.write.parquet(f"{root}/quarantine")
    ok.write.parquet(f"{root}/accepted")
    accepted = spark.read.parquet(f"{root}/accepted")
    return count_changelog(accepted, ["id"], ["seq"], ["seq"], value="ct").select("id", "seq", "is_add", "ct")
