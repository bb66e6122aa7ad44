"""Headerless CSV readings declared as a named table with a fixed schema.

Records are read with quoting, escaping and trimming off, so field text
reaches the typed columns unchanged; Spark's CSV parser converts integers
strictly (a blank, a trailing carriage return or an overflow nulls that field
and marks the record malformed). A record is accepted when its typed fields
are all present: fields after the fourth are ignored even though the parser
flags them. Rejected records are quarantined, not guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.catalog import declare_table

# Arrival order, then the reading: the layout of an arrival-ordered CSV log.
CSV_READINGS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType()),
    T.StructField("_corrupt", T.StringType()),
])

CSV_READ_OPTIONS = {
    "header": "false", "sep": ",", "lineSep": "\n", "quote": "", "escape": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
}


def declare_csv_readings(spark: SparkSession, name: str, path: str) -> str:
    """Declare ``name`` over a folder of headerless CSV files of ``seq,id,ts,vc``."""
    return declare_table(spark, name, path, CSV_READINGS, "csv", CSV_READ_OPTIONS)


def split_csv_readings(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted readings ``seq, id, ts, vc``, rejected records ``seq, record, reason``)."""
    bad = F.col("ts").isNull() | F.col("vc").isNull() | F.col("seq").isNull()
    ok = table.where(~bad).select("seq", F.coalesce("id", F.lit("")).alias("id"), "ts", "vc")
    rejected = table.where(bad).select(
        "seq", F.col("_corrupt").alias("record"),
        F.when(F.col("_corrupt").isNotNull(), F.lit("malformed")).otherwise(F.lit("missing_field")).alias("reason"))
    return ok, rejected
