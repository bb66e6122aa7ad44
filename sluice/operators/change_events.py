"""Change-data-capture envelopes: flatten, classify, de-duplicate, count.

An envelope carries parallel ``headers`` and ``values`` arrays. Header names
match ignoring case and the first occurrence wins; a header without a value
reads as null. Everything is a per-row projection except de-duplication and
counting, which are hash aggregates on the log position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.event_kinds import DML_KINDS, UNKNOWN, kind_code, kind_name
from sluice.functions.timing import interval


def header_value(name: str, headers: str = "headers", values: str = "values") -> Column:
    """Value of the first header equal to ``name`` ignoring case; null when absent."""
    pos = F.array_position(F.transform(F.col(headers), F.lower), F.lit(name.lower())).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col(values), pos))


def statement(headers: str = "headers", values: str = "values") -> Column:
    """The event's statement: header ``sql``, else ``content``, else null."""
    return F.coalesce(header_value("sql", headers, values), header_value("content", headers, values))


def flatten(events: DataFrame) -> DataFrame:
    """One row per envelope with the header values as fixed columns."""
    return events.select(
        "lsn",
        header_value("schema").alias("schema"),
        header_value("table").alias("table_name"),
        statement().alias("sql"),
        header_value("tableIdentifier").alias("table_identifier"),
        header_value("type").alias("type"),
        header_value("lsn").alias("event_lsn"),
        "row_kind",
    )


def classify(events: DataFrame, keep: tuple[str, ...] = ("lsn",)) -> DataFrame:
    """Event kind, code and insert/update/delete/query/DML/DDL flags per envelope."""
    code = kind_code(header_value("type"))
    coded = events.select(*keep, code.alias("code"))
    kind = kind_name(F.col("code"))
    flags = {f"is_{k.lower()}": (F.col("kind") == k) for k in DML_KINDS}
    out = coded.select(*keep, kind.alias("kind"), "code")
    return out.select(
        *keep, "kind", "code",
        (F.col("kind") != UNKNOWN).alias("is_known"),
        flags["is_insert"].alias("is_insert"), flags["is_update"].alias("is_update"),
        flags["is_delete"].alias("is_delete"), flags["is_query"].alias("is_query"),
        F.col("kind").isin(*DML_KINDS).alias("is_dml"),
        (~F.col("kind").isin(*DML_KINDS)).alias("is_ddl"),
    )


def dedup(events: DataFrame) -> DataFrame:
    """One envelope per log position; copies with the same ``lsn`` are exact."""
    return events.dropDuplicates(["lsn"])


def kind_counts(events: DataFrame, window_s: int = 600) -> DataFrame:
    """Distinct events per schema, kind and capture-time window."""
    unique = dedup(events).select(
        "lsn", "captured_at", header_value("schema").alias("schema"),
        kind_name(kind_code(header_value("type"))).alias("kind"))
    out = unique.groupBy("schema", "kind", F.window("captured_at", interval(window_s)).alias("w")).agg(
        F.count(F.lit(1)).alias("ct"))
    return out.select("schema", "kind", F.col("w.start").alias("window_start"), "ct")
