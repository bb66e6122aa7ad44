"""Batch jobs over the schema-change log (``lsn, headers, values, row_kind, captured_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import change_events as C
from sluice.operators import ddl
from sluice.operators.migration import migration_script
from sluice.operators.replay import columns_at, replay_tables, replica_script
from sluice.session import scratch_path, stored
from sluice.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_events")


def change_events_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes flattened to fixed columns, one row per input row."""
    return C.flatten(_events(spark, data_dir))


def change_events_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each envelope's event kind, code and DML/DDL flags."""
    return C.classify(_events(spark, data_dir))


def change_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One envelope per log position."""
    return C.dedup(_events(spark, data_dir))


def change_event_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per schema, kind and 10-minute capture window."""
    return C.kind_counts(_events(spark, data_dir), 600)


def ddl_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of every readable ``CREATE TABLE`` event."""
    return ddl.column_catalog(ddl.read_events(_events(spark, data_dir)))


def ddl_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source, neutral and target type of every catalogued column."""
    return ddl.type_map(ddl.read_events(_events(spark, data_dir)))


def ddl_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-dialect ``CREATE TABLE`` text of every convertible event."""
    return ddl.render(ddl.read_events(_events(spark, data_dir)))


def ddl_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event with its target DDL, null when it cannot convert."""
    return ddl.convert(ddl.read_events(_events(spark, data_dir)))


def ddl_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event that cannot convert, with the reason."""
    return ddl.dead_letter(ddl.read_events(_events(spark, data_dir)))


def ddl_latest_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table, the columns of its latest catalogued ``CREATE TABLE``."""
    return ddl.latest_table_schema(ddl_column_catalog(spark, data_dir))


def ddl_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued version of each source table, with the columns added, dropped or retyped."""
    return ddl.table_history(ddl_column_catalog(spark, data_dir))


def replica_schema_script(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Target-dialect ``CREATE TABLE`` text of every source table that exists at the end of the log.

    Statements about tables that could not be applied go to ``set_aside`` under ``root``, with a reason.
    """
    tables, aside = replay_tables(ddl.read_events(_events(spark, data_dir)))
    aside.write.mode("overwrite").parquet(f"{root or scratch_path(spark, 'replica_schema_script')}/set_aside")
    return replica_script(tables)


def dml_event_schemas(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every row-change event with the columns its table had at that point of the log, as needed to decode it.

    Events whose table did not exist then are also written to ``set_aside`` under ``root``.
    """
    events = C.dedup(_events(spark, data_dir))
    changes = C.classify(events.withColumns({"schema": C.header_value("schema"), "table_name": C.header_value("table")}),
                         keep=("lsn", "schema", "table_name")).where("is_dml").select("lsn", "kind", "schema", "table_name")
    found = columns_at(ddl.read_events(events, deduplicate=False), changes).select(
        "lsn", "kind", "schema", "table_name", "schema_lsn", F.transform("columns", lambda c: c["name"]).alias("column_names"),
        F.transform("columns", lambda c: c["source_type"]).alias("source_types"))
    found = stored(found, "dml-event-schemas")
    found.where("schema_lsn IS NULL").select("lsn", "kind", "schema", "table_name").write.mode("overwrite").parquet(
        f"{root or scratch_path(spark, 'dml_event_schemas')}/set_aside")
    return found


def ddl_migration_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ALTER TABLE`` text from each version of a replica table to the next, with the fewest column changes."""
    return migration_script(ddl.read_events(_events(spark, data_dir)))


# Reference statements for DuckDB over the same tables.
def _header_duckdb(name: str) -> str:
    return f"\"values\"[list_position(list_transform(headers, lambda h: lower(h)), '{name}')]"


def _kind_table_duckdb() -> str:
    from sluice.functions.event_kinds import KIND_BY_CODE
    rows = ", ".join(f"({code}, '{kind}')" for code, kind in sorted(KIND_BY_CODE.items()))
    return f"(VALUES {rows}) AS kinds(code, kind)"


CHANGE_EVENTS_FLATTEN_DUCKDB = f"""
SELECT lsn, {_header_duckdb('schema')} AS schema, {_header_duckdb('table')} AS table_name,
       coalesce({_header_duckdb('sql')}, {_header_duckdb('content')}) AS sql,
       {_header_duckdb('tableidentifier')} AS table_identifier, {_header_duckdb('type')} AS type,
       {_header_duckdb('lsn')} AS event_lsn, row_kind
FROM change_events
"""

_CLASSIFIED_DUCKDB = f"""
WITH typed AS (SELECT *, {_header_duckdb('type')} AS t FROM change_events),
coded AS (
  SELECT typed.*, coalesce(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN by_code.code
                                ELSE by_name.code END, -1) AS code
  FROM typed
  LEFT JOIN {_kind_table_duckdb().replace('kinds', 'by_code')}
         ON regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) = by_code.code
  LEFT JOIN {_kind_table_duckdb().replace('kinds', 'by_name')}
         ON NOT regexp_full_match(t, '[+-]?[0-9]+') AND upper(t) = by_name.kind),
classified AS (
  SELECT coded.*, k.kind FROM coded JOIN {_kind_table_duckdb().replace('kinds', 'k')} ON coded.code = k.code)
"""

CHANGE_EVENTS_CLASSIFY_DUCKDB = _CLASSIFIED_DUCKDB + """
SELECT lsn, kind, CAST(code AS INTEGER) AS code, kind <> 'UNKNOWN' AS is_known,
       kind = 'INSERT' AS is_insert, kind = 'UPDATE' AS is_update, kind = 'DELETE' AS is_delete,
       kind = 'QUERY' AS is_query, kind IN ('INSERT', 'DELETE', 'UPDATE', 'QUERY') AS is_dml,
       kind NOT IN ('INSERT', 'DELETE', 'UPDATE', 'QUERY') AS is_ddl
FROM classified
"""

CHANGE_EVENTS_DEDUP_DUCKDB = """
SELECT DISTINCT * FROM change_events
"""

CHANGE_EVENT_KIND_COUNTS_DUCKDB = _CLASSIFIED_DUCKDB + f"""
SELECT schema, kind, make_timestamp(w) AS window_start, count(DISTINCT lsn) AS ct
FROM (SELECT lsn, kind, {_header_duckdb('schema')} AS schema,
             CAST(floor(epoch_us(captured_at) / 600000000) AS BIGINT) * 600000000 AS w
      FROM classified)
GROUP BY schema, kind, w
"""
