"""``CREATE TABLE`` events to column catalogs, target DDL and a dead-letter table.

Each event is read once into ``(reason, columns)`` by column expressions: the
reason is the first failing check, and ``columns`` is an array of parsed column
structs. The catalog is that array exploded; rendering and conversion work on
the array in the same row, so converting a log needs no shuffle beyond the
de-duplication of repeated events.

Checks, in order: ``no_statement``, ``not_create_table``, ``unbalanced``,
``table_constraint``, ``bad_column``, ``unmapped_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import ddl as D
from sluice.operators.change_events import dedup, header_value, statement

NO_STATEMENT = "no_statement"
NOT_CREATE_TABLE = "not_create_table"
UNBALANCED = "unbalanced"
TABLE_CONSTRAINT = "table_constraint"
BAD_COLUMN = "bad_column"
UNMAPPED_TYPE = "unmapped_type"

# Reasons that mean the statement could not be read; an unmapped type can still be catalogued.
STRUCTURAL_REASONS = (NO_STATEMENT, NOT_CREATE_TABLE, UNBALANCED, TABLE_CONSTRAINT, BAD_COLUMN)


def mapped_column(c: Column) -> Column:
    neutral = D.neutral_type(c["source_type"])
    return F.struct(
        c["name"].alias("name"), c["source_type"].alias("source_type"), c["length"].alias("length"),
        c["nullable"].alias("nullable"), c["default_value"].alias("default_value"),
        c["comment"].alias("comment"), neutral.alias("neutral_type"),
        D.target_type(neutral, c["length"]).alias("target_type"),
    )


def _once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add costly columns that are computed once a row.

    A plain projection would be copied into every filter and expression that
    uses it; the output of a generator is not.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def read_events(events: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct events with ``lsn, schema, table_name, sql, reason, columns``.

    ``columns`` is the parsed, type-mapped column list, or empty when the
    statement could not be read. Pass ``deduplicate=False`` for input already
    free of repeated events (such as a stream de-duplicated within a watermark).
    """
    base = (dedup(events) if deduplicate else events).select(
        "lsn", header_value("schema").alias("schema"), header_value("table").alias("table_name"),
        statement().alias("sql"))
    stmt = F.col("sql")
    listed = _once(base, {"body": D.column_list(stmt)})
    split = _once(listed, {"items": F.coalesce(D.list_items(F.col("body")), F.array().cast("array<string>")),
                           "commas": D.top_level_commas(F.col("body"))})
    items = F.col("items")
    parsed = _once(split, {"columns": F.transform(items, lambda x: mapped_column(D.parse_column(x)))})
    has_bad = F.col("body").isNull() | (F.size(items) != F.col("commas") + 1) | F.exists(items, lambda x: ~x.rlike(D.COLUMN))
    reason = (F.when(D.is_blank(stmt), F.lit(NO_STATEMENT))
              .when(~stmt.rlike(D.CREATE_TABLE_PREFIX), F.lit(NOT_CREATE_TABLE))
              .when(D.parentheses_unbalanced(stmt), F.lit(UNBALANCED))
              .when(F.exists(items, lambda x: x.rlike(D.CONSTRAINT)), F.lit(TABLE_CONSTRAINT))
              .when(has_bad, F.lit(BAD_COLUMN))
              .when(F.exists("columns", lambda c: c["neutral_type"].isNull()), F.lit(UNMAPPED_TYPE)))
    return _once(parsed, {"reason": reason}).select("lsn", "schema", "table_name", "sql", "reason", "columns")


def read_events_stream(events: DataFrame) -> DataFrame:
    """:func:`read_events` for a stream whose repeats were already dropped."""
    return read_events(events, deduplicate=False)


def column_catalog(read: DataFrame) -> DataFrame:
    """One row per column of every readable ``CREATE TABLE`` event (type mapping not required)."""
    ok = read.where(F.col("reason").isNull() | (F.col("reason") == UNMAPPED_TYPE))
    cols = ok.select("lsn", "schema", "table_name", F.posexplode("columns").alias("p", "c"))
    return cols.select(
        "lsn", "schema", "table_name", (F.col("p") + 1).cast("int").alias("pos"),
        "c.name", "c.source_type", "c.length", "c.nullable", "c.default_value", "c.comment")


def type_map(read: DataFrame) -> DataFrame:
    """Neutral and target type of every catalogued column, and whether it mapped."""
    ok = read.where(F.col("reason").isNull() | (F.col("reason") == UNMAPPED_TYPE))
    cols = ok.select("lsn", F.posexplode("columns").alias("p", "c"))
    return cols.select(
        "lsn", (F.col("p") + 1).cast("int").alias("pos"), "c.source_type", "c.neutral_type",
        "c.target_type", F.col("c.neutral_type").isNotNull().alias("mapped"))


def rendered_ddl(columns: Column, schema: Column, table: Column, options: dict[str, str] | None = None) -> Column:
    texts = F.transform(columns, lambda c: D.render_column(
        c["name"], c["target_type"], c["nullable"], c["default_value"], c["comment"]))
    return D.render_create_table(schema, table, texts, options)


def render(read: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """One target ``CREATE TABLE`` statement per convertible event."""
    ok = read.where(F.col("reason").isNull())
    return ok.select("lsn", "schema", "table_name",
                     rendered_ddl(F.col("columns"), F.col("schema"), F.col("table_name"), options).alias("ddl"))


def convert(read: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Every distinct event with its target DDL, or null when it cannot convert."""
    ddl = F.when(F.col("reason").isNull(),
                 rendered_ddl(F.col("columns"), F.col("schema"), F.col("table_name"), options))
    return read.select("lsn", ddl.alias("ddl"))


def dead_letter(read: DataFrame) -> DataFrame:
    """Events that cannot be converted, with the first failing check as ``reason``."""
    return read.where(F.col("reason").isNotNull()).select("lsn", "schema", "table_name", "sql", "reason")


def latest_table_schema(catalog: DataFrame) -> DataFrame:
    """Per ``(schema, table_name)``, the catalog rows of its event with the largest ``lsn``.

    The latest event is chosen by a partial aggregate over one small row per
    event (``max(lsn)``), then the catalog is semi-joined back to it.
    """
    latest = catalog.groupBy("schema", "table_name").agg(F.max("lsn").alias("lsn"))
    keep = catalog.join(latest, on=[catalog["schema"].eqNullSafe(latest["schema"]),
                                    catalog["table_name"].eqNullSafe(latest["table_name"]),
                                    catalog["lsn"] == latest["lsn"]], how="left_semi")
    return keep.select("schema", "table_name", "lsn", "pos", "name", "source_type", "length",
                       "nullable", "default_value")


def table_history(catalog: DataFrame) -> DataFrame:
    """Per source table, every catalogued version with the columns added, dropped or retyped since the one before.

    A column name repeated within a version counts once, where it stands first.
    ``INT`` and ``INTEGER`` are one type.
    """
    named = catalog.where(F.col("schema").isNotNull() & F.col("table_name").isNotNull())
    kind = F.struct(F.when(F.col("source_type") == "INT", "INTEGER").otherwise(F.col("source_type")).alias("type"), "length")
    once = named.groupBy("schema", "table_name", "lsn", "name").agg(F.min(F.struct("pos", kind.alias("kind"))).alias("c"))
    versions = once.groupBy("schema", "table_name", "lsn").agg(
        F.array_sort(F.collect_list(F.struct("c.pos", "name", "c.kind"))).alias("new"))
    by_log = Window.partitionBy("schema", "table_name").orderBy("lsn")
    pairs = versions.select("*", F.row_number().over(by_log).alias("version"),
                            F.lag("new").over(by_log).alias("before")).withColumn(
        "old", F.coalesce("before", F.slice("new", 1, 0)))
    missing = lambda here, there: F.filter(here, lambda c: ~F.exists(there, lambda o: o["name"] == c["name"]))
    retyped = F.filter("new", lambda c: F.exists("old", lambda o: (o["name"] == c["name"]) & (
        ~o["kind"]["type"].eqNullSafe(c["kind"]["type"]) | ~o["kind"]["length"].eqNullSafe(c["kind"]["length"]))))
    names = lambda columns: F.transform(columns, lambda c: c["name"])
    return pairs.select("schema", "table_name", "lsn", "version", names(missing("new", "old")).alias("added"),
                        names(missing("old", "new")).alias("dropped"), names(retyped).alias("retyped"))
