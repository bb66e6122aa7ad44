"""Replay a schema-change log to the tables that exist at its end.

A table's life runs from its ``CREATE`` through renames to a ``DROP``, another
``CREATE`` or another table taking its name. Columns are added on the way. The
log is not replayed event by event: for every name, the events that may change
what it stands for are put in order, and each one points to the event before
it. Only a rename depends on what another name stood for, so renames are
resolved by following these pointers, all tables at once, in as many steps as a
table was renamed in a row. A life is known by the log position of its
``CREATE``, which also gathers its added columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import ddl as D
from sluice.operators.ddl import UNMAPPED_TYPE, mapped_column, rendered_ddl
from sluice.operators.sequence import running_totals
from sluice.session import stored

CREATE, ADD, DROP, RENAME = "create", "add", "drop", "rename"
#: An event that only asks what its table looked like.
LOOK = "look"
#: Why an event was set aside.
UNREADABLE, UNNAMED, UNKNOWN_TABLE, COLUMN_EXISTS = "unreadable", "no_schema_or_table", "unknown_table", "column_exists"

_TABLE = D.NAME + r"(?:\s*\.\s*" + D.NAME + ")?"
_ADD = r"(?is)^\s*alter\s+table\s+" + _TABLE + r"\s+add\s+(?:column\s+)?(.*?)\s*;?\s*\z"
_RENAME = r"(?is)^\s*rename\s+table\s+" + _TABLE + r"\s+to\s+(" + D.NAME + r")\s*;?\s*\z"


def _schema_events(read: DataFrame) -> DataFrame:
    """Events about tables, with their ``kind`` and what they add (``column``) or the new name (``target``)."""
    starts = lambda words: F.col("sql").rlike(rf"(?is)^\s*{words}\b")
    kind = (F.when(starts(r"create\s+table"), CREATE).when(starts(r"alter\s+table"), ADD)
            .when(starts(r"drop\s+table"), DROP).when(starts(r"rename\s+table"), RENAME))
    item = F.regexp_extract("sql", _ADD, 1)
    column = F.when((F.col("kind") == ADD) & item.rlike(D.COLUMN) & ~item.rlike(D.CONSTRAINT), mapped_column(D.parse_column(item)))
    target = F.when(F.col("kind") == RENAME, F.nullif(F.regexp_extract("sql", _RENAME, 1), F.lit("")))
    readable = (F.when(F.col("kind") == CREATE, F.col("reason").isNull() | (F.col("reason") == UNMAPPED_TYPE))
                .when(F.col("kind") == ADD, F.col("column").isNotNull()).when(F.col("kind") == RENAME, F.col("target").isNotNull())
                .otherwise(True))
    fault = (F.when(F.col("schema").isNull() | F.col("table_name").isNull(), UNNAMED).when(~readable, UNREADABLE))
    return (read.withColumn("kind", kind).where("kind IS NOT NULL").withColumn("column", column)
            .withColumn("target", D.unquoted(target)).select("lsn", "schema", "table_name", "sql", "kind", "column", "target", fault.alias("fault")))


def _same(left: str, right: str, *pairs: tuple[str, str]) -> Column:
    condition = F.lit(True)
    for a, b in pairs:
        condition = condition & (F.col(f"{left}.{a}") == F.col(f"{right}.{b}"))
    return condition


def _table_lives(events: DataFrame, rows_per_block: int | None) -> tuple[DataFrame, DataFrame]:
    """What each event met, and what each name stood for after the events that may change it.

    First: ``lsn, kind, life, moved`` of every event, where ``life`` is the position of the CREATE of the table
    that the event is about, null if there was none, and ``moved`` the last one that replaced or renamed it.
    Second: ``schema, name, lsn, life, moved``, a row per event and name.
    """
    place = events.select("lsn", "schema", F.col("table_name").alias("name"), "kind", "target")
    taken = place.where("kind = 'rename' AND target != name").select("lsn", "schema", F.col("target").alias("name"), F.lit("taken").alias("kind"),
                                                                     F.col("name").alias("target"))
    turn = F.when(~F.col("kind").isin(ADD, LOOK), F.col("lsn"))
    moments = place.union(taken).withColumn("acts", F.col("kind") != LOOK)  # one event may look at its table and change it
    line = stored(running_totals(moments, ["schema", "name"], ["lsn", "acts"], {"before": ("max", turn)}, inclusive=False,
                                 rows_per_block=rows_per_block), "table-events")
    # After a rename its old name stands for nothing, whether or not there was a table, unless it is renamed to itself.
    same_name = (F.col("kind") == RENAME) & (F.col("target") == F.col("name"))
    known = line.where(F.col("kind").isin(CREATE, DROP) | (F.col("kind") == RENAME) & ~same_name).select(
        "schema", "name", "lsn", *(F.when(F.col("kind") == CREATE, F.col("lsn")).alias(c) for c in ("life", "moved")))
    sources = line.where("kind = 'rename'").select("lsn", F.col("name").alias("source"), F.col("before").alias("source_before"))
    open_ = stored(line.where((F.col("kind") == "taken") | same_name).join(sources, "lsn").select(
        "schema", "name", "lsn", "before", "source", "source_before"), "renames")
    while not open_.isEmpty():
        met = (open_.alias("o").join(known.alias("s"), _same("o", "s", ("schema", "schema"), ("source", "name"), ("source_before", "lsn")), "left")
               .join(known.alias("k"), _same("o", "k", ("schema", "schema"), ("name", "name"), ("before", "lsn")), "left"))
        # Without an earlier event, a name stands for nothing.
        source_done = F.col("source_before").isNull() | F.col("s.lsn").isNotNull()
        own_done = F.col("before").isNull() | F.col("k.lsn").isNotNull()
        moves = F.col("s.life").isNotNull()
        met = stored(met.select("o.*", F.coalesce("s.life", "k.life").alias("life"), F.when(moves, F.col("o.lsn")).otherwise(F.col("k.moved")).alias("moved"),
                                (source_done & (moves | own_done)).alias("done")), "renames")
        known = known.union(met.where("done").select("schema", "name", "lsn", "life", "moved"))
        open_ = met.where("NOT done").select(open_.columns)
    before = line.where("kind != 'taken'").select("lsn", "schema", "name", "kind", "before")
    lives = (before.alias("b").join(known.alias("k"), _same("b", "k", ("schema", "schema"), ("name", "name"), ("before", "lsn")), "left")
             .select("b.lsn", "b.kind", "k.life", "k.moved"))
    return lives, known


def _added_columns(met: DataFrame, creates: DataFrame) -> DataFrame:
    """Per ``life``, the columns added to the table in order, as ``added``: ``lsn`` and ``column``.

    Of columns added under one name the first counts, unless the table was created with it.
    """
    added = met.where("kind = 'add' AND life IS NOT NULL").select("life", "lsn", "column")
    first = added.groupBy("life", F.col("column.name").alias("name")).agg(F.min(F.struct("lsn", "column")).alias("a"))
    return (first.join(creates, "life").where(~F.exists("columns", lambda c: c["name"] == F.col("name")))
            .groupBy("life").agg(F.array_sort(F.collect_list("a")).alias("added")))


def columns_at(read: DataFrame, looks: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """``looks`` (``lsn, schema, table_name`` and more) with the table of that name just before each ``lsn``.

    New columns: ``schema_lsn``, the last event that had changed or moved the table, and ``columns``; null if
    there was no such table. ``read`` is as for :func:`replay_tables`.
    """
    read = stored(read, "schema-events")
    events = _schema_events(read).where("fault IS NULL").drop("fault", "sql")
    asked = looks.where("schema IS NOT NULL AND table_name IS NOT NULL").select("lsn", "schema", "table_name", F.lit(LOOK).alias("kind"))
    lives, _ = _table_lives(events.unionByName(asked, allowMissingColumns=True), rows_per_block)
    lives = stored(lives, "table-lives")
    creates = read.select(F.col("lsn").alias("life"), "columns")
    added = _added_columns(events.join(lives.where("kind != 'look'").drop("kind"), "lsn"), creates)
    earlier = F.filter("added", lambda a: a["lsn"] < F.col("lsn"))
    then = (lives.where("kind = 'look' AND life IS NOT NULL").join(creates, "life").join(added, "life", "left")
            .withColumn("earlier", F.coalesce(earlier, F.expr("filter(added, a -> false)")))
            .select("lsn", F.greatest("moved", F.array_max(F.transform("earlier", lambda a: a["lsn"]))).alias("schema_lsn"),
                    F.when(F.size("earlier") > 0, F.concat("columns", F.transform("earlier", lambda a: a["column"]))).otherwise(F.col("columns")).alias("columns")))
    return looks.join(then, "lsn", "left")


def replay_tables(read: DataFrame, rows_per_block: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Tables at the end of the log, and the events that could not be applied.

    ``read`` holds each event once, with its statement and columns as read from
    a ``CREATE TABLE``. Tables: ``schema, table_name, lsn`` (the last event that
    changed or moved the table), ``columns``. Events set aside: ``lsn, schema,
    table_name, sql, reason``. A ``CREATE`` replaces a table of that name, and so
    does a rename; an added column goes last.
    """
    read = stored(read, "schema-events")
    events = stored(_schema_events(read), "table-statements")
    lives, known = _table_lives(events.where("fault IS NULL"), rows_per_block)
    met = stored(events.join(lives.drop("kind", "moved"), "lsn"), "table-statements")
    creates = read.select(F.col("lsn").alias("life"), "columns")
    applied = _added_columns(met, creates).withColumn("changed", F.array_max(F.transform("added", lambda a: a["lsn"])))
    last = known.groupBy("schema", "name").agg(F.max_by(F.struct("life", "moved"), "lsn").alias("t")).select("schema", "name", "t.*")
    tables = last.where("life IS NOT NULL").join(creates, "life").join(applied, "life", "left").select(
        "schema", F.col("name").alias("table_name"), F.greatest("moved", "changed").alias("lsn"),
        F.concat("columns", F.coalesce(F.transform("added", lambda a: a["column"]), F.slice("columns", 1, 0))).alias("columns"))
    done = applied.select(F.explode("added").alias("a")).select("a.lsn", F.lit(True).alias("applied"))
    reason = (F.when(F.col("life").isNull() & (F.col("kind") != CREATE), UNKNOWN_TABLE)
              .when((F.col("kind") == ADD) & F.col("applied").isNull(), COLUMN_EXISTS))
    late = met.join(done, "lsn", "left").withColumn("reason", reason).where("reason IS NOT NULL")
    aside = events.where("fault IS NOT NULL").withColumnRenamed("fault", "reason")
    row = ["lsn", "schema", "table_name", "sql", "reason"]
    return tables, aside.select(row).union(late.select(row))


def replica_script(tables: DataFrame) -> DataFrame:
    """One target ``CREATE TABLE`` statement per table; null if a column's type has no target type."""
    mapped = ~F.exists("columns", lambda c: c["target_type"].isNull())
    return tables.select("schema", "table_name", "lsn", F.size("columns").cast("long").alias("column_ct"),
                         F.when(mapped, rendered_ddl(F.col("columns"), F.col("schema"), F.col("table_name"))).alias("ddl"))
