"""Statements that take a replica table from one version of its columns to the next.

Columns that stay are those of a longest list that both versions hold in the same
order; all others are dropped, added or moved. A version names no column twice, so
its columns are distinct, and the longest common list is the longest run of rising
old positions among the new columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import ddl as D
from sluice.operators.sequence import running_totals
from sluice.session import stored


def _with_kept(pairs: DataFrame, new: str, old: str) -> DataFrame:
    """Add ``kept``, positions in ``new`` of the columns to keep: of all longest lists, the one with the smallest positions."""
    shared = F.filter(F.transform(new, lambda c, i: F.struct(i.alias("at"), F.array_position(old, c["text"]).alias("was"))), lambda m: m["was"] > 0)
    # From the right: how long a list can get that begins with each column.
    none = F.expr("CAST(array() AS array<struct<at:int,was:bigint,length:int>>)")
    after = lambda done, m: F.array_max(F.transform(F.filter(done, lambda d: d["was"] > m["was"]), lambda d: d["length"]))
    lengths = F.aggregate(F.reverse(shared), none, lambda done, m: F.concat(F.array(F.struct(
        m["at"].alias("at"), m["was"].alias("was"), (F.coalesce(after(done, m), F.lit(0)) + 1).alias("length"))), done))
    # From the left: the first column with which the list can still get that long.
    start = F.struct(F.coalesce(F.array_max(F.transform("lengths", lambda d: d["length"])), F.lit(0)).alias("left"), F.lit(0).cast("long").alias("was"),
                     F.expr("CAST(array() AS array<int>)").alias("kept"))
    take = lambda s, d: F.when((d["length"] == s["left"]) & (d["was"] > s["was"]), F.struct(
        (s["left"] - 1).alias("left"), d["was"].alias("was"), F.concat(s["kept"], F.array(d["at"])).alias("kept"))).otherwise(s)
    return pairs.withColumn("lengths", lengths).withColumn("kept", F.aggregate("lengths", start, take, lambda s: s["kept"]))


def migration_script(read: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """One row per version of a table but the first: ``schema, table_name, lsn, from_lsn, changes, ddl``.

    ``read`` holds the log's events with the columns of each ``CREATE TABLE``. Versions
    are its convertible statements in log order, without those that name a column twice
    or lack a schema or table. ``ddl`` is null if nothing changes.
    """
    named = read.where("reason IS NULL AND schema IS NOT NULL AND table_name IS NOT NULL")
    text = lambda c: D.render_column(c["name"], c["target_type"], c["nullable"], c["default_value"], c["comment"])
    columns = F.transform("columns", lambda c: F.struct(c["name"].alias("name"), text(c).alias("text")))
    versions = stored(named.select("schema", "table_name", "lsn", columns.alias("new")).where(
        F.size(F.array_distinct(F.transform("new", lambda c: c["name"]))) == F.size("new")), "table-versions")
    order = running_totals(versions.select("schema", "table_name", "lsn"), ["schema", "table_name"], ["lsn"], {"from_lsn": ("max", F.col("lsn"))},
                           inclusive=False, rows_per_block=rows_per_block).where("from_lsn IS NOT NULL")
    pairs = order.join(versions.select("lsn", "new"), "lsn").join(versions.select(F.col("lsn").alias("from_lsn"), F.col("new").alias("old")), "from_lsn")
    names = lambda some: F.transform(some, lambda c: c["name"])
    pairs = pairs.withColumns({"old_names": names("old"), "new_names": names("new"), "old_texts": F.transform("old", lambda c: c["text"])})
    pairs = _with_kept(pairs, "new", "old_texts")
    dropped = F.transform(F.filter("old_names", lambda n: ~F.array_contains("new_names", n)), lambda n: F.concat(F.lit("DROP COLUMN "), D.quote_identifier(n)))

    def placed(c: Column, i: Column) -> Column:
        verb = F.when(F.array_contains("old_names", c["name"]), "MODIFY").otherwise("ADD")
        place = F.when(i == 0, " FIRST").otherwise(F.concat(F.lit(" AFTER "), D.quote_identifier(F.get("new_names", i - 1))))
        return F.when(~F.array_contains("kept", i), F.concat(verb, F.lit(" COLUMN "), c["text"], place))

    clauses = pairs.withColumn("clauses", F.concat(dropped, F.array_compact(F.transform("new", placed))))
    table = F.concat(D.quote_identifier(F.col("schema")), F.lit("."), D.quote_identifier(F.col("table_name")))
    ddl = F.when(F.size("clauses") > 0, F.concat(F.lit("ALTER TABLE "), table, F.lit("\n"), F.array_join("clauses", ",\n")))
    return clauses.select("schema", "table_name", "lsn", "from_lsn", F.size("clauses").cast("long").alias("changes"), ddl.alias("ddl"))
