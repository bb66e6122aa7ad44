"""Tables at the end of a schema-change log, against applying its events one at a time."""

import random

import pytest

from sluice.operators import ddl
from sluice.operators.replay import columns_at, replay_tables, replica_script
from sluice.plans.changes import replica_schema_script
from sluice.schemas import CHANGE_EVENTS
from sluice.session import scratch_path

NAMES = ["a", "b", "c", "d"]


def _event(lsn, schema, table, sql):
    return lsn, ["schema", "table", "sql"], [schema, table, sql], "INSERT", None


def one_by_one(statements):
    """``statements``: lsn, schema, table, action, argument."""
    tables, aside = {}, []
    for lsn, schema, name, action, arg in statements:
        key, table = (schema, name), tables.get((schema, name))
        if action == "create":
            tables[key] = (lsn, list(arg))
        elif table is None:
            aside.append((lsn, "unknown_table"))
        elif action == "add":
            if arg in table[1]:
                aside.append((lsn, "column_exists"))
            else:
                tables[key] = (lsn, [*table[1], arg])
        else:
            del tables[key]
            if action == "rename":
                tables[schema, arg] = (lsn, table[1])
    return tables, aside


def _sql(name, action, arg):
    return {"create": lambda: f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(f'`{c}` int' for c in arg)})",
            "add": lambda: f"alter table {name} Add {'column ' if len(arg) % 2 else ''}{arg} varchar(9) ;",
            "drop": lambda: f"DROP TABLE {name}", "rename": lambda: f"RENAME TABLE {name} TO `{arg}`"}[action]()


def _random_log(seed):
    rnd = random.Random(seed)
    statements = []
    for lsn in range(400):
        action = rnd.choice(["create", "add", "add", "drop", "rename", "rename", "rename"])
        arg = {"create": rnd.sample(["k", "l", "mm"], 2), "add": rnd.choice(["k", "x", "yy", "z"]), "drop": None, "rename": rnd.choice(NAMES)}[action]
        statements.append((lsn * 2, rnd.choice(["s", "t", "S"]), rnd.choice(NAMES), action, arg))
    return statements


@pytest.mark.parametrize("seed, rows_per_block", [(1, None), (2, 20)])
def test_tables_equal_a_replay_one_by_one(spark, seed, rows_per_block):
    statements = _random_log(seed)
    rows = [_event(lsn, schema, name, _sql(name, action, arg)) for lsn, schema, name, action, arg in statements]
    events = spark.createDataFrame(rows + rows[::7], CHANGE_EVENTS).repartition(3)
    tables, aside = replay_tables(ddl.read_events(events), rows_per_block)
    want, want_aside = one_by_one(statements)
    got = {(r.schema, r.table_name): (r.lsn, [c.name for c in r.columns]) for r in tables.collect()}
    assert got == want and len(want) > 3
    assert sorted((r.lsn, r.reason) for r in aside.collect()) == want_aside


def test_columns_at_a_point_of_the_log(spark):
    statements, rows = _random_log(3), []
    for lsn, schema, name, action, arg in statements:
        rows.append(_event(lsn, schema, name, _sql(name, action, arg)))
    looks = [(lsn, schema, name) for lsn in range(0, 800, 7) for schema, name in [random.Random(lsn).choice([("s", "a"), ("t", "b"), ("S", "c")])]]
    looks += [(801, None, "a"), (803, "s", "never")]
    found = columns_at(ddl.read_events(spark.createDataFrame(rows, CHANGE_EVENTS)), spark.createDataFrame(looks, "lsn long, schema string, table_name string"))
    want = {}
    for lsn, schema, name in looks:
        tables, _ = one_by_one([s for s in statements if s[0] < lsn])
        want[lsn] = tables.get((schema, name), (None, None))
    assert {r.lsn: (r.schema_lsn, r["columns"] and [c.name for c in r["columns"]]) for r in found.collect()} == want


def test_script_and_events_set_aside(spark):
    rows = [_event(1, "s", "t", "create table t (id int not null, n text)"), _event(2, "s", "u", "CREATE TABLE u (id int)"),
            _event(3, "s", "u", "ALTER TABLE u ADD note varchar(5) COMMENT 'it''s'"), _event(4, "s", "u", "ALTER TABLE u DROP COLUMN id"),
            _event(5, "s", "u", "ALTER TABLE u ADD PRIMARY KEY (id)"), _event(6, None, "u", "DROP TABLE u"), _event(7, "s", "u", "RENAME TABLE u TO x.v"),
            _event(8, "s", "v", "CREATE TABLE v (id int"), _event(9, "s", "u", "TRUNCATE TABLE u"), _event(10, "s", "u", None)]
    folder = scratch_path(spark, "replay-test")
    spark.createDataFrame(rows, CHANGE_EVENTS).write.parquet(f"{folder}/change_events.parquet")
    found = {r.table_name: (r.lsn, r.column_ct, r.ddl) for r in replica_schema_script(spark, folder, f"{folder}/out").collect()}
    assert found == {"t": (1, 2, None), "u": (3, 2, "CREATE TABLE `s`.`u` (\n`id` int,\n`note` varchar(5) COMMENT 'it''s')"
                                              " COLLATE utf8mb4_0900_ai_ci DEFAULT CHARSET utf8mb4 ENGINE InnoDB")}
    aside = {r.lsn: r.reason for r in spark.read.parquet(f"{folder}/out/set_aside").collect()}
    assert aside == {4: "unreadable", 5: "unreadable", 6: "no_schema_or_table", 7: "unreadable", 8: "unreadable"}
    assert replica_script(replay_tables(ddl.read_events(spark.createDataFrame([], CHANGE_EVENTS)))[0]).count() == 0
