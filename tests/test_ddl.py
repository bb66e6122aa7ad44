"""Change-event conversion: column catalog, type mapping, rendering and rejects."""

import pytest

from sluice.operators import ddl

FIRST = "create table test (column_1 int null,column_2 int not null)"
SECOND = ("CREATE TABLE gauges (gauge_id INTEGER NOT NULL, `river name` varchar(80) DEFAULT 'Elbe, upper', "
          "stage tinyint DEFAULT NULL)")


def _events(spark, statements, schema="demo", table="test"):
    rows = []
    for i, sql in enumerate(statements):
        headers = ["schema", "table"] + (["sql"] if sql is not None else [])
        values = [schema, table] + ([sql] if sql is not None else [])
        rows.append((i, headers, values, "+I", None))
    return spark.createDataFrame(rows, "lsn long, headers array<string>, values array<string>, row_kind string, "
                                       "captured_at timestamp")


def test_catalog_rows(spark):
    read = ddl.read_events(_events(spark, [FIRST, SECOND]))
    cat = ddl.column_catalog(read).orderBy("lsn", "pos").collect()
    assert [(r.name, r.source_type, r.nullable, r.default_value) for r in cat] == [
        ("column_1", "INT", True, None), ("column_2", "INT", False, None),
        ("gauge_id", "INTEGER", False, None), ("river name", "VARCHAR", True, "'Elbe, upper'"),
        ("stage", "TINYINT", True, None)]
    assert [r.length for r in cat] == [None, None, None, 80, None]
    assert all(r.schema == "demo" and r.table_name == "test" for r in cat)


def test_render_and_round_trip(spark):
    read = ddl.read_events(_events(spark, [FIRST]))
    text = ddl.render(read).collect()[0].ddl
    assert text == ("CREATE TABLE `demo`.`test` (\n`column_1` int,\n`column_2` int NOT NULL) "
                    "COLLATE utf8mb4_0900_ai_ci DEFAULT CHARSET utf8mb4 ENGINE InnoDB")
    again = ddl.render(ddl.read_events(_events(spark, [text]))).collect()[0].ddl
    assert again == text


def test_comments_and_quotes_round_trip(spark):
    sql = "CREATE TABLE t (`we``ird` varchar(10) NOT NULL DEFAULT 'a,b' COMMENT 'it''s, (x)', n int)"
    text = ddl.render(ddl.read_events(_events(spark, [sql]))).collect()[0].ddl
    assert "`we``ird` varchar(10) NOT NULL DEFAULT 'a,b' COMMENT 'it''s, (x)'" in text
    assert ddl.render(ddl.read_events(_events(spark, [text]))).collect()[0].ddl == text


@pytest.mark.parametrize("written,rendered", [
    (r"COMMENT 'it\'s'", "COMMENT 'it''s'"), (r"COMMENT 'a\\''b\n'", r"COMMENT 'a\\''b\n'"),
    ("DEFAULT .5", "DEFAULT .5"), ("DEFAULT -1.5e3", "DEFAULT -1.5e3")])
def test_literals_and_comments_round_trip(spark, written, rendered):
    text = ddl.render(ddl.read_events(_events(spark, [f"create table t (a int {written})"]))).collect()[0].ddl
    assert f"`a` int {rendered})" in text
    assert ddl.render(ddl.read_events(_events(spark, [text]))).collect()[0].ddl == text


def test_table_options_are_not_read(spark):
    sql = "create table t (a int, b int) PARTITION BY RANGE (year(b)) (PARTITION p0 VALUES LESS THAN (2000))"
    assert ddl.column_catalog(ddl.read_events(_events(spark, [sql]))).count() == 2


def test_a_statement_is_matched_once(spark):
    """Filters on the reason do not copy the statement pattern into the plan."""
    plan = ddl.column_catalog(ddl.read_events(_events(spark, [FIRST])))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("create\\s+table\\s+") <= 2


@pytest.mark.parametrize("sql,reason", [
    (None, "no_statement"),
    ("   ", "no_statement"),
    ("ALTER TABLE t ADD COLUMN c int", "not_create_table"),
    ("CREATE SCHEMA s", "not_create_table"),
    ("DROP TABLE t", "not_create_table"),
    ("create table t (a int, b int", "unbalanced"),
    ("create table t )a int(", "unbalanced"),
    ("create table t (a int, PRIMARY KEY (a))", "table_constraint"),
    ("create table t (a int DEFAULT (f(g(1))), PRIMARY KEY (a))", "table_constraint"),
    ("create table t (a int DEFAULT " + "(" * 39 + "1" + ")" * 39 + ", PRIMARY KEY (a))", "table_constraint"),
    ("create table t (a int DEFAULT " + "(" * 5000, "unbalanced"),
    ("create table t (a varchar(99999999999))", "bad_column"),
    ("create table t (a int,)", "bad_column"),
    ("create table t ()", "bad_column"),
    ("create table t (a int DEFAULT CURRENT_TIMESTAMP)", "bad_column"),
    ("create table t (a int unsigned)", "bad_column"),
    ("create table t (a bigint)", "unmapped_type"),
    ("create table t (a decimal(10,2) NOT NULL)", "unmapped_type"),
])
def test_dead_letter_reasons(spark, sql, reason):
    got = ddl.dead_letter(ddl.read_events(_events(spark, [sql]))).collect()
    assert [r.reason for r in got] == [reason]


def test_accepted_plus_rejected_equals_events(spark):
    statements = [FIRST, SECOND, None, "DROP TABLE t", "create table t (a bigint)", "create table x (a int"]
    events = _events(spark, statements)
    read = ddl.read_events(events.unionByName(events))
    assert ddl.convert(read).where("ddl is not null").count() + ddl.dead_letter(read).count() == len(statements)


def test_table_history(spark):
    versions = ["create table t (a int, b varchar(5), c int)", "DROP TABLE t", "create table t (c INTEGER, b varchar(6), d int)"]
    history = ddl.table_history(ddl.column_catalog(ddl.read_events(_events(spark, versions)))).orderBy("lsn").collect()
    assert [(r.lsn, r.version, r.added, r.dropped, r.retyped) for r in history] == [
        (0, 1, ["a", "b", "c"], [], []), (2, 2, ["d"], ["a"], ["b"])]


def test_type_map(spark):
    read = ddl.read_events(_events(spark, ["create table t (a INTEGER, b TinyInt, c varchar(32), d varchar, e date)"]))
    got = [(r.source_type, r.neutral_type, r.target_type, r.mapped) for r in ddl.type_map(read).orderBy("pos").collect()]
    assert got == [("INTEGER", "INTEGER", "int", True), ("TINYINT", "TINYINT", "int", True),
                   ("VARCHAR", "VARCHAR", "varchar(32)", True), ("VARCHAR", "VARCHAR", "varchar(255)", True),
                   ("DATE", None, None, False)]
