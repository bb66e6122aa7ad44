"""A catalog that outlives the session."""

import os
import subprocess
import sys

import pytest

from sluice.plans.streams import FLEET_DATABASE, catalog_column_profile
from sluice.schemas import TABLES
from sluice.session import scratch_path
from sluice.sources.catalog import SharedCatalog

LATER_SESSION = """
import sys
from sluice.plans.streams import profile_registered_tables
from sluice.session import build_session

spark = build_session("local[2]", extra={"spark.checkpoint.dir": sys.argv[2]})
print(sorted(map(tuple, profile_registered_tables(spark, sys.argv[1]).collect())))
"""


def _write(spark, folder, n):
    for name, schema in TABLES.items():
        row = tuple([] if f.dataType.typeName() == "array" else None for f in schema)
        spark.createDataFrame([row] * (n if name != "topic_records" else 0), schema).write.parquet(f"{folder}/{name}.parquet")


def test_a_later_session_finds_tables_by_name(spark):
    folder = scratch_path(spark, "catalog-test")
    _write(spark, f"{folder}/one", 2)
    _write(spark, f"{folder}/two", 3)
    first = sorted(map(tuple, catalog_column_profile(spark, f"{folder}/one", f"{folder}/catalog").collect()))
    second = sorted(map(tuple, catalog_column_profile(spark, f"{folder}/two", f"{folder}/catalog").collect()))
    assert [r[:4] for r in second] == [r[:4] for r in first]
    assert ("change_events", 2, "headers", "array<string>", 2, 0) in first and ("sensor_readings", 4, "vc", "int", 3, 3) in second
    assert {r[4:] for r in second if r[0] == "topic_records"} == {(0, 0)}
    done = subprocess.run([sys.executable, "-c", LATER_SESSION, f"{folder}/catalog", f"{folder}/later"], capture_output=True, text=True,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert done.stdout.strip() == str(second), done.stderr[-2000:]


def test_tables_of_others_are_left_alone(spark):
    folder = scratch_path(spark, "catalog-test")
    _write(spark, folder, 1)
    one = SharedCatalog(spark, f"{folder}/catalog")
    place = {"source_snippets": f"{folder}/source_snippets.parquet"}
    one.register("shared_test", place, TABLES, owner="someone")
    with pytest.raises(ValueError, match="registered by others"):
        one.register("shared_test", {"source_snippets": "/elsewhere"}, TABLES, owner="sluice")
    assert one.tables()["shared_test.source_snippets"]["location"] == place["source_snippets"]
    spark.sql("CREATE DATABASE IF NOT EXISTS shared_test")
    spark.range(3).write.option("path", f"{folder}/own").saveAsTable("shared_test.source_snippets")
    with pytest.raises(ValueError, match="exists already"):
        one.open("shared_test")
    assert spark.table("shared_test.source_snippets").count() == 3 and FLEET_DATABASE != "shared_test"
