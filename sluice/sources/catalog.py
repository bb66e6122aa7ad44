"""Tables resolved by name in a catalog and database."""

from __future__ import annotations

import json
import re
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluice.sources.tables import folder_names


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def name_for(prefix: str, location: str) -> str:
    """A table or database name that belongs to one location."""
    return f"{prefix}_{zlib.crc32(location.encode()):08x}"


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else ""


def _check_location(spark: SparkSession, name: str, location: str) -> None:
    """Refuse a table of the same name that holds other data."""
    path = lambda text: re.sub(r"^file:/*", "/", text).rstrip("/")
    if path(found := _location(spark, name)) != path(location):
        raise ValueError(f"table {name} exists already, over {found}")


def declare_table(spark: SparkSession, name: str, location: str, schema: StructType, fmt: str,
                  options: dict[str, str] | None = None) -> str:
    """Declare an external table over ``location`` with a fixed schema; returns its name.

    A table of that name over the same location is kept; one over another location is an error.
    """
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING {fmt} "
              f"{'OPTIONS (' + opts + ') ' if opts else ''}LOCATION '{location}'")
    _check_location(spark, name, location)
    return name


class SharedCatalog:
    """Table definitions that outlive the session, kept in a shared folder.

    Definitions are versions of one small file. A new version is written aside and
    renamed to the next number, which fails if another writer was first; then it is
    tried again on top of theirs. A session declares the tables of the latest
    version under their names, over the files where they lie. Only definitions are
    ever replaced, never data.
    """

    #: Property of the tables that a session took over from here.
    MARK = "shared.catalog"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._at = lambda name: jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions/{name}")
        self._files = self._at("0").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, dict[str, dict[str, str]]]:
        version = max((int(n) for n in folder_names(self.spark, f"{self.path}/versions") if n.isdigit()), default=0)
        if not version:
            return 0, {}
        return version, json.loads(self.spark.read.text(f"{self.path}/versions/{version}", wholetext=True).first()[0])

    def tables(self) -> dict[str, dict[str, str]]:
        """Definitions by ``database.table``: ``location``, ``schema``, ``format`` and ``owner``."""
        return self._latest()[1]

    def register(self, database: str, locations: dict[str, str], schemas: dict[str, StructType], owner: str, fmt: str = "parquet") -> None:
        """Register stored tables for all later sessions; those of another ``owner`` are never replaced."""
        new = {f"{database}.{name}": {"location": location, "schema": _ddl_columns(schemas[name]), "format": fmt, "owner": owner}
               for name, location in locations.items()}
        while True:
            version, known = self._latest()
            foreign = [name for name in new if known.get(name, {}).get("owner", owner) != owner]
            if foreign:
                raise ValueError(f"registered by others: {', '.join(foreign)}")
            if new.items() <= known.items():
                return
            draft = self._at(f"_{uuid.uuid4().hex}")
            out = self._files.create(draft)
            out.write(json.dumps(known | new).encode())
            out.close()
            if not self._files.exists(self._at(str(version + 1))) and self._files.rename(draft, self._at(str(version + 1))):
                return
            self._files.delete(draft, False)

    def open(self, database: str) -> None:
        """Declare the tables of ``database`` in this session, as they are registered now."""
        quote = lambda text: text.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{quote(self.path)}/{database}.db'")
        for name, table in self.tables().items():
            if not name.startswith(f"{database}."):
                continue
            mark = f"{self.path} {zlib.crc32(json.dumps(table).encode()):08x}"
            if self.spark.catalog.tableExists(name):
                found = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(self.MARK)
                if found == mark:
                    continue
                if found is None:
                    raise ValueError(f"table {name} exists already in this session")
                self.spark.sql(f"DROP TABLE {name}")  # an earlier definition; the files stay
            self.spark.sql(f"CREATE TABLE {name} ({table['schema']}) USING {table['format']} LOCATION '{quote(table['location'])}' "
                           f"TBLPROPERTIES ('{self.MARK}' = '{quote(mark)}')")


def scan_table(spark: SparkSession, catalog: str, database: str, name: str) -> DataFrame:
    """Choose the catalog and database, resolve ``name`` in them, and go back to the session's own."""
    before = spark.catalog.currentCatalog(), spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentCatalog(catalog)
        spark.catalog.setCurrentDatabase(database)
        return spark.table(name)
    finally:
        spark.catalog.setCurrentCatalog(before[0])
        spark.catalog.setCurrentDatabase(before[1])
