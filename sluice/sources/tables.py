"""Parquet tables by name, as batch DataFrames or as replayable streams.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files). Reads always pass the declared schema, so column pruning and filter
push-down reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Size of a table's files, without reading them."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength()


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read a file or folder as a stream, from the start, oldest file first.

    A folder is read recursively; a single file is read through its parent
    folder with a file-name filter. ``max_files_per_trigger`` bounds the work of
    one micro-batch. Ordered keyed jobs rely on files arriving in order, which
    is how an arrival log is written.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true").load(path)
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", leaf).load(parent or "/")


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), TABLES[name], max_files_per_trigger)
