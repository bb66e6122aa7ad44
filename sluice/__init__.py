"""sluice: keyed sensor-stream analytics and schema-change processing on Spark.

The library is a set of DataFrame-to-DataFrame functions. Batch tables and
Structured Streaming share the same column expressions; operators that need an
order within a key (running totals, count windows, sessions, changelogs) are
built from skew-safe block prefixes so that one hot key never lands in a single
task.

Subpackages:
    sources    readers for tables, raw lines, CSV files, topics and catalogs
    functions  column expressions (parsing, time, event kinds, DDL, tokens)
    operators  batch operators built from those expressions
    streaming  stream sources, keyed state functions and restartable sinks
    plans      named jobs that take ``(spark, data_dir)`` and return a DataFrame
"""

__version__ = "0.1.0"
