"""Declared schemas of the tables the jobs read and write.

Schemas are always passed explicitly; nothing is inferred from data.
"""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("pt", T.TimestampType()),
])

LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CHANGE_EVENTS = T.StructType([
    T.StructField("lsn", T.LongType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(T.StringType())),
    T.StructField("row_kind", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

SNIPPETS = T.StructType([
    T.StructField("snippet_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

# A reading as carried in text and topic payloads: id, event time in seconds, level.
READING_FIELDS = "id string, ts bigint, vc int"

TABLES = {
    "sensor_readings": READINGS,
    "sensor_lines": LINES,
    "topic_records": TOPIC_RECORDS,
    "change_events": CHANGE_EVENTS,
    "source_snippets": SNIPPETS,
}
