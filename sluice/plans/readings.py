"""Batch jobs over the sensor readings table (``seq, id, ts, vc, pt``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timing import event_time
from sluice.operators import relational as R
from sluice.operators import sequence as S
from sluice.operators import episodes, levels, stats, windows
from sluice.operators.clocks import clock_drift
from sluice.operators.lateness import delay_advice, late_readings
from sluice.operators.session_lateness import late_session_readings
from sluice.sources.tables import read_table

DEFAULT_SENSOR = "hub-east-01"
READINGS_VIEW = "readings"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _rt() -> F.Column:
    return event_time(F.col("ts"))


def _sum_vc() -> F.Column:
    return F.sum("vc").cast("bigint").alias("sum_vc")


def filtered_window_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``vc >= 20``, counted and summed per sensor in 5 s event-time windows."""
    kept = R.filter_ge(_readings(spark, data_dir), "vc", 20)
    return windows.tumble(kept, ["id"], _rt(), 5, [F.count(F.lit(1)).alias("ct"), _sum_vc()])


def tumble_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 5 s tumbling event-time windows, with the sum of ``vc``."""
    return windows.tumble(_readings(spark, data_dir), ["id"], _rt(), 5, [F.count("id").alias("ct"), _sum_vc()])


def tumble_proc_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 5 s tumbling windows of arrival time ``pt``."""
    return windows.tumble(_readings(spark, data_dir), ["id"], F.col("pt"), 5, [F.count(F.lit(1)).alias("ct")])


def hop_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 5 s event-time windows starting every 2 s."""
    return windows.hop(_readings(spark, data_dir), ["id"], _rt(), 5, 2, [F.count("id").alias("ct"), _sum_vc()])


def hop_proc_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 5 s arrival-time windows starting every 2 s."""
    return windows.hop(_readings(spark, data_dir), ["id"], F.col("pt"), 5, 2, [F.count(F.lit(1)).alias("ct")])


# Arrival-time tumbling counts with the window start, in SQL over the ``readings`` view.
TUMBLE_SQL_START = """
SELECT id, window.start AS window_start, count(id) AS ct
FROM readings
GROUP BY id, window(pt, '5 seconds')
"""

# Arrival-time sliding counts (6 s windows every 2 s) with the window start, in SQL. Every third
# window starts where one has ended, so three series of windows side by side give all of them,
# and a task holds the groups of one series only.
HOP_SQL_START = """
SELECT id, w.start AS window_start, count(id) AS ct
FROM (SELECT id, window(pt, '6 seconds', '6 seconds', '0 seconds') AS w FROM readings
      UNION ALL SELECT id, window(pt, '6 seconds', '6 seconds', '2 seconds') AS w FROM readings
      UNION ALL SELECT id, window(pt, '6 seconds', '6 seconds', '4 seconds') AS w FROM readings)
GROUP BY id, w.start
"""


def tumble_sql_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over a named view: per sensor and 5 s arrival-time window, its start and count."""
    _readings(spark, data_dir).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(TUMBLE_SQL_START)


def hop_sql_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over a named view: per sensor and 6 s arrival-time window every 2 s, its start and count."""
    _readings(spark, data_dir).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(HOP_SQL_START)


def session_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, event-time sessions closed by a gap of more than 5 s, with their counts."""
    return windows.sessions(_readings(spark, data_dir), ["id"], _rt(), 5,
                            [F.count(F.lit(1)).alias("ct")], tiebreak=["seq"])


def session_proc_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, arrival-time sessions closed by a gap of more than 5 s, with their counts."""
    return windows.sessions(_readings(spark, data_dir), ["id"], F.col("pt"), 5,
                            [F.count(F.lit(1)).alias("ct")], tiebreak=["seq"])


def session_stats_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: number of 5 s-gap event-time sessions, the longest in seconds, readings per session."""
    timed = _readings(spark, data_dir).where(F.col("ts").isNotNull())
    numbered = S.gap_sessions(timed, ["id"], "ts", 5, tiebreak=["seq"])
    per_session = numbered.groupBy("id", "session_no").agg(
        F.count(F.lit(1)).alias("n"), (F.max("ts") - F.min("ts")).alias("span"))
    return per_session.groupBy("id").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("span").cast("bigint").alias("longest_s"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("avg_readings"))


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and one-minute event-time window: count, min, max and mean ``vc``."""
    out = windows.tumble(_readings(spark, data_dir), ["id"], _rt(), 60, [
        F.count(F.lit(1)).alias("ct"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
        F.avg("vc").alias("avg_vc")])
    return out.drop("window_end")


def sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: rows, non-null ``ts`` count, and sum, min and max of ``vc``."""
    return R.key_totals(_readings(spark, data_dir))


def top_sensors_by_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sensors with the most readings, ranked; ties by id."""
    return R.top_k_by_count(_readings(spark, data_dir), "id", 10)


def dedup_redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each distinct ``(id, ts, vc)``; redelivered copies are dropped."""
    return R.first_of_each(_readings(spark, data_dir), ["id", "ts", "vc"], "seq")


def approx_distinct_sensors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct sensors reporting in each one-minute event-time window."""
    out = windows.tumble(_readings(spark, data_dir), [], _rt(), 60,
                         [stats.approx_distinct("id").cast("double").alias("distinct_ids")])
    return out.drop("window_end")


def approx_vc_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: count of non-null ``vc`` and its approximate median and 95th percentile."""
    out = stats.approx_quantiles(_readings(spark, data_dir), ["id"], F.col("vc"), [0.5, 0.95], ["p50", "p95"])
    return out.drop("_max")


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: arrival lag (``pt`` minus event time) median, 99th percentile and maximum, in seconds."""
    readings = _readings(spark, data_dir).where(F.col("ts").isNotNull())
    lag = ((F.unix_micros("pt") - F.col("ts") * 1_000_000) / 1_000_000).cast("double")
    out = stats.approx_quantiles(readings, ["id"], lag, [0.5, 0.99], ["p50_s", "p99_s"])
    return out.withColumnRenamed("_max", "max_s")


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a 2 s watermark would drop from 5 s event-time windows, in arrival order."""
    return late_readings(_readings(spark, data_dir), delay_s=2, window_s=5)


def session_watermark_late_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a 2 s watermark would drop from 5 s-gap event-time sessions, in arrival order."""
    return late_session_readings(_readings(spark, data_dir), delay_s=2, gap_s=5)


def watermark_delay_advice(spark: SparkSession, data_dir: str, percent: int = 99) -> DataFrame:
    """Per sensor, the smallest watermark delay that would have kept ``percent`` of its readings on time."""
    return delay_advice(_readings(spark, data_dir), percent)


def high_level_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, unbroken runs of readings of 20 or more in event time, with duration and peak."""
    return episodes.high_level_episodes(_readings(spark, data_dir))


def worst_hour_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the event-time hour on a 5 s grid with the most readings of 20 or more."""
    return levels.worst_window(_readings(spark, data_dir))


def time_weighted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level per sensor and minute, each reading weighted by the time until the next one."""
    return levels.time_weighted_means(_readings(spark, data_dir))


def sensor_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset and drift of each sensor's clock against arrival time, apart from delays of delivery."""
    return clock_drift(_readings(spark, data_dir))


def time_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with event time ``rt`` from ``ts`` in epoch seconds."""
    return _readings(spark, data_dir).select("seq", "id", "ts", "vc", _rt().alias("rt"))


def filter_eq(spark: SparkSession, data_dir: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """Readings of one sensor, compared exactly."""
    return R.filter_eq(_readings(spark, data_dir), "id", sensor).select("seq", "id", "ts", "vc")


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as ``seq, id, level``."""
    return R.project(_readings(spark, data_dir), {"seq": "seq", "id": "id", "level": "vc"})


def tumble_count(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Per sensor, every complete group of ``size`` consecutive readings in arrival order."""
    ranked = S.with_position(_readings(spark, data_dir), ["id"], ["seq"])
    groups = ranked.groupBy("id", F.floor((F.col("rn") - 1) / size).cast("bigint").alias("group_no")).agg(
        F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("ct"), _sum_vc())
    return groups.where(F.col("ct") == size)


def hop_count(spark: SparkSession, data_dir: str, size: int = 5, every: int = 2) -> DataFrame:
    """Per sensor, at every ``every``-th reading, aggregates over it and the ``size - 1`` before it."""
    ranked = S.with_position(_readings(spark, data_dir), ["id"], ["seq"])
    framed = S.frame_aggregates(ranked, ["id"], "rn", size - 1, {"ct": F.count(F.lit(1)), "sum_vc": F.sum("vc")})
    return framed.where(F.col("rn") % every == 0).select(
        "id", F.col("seq").alias("end_seq"), "ct", F.col("sum_vc").cast("bigint").alias("sum_vc"))


def over_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the running sum of its sensor's ``vc`` in arrival order."""
    running = S.running_totals(_readings(spark, data_dir), ["id"], ["seq"], {
        "_s": ("sum", F.col("vc").cast("long")), "_nn": ("sum", F.col("vc").isNotNull().cast("long"))})
    return running.select("seq", "id", "vc", F.when(F.col("_nn") > 0, F.col("_s")).cast("bigint").alias("run_sum"))


def over_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the sum of ``vc`` over it and its sensor's two previous readings."""
    ranked = S.with_position(_readings(spark, data_dir), ["id"], ["seq"])
    framed = S.frame_aggregates(ranked, ["id"], "rn", 2, {"sum3": F.sum("vc")})
    return framed.select("seq", "id", "vc", F.col("sum3").cast("bigint").alias("sum3"))


# Sum and count over one named three-row frame. ``_bk`` buckets each sensor's
# positions so that a frame never needs the whole sensor in one task.
OVER_NAMED_MULTI = """
SELECT seq, id, vc, CAST(sum(vc) OVER w AS BIGINT) AS sum3, count(id) OVER w AS cnt3, _halo
FROM positioned_readings
WINDOW w AS (PARTITION BY id, _bk ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def over_named_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL with one named window: sum of ``vc`` and count of readings over each reading and the two before it."""
    ranked = S.with_position(_readings(spark, data_dir), ["id"], ["seq"])
    S.frame_buckets(ranked, "rn", 2).createOrReplaceTempView("positioned_readings")
    return spark.sql(OVER_NAMED_MULTI).where(~F.col("_halo")).drop("_halo")


# Reference statements of the results above, for DuckDB over the same tables
# (views named after the tables). Window bounds are UTC timestamps.

FILTERED_WINDOW_COUNT_SUM_DUCKDB = """
SELECT id, make_timestamp(CAST(floor(ts / 5) * 5 AS BIGINT) * 1000000) AS window_start,
       make_timestamp((CAST(floor(ts / 5) * 5 AS BIGINT) + 5) * 1000000) AS window_end,
       count(*) AS ct, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM sensor_readings WHERE vc >= 20 AND ts IS NOT NULL
GROUP BY id, CAST(floor(ts / 5) * 5 AS BIGINT)
"""

TUMBLE_EVENT_TIME_DUCKDB = """
SELECT id, make_timestamp(CAST(floor(ts / 5) * 5 AS BIGINT) * 1000000) AS window_start,
       make_timestamp((CAST(floor(ts / 5) * 5 AS BIGINT) + 5) * 1000000) AS window_end,
       count(id) AS ct, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY id, CAST(floor(ts / 5) * 5 AS BIGINT)
"""

TUMBLE_PROC_TIME_DUCKDB = """
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, count(*) AS ct
FROM (SELECT id, CAST(floor(epoch_us(pt) / 5000000) AS BIGINT) * 5000000 AS s FROM sensor_readings)
GROUP BY id, s
"""

TUMBLE_SQL_START_DUCKDB = """
SELECT id, make_timestamp(s) AS window_start, count(id) AS ct
FROM (SELECT id, CAST(floor(epoch_us(pt) / 5000000) AS BIGINT) * 5000000 AS s FROM sensor_readings)
GROUP BY id, s
"""

HOP_EVENT_TIME_DUCKDB = """
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       count(id) AS ct, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM (SELECT id, vc, ts, CAST(floor(ts / 2) * 2 AS BIGINT) - 2 * k AS s
      FROM sensor_readings, range(3) AS g(k) WHERE ts IS NOT NULL)
WHERE ts < s + 5
GROUP BY id, s
"""

HOP_PROC_TIME_DUCKDB = """
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, count(*) AS ct
FROM (SELECT id, epoch_us(pt) AS t, CAST(floor(epoch_us(pt) / 2000000) AS BIGINT) * 2000000 - 2000000 * k AS s
      FROM sensor_readings, range(3) AS g(k))
WHERE t < s + 5000000
GROUP BY id, s
"""

HOP_SQL_START_DUCKDB = """
SELECT id, make_timestamp(s) AS window_start, count(id) AS ct
FROM (SELECT id, epoch_us(pt) AS t, CAST(floor(epoch_us(pt) / 2000000) AS BIGINT) * 2000000 - 2000000 * k AS s
      FROM sensor_readings, range(3) AS g(k))
WHERE t < s + 6000000
GROUP BY id, s
"""

SESSION_EVENT_TIME_DUCKDB = """
SELECT id, make_timestamp(min(ts) * 1000000) AS window_start, make_timestamp((max(ts) + 5) * 1000000) AS window_end,
       count(*) AS ct
FROM (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT id, ts, seq, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 5
                                     THEN 0 ELSE 1 END AS brk
            FROM sensor_readings WHERE ts IS NOT NULL))
GROUP BY id, sid
"""

SESSION_PROC_TIME_DUCKDB = """
SELECT id, make_timestamp(min(t)) AS window_start, make_timestamp(max(t) + 5000000) AS window_end, count(*) AS ct
FROM (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT id, epoch_us(pt) AS t, seq,
                   CASE WHEN epoch_us(pt) - lag(epoch_us(pt)) OVER (PARTITION BY id ORDER BY epoch_us(pt), seq)
                             <= 5000000 THEN 0 ELSE 1 END AS brk
            FROM sensor_readings))
GROUP BY id, sid
"""

SESSION_STATS_BY_SENSOR_DUCKDB = """
SELECT id, count(*) AS sessions, max(span) AS longest_s, CAST(sum(n) AS DOUBLE) / count(*) AS avg_readings
FROM (SELECT id, sid, count(*) AS n, max(ts) - min(ts) AS span
      FROM (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid
            FROM (SELECT id, ts, seq, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 5
                                           THEN 0 ELSE 1 END AS brk
                  FROM sensor_readings WHERE ts IS NOT NULL))
      GROUP BY id, sid)
GROUP BY id
"""

MINUTE_ROLLUP_DUCKDB = """
SELECT id, make_timestamp(CAST(floor(ts / 60) * 60 AS BIGINT) * 1000000) AS window_start, count(*) AS ct,
       min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM sensor_readings WHERE ts IS NOT NULL
GROUP BY id, CAST(floor(ts / 60) * 60 AS BIGINT)
"""

SENSOR_TOTALS_DUCKDB = """
SELECT id, count(*) AS readings, count(ts) AS ct_ts, CAST(sum(vc) AS BIGINT) AS sum_vc,
       min(vc) AS min_vc, max(vc) AS max_vc
FROM sensor_readings GROUP BY id
"""

TOP_SENSORS_BY_READINGS_DUCKDB = """
SELECT CAST(row_number() OVER (ORDER BY readings DESC, id) AS INTEGER) AS rank_no, id, readings
FROM (SELECT id, count(*) AS readings FROM sensor_readings GROUP BY id)
ORDER BY readings DESC, id LIMIT 10
"""

DEDUP_REDELIVERED_READINGS_DUCKDB = """
SELECT seq, id, ts, vc, pt
FROM (SELECT *, row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) AS rn FROM sensor_readings)
WHERE rn = 1
"""

LATE_READING_AUDIT_DUCKDB = """
SELECT seq, id, ts, make_timestamp(CAST(floor(ts / 5) * 5 AS BIGINT) * 1000000) AS window_start,
       CAST(wm - ts AS BIGINT) AS lag_s
FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
      FROM sensor_readings WHERE ts IS NOT NULL)
WHERE wm IS NOT NULL AND CAST(floor(ts / 5) * 5 AS BIGINT) + 5 <= wm
"""

WATERMARK_DELAY_ADVICE_DUCKDB = """
WITH before AS (SELECT id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
                FROM sensor_readings WHERE ts IS NOT NULL),
lags AS (SELECT id, greatest(coalesce(m - ts, 0), 0) AS lag_s FROM before),
ranked AS (SELECT id, lag_s, count(*) OVER (PARTITION BY id) AS n,
                  count(*) OVER (PARTITION BY id ORDER BY lag_s RANGE UNBOUNDED PRECEDING) AS kept FROM lags)
SELECT id, n, min(lag_s) AS delay_s, min(kept) AS kept FROM ranked WHERE 100 * kept >= 99 * n GROUP BY id, n
"""

HIGH_LEVEL_EPISODES_DUCKDB = """
WITH s AS (SELECT id, ts, max(vc) AS vc FROM sensor_readings
           WHERE ts IS NOT NULL AND vc IS NOT NULL AND vc NOT IN (-1, 65535) GROUP BY id, ts),
r AS (SELECT *, count(*) FILTER (vc < 20) OVER (PARTITION BY id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run,
             max(ts) OVER (PARTITION BY id) AS final_ts FROM s)
SELECT id, make_timestamp(min(ts) * 1000000) AS start_time, make_timestamp(max(ts) * 1000000) AS end_time,
       count(*) AS ct, max(vc) AS peak, make_timestamp(arg_max(ts, vc * 100000000000 - ts) * 1000000) AS peak_time,
       max(ts) = max(final_ts) AS is_open
FROM r WHERE vc >= 20 GROUP BY id, run
"""

TIME_EVENT_DUCKDB = """
SELECT seq, id, ts, vc, make_timestamp(ts * 1000000) AS rt FROM sensor_readings
"""

FILTER_EQ_DUCKDB = """
SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 'hub-east-01'
"""

PROJECT_DUCKDB = """
SELECT seq, id, vc AS level FROM sensor_readings
"""

TUMBLE_COUNT_DUCKDB = """
SELECT id, CAST((rn - 1) // 5 AS BIGINT) AS group_no, max(seq) AS last_seq, count(*) AS ct,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings)
GROUP BY id, (rn - 1) // 5
HAVING count(*) = 5
"""

HOP_COUNT_DUCKDB = """
SELECT id, seq AS end_seq, ct, sum_vc
FROM (SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
             count(*) OVER w AS ct, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc
      FROM sensor_readings
      WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
WHERE rn % 2 = 0
"""

OVER_RUNNING_DUCKDB = """
SELECT seq, id, vc, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS run_sum
FROM sensor_readings
"""

OVER_ROWS_DUCKDB = """
SELECT seq, id, vc,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS sum3
FROM sensor_readings
"""

OVER_NAMED_MULTI_DUCKDB = """
SELECT seq, id, vc, CAST(sum(vc) OVER w AS BIGINT) AS sum3, count(id) OVER w AS cnt3
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

_LEVELS_DUCKDB = """
WITH levels AS (SELECT id, ts, max(vc) AS vc FROM sensor_readings
                WHERE ts BETWEEN 0 AND 253402300000 AND vc IS NOT NULL AND vc NOT IN (-1, 65535) GROUP BY id, ts)
"""

WORST_HOUR_BY_SENSOR_DUCKDB = _LEVELS_DUCKDB + """,
windows AS (SELECT id, vc, unnest(range((ts - 3600) // 5 * 5 + 5, ts // 5 * 5 + 1, 5)) AS w FROM levels WHERE vc >= 20),
counts AS (SELECT id, w, count(*) AS ct, CAST(sum(vc) AS BIGINT) AS sum_vc FROM windows GROUP BY id, w)
SELECT DISTINCT ON (id) id, make_timestamp(w * 1000000) AS window_start, ct, sum_vc FROM counts ORDER BY id, ct DESC, w
"""

TIME_WEIGHTED_LEVELS_DUCKDB = _LEVELS_DUCKDB + """,
held AS (SELECT id, ts, vc, least(coalesce(lead(ts) OVER (PARTITION BY id ORDER BY ts), ts + 300), ts + 300) AS e FROM levels),
parts AS (SELECT id, vc, w, least(e, w + 60) - greatest(ts, w) AS s
          FROM (SELECT *, unnest(range(ts // 60 * 60, e, 60)) AS w FROM held))
SELECT id, make_timestamp(w * 1000000) AS window_start, CAST(sum(s) AS BIGINT) AS covered_s, sum(s * vc) / sum(s) AS mean_vc
FROM parts GROUP BY id, w
"""
