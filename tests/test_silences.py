"""Alerts about silent sensors equal those found by looking at all readings in order."""

import os
import random
import time

import pytest

from sluice.plans import streams
from sluice.schemas import READINGS
from sluice.session import scratch_path
from sluice.streaming.silences import keyed_state_store, silence_alerts

LIMIT, DELAY, PANE = 20, 2, 5


def _write(spark, folder, number, rows):
    path = f"{folder}/sensor_readings.parquet/part{number}"
    spark.createDataFrame(rows, READINGS).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (time.time() - 1000 + number,) * 2)


def _expected(rows):
    """Alerts of readings in time order, as far as the watermark lets them be known."""
    mark = max(ts for _, _, ts, *_ in rows) - DELAY
    found = []
    for sensor in {row[1] for row in rows}:
        heard = sorted({ts for _, key, ts, *_ in rows if key == sensor and ts // PANE * PANE + PANE <= mark})
        for last, following in zip(heard, heard[1:] + [None], strict=True):
            if following is None:
                found += [(sensor, "silent", last + LIMIT, last)] if last + LIMIT + PANE < mark else []
            elif following - last > LIMIT:
                found += [(sensor, "silent", last + LIMIT, last), (sensor, "back", following, last)]
    return sorted(found)


def _alerts(spark, folder, root):
    got = streams.sensor_silence_alerts(spark, folder, LIMIT, root=root, files_per_batch=1)
    return sorted((r.id, r.kind, r.at, r.last_heard) for r in got.selectExpr(
        "id", "kind", "unix_seconds(at) AS at", "unix_seconds(last_heard) AS last_heard").collect())


def test_alerts_across_batches_and_restarts(spark):
    folder = scratch_path(spark, "silences").replace("file:", "")
    rnd = random.Random(8)
    rows, now = [], 1_000
    for seq in range(160):
        now += rnd.choice([0, 1, 1, 2, 7])
        rows.append((seq, rnd.choices("abcdef", [60, 10, 5, 3, 2, 1])[0], now, 1, None))
    for i in range(3):
        _write(spark, folder, i, rows[40 * i:40 * i + 40])
    root = f"{folder}/run"
    assert _alerts(spark, folder, root) == _expected(rows[:120])
    late = (1000, "f", 1_003, 1, None)  # behind the watermark: changes nothing
    _write(spark, folder, 3, [*rows[120:], late])
    found = _alerts(spark, folder, root)
    assert found == _expected(rows)
    assert {kind for _, kind, *_ in found} == {"silent", "back"}


def test_limit_shorter_than_a_pane_is_refused(spark):
    with pytest.raises(ValueError):
        silence_alerts(spark.range(1), PANE - 1)


def test_settings_of_the_state_store_hold_for_its_streams_only(spark):
    counted = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = spark.conf.get(counted, None)
    with keyed_state_store(spark):
        assert spark.conf.get(counted) == "false"
    assert spark.conf.get(counted, None) == before
