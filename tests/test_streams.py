"""Stream jobs: results independent of batch cuts, restarts resume, late rows dropped, windows flushed."""

import datetime
import os
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.plans import streams
from sluice.schemas import READINGS
from sluice.session import scratch_path
from sluice.sources.tables import stream_files
from sluice.streaming import corrections, sinks, top_list
from sluice.streaming.running import RunningRows
from sluice.streaming.sinks import UpsertLog


def _rows(n=90):
    out = []
    for i in range(n):
        key = "hot" if i % 3 else ("a" if i % 2 else "b")
        vc = None if i % 11 == 0 else (i * 7) % 50
        out.append((i * 10, key, 1000 + i, vc, None))
    return out


def _write_files(spark, folder, rows, per_file):
    """Write rows in arrival order, one file per slice, oldest first."""
    base = time.time() - 1000
    for i in range(0, len(rows), per_file):
        path = f"{folder}/part{rows[i][0]:05d}"
        spark.createDataFrame(rows[i:i + per_file], READINGS).coalesce(1).write.parquet(path)
        stamp = base + rows[i][0]
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def _local(path):
    return path.replace("file:", "")


@pytest.fixture()
def folder(spark):
    return _local(scratch_path(spark, "stream-test"))


def _collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("rows_per_block", [7, None])
@pytest.mark.parametrize("per_file", [9, 90])
def test_running_rows_independent_of_batch_cuts_and_blocks(spark, folder, per_file, rows_per_block):
    rows = _rows()
    _write_files(spark, f"{folder}/in", rows, per_file)
    values = ["n", "total", "known", "frame_sum", "frame_count"]
    table = RunningRows(f"{folder}/out", "id", ["seq"], F.col("vc"), lambda df: df.select("seq", *values),
                        "seq long, " + ", ".join(f"{v} long" for v in values), preceding=2, rows_per_block=rows_per_block)
    got = table.follow(stream_files(spark, f"{folder}/in", READINGS, max_files_per_trigger=2))
    want, seen = [], {}
    for seq, key, _, vc, _ in rows:
        past = seen.setdefault(key, [])
        past.append(vc)
        known, frame = [v for v in past if v is not None], [v for v in past[-3:] if v is not None]
        want.append((seq, len(past), sum(known), len(known), sum(frame) if frame else None, len(past[-3:])))
    assert _collect(got, ["seq", *values]) == want


def test_values_are_gathered_for_the_last_row_of_a_key_alone(spark):
    table = RunningRows("unused", "id", ["seq"], F.col("vc"), lambda df: df, "id string", preceding=2)
    framed = table._framed(spark.createDataFrame([("a", n, n * 10) for n in range(1, 6)] + [("b", 1, None)], "id string, n long, _v long"))
    gathered = framed.where("recent IS NOT NULL").select("id", "n", F.col("recent.v").alias("v"), "frame_sum", "frame_count")
    assert sorted(map(tuple, gathered.collect())) == [("a", 5, [30, 40, 50], 120, 3), ("b", 1, [None], None, 1)]


def test_a_repeated_batch_replaces_itself(spark, folder):
    table = RunningRows(f"{folder}/out", "id", ["seq"], F.col("vc"), lambda df: df.select("seq", "total"),
                        "seq long, total long")
    one, two = (spark.createDataFrame(part, READINGS) for part in (_rows(6)[:3], _rows(6)[3:]))
    for batch_id, batch in enumerate([one, two]):
        table.write(batch, batch_id)
    want = _collect(table.read(spark), ["seq", "total"])
    table.write(two, 1)
    assert _collect(table.read(spark), ["seq", "total"]) == want and len(want) == 6


def test_rows_are_kept_without_helper_columns(spark, folder):
    kept = []
    table = RunningRows(f"{folder}/out", "id", ["seq"], F.col("vc"), lambda df: kept.append(set(df.columns)) or df.select("seq", "known", "total"),
                        "seq long, known long, total long")
    for batch_id, rows in enumerate([[(1, None, 1, None, None), (2, "", 1, 5, None)], [(3, None, 1, 7, None), (4, "", 1, None, None)]]):
        table.write(spark.createDataFrame(rows, "seq long, id string, ts long, vc int, pt timestamp"), batch_id)
    assert _collect(table.read(spark), ["seq", "known", "total"]) == [(1, 0, 0), (2, 1, 5), (3, 1, 7), (4, 1, 5)]
    assert not any(columns & {"_pos", "_one", "_is", "recent"} for columns in kept)


def test_state_of_a_batch_is_that_of_its_keys(spark, folder, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 3)
    table = RunningRows(f"{folder}/out", "id", ["seq"], F.col("vc"), lambda df: df.select("seq", "id", "total"), "seq long, id string, total long")
    table.write(spark.range(5000).selectExpr("id AS seq", "CAST(id AS string) AS id", "1L AS ts", "1 AS vc", "NULL AS pt"), 0)
    for batch_id in range(1, 6):
        table.write(spark.createDataFrame([(5000 + batch_id, "7", 1, 10, None), (6000, None, 1, 1, None)], READINGS), batch_id)
    carried = [spark.read.parquet(f"{folder}/out/carry/log/_batch={i}").count() for i in range(6)]
    assert carried == [5000, 2, 2, 2, 2, 2]
    assert _collect(table.read(spark).where("id = '7' AND seq > 5000"), ["total"]) == [(11,), (21,), (31,), (41,), (51,)]


def test_late_rows_dropped_and_open_windows_go_on(spark, folder):
    table = f"{folder}/sensor_readings.parquet"
    read = lambda: sorted((r.window_start.second, r.ct) for r in streams.event_time_window_counts(
        spark, folder, root=f"{folder}/root", files_per_batch=1).collect())
    _write_files(spark, table, [(i, "k", ts, 1, None) for i, ts in enumerate([1, 7, 2, 3, 20])], 1)
    assert read() == [(0, 2), (5, 1), (20, 1)]
    _write_files(spark, table, [(9, "k", 21, 1, None)], 1)
    assert read() == [(0, 2), (5, 1), (20, 2)]


@pytest.mark.parametrize("block, blocks, per_file", [(1000, 1000, 400), (7, 3, 90)])
def test_top_list_after_every_reading(spark, folder, monkeypatch, block, blocks, per_file):
    monkeypatch.setattr(top_list, "BLOCK", block)
    monkeypatch.setattr(top_list, "BLOCKS", blocks)
    rnd = random.Random(block)
    # Polled in turn at first, which gives many ties, then at random.
    ids = [f"s{i % 15}" for i in range(60)] + [f"s{int(rnd.expovariate(0.2))}" for _ in range(340)]
    _write_files(spark, f"{folder}/in", [(i * 3, key, 1, 1, None) for i, key in enumerate(ids)], per_file)
    found = top_list.TopList(f"{folder}/top", 4).follow(stream_files(spark, f"{folder}/in", READINGS, 1).select("seq", "id"))
    counts, before, want = Counter(), set(), []
    for i, key in enumerate(ids):
        counts[key] += 1
        after = {(rank, *e) for rank, e in enumerate(sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:4], 1)}
        want += [(i * 3, False, *row) for row in before - after] + [(i * 3, True, *row) for row in after - before]
        before = after
    assert _collect(found, found.columns) == sorted(want)


def test_only_readings_of_keys_near_the_top_are_put_in_order(spark, folder, monkeypatch):
    sizes, in_order = [], top_list.with_position
    monkeypatch.setattr(top_list, "with_position", lambda df, *rest: sizes.append(df.count()) or in_order(df, *rest))
    busy = "IF(id % 3 = 0, IF(id % 2 = 0, 'a', 'b'), CONCAT('s', id))"
    table = top_list.TopList(f"{folder}/top", 2)
    table.write(spark.range(3000).selectExpr("id AS seq", f"{busy} AS id"), 0)
    assert 1000 <= max(sizes) < 1200
    last = table.read(spark).where("is_add").groupBy("rank_no").agg(F.max_by(F.struct("id", "readings"), "seq").alias("e"))
    assert _collect(last.select("rank_no", "e.*"), ["rank_no", "id", "readings"]) == [(1, "a", 500), (2, "b", 500)]


@pytest.mark.parametrize("per_file", [120, 400])
def test_window_counts_are_corrected_by_late_readings(spark, folder, per_file):
    rnd = random.Random(per_file)
    rows = [(i * 2, rnd.choice("aab"), None if i % 50 == 7 else 1000 + i // 6 - rnd.choice([0, 0, 1, 3, rnd.randrange(40)]), 1, None) for i in range(400)]
    _write_files(spark, f"{folder}/sensor_readings.parquet", rows, per_file)
    newest, counts, want = None, {}, []
    for seq, key, ts, *_ in rows:
        if ts is None:
            continue
        window = counts.setdefault((key, ts // 5 * 5), {"ct": 0, "late": 0, "closed": False})
        window["ct"] += 1
        if newest is not None and ts // 5 * 5 + 5 <= newest - 2:
            window["late"], window["closed"] = window["late"] + 1, True
            want.append((key, ts // 5 * 5, window["late"], seq, window["ct"]))
        newest = ts if newest is None else max(newest, ts)
        for (other, start), w in counts.items():
            if not w["closed"] and start + 5 <= newest - 2:
                w["closed"] = True
                want.append((other, start, 0, seq, w["ct"]))
    want += [(key, start, 0, None, w["ct"]) for (key, start), w in counts.items() if not w["closed"]]
    found = streams.late_window_corrections(spark, folder, files_per_batch=1).withColumn("window_start", F.unix_seconds("window_start"))
    assert _collect(found, found.columns) == sorted(want) and any(r[2] > 1 for r in want)


def test_window_corrections_order_event_times_and_late_readings_only(spark, folder, monkeypatch):
    sizes = []
    for name in ("running_totals", "with_position"):
        monkeypatch.setattr(corrections, name, lambda df, *rest, in_order=getattr(corrections, name), **options:
                            sizes.append(df.count()) or in_order(df, *rest, **options))
    table = corrections.WindowCorrections(f"{folder}/windows")
    table.write(spark.range(3000).selectExpr("id AS seq", "CONCAT('s', id % 7) AS id", "IF(id % 300 = 299, 0, id DIV 100) AS ts"), 0)
    assert 0 < max(sizes) < 100
    last = table.read(spark).groupBy("id", "window_start").agg(F.max("ct").alias("ct"))
    assert last.agg(F.sum("ct")).first()[0] == 3000


READING_STREAMS = ["late_window_corrections", "top_sensors_changelog", "running_sum_upsert", "event_time_window_counts", "session_watermark_stream", "readings_count_changelog",
                   "tumble_count_stream", "hop_count_stream", "over_running_stream", "over_rows_stream", "insert_select_filtered", "proc_time_tumble_stream"]


@pytest.mark.parametrize("job", READING_STREAMS)
def test_a_stopped_stream_goes_on_with_later_files(spark, folder, job):
    # The busy key is the sensor that the filtering stream selects.
    rows = [(r[0], r[1].replace("hot", streams.DEFAULT_SENSOR), *r[2:4], datetime.datetime(2026, 1, 1) + datetime.timedelta(seconds=i)) for i, r in enumerate(_rows(60))]
    run = lambda root: getattr(streams, job)(spark, folder, root=f"{folder}/{root}")
    _write_files(spark, f"{folder}/sensor_readings.parquet", rows[:30], 10)
    run("resumed").count()
    _write_files(spark, f"{folder}/sensor_readings.parquet", rows[30:], 10)
    resumed, whole = run("resumed"), run("whole")
    assert _collect(resumed, resumed.columns) == _collect(whole, resumed.columns) != []


def test_upsert_log_replay_is_idempotent(spark, folder):
    schema = "id string, ct long"
    table = UpsertLog(f"{folder}/t", ["id"], spark.createDataFrame([], schema).schema)
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    table.write(spark.createDataFrame([("a", 2)], schema), 1)
    table.write(spark.createDataFrame([("a", 2)], schema), 1)
    assert _collect(table.current(spark), ["id", "ct"]) == [("a", 2), ("b", 1)]


@pytest.mark.parametrize("order", [None, "ct"])
def test_readers_see_no_difference_after_a_fold(spark, folder, order):
    schema = spark.createDataFrame([], "id string, ct long").schema
    often, never = (UpsertLog(f"{folder}/{n}", ["id"], schema, order, fold_every=n) for n in (2, 100))
    rnd = random.Random(3)
    for batch_id in range(5):
        batch = spark.createDataFrame([(key, rnd.randrange(100)) for key in "abcdef" if rnd.random() < 0.6] + [(None, batch_id)], schema)
        for table in (often, never):
            table.write(batch, batch_id)
        assert sorted(map(str, often.current(spark).collect())) == sorted(map(str, never.current(spark).collect()))
        some = spark.createDataFrame([("a",), (None,)], "id string")
        assert sorted(map(str, often.lookup(some, batch_id).collect())) == sorted(map(str, never.lookup(some, batch_id).collect()))
    assert len(os.listdir(f"{folder}/2/folds")) == 2


def test_tables_of_two_folders_stay_apart(spark, folder):
    database = spark.catalog.currentDatabase()
    for name, n in (("one", 3), ("two", 5)):
        spark.createDataFrame(_rows(n), READINGS).write.parquet(f"{folder}/{name}/sensor_readings.parquet")
    scans = [streams.catalog_table_scan(spark, f"{folder}/{name}") for name in ("one", "two", "one")]
    assert [df.count() for df in scans] == [3, 5, 3]
    assert spark.catalog.currentDatabase() == database
