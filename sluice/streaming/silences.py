"""Alerts about sensors that fall silent, from state that Spark keeps for each sensor.

Readings are first reduced to one row per sensor and pane of event time, so a busy
sensor costs its task a row every few seconds, however much it sends. The watermark
closes panes in order. For each sensor the state store holds the time it was last
heard, with a timer that goes off once the watermark says that it has been silent
too long. A batch reads and writes the state of its own sensors, and of those whose
timer is due, and of no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

PANE_S = 5
ALERTS = "id string, kind string, at timestamp, last_heard timestamp"

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_COUNTED = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which state by key needs.

    It does not count its rows, as that takes a look-up for every row written.
    """
    settings = {_PROVIDER: _ROCKSDB, _COUNTED: "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class _Silences(StatefulProcessor):
    """Turns the panes of a sensor into alerts. Times are whole seconds since 1970."""

    def __init__(self, limit_s: int):
        self.limit_s = limit_s

    def _due(self, last: int) -> int:
        """When the timer of a sensor goes off: the pane in which the limit is passed has been handled by then."""
        return (last + self.limit_s + PANE_S) * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.heard = handle.getValueState("heard", "last long, alerted boolean")

    def _alerts(self, key: tuple, rows: list[tuple[str, int, int]]) -> pd.DataFrame:
        kinds, at, last = zip(*rows, strict=True)
        time = lambda seconds: pd.to_datetime(pd.Series(seconds, dtype="int64"), unit="s")
        return pd.DataFrame({"id": key[0], "kind": kinds, "at": time(at), "last_heard": time(last)})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last, alerted = self.heard.get() if self.heard.exists() else (None, False)
        if last is not None and not alerted:
            self.handle.deleteTimer(self._due(last))
        found = []
        panes = pd.concat(rows).sort_values("first")
        for first, latest in zip(panes["first"].tolist(), panes["last"].tolist(), strict=True):
            if last is not None and first - last > self.limit_s:
                found += [] if alerted else [("silent", last + self.limit_s, last)]
                found.append(("back", first, last))
            last, alerted = latest, False
        self.heard.update((last, False))
        self.handle.registerTimer(self._due(last))
        if found:
            yield self._alerts(key, found)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, _ = self.heard.get()
        self.heard.update((last, True))
        yield self._alerts(key, [("silent", last + self.limit_s, last)])

    def close(self) -> None:
        pass


def silence_alerts(readings: DataFrame, limit_s: int) -> DataFrame:
    """A stream of alerts from a stream of readings (``id``, ``ts``, event time ``rt`` with a watermark).

    A sensor that isn't heard for more than ``limit_s`` seconds gives an alert
    ``silent``, ``at`` the moment the limit was passed, and one ``back`` when it
    reports again. ``last_heard`` is its last reading before the silence. The limit
    is at least PANE_S, since gaps within a pane are not seen. Readings of panes that
    the watermark has closed are dropped.
    """
    if limit_s < PANE_S:
        raise ValueError(f"limit_s must be at least {PANE_S}")
    panes = (readings.groupBy("id", F.window("rt", f"{PANE_S} seconds").alias("pane"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
             .select("id", F.window_time("pane").alias("rt"), "first", "last"))
    return panes.groupBy("id").transformWithStateInPandas(
        statefulProcessor=_Silences(limit_s), outputStructType=ALERTS, outputMode="append", timeMode="EventTime")
