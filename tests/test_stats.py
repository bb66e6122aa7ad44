"""Approximate queries stay within their stated error of exact answers computed here with pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from sluice.plans import readings
from tests.reference import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path, pd.read_parquet(os.path.join(path, "sensor_readings.parquet"))


def _rank_ok(sorted_vals, value, q):
    n = len(sorted_vals)
    ranks = np.flatnonzero(sorted_vals == value) + 1
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_distinct_sensors_within_ten_percent(spark, data):
    path, pdf = data
    got = {r.window_start.replace(tzinfo=None): r.distinct_ids
           for r in readings.approx_distinct_sensors_per_minute(spark, path).collect()}
    timed = pdf.dropna(subset=["ts"])
    exact = timed.assign(w=pd.to_datetime((timed.ts // 60) * 60, unit="s")).groupby("w").id.nunique()
    assert len(got) == len(exact)
    for w, n in exact.items():
        assert abs(got[w.to_pydatetime()] - n) <= 0.1 * n


def test_vc_quantiles_rank_bounds(spark, data):
    path, pdf = data
    for r in readings.approx_vc_quantiles(spark, path).collect():
        vals = np.sort(pdf.loc[(pdf.id == r.id) & pdf.vc.notna(), "vc"].to_numpy())
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)


def test_arrival_lag_rank_bounds(spark, data):
    path, pdf = data
    timed = pdf.dropna(subset=["ts"])
    pt = pd.to_datetime(timed.pt, utc=True)
    lag = (pt - pd.Timestamp(0, tz="UTC")).dt.total_seconds() - timed.ts.astype("float64")
    timed = timed.assign(lag=lag.to_numpy())
    for r in readings.arrival_lag_quantiles(spark, path).collect():
        vals = np.sort(timed.loc[timed.id == r.id, "lag"].to_numpy())
        assert r.n == len(vals) and abs(r.max_s - vals[-1]) < 1e-3
        near = np.round(vals, 3)
        assert _rank_ok(near, round(r.p50_s, 3), 0.5) and _rank_ok(near, round(r.p99_s, 3), 0.99)
