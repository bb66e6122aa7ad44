"""Physical plans of batch jobs: no Python on the executors, no funnel into one partition, pruned scans."""

import inspect
import os

import pytest

from sluice.plans import changes, readings, snippets
from tests.reference import data_root

# Single-partition steps that see a bounded number of rows: the ten ranked rows of
# a top-k, and one row per block of arrival order for the stream-wide watermark.
BOUNDED_SINGLE_PARTITION = {"top_sensors_by_readings", "late_reading_audit", "session_watermark_late_audit",
                            "watermark_delay_advice"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    plan = _plan(readings.filtered_window_count_sum(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(vc), IsNotNull(ts), GreaterThanOrEqual(vc,20)]" in plan
    assert "ReadSchema: struct<id:string,ts:bigint,vc:int>" in plan
