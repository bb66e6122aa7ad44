"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    """Folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _cell(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return _cell(v.item(), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_cell(x, digits) for x in seq)
    if isinstance(v, bool):
        return v
    return v


def rows_of(frame: pd.DataFrame, columns: list[str], digits: int = 6) -> Counter:
    out: Counter = Counter()
    for rec in frame[columns].itertuples(index=False, name=None):
        out[tuple(_cell(None if (isinstance(x, float) and math.isnan(x)) else (None if x is pd.NaT else x), digits)
                  for x in rec)] += 1
    return out


def spark_rows(df, digits: int = 6) -> tuple[list[str], Counter]:
    rows = df.collect()
    cols = df.columns
    out: Counter = Counter()
    for r in rows:
        out[tuple(_cell(r[c], digits) for c in cols)] += 1
    return cols, out


def compare(df, sql: str, data_dir: str, digits: int = 6) -> tuple[int, int, list]:
    """Return (spark rows, reference rows, examples of differing rows)."""
    cols, got = spark_rows(df, digits)
    ref = duckdb_frame(sql, data_dir)
    missing = [c for c in cols if c not in ref.columns]
    assert not missing, f"reference lacks columns {missing}"
    want = rows_of(ref, cols, digits)
    diff = list(((got - want) + (want - got)).items())[:5]
    only_got = list((got - want).items())[:3]
    only_want = list((want - got).items())[:3]
    return sum(got.values()), sum(want.values()), ([("spark", r) for r in only_got] + [("ref", r) for r in only_want]) if diff else []
