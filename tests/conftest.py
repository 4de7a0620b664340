"""Shared fixtures: one local Spark session and DuckDB views over test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest

TABLES = ["transactions", "tx_lines", "score_requests", "batch_log", "cpu_counters", "runs", "run_metrics"]


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from txfraud.session import builder

    session = (
        builder("txfraud-tests", master="local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txfraud-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each test table registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s)
    return out


def _same(a, b, tol: float) -> bool:
    a_na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_na = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    try:
        if pd.isna(a):
            a_na = True
        if pd.isna(b):
            b_na = True
    except (TypeError, ValueError):
        pass
    if a_na or b_na:
        return a_na and b_na
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return str(a) == str(b) if not isinstance(a, bool) else bool(a) == bool(b)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None, tol=1e-9):
    """Equal columns and rows (as multisets when no key), floats within ``tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    cols = key or list(a.columns)
    a = a.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    bad = []
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _same(x, y, tol):
                bad.append((c, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, f"mismatches (column, row, actual, expected): {bad[:10]}"


def assert_matches_sql(df, sql: str, root: str, key: list[str] | None = None, tol=1e-9):
    """Compare with the rows of ``sql``; a flag per float column tells NaN from null, which pandas does not."""
    from pyspark.sql import functions as F

    floats = [name for name, kind in df.dtypes if kind in ("float", "double")]
    actual = df.withColumns({f"{c} is NaN": F.coalesce(F.isnan(c), F.lit(False)) for c in floats}).toPandas()
    flags = "".join(f', coalesce(isnan("{c}"::DOUBLE), false) AS "{c} is NaN"' for c in floats)
    assert_frames_match(actual, duckdb_frame(f"SELECT *{flags} FROM ({sql})", root), key, tol)
