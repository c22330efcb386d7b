"""Compare a Spark result with DuckDB running reference SQL over the same files."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(col: pd.Series) -> pd.Series:
    if col.dtype == object:
        sample = next((v for v in col if v is not None), None)
        if isinstance(sample, (datetime.date, datetime.datetime)):
            col = pd.to_datetime(col, utc=isinstance(sample, datetime.datetime) and sample.tzinfo is not None)
    if pd.api.types.is_datetime64_any_dtype(col):
        if getattr(col.dt, "tz", None) is not None:
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        return col.astype("datetime64[us]")
    return col


def _plain(v):
    """A comparable form of one cell: None for any missing marker, ints for
    integer-like numbers and booleans, text otherwise."""
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return int(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_plain(x) for x in v])
    return str(v)


def _sortable(col: pd.Series) -> pd.Series:
    """Lists as text, since they can't be sorted by themselves."""
    return col.map(lambda v: _plain(v) if isinstance(v, (list, tuple, np.ndarray)) else v) if col.dtype == object else col


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.apply(_norm).sort_values(keys, key=_sortable).reset_index(drop=True)
    e = expected.apply(_norm).sort_values(keys, key=_sortable).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            assert np.array_equal(np.isnan(xv), np.isnan(yv)), c
            m = ~np.isnan(xv)
            assert np.allclose(xv[m], yv[m], rtol=rel, atol=abs_), (c, xv[m][:5], yv[m][:5])
        else:
            xs, ys = [_plain(v) for v in x], [_plain(v) for v in y]
            bad = [(i, p, q) for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, (c, bad[:5])


def check(spark_df, sql: str, data_dir: str, keys: list[str], **tol) -> pd.DataFrame:
    actual = spark_df.toPandas()
    expected = duck(sql, data_dir)
    assert_frames_match(actual, expected, keys, **tol)
    return actual
