"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The tables live below ``$TEST_DATA_DIR`` (folders ``sf0.001``, ``sf0.01``,
``sf0.1`` and, when present, ``odd`` with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import datetime
import os

import duckdb
import pandas as pd
import pytest

from keyfold.session import build_session

TABLES = ["sources", "readings", "text_lines", "param_updates", "int_pairs"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def scale_dirs() -> list[str]:
    """The small scale plus the odd-rows copy when it exists."""
    dirs = [data_dir("sf0.001")]
    if os.path.isdir(data_dir("odd")):
        dirs.append(data_dir("odd"))
    return dirs


@pytest.fixture(scope="session")
def spark():
    session = build_session("keyfold-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_query(sql: str, directory: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    return con.execute(sql).df()


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.notna().any() and isinstance(s.dropna().iloc[0], datetime.date):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(int(e) if e is not None else None for e in v)
                           if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, str)
                           else v)
    return out


def _align_integers(a: pd.DataFrame, e: pd.DataFrame):
    """Nullable integers come out of Spark as floats; compare them as integers."""
    a, e = a.copy(), e.copy()
    for c in a.columns:
        fa, fe = pd.api.types.is_float_dtype(a[c]), pd.api.types.is_float_dtype(e[c])
        ia, ie = pd.api.types.is_integer_dtype(a[c]), pd.api.types.is_integer_dtype(e[c])
        if fa and ie:
            a[c] = a[c].astype("Int64")
        elif fe and ia:
            e[c] = e[c].astype("Int64")
        elif fa and fe and a[c].isna().all() and e[c].isna().all():
            continue
    return a, e


def assert_frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9):
    """Equal as multisets of rows (order ignored); floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual, expected = _align_integers(actual, expected)
    a = _normalize(actual)
    e = _normalize(expected)
    cols = list(a.columns)
    exact = [c for c in cols if not (pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c]))]
    by = exact or cols
    a = a.sort_values(by, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    e = e.sort_values(by, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in cols:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c]):
            diff = (a[c].astype(float) - e[c].astype(float)).abs()
            both_null = a[c].isna() & e[c].isna()
            assert ((diff <= float_tol * (1 + e[c].astype(float).abs())) | both_null).all(), c
        else:
            left = a[c].astype(object).where(a[c].notna(), None).tolist()
            right = e[c].astype(object).where(e[c].notna(), None).tolist()
            left = [int(v) if hasattr(v, "dtype") and "int" in str(v.dtype) else v for v in left]
            right = [int(v) if hasattr(v, "dtype") and "int" in str(v.dtype) else v for v in right]
            bad = [i for i, (x, y) in enumerate(zip(left, right)) if x != y]
            assert not bad, (c, [(left[i], right[i]) for i in bad[:5]])


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()
