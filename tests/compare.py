"""Comparing a Spark result with a DuckDB reference query over the same logs."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

LOGS = ["text_lines", "colour_votes", "account_txns", "user_changes", "user_purchases"]


def duckdb_result(logs_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for log in LOGS:
        con.execute(f"CREATE VIEW {log} AS SELECT * FROM read_parquet('{logs_dir}/{log}.parquet')")
    return con.sql(sql).df()


def _normalize(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    non_null = s.dropna()
    if len(non_null) and isinstance(non_null.iloc[0], (dt.date, dt.datetime)):
        return pd.to_datetime(s).astype("datetime64[us]")
    if len(non_null) and isinstance(non_null.iloc[0], (bytes, bytearray, memoryview)):
        return s.map(lambda v: None if v is None else bytes(v))
    return s


def assert_same(spark_df: pd.DataFrame, ref: pd.DataFrame, key: list[str],
                rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Same rows (matched on ``key``) and values; floats within tolerance."""
    assert sorted(spark_df.columns) == sorted(ref.columns), (list(spark_df.columns), list(ref.columns))
    a = spark_df.apply(_normalize)
    b = ref[list(spark_df.columns)].apply(_normalize)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    assert not a.duplicated(key).any(), "key not unique in result"
    m = a.merge(b, on=key, how="outer", suffixes=("_s", "_r"), indicator=True)
    missing = m[m["_merge"] != "both"]
    assert missing.empty, f"rows differ on key:\n{missing.head(10)}"
    for c in spark_df.columns:
        if c in key:
            continue
        x, y = m[c + "_s"], m[c + "_r"]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf, yf = x.astype(float), y.astype(float)
            ok = np.isclose(xf, yf, rtol=rel, atol=abs_) | (xf.isna() & yf.isna())
        else:
            ok = (x == y) | (x.isna() & y.isna())
        bad = m[~ok]
        assert bad.empty, f"column {c} differs:\n{bad[key + [c + '_s', c + '_r']].head(10)}"
