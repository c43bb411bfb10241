"""Compare a Spark query with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v) is dt.date:  # DuckDB's frames hold days as times
        return dt.datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def frame_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in pdf[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def mismatches(spark_df, data_dir: str, sql: str, rel: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines."""
    cols = spark_df.columns
    got = sorted(spark_rows(spark_df), key=_sort_key)
    pdf = duckdb_frame(data_dir, sql)
    missing_cols = [c for c in cols if c not in pdf.columns]
    if missing_cols:
        return [f"columns missing from SQL result: {missing_cols}"]
    want = sorted(frame_rows(pdf, cols), key=_sort_key)
    out = []
    if len(got) != len(want):
        out.append(f"row counts differ: spark {len(got)} sql {len(want)}")
    for i, (a, b) in enumerate(zip(got, want)):
        if not _close(a, b, rel):
            out.append(f"row {i}: spark {str(a)[:300]} != sql {str(b)[:300]}")
            if len(out) > 5:
                break
    return out
