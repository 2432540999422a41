"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("road_segments", "segment_readings", "raw_messages", "intersection_readings",
          "warning_messages", "warning_history")


def duckdb_frame(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(base) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v
    if hasattr(v, "item"):
        v = v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9):
    import datetime

    if a is None or b is None:
        return a is None and b is None
    for x, y in ((a, b), (b, a)):
        if type(x) is datetime.date and isinstance(y, datetime.datetime):
            return x == y.date()
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo") and hasattr(a, "replace") and not isinstance(a, str):
        try:
            a = a.replace(tzinfo=None)
            b = b.replace(tzinfo=None)
        except TypeError:
            pass
    return a == b


def assert_same_rows(spark_df, sql: str, base: str, keys=None, rel=1e-9):
    """Spark rows equal DuckDB rows as multisets (floats compared with tolerance)."""
    got_pd = spark_df.toPandas()
    exp_pd = duckdb_frame(sql, base)
    cols = list(spark_df.columns)
    assert set(cols) == set(exp_pd.columns), (cols, list(exp_pd.columns))
    sort_cols = keys or cols
    got = sorted(rows_of(got_pd, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in sort_cols] + list(r)))
    exp = sorted(rows_of(exp_pd, cols), key=lambda r: _sort_key([r[cols.index(k)] for k in sort_cols] + list(r)))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel), f"column {c}: {a!r} != {b!r} in {g} vs {e}"
