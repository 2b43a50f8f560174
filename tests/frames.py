"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "auth_lines",
    "auth_feed",
    "host_inventory",
    "account_directory",
    "account_changes",
    "compromise_marks",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, v)
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return (1, tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, pd.Timestamp):
        return (1, v.to_pydatetime().replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    return (1, v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted(tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def _has_float(pdf: pd.DataFrame) -> bool:
    return any(pd.api.types.is_float_dtype(t) for t in pdf.dtypes)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel_tol: float = 1e-9):
    """Same columns and the same rows as a multiset (floats within ``rel_tol``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not _has_float(got) and not _has_float(expected) and len(got) > 5000:
        con = duckdb.connect()
        con.register("got_rows", got)
        con.register("expected_rows", expected)
        cols = ", ".join(f'"{c}"' for c in got.columns)
        extra = con.sql(
            f"SELECT count(*) FROM (SELECT {cols} FROM got_rows EXCEPT ALL SELECT {cols} FROM expected_rows)"
        ).fetchall()[0][0]
        missing = con.sql(
            f"SELECT count(*) FROM (SELECT {cols} FROM expected_rows EXCEPT ALL SELECT {cols} FROM got_rows)"
        ).fetchall()[0][0]
        assert extra == 0 and missing == 0, f"{extra} unexpected rows, {missing} missing rows"
        return
    a, b = rows_of(got), rows_of(expected)
    for x, y in zip(a, b):
        if x != y:
            for u, v in zip(x, y):
                if isinstance(u[1], float) and isinstance(v[1], float):
                    assert math.isclose(u[1], v[1], rel_tol=rel_tol, abs_tol=1e-9), (x, y)
                else:
                    assert u == v, (x, y)
