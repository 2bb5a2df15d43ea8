"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("load_batches", "load_messages", "anomaly_log", "metric_points", "load_verdicts")


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0)
        return ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bytes | bytearray):
        return ("y", bytes(v))
    if v is None:
        return ("n", 0)
    return ("s", v)


def _sort_key(row):
    return tuple((t, round(x, 4) if t == "f" else x) if t != "l" else (t, repr(x)) for t, x in row)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), \
            f"{label}: row {i} differs\n got      {x}\n expected {y}"


def check_against_sql(spark, job, sql: str, data_dir: str) -> int:
    """Run ``job`` and the SQL on ``data_dir``; assert equal multisets of rows."""
    actual = spark_rows(job(spark, data_dir))
    expected = duck_rows(sql, data_dir)
    assert_same_rows(actual, expected, getattr(job, "__name__", "job"))
    return len(actual)
