"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from storewise.sources.raw import RAW_COLUMNS


def duck_with_raw(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_COLUMNS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, Decimal):
        return (2, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        return (2, f"{v:.6g}")
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _row_key(r) -> tuple:
    return tuple(_norm(v) for v in r)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(x) == _norm(y)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    """Equal as multisets; doubles may differ in their last bits."""
    sa, sb = sorted(spark_rows, key=_row_key), sorted(duck_rows, key=_row_key)
    same = len(sa) == len(sb) and all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(sa, sb)
    )
    a, b = normalized(spark_rows), normalized(duck_rows)
    if not same:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(
            f"{label}: {len(a)} spark rows vs {len(b)} duckdb rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}"
        )
