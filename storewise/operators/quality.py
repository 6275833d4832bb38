"""Data-quality checks.  Each returns the violating rows; an empty result passes.

They are ordinary aggregations, so they run distributed with map-side partial
aggregation, and ``assert_empty`` fetches at most a handful of rows to report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(Exception):
    """A data-quality check found violations."""


def check_unique(df: DataFrame, columns: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Non-NULL values of ``columns`` that occur in more than one row, with counts.

    A value with a NULL part is never reported.
    """
    present = df
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    return (
        present.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that have a NULL part or occur more than once.

    Returns the key columns, ``row_count`` (rows with the key) and ``distinct_rows``
    (distinct full rows among them).  NULL-containing keys with equal parts form one
    row.  Empty exactly when ``key`` is a primary key of ``df``.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    has_null = F.lit(False)
    for c in key:
        has_null = has_null | F.col(c).isNull()
    return per_key.where(has_null | (F.col("row_count") > 1))


def is_primary_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Whether ``key`` is surely a primary key of ``df``: no part is NULL and no two rows share a hash.

    Only hashes are moved.  False may also mean that two keys share a hash; ``check_primary_key`` tells.
    """
    missing = F.lit(False)
    for c in key:
        missing = missing | F.col(c).isNull()
    marks = df.groupBy(F.xxhash64(*key).alias("_mark")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(missing).alias("_missing"))
    return marks.where("_rows > 1 OR _missing > 0").isEmpty()


def assert_empty(violations: DataFrame, what: str, show: int = 5) -> None:
    """Raise ``CheckFailed`` listing a few violations when there are any."""
    sample = violations.limit(show).collect()
    if sample:
        raise CheckFailed(f"{what}: violations found, e.g. {[r.asDict() for r in sample]}")
