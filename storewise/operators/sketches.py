"""Approximate and sampled aggregates.

All are mergeable aggregates (HyperLogLog++, quantile summaries) or plain partial
counts, so they run with map-side combining and never gather a group in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.operators.joins import join_few

# 2^52: hash bits kept for a uniform draw in [0, 1).
_UNIT = 1 << 52


def approx_distinct(col: str, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values (standard error ~rsd)."""
    return F.approx_count_distinct(col, rsd=relative_error)


def approx_quantiles(col: str, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Values of ``col`` at the given probabilities, within a rank error of n/accuracy."""
    return F.percentile_approx(col, probabilities, accuracy)


def keyed_uniform(seed: int, *key: str) -> Column:
    """A draw in [0, 1) that depends only on the seed and the key columns, so the same
    seed keeps the same keys whatever the partitioning or the other rows."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])
    return (h.bitwiseAND(F.lit(_UNIT - 1))).cast("double") / F.lit(float(_UNIT))


def sample_by_key(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by its key."""
    return df.where(keyed_uniform(seed, *key) < F.lit(float(fraction)))


def heavy_hitters(df: DataFrame, group: list[str], item: str, min_share: float) -> DataFrame:
    """Items holding at least ``min_share`` of their group's rows, with their counts.

    Counts are exact: a grouped count combines map-side, so its cost is one row per
    (partition, item) before the shuffle, and the filter keeps only the heavy items.
    """
    counts = df.groupBy(*group, item).agg(F.count(F.lit(1)).alias("_n"))
    totals = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_total"))
    return (
        join_few(counts, totals, group)
        .where(F.col("_n") >= F.col("_total") * F.lit(min_share))
        .select(*group, item, F.col("_n").alias("items_estimate"))
    )
