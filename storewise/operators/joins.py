"""Joins in which a missing key is a value of its own, and joins with a row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.session import ensure_checkpoint_dir

BROADCAST_ROWS = 100_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` so that NULL meets NULL; the left side's keys are returned."""
    named = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in keys]
    return left.join(named, same, how).drop(*[f"_right_{c}" for c in keys])


def join_few(df: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``df`` with ``few``, a narrow table with a row per group (a store, say).

    ``few`` is computed and counted first.  Up to ``BROADCAST_ROWS`` rows go to every task, so
    ``df`` is not shuffled on keys that a large store would dominate; beyond it Spark chooses.
    """
    ensure_checkpoint_dir(df.sparkSession)
    few = few.checkpoint(eager=True)
    return df.join(F.broadcast(few) if few.count() <= BROADCAST_ROWS else few, list(keys), how)
