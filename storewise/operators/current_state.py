"""Reduce an append log of record versions to the current state.

For each key the rows with the latest ``_loaded_at`` are the current version;
exact repeats count once; if the latest rows still disagree the state is ambiguous
and the job fails.

The reduction is one grouped aggregate per (tenant_id, key) of fixed size: the newest
row, once, and the largest and smallest row hash at the newest load.  Differing hashes mean
differing rows.  Aggregation starts map-side, so copies of a record, or all the rows of a
missing key, cost one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.session import ensure_checkpoint_dir

REPEATED_KEYS = 1_000_000  # hashes of keys that every task can hold


def _newest(log: DataFrame, parts: list[str], order_col: str, other: bool = False) -> DataFrame:
    """(parts..., _newest, _conflict): the newest load's row with the largest hash, and whether that
    load has rows with another hash; with ``other`` also the row with the smallest, ``_other``.

    Only the rows asked for are carried to the keys' tasks; a hash is enough to tell a conflict.
    """
    others = [c for c in log.columns if c not in parts]
    row = F.struct(*others)
    mark = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    last, first = F.struct(F.col(order_col), mark.alias("mark")), F.struct(F.col(order_col), F.bitwise_not(mark).alias("mark"))
    kept = log.groupBy(*parts).agg(
        F.max_by(row, last).alias("_newest"), F.max(last).alias("_last"), F.max(first).alias("_first"),
        *([F.max_by(row, first).alias("_other")] if other else []))
    return kept.withColumn("_conflict", F.col("_last.mark") != F.bitwise_not("_first.mark")).drop("_last", "_first")


def latest_rows(log: DataFrame, key: Sequence[str], *, order_col: str = "_loaded_at",
                tenant_col: str = "tenant_id") -> DataFrame:
    """The latest row per (tenant, key), and a second one where the latest rows differ, so a
    later load can still settle which holds."""
    parts = [tenant_col, *key]
    rows = F.when(F.col("_conflict"), F.array("_newest", "_other")).otherwise(F.array("_newest"))
    return _newest(log, parts, order_col, other=True).select(*parts, F.inline(rows)).select(*log.columns)


def current_state(
    log: DataFrame,
    key: Sequence[str],
    *,
    order_col: str = "_loaded_at",
    tenant_col: str = "tenant_id",
    what: str = "record",
) -> DataFrame:
    """Latest distinct row per (tenant, key), columns as in ``log``; fails on
    conflicting latest rows."""
    parts = [tenant_col, *key]
    names = ", ".join(parts)
    latest = _newest(log, parts, order_col)
    checked = latest.where(
        F.when(
            F.col("_conflict"),
            F.raise_error(
                F.concat(
                    F.lit(f"key conflict in {what}: latest rows of ({names}) = ("),
                    F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in parts]),
                    F.lit(") differ"),
                )
            ),
        ).otherwise(F.lit(True))
    )
    row = F.col("_newest")
    others = [c for c in log.columns if c not in parts]
    flat = checked.select(*parts, *[row[c].alias(c) for c in others])
    return flat.select(*log.columns)


def reduce_repeated(
    log: DataFrame, key: Sequence[str], reduce: Callable[[DataFrame], DataFrame], most: int = REPEATED_KEYS,
) -> DataFrame:
    """``reduce`` applied to the rows whose ``key`` occurs more than once, and the other rows as they are.

    Most records of a log appear in one load only, so their rows need not move.  Key hashes are
    counted first, which runs a Spark job.  Keys that share a hash are reduced without need, which
    changes nothing.  With more than ``most`` repeated hashes all rows are reduced.
    """
    ensure_checkpoint_dir(log.sparkSession)
    mark = F.xxhash64(*key).alias("_mark")
    repeated = log.groupBy(mark).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_mark")
    repeated = repeated.checkpoint(eager=True)
    if repeated.count() > most:
        return reduce(log)
    marked, repeated = log.select("*", mark), F.broadcast(repeated)
    once = marked.join(repeated, "_mark", "left_anti").select(*log.columns)
    again = marked.join(repeated, "_mark", "left_semi").select(*log.columns)
    return once.unionByName(reduce(again))


def latest_conflicts(log: DataFrame, key: Sequence[str], *, order_col: str = "_loaded_at",
                     tenant_col: str = "tenant_id") -> DataFrame:
    """Keys whose latest rows disagree: (tenant, key..., latest_loaded_at, distinct_rows)."""
    parts = [tenant_col, *key]
    conflicts = _newest(log, parts, order_col).where("_conflict").select(
        *[F.col(c).alias(f"_key_{c}") for c in parts], F.col(f"_newest.{order_col}").alias("latest_loaded_at"))
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in parts]
    same.append(F.col(order_col).eqNullSafe(F.col("latest_loaded_at")))
    return (
        log.join(conflicts, same).select(*log.columns, "latest_loaded_at").distinct()
        .groupBy(*parts, "latest_loaded_at").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
