"""Running totals and positions within groups, without one task per large group.

A window partitioned by tenant alone would put a whole tenant (a third of all rows,
say) in one task.  Here rows are range-partitioned on (group, sort key), so a large group
spans many partitions; each partition adds up its rows locally; a small table of
per-(partition, group) totals gives each partition's start within its group.  The ranged
rows are checkpointed to the shared folder first, which fixes partition contents and order
before they are numbered and cuts lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.operators.joins import BROADCAST_ROWS, null_safe_join
from storewise.session import ensure_checkpoint_dir


def _ranged(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """``df`` stored in order, with the number of each row's partition and a rising number in it."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c) for c in group_cols] + list(order_by)
    return (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .checkpoint(eager=True)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )


def running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], amount: Column, out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the row and the rows before it in its group.

    ``order_by`` must be a total order within each group (end it with a key) for the
    result to be deterministic.
    """
    ranged = _ranged(df.withColumn("_amount", amount.cast("bigint")), group_cols, order_by)
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part", *group_cols).agg(F.sum("_amount").alias("_total")).select(
        F.col("_part").alias("_start_part"),
        *[F.col(c).alias(f"_start_{i}") for i, c in enumerate(group_cols)],
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"),
    )
    inside = Window.partitionBy("_part", *group_cols).orderBy("_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Groups may be NULL (an unknown state, say), so match them null-safely.
    same = [F.col("_part") == F.col("_start_part")] + [
        F.col(c).eqNullSafe(F.col(f"_start_{i}")) for i, c in enumerate(group_cols)
    ]
    return (
        ranged.withColumn("_inside", F.sum("_amount").over(inside))
        .join(starts, same)
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .select(*df.columns, out)
    )


def positions(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order_by`` within its group.

    A group's rows lie side by side in a partition, so a row's place there follows from its number
    and the number of the group's first row; rows move once, when they are put in order.
    """
    ranged = _ranged(df, group_cols, order_by)
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"),
    ).select(
        "_part", *group_cols, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    starts = starts.checkpoint(eager=True)
    few = F.broadcast(starts) if starts.count() <= BROADCAST_ROWS else starts
    # Groups may be NULL, so they match null-safely.
    placed = null_safe_join(ranged, few, ["_part", *group_cols])
    return placed.withColumn(out, F.col("_seq") + F.col("_shift")).select(*df.columns, out)
