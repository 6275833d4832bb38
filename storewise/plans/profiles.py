"""Profiles of raw text tables: what their columns hold before anyone types them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.plans.schema import conform
from storewise.sources.raw import LOADER_COLUMNS

T = "tenant_id"

TABLE_PROFILES = (
    "tenant_id string, table_name string, column_name string, rows bigint, nulls bigint, blanks bigint, "
    "distinct_values bigint, numbers bigint, timestamps bigint, shortest int, longest int, top_value string, "
    "top_count bigint"
)
NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def column_values(table: DataFrame, name: str) -> DataFrame:
    """(tenant_id, table_name, column_name, value): one row per cell of the table's own columns."""
    own = [c for c in table.columns if c not in LOADER_COLUMNS]
    texts = table.select(T, *[F.col(f"`{c}`").cast("string").alias(c) for c in own])
    return texts.unpivot([T], own, "column_name", "value").withColumn("table_name", F.lit(name))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per store, table and column: missing and blank values, distinct ones, how many read
    as numbers or times, lengths, and the most frequent text (the first of equally frequent ones).

    Equal values are counted before the shuffle and described once each, so a column with few
    values costs a few rows per task, however long the table is.
    """
    cells = reduce(DataFrame.unionByName, [column_values(df, name) for name, df in tables.items()])
    column = [T, "table_name", "column_name"]
    counted = cells.groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
    bare = F.trim("value")
    described = counted.withColumns({
        "filled": F.coalesce(bare != "", F.lit(False)),
        "number": F.coalesce(bare.rlike(NUMBER), F.lit(False)),
        "time": F.coalesce(bare.rlike(TIMESTAMP) & bare.try_cast("timestamp_ntz").isNotNull(), F.lit(False)),
    })

    def rows(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    length = F.when(F.col("filled"), F.char_length("value"))
    top = F.min(F.when(F.col("filled"), F.struct((-F.col("n")).alias("less"), "value")))
    return conform(
        described.groupBy(*column).agg(
            F.sum("n").alias("rows"), rows("value IS NULL").alias("nulls"),
            rows("value IS NOT NULL AND NOT filled").alias("blanks"),
            F.count(F.when(F.col("filled"), 1)).alias("distinct_values"),
            rows("number").alias("numbers"), rows("time").alias("timestamps"),
            F.min(length).alias("shortest"), F.max(length).alias("longest"), top.alias("_top"),
        ).withColumns({"top_value": F.col("_top.value"), "top_count": F.coalesce(-F.col("_top.less"), F.lit(0))}),
        TABLE_PROFILES,
    )
