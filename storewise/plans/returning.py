"""When buyers come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions import whole_days
from storewise.functions.timespan import as_midnight
from storewise.plans.schema import conform

T, P = "tenant_id", "customer_unique_id"

REPURCHASE_CURVE = (
    "tenant_id string, first_order_late boolean, days bigint, at_risk bigint, returned bigint, "
    "share_returned double"
)


def first_waits(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Per buyer: whether the first delivered order came late, the whole days until the second one
    or, for those who still wait, until ``as_of``, and whether there was a second."""
    end = as_midnight(F.lit(as_of))
    orders = fact.where(F.col("is_delivered") & (F.col("purchased_at") < end) & F.col(P).isNotNull()).select(
        T, P, "order_id", "purchased_at", "is_late").distinct()
    # Spark keeps each task's first two before the shuffle, so a buyer with very many orders stays small.
    place = F.row_number().over(Window.partitionBy(T, P).orderBy("purchased_at", "order_id"))
    two = orders.withColumn("_place", place).where("_place <= 2").groupBy(T, P).agg(
        F.min("purchased_at").alias("_first"), F.max(F.when(F.col("_place") == 2, F.col("purchased_at"))).alias("_second"),
        F.max(F.when(F.col("_place") == 1, F.col("is_late"))).alias("first_order_late"))
    return two.select(T, P, "first_order_late", whole_days("_first", F.coalesce("_second", end)).alias("days"),
                      F.col("_second").isNotNull().alias("came_back"))


def repurchase_curve(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """The share of buyers who have returned by each day after their first order (Kaplan-Meier).

    Buyers who have not returned count as long as they have been watched: one whose first order is
    10 days old says nothing about day 11.  The windows run over one row per day of waiting.
    """
    group = Window.partitionBy(T, "first_order_late")
    days = first_waits(fact, as_of).groupBy(T, "first_order_late", "days").agg(
        F.count(F.lit(1)).alias("_people"), F.count(F.when(F.col("came_back"), 1)).alias("returned"))
    at_risk = days.withColumn("at_risk", F.sum("_people").over(group.orderBy(F.desc("days")))).where("returned > 0")
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return conform(at_risk.withColumn("share_returned", 1 - staying), REPURCHASE_CURVE)
