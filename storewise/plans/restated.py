"""Sales as they were known at earlier month ends.

Loads bring orders late and change them afterwards, so a month's sales differ between reports.
Instead of computing every report anew, each order's versions are followed through time once:
whenever an order counts differently than before, its old amount is taken back and its new one
added.  A report is then the running total of these changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions import month_start
from storewise.operators.current_state import current_state
from storewise.plans.core import is_delivered
from storewise.plans.schema import conform
from storewise.plans.staging import MODELS

T, ORDER = "tenant_id", "order_id"
LOADED = "load_month"

RESTATED_SALES = (
    "tenant_id string, sales_month date, report_month date, delivered_orders bigint, "
    "delivered_gmv decimal(23,2), revision decimal(24,2)"
)


def month_end_states(raw: DataFrame, model: str) -> DataFrame:
    """The staging model's row of every record for each month that loaded it, as known at the month's
    end (``load_month``); fails if a record's latest rows then differ."""
    m = MODELS[model]
    log = raw.select(*m.columns).withColumn(LOADED, month_start("_loaded_at"))
    latest = current_state(log, [*m.key, LOADED], what=m.raw)
    return latest.selectExpr(*m.exprs, LOADED)


def _order_changes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(tenant, order, load_month, version): what holds for an order from a month on.  An order counts
    only once its customer account is known, which may be later."""
    known = customers.groupBy(T, "customer_id").agg(F.min(LOADED).alias("_known"))
    after = F.lead(LOADED).over(Window.partitionBy(T, ORDER).orderBy(LOADED))
    spans = orders.where(F.col(ORDER).isNotNull()).withColumn("_after", after).join(known, [T, "customer_id"], "left")
    joins_later = (F.col("_known") > F.col(LOADED)) & F.coalesce(F.col("_known") < F.col("_after"), F.lit(True))
    from_months = F.when(joins_later, F.array(LOADED, "_known")).otherwise(F.array(LOADED))
    version = F.struct(
        month_start("purchased_at").alias("sales_month"),
        F.coalesce(is_delivered(), F.lit(False)).alias("delivered"),
        F.coalesce(F.col("_known") <= F.col("_from"), F.lit(False)).alias("has_customer"))
    return spans.withColumn("_from", F.explode(from_months)).select(T, ORDER, F.col("_from").alias(LOADED), version.alias("version"))


def _item_changes(items: DataFrame) -> DataFrame:
    """(tenant, order, load_month, items, value): how many item rows and how much value a month added."""
    value = F.coalesce(F.col("item_price") + F.col("freight_cost"), F.lit(0))
    before = F.lag("_value").over(Window.partitionBy(T, ORDER, "order_item_seq").orderBy(LOADED))
    return items.where(F.col(ORDER).isNotNull()).withColumn("_value", value).withColumn("_before", before).groupBy(
        T, ORDER, LOADED).agg(
        F.count(F.when(F.col("_before").isNull(), 1)).alias("items"),
        F.sum(F.col("_value") - F.coalesce("_before", F.lit(0))).alias("value"))


def sales_changes(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """(tenant, sales_month, load_month, orders, delivered_orders, gmv): how each month's loads changed
    the sales of each month, from the month-end states of the three tables."""
    both = _order_changes(orders, customers).unionByName(_item_changes(items), allowMissingColumns=True)
    months = both.groupBy(T, ORDER, LOADED).agg(
        F.first("version", ignorenulls=True).alias("version"), F.sum("items").alias("items"), F.sum("value").alias("value"))
    so_far = Window.partitionBy(T, ORDER).orderBy(LOADED).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = months.select(
        T, ORDER, LOADED, F.last("version", ignorenulls=True).over(so_far).alias("v"),
        F.sum("items").over(so_far).alias("items"), F.sum("value").over(so_far).alias("value"))
    counts = F.col("v.has_customer") & (F.col("items") > 0) & F.col("v.sales_month").isNotNull()
    gmv = F.when(F.col("v.delivered"), F.col("value")).otherwise(F.lit(0))
    now = F.when(counts, F.struct(F.col("v.sales_month").alias("sales_month"), F.lit(1).alias("orders"),
                                  F.col("v.delivered").cast("int").alias("delivered_orders"), gmv.alias("gmv")))
    before = F.lag("now").over(Window.partitionBy(T, ORDER).orderBy(LOADED))
    steps = known.withColumn("now", now).withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))

    def signed(side: str, sign: int) -> Column:
        return F.struct(F.col(f"{side}.sales_month").alias("sales_month"),
                        *[(F.col(f"{side}.{c}") * sign).alias(c) for c in ("orders", "delivered_orders", "gmv")])

    return (
        steps.select(T, LOADED, F.inline(F.array(signed("now", 1), signed("before", -1))))
        .where(F.col("sales_month").isNotNull())
        .groupBy(T, "sales_month", LOADED)
        .agg(*[F.sum(c).alias(c) for c in ("orders", "delivered_orders", "gmv")])
    )


def restated_sales(raw_orders: DataFrame, raw_items: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Delivered orders and GMV of every sales month as each month end from then on knew them, up to
    the month of the newest load, with the revision since the month end before.

    A sales month without any order in all these reports is left out.  The windows over a sales
    month run over one row per month.
    """
    changes = sales_changes(
        month_end_states(raw_orders, "stg_orders"), month_end_states(raw_items, "stg_order_items"),
        month_end_states(raw_customers, "stg_customers"))
    loads = reduce(DataFrame.unionByName, [df.select("_loaded_at") for df in (raw_orders, raw_items, raw_customers)])
    # NULL, and so no report, if nothing has been loaded.
    newest = loads.agg(F.max("_loaded_at")).first()[0]
    return reports(changes, month_start(F.lit(newest).cast("timestamp_ntz")))


def reports(changes: DataFrame, last: Column) -> DataFrame:
    """The running totals of ``changes`` at every month end from the sales month to ``last``."""
    # Loads from before the sales month belong to its first report.
    moved = changes.withColumn("report_month", F.greatest(LOADED, "sales_month")).drop(LOADED)
    grid = changes.select(T, "sales_month").distinct().where(F.col("sales_month") <= last).select(
        T, "sales_month", F.explode(F.sequence("sales_month", last, F.expr("INTERVAL 1 MONTH"))).alias("report_month"))
    key = [T, "sales_month", "report_month"]
    sums = ["orders", "delivered_orders", "gmv"]
    monthly = moved.unionByName(grid, allowMissingColumns=True).where(F.col("report_month") <= last).groupBy(*key).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    month = Window.partitionBy(T, "sales_month")
    so_far = month.orderBy("report_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = monthly.select(*key, *[F.sum(c).over(so_far).alias(c) for c in sums])
    return conform(
        totals.withColumns({
            "delivered_gmv": F.col("gmv"),
            "revision": F.col("gmv") - F.lag("gmv").over(month.orderBy("report_month")),
            "_most": F.max("orders").over(month),
        }).where("_most > 0"),
        RESTATED_SALES,
    )
