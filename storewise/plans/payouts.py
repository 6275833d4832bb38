"""What each seller of an order is to be paid, exact to the cent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.plans.core import is_delivered
from storewise.plans.schema import conform

T = "tenant_id"

SELLER_PAYOUTS = (
    "tenant_id string, order_id string, seller_id string, items bigint, item_value decimal(23,2), "
    "payout decimal(22,2)"
)


def _cents(c: str):
    # 19 and 18 digits, so that a product of two amounts still fits into 38.
    return (F.col(c) * 100).cast("decimal(19,0)")


def seller_payouts(validated: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Splits what each delivered order was paid among its sellers by the value of their items.

    Shares are cut to whole cents; the cents left over go one each to the sellers with the largest
    cut-off fractions, so an order's payouts add up to what was paid.  Items without a price, or
    with a negative value, count as 0.  An order without items of any value keeps all it was paid
    in one row without a seller.
    """
    paid = validated.where("valid").groupBy(T, "order_id").agg(F.sum("payment_value").alias("paid"))
    due = orders.where(is_delivered(F.col("order_status"))).select(T, "order_id").join(
        paid.where(F.col("paid").isNotNull()), [T, "order_id"])
    value = F.greatest(F.coalesce(F.col("item_price") + F.col("freight_cost"), F.lit(0)), F.lit(0))
    sellers = items.groupBy(T, "order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(value).alias("item_value"))

    order = Window.partitionBy(T, "order_id")
    lines = due.join(sellers, [T, "order_id"], "left").withColumn("_total", F.sum("item_value").over(order))
    worthless = F.coalesce(F.col("_total"), F.lit(0)) == 0
    # Sellers of an order without any value become one row.
    lines = lines.withColumn("seller_id", F.when(~worthless, F.col("seller_id"))).groupBy(
        T, "order_id", "paid", "_total", "seller_id").agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"), F.coalesce(F.sum("item_value"), F.lit(0)).alias("item_value"))

    product = _cents("paid") * _cents("item_value").cast("decimal(18,0)")
    split = lines.withColumns({
        "_share": F.when(worthless, _cents("paid").cast("bigint")).otherwise(
            F.call_function("div", product, _cents("_total"))),
        "_cut": F.when(worthless, F.lit(0)).otherwise(product % _cents("_total")),
    })
    largest_cut = order.orderBy(F.desc("_cut"), F.asc_nulls_last("seller_id"))
    left_over = _cents("paid").cast("bigint") - F.sum("_share").over(order)
    cents = F.col("_share") + (F.row_number().over(largest_cut) <= left_over).cast("bigint")
    return conform(split.withColumn("payout", cents.cast("decimal(19,0)") * F.lit(Decimal("0.01"))), SELLER_PAYOUTS)
