"""What is bought together, per tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions import ratio
from storewise.operators.graph import incidence
from storewise.operators.joins import join_few
from storewise.plans.schema import conform

T = "tenant_id"

ALSO_BOUGHT = (
    "tenant_id string, product_id string, rank int, companion_id string, orders_together bigint, "
    "confidence decimal(38,4), lift decimal(38,2)"
)


def bought_together(items: DataFrame) -> DataFrame:
    """(tenant_id, product_id, companion_id, orders_together): every pair of products that share an
    order, in both directions.

    Each order's pairs are made once, smaller id first, and counted before the shuffle, so a
    product found in very many orders costs one row per task and companion.
    """
    lines = incidence(items)
    others = lines.withColumnRenamed("product_id", "companion_id")
    pairs = lines.join(others, [T, "order_id"]).where(F.col("product_id") < F.col("companion_id"))
    counts = pairs.groupBy(T, "product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both = F.array(F.struct("product_id", "companion_id"),
                   F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))
    return counts.select(T, "orders_together", F.inline(both)).select(T, "product_id", "companion_id", "orders_together")


def also_bought(items: DataFrame, top: int = 10) -> DataFrame:
    """For each product the ``top`` products most often found in the same order.

    ``confidence`` is the share of the product's orders that hold the companion, ``lift`` how much
    more often that is than if both were bought independently.  Equally frequent companions
    are ranked by how rarely they are bought at all.
    """
    lines = incidence(items)
    orders = lines.groupBy(T, "product_id").agg(F.count(F.lit(1)).alias("orders"))
    totals = lines.groupBy(T, "order_id").agg(F.lit(1)).groupBy(T).agg(F.count(F.lit(1)).alias("tenant_orders"))
    companions = orders.select(T, F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders"))
    best = Window.partitionBy(T, "product_id").orderBy(F.desc("orders_together"), "companion_orders", "companion_id")
    ranked = (
        bought_together(items).join(companions, [T, "companion_id"])
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .join(orders, [T, "product_id"])
    )

    def wide(name: str):
        return F.col(name).cast("decimal(18,0)")

    return conform(
        join_few(ranked, totals, [T]).withColumns({
            "confidence": ratio("orders_together", "orders", 4),
            "lift": ratio(wide("orders_together") * wide("tenant_orders"), wide("orders") * wide("companion_orders"), 2),
        }),
        ALSO_BOUGHT,
    )
