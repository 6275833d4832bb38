"""Approximate analyses and the audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters, sample_by_key
from storewise.plans.schema import conform

T = "tenant_id"

APPROX_DAILY_BUYERS = "tenant_id string, sales_date date, buyers_estimate bigint"
APPROX_PRICE_QUANTILES = (
    "tenant_id string, product_category string, items bigint, p25 decimal(12,2), "
    "p50 decimal(12,2), p75 decimal(12,2), p99 decimal(12,2)"
)
APPROX_TOP_SELLERS = "tenant_id string, seller_id string, items_estimate bigint"

AUDIT_FRACTION = 0.01
AUDIT_SEED = 20240101


def approx_daily_buyers(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct delivered buyers per tenant and purchase date, estimated."""
    d = fact.where(F.col("is_delivered") & F.col("purchased_at").isNotNull())
    return conform(
        d.groupBy(T, F.to_date("purchased_at").alias("sales_date")).agg(
            approx_distinct("customer_unique_id", relative_error).alias("buyers_estimate")
        ),
        APPROX_DAILY_BUYERS,
    )


def approx_price_quantiles(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Quartiles and 99th percentile of delivered item prices per translated category."""
    priced = (
        fact.where(F.col("is_delivered") & F.col("item_price").isNotNull())
        .select(T, "product_id", "item_price")
        .join(categories.select(T, "product_id", "product_category"), [T, "product_id"], "left")
        .withColumn("product_category", F.coalesce("product_category", F.lit("Unknown")))
    )
    q = priced.groupBy(T, "product_category").agg(
        F.count(F.lit(1)).alias("items"),
        approx_quantiles("item_price", [0.25, 0.5, 0.75, 0.99]).alias("_q"),
    )
    return conform(
        q.select(T, "product_category", "items",
                 *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))]),
        APPROX_PRICE_QUANTILES,
    )


def approx_top_sellers(fact_rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of their tenant's delivered item rows."""
    d = fact_rows.where(F.col("is_delivered"))
    return conform(heavy_hitters(d, [T], "seller_id", min_share), APPROX_TOP_SELLERS)


def sample_orders_per_tenant(orders: DataFrame, fraction: float = AUDIT_FRACTION,
                             seed: int = AUDIT_SEED) -> DataFrame:
    """A reproducible sample of staged orders: each kept with probability ``fraction``,
    decided by the seed and (tenant_id, order_id) alone."""
    return sample_by_key(orders, fraction, seed, [T, "order_id"])
