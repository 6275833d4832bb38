"""All models from the raw tables into one folder, for readers without a catalogue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from storewise.plans.layers import Core, Marts, Staged
from storewise.plans.staging import MODELS as STAGING_MODELS

STAGED = {
    "customers": "stg_customers", "orders": "stg_orders", "items": "stg_order_items", "products": "stg_products",
    "reviews": "stg_reviews", "category_translation": "stg_category_translation",
}
# Marts are stored in the order in which they are read.
STORED_ORDER = {
    "customer_profile": ("tenant_id", "customer_unique_id"),
    "daily_sales_summary": ("tenant_id", "sales_date"),
    "customer_lifetime_value": ("tenant_id", "period_month"),
    "product_performance": ("tenant_id", "gmv_rank"),
}


def build_marts(
    spark: SparkSession, raw_dir: str, out_dir: str, as_of: dt.date | None = None,
    moved: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Build staging, star schema and marts below the new folder ``out_dir``; returns the marts.

    Each layer reads what the layer below wrote, so every raw log is reduced once.  Recency
    counts up to ``as_of``, today by default.  ``moved`` names raw tables in other folders.
    """
    def stored(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    logs = Staged(spark, raw_dir, moved)
    specs = {name: STAGING_MODELS[model] for name, model in STAGED.items()}
    staged = SimpleNamespace(**{
        name: stored(f"stg_{name}", spec.build_to_store(logs.raw(spec.raw))) for name, spec in specs.items()})
    core = Core(staged)
    core.fact_orders = stored("fact_orders", core.fact_orders)
    marts = Marts(
        core.fact_orders, stored("dim_customer", core.dim_customer),
        stored("dim_product", core.dim_product), staged.items, staged.reviews, as_of)
    return {name: stored(name, getattr(marts, name)().orderBy(*STORED_ORDER[name])) for name in Marts.MODELS}
