"""Raw export tables.

Each dataset lands as one Parquet table of text columns plus three loader columns:
``tenant_id`` (store), ``_loaded_at`` (the nightly load, zone-less) and ``_batch_id``
(the load's day number).  Tables are append logs: a record may reappear in a later
load with new values, and a load may land the same row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storewise.sources.tenants import current_loads, read_all_tenants

LOADER_COLUMNS = ("tenant_id", "_loaded_at", "_batch_id")

# Business columns of each raw dataset, in export order.
RAW_COLUMNS = {
    "raw_customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ),
    "raw_orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "raw_order_items": (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ),
    "raw_products": (
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ),
    "raw_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "raw_order_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ),
    "raw_order_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value",
    ),
    "raw_geolocation": (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    ),
    "raw_category_translation": ("product_category_name", "product_category_name_english"),
}

# Record key of each dataset within a tenant (geolocation has none).
RAW_KEYS = {
    "raw_customers": ("customer_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
    "raw_order_reviews": ("review_id", "order_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
    "raw_category_translation": ("product_category_name",),
}


def read_raw(spark: SparkSession, raw_dir: str, name: str, until: dt.datetime | None = None) -> DataFrame:
    """Read one raw table stored as ``<raw_dir>/<name>.parquet``; one that is loaded tenant by
    tenant can be read as it was at ``until`` (UTC)."""
    if name not in RAW_COLUMNS:
        raise ValueError(f"unknown raw table {name!r}")
    path = f"{raw_dir.rstrip('/')}/{name}.parquet"
    if current_loads(spark, path) is None:
        return spark.read.parquet(path)
    return read_all_tenants(spark, path, until)
