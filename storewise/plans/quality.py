"""Data-quality reports on staged and raw tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.operators.current_state import latest_conflicts
from storewise.operators.quality import check_not_null, check_primary_key, check_unique
from storewise.plans.schema import conform

REPEATED_REVIEW_IDS = "tenant_id string, review_id string, row_count bigint"
ITEM_KEY_VIOLATIONS = (
    "tenant_id string, order_id string, order_item_id string, row_count bigint, distinct_rows bigint"
)
RAW_KEY_CONFLICTS = (
    "tenant_id string, order_id string, latest_loaded_at timestamp_ntz, distinct_rows bigint"
)
BROKEN_REFERENCES = (
    "tenant_id string, child_table string, child_column string, missing_value string, rows bigint"
)

# Child table and column, and the table and column they refer to.
REFERENCES = (
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_order_payments", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_products", "product_category_name", "raw_category_translation", "product_category_name"),
    ("raw_customers", "customer_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix"),
    ("raw_sellers", "seller_zip_code_prefix", "raw_geolocation", "geolocation_zip_code_prefix"),
)


def repeated_review_ids(stg_reviews: DataFrame) -> DataFrame:
    """Review ids used by more than one staged review row in a tenant."""
    return conform(check_unique(stg_reviews, ["tenant_id", "review_id"]), REPEATED_REVIEW_IDS)


def null_purchase_times(stg_orders: DataFrame) -> DataFrame:
    """Staged orders without a purchase time."""
    return check_not_null(stg_orders, "purchased_at")


def item_key_violations(raw_order_items: DataFrame) -> DataFrame:
    """Primary-key check of (tenant_id, order_id, order_item_id) on the raw item log."""
    return conform(
        check_primary_key(raw_order_items, ["tenant_id", "order_id", "order_item_id"]),
        ITEM_KEY_VIOLATIONS,
    )


def raw_key_conflicts(raw_orders: DataFrame) -> DataFrame:
    """Order keys whose latest export rows disagree."""
    return conform(latest_conflicts(raw_orders, ["order_id"]), RAW_KEY_CONFLICTS)


def broken_references(raw: Callable[[str], DataFrame]) -> DataFrame:
    """Values that point to a record no load has brought, with the rows that hold them.

    ``raw`` returns a raw table by name.  Only rows with a broken reference are compared for
    exact repeats, which count once.  Category names ignore spaces around them.
    """
    def value(column: str):
        return F.trim(column) if column == "product_category_name" else F.col(column)

    def broken(child: str, column: str, parent: str, parent_column: str) -> DataFrame:
        known = raw(parent).select("tenant_id", value(parent_column).alias("missing_value")).distinct()
        return (
            raw(child).where(F.trim(column) != "").withColumn("missing_value", value(column))
            .join(known, ["tenant_id", "missing_value"], "left_anti").distinct()
            .groupBy("tenant_id", F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                     "missing_value")
            .agg(F.count(F.lit(1)).alias("rows"))
        )

    return conform(reduce(DataFrame.unionByName, [broken(*r) for r in REFERENCES]), BROKEN_REFERENCES)
