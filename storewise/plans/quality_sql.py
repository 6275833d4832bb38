"""DuckDB restatements of the data-quality reports (see ``quality``)."""

REPEATED_REVIEW_IDS = """
SELECT tenant_id, review_id, CAST(count(*) AS BIGINT) AS row_count
FROM stg_reviews WHERE review_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

NULL_PURCHASE_TIMES = "SELECT * FROM stg_orders WHERE purchased_at IS NULL"

ITEM_KEY_VIOLATIONS = """
SELECT tenant_id, order_id, order_item_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (tenant_id, order_id, order_item_id, product_id, seller_id,
                            shipping_limit_date, price, freight_value, _loaded_at, _batch_id)) AS BIGINT)
         AS distinct_rows
FROM raw_order_items
GROUP BY 1, 2, 3
HAVING count(*) > 1 OR tenant_id IS NULL OR order_id IS NULL OR order_item_id IS NULL"""

RAW_KEY_CONFLICTS = """
SELECT tenant_id, order_id, max(_loaded_at) AS latest_loaded_at, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (
  SELECT DISTINCT * EXCLUDE (_m) FROM (
    SELECT *, max(_loaded_at) OVER (PARTITION BY tenant_id, order_id) AS _m FROM raw_orders
  ) WHERE _loaded_at = _m
)
GROUP BY 1, 2 HAVING count(*) > 1"""

MODELS = {
    "repeated_review_ids": (REPEATED_REVIEW_IDS, ("stg_reviews",)),
    "null_purchase_times": (NULL_PURCHASE_TIMES, ("stg_orders",)),
    "item_key_violations": (ITEM_KEY_VIOLATIONS, ()),
    "raw_key_conflicts": (RAW_KEY_CONFLICTS, ()),
}
