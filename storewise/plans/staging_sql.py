"""DuckDB restatements of the staging models (see ``staging``)."""

from storewise.plans.duck import current_state

_TS = "TIMESTAMP"


def _guarded(col: str, typ: str) -> str:
    return f"CAST(NULLIF(trim({col}, ' '), '') AS {typ})"


STG_CUSTOMERS = f"""
SELECT tenant_id, customer_id, customer_unique_id,
       CAST(customer_zip_code_prefix AS INTEGER) AS zip_code, customer_city, customer_state
FROM ({current_state('raw_customers', ['customer_id'])})"""

STG_ORDERS = f"""
SELECT tenant_id, order_id, customer_id, order_status,
       {_guarded('order_purchase_timestamp', _TS)} AS purchased_at,
       {_guarded('order_approved_at', _TS)} AS approved_at,
       {_guarded('order_delivered_carrier_date', _TS)} AS shipped_at,
       {_guarded('order_delivered_customer_date', _TS)} AS delivered_at,
       {_guarded('order_estimated_delivery_date', _TS)} AS estimated_delivery
FROM ({current_state('raw_orders', ['order_id'])})"""

STG_ORDER_ITEMS = f"""
SELECT tenant_id, order_id, CAST(order_item_id AS INTEGER) AS order_item_seq, product_id, seller_id,
       CAST(price AS DECIMAL(12,2)) AS item_price, CAST(freight_value AS DECIMAL(12,2)) AS freight_cost,
       CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_at
FROM ({current_state('raw_order_items', ['order_id', 'order_item_id'])})"""

STG_PRODUCTS = f"""
SELECT tenant_id, product_id, NULLIF(trim(product_category_name, ' '), '') AS product_category,
       {_guarded('product_name_lenght', 'INTEGER')} AS name_length,
       {_guarded('product_description_lenght', 'INTEGER')} AS description_length,
       {_guarded('product_photos_qty', 'INTEGER')} AS product_photos_qty,
       {_guarded('product_weight_g', 'INTEGER')} AS product_weight_g,
       {_guarded('product_length_cm', 'INTEGER')} AS product_length_cm,
       {_guarded('product_height_cm', 'INTEGER')} AS product_height_cm,
       {_guarded('product_width_cm', 'INTEGER')} AS product_width_cm
FROM ({current_state('raw_products', ['product_id'])})"""

STG_REVIEWS = f"""
SELECT tenant_id, review_id, order_id, CAST(review_score AS INTEGER) AS review_score,
       NULLIF(trim(review_comment_title, ' '), '') AS review_comment_title,
       NULLIF(trim(review_comment_message, ' '), '') AS review_comment_message,
       CAST(review_creation_date AS TIMESTAMP) AS review_at,
       CAST(review_answer_timestamp AS TIMESTAMP) AS answered_at
FROM ({current_state('raw_order_reviews', ['review_id', 'order_id'])})"""

STG_CATEGORY_TRANSLATION = f"""
SELECT tenant_id, product_category_name AS product_category_portuguese,
       product_category_name_english AS product_category_english
FROM ({current_state('raw_category_translation', ['product_category_name'])})"""

MODELS = {
    "stg_customers": (STG_CUSTOMERS, ()),
    "stg_orders": (STG_ORDERS, ()),
    "stg_order_items": (STG_ORDER_ITEMS, ()),
    "stg_products": (STG_PRODUCTS, ()),
    "stg_reviews": (STG_REVIEWS, ()),
    "stg_category_translation": (STG_CATEGORY_TRANSLATION, ()),
}
