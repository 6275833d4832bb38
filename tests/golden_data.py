"""A small hand-checked store: eight accounts of five people, seven orders, eight
item rows, four products and four reviews (all invented for the tests).

Raw tables are built with the loader columns so the whole model graph runs on them.
"""

from __future__ import annotations

import datetime as dt

LOADED = dt.datetime(2018, 4, 1, 2, 0, 0)
BATCH = 17622


def _rows(tenant: str, rows: list[tuple]) -> list[tuple]:
    return [(tenant, *r, LOADED, BATCH) for r in rows]


CUSTOMERS = [
    ("c1", "u1", "01310", "sao paulo", "SP"),
    ("c2", "u1", "20000", "rio", "RJ"),
    ("c3", "u1", "01311", "sao paulo", "SP"),
    ("c4", "u2", "30100", "belo horizonte", "MG"),
    ("c5", "u2", "80000", "curitiba", "PR"),
    ("c6", "u3", "40000", "salvador", "BA"),
    ("c7", "u4", "50000", "recife", "PE"),
    ("c8", "u5", "60000", "fortaleza", "CE"),
]
ORDERS = [
    ("o1", "c1", "delivered", "2018-01-30 23:00:00", "2018-01-31 08:00:00", "2018-02-01 08:00:00",
     "2018-02-05 10:00:00", "2018-02-05 00:00:00"),
    ("o2", "c2", "delivered", "2018-01-31 01:00:00", "", "", "2018-02-03 10:00:00", "2018-02-10 00:00:00"),
    ("o3", "c3", "delivered", "2018-03-01 12:00:00", "", "", " ", "2018-03-10 00:00:00"),
    ("o4", "c4", "canceled", "2018-01-10 09:00:00", "", "", "", "2018-01-20 00:00:00"),
    ("o5", "c5", "delivered", "2018-01-30 08:00:00", "", "", "2018-02-02 10:00:00", "2018-02-10 00:00:00"),
    ("o6", "c6", "shipped", "2018-02-15 10:00:00", "", "", "", "2018-02-25 00:00:00"),
    ("o7", "c8", "delivered", "2018-01-31 15:00:00", "", "", "2018-02-04 10:00:00", "2018-02-10 00:00:00"),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "2018-02-02 00:00:00", "10.00", "1.00"),
    ("o1", "2", "p1", "s1", "2018-02-02 00:00:00", "10.00", "1.00"),
    ("o1", "3", "p2", "s1", "2018-02-02 00:00:00", "30.00", "3.00"),
    ("o2", "1", "p2", "s1", "2018-02-02 00:00:00", "30.00", "3.01"),
    ("o3", "1", "p3", "s2", "2018-03-03 00:00:00", "5.005", "0.00"),
    ("o4", "1", "p1", "s1", "2018-01-12 00:00:00", "10.00", "1.00"),
    ("o5", "1", "p1", "s1", "2018-02-02 00:00:00", "10.00", "2.00"),
    ("o6", "1", "p2", "s1", "2018-02-17 00:00:00", "30.00", "3.00"),
]
PRODUCTS = [
    ("p1", "beleza_saude", "40", "300", "2", "1005", "20", "10", "15"),
    ("p2", "pc_gamer", "30", "200", "1", "500", "25", "10", "10"),
    ("p3", "", "", "", "", "", "", "", ""),
    ("p4", "beleza_saude", "20", "100", "1", "100", "10", "10", "10"),
]
REVIEWS = [
    ("r1", "o1", "5", " ótimo ", 'disse "bom",\nchegou', "2018-02-06 00:00:00", "2018-02-07 09:00:00"),
    ("r2", "o1", "2", "", "", "2018-02-08 00:00:00", "2018-02-09 09:00:00"),
    ("r3", "o4", "1", "", "", "2018-01-21 00:00:00", "2018-01-22 09:00:00"),
    ("r4", "o2", "3", "", "", "2018-02-04 00:00:00", "2018-02-05 09:00:00"),
]
TRANSLATION = [("beleza_saude", "health_beauty")]

TAIL = "_loaded_at timestamp_ntz, _batch_id bigint"
SCHEMAS = {
    "raw_customers": "tenant_id string, customer_id string, customer_unique_id string, "
    "customer_zip_code_prefix string, customer_city string, customer_state string, " + TAIL,
    "raw_orders": "tenant_id string, order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string, " + TAIL,
    "raw_order_items": "tenant_id string, order_id string, order_item_id string, product_id string, "
    "seller_id string, shipping_limit_date string, price string, freight_value string, " + TAIL,
    "raw_products": "tenant_id string, product_id string, product_category_name string, "
    "product_name_lenght string, product_description_lenght string, product_photos_qty string, "
    "product_weight_g string, product_length_cm string, product_height_cm string, "
    "product_width_cm string, " + TAIL,
    "raw_order_reviews": "tenant_id string, review_id string, order_id string, review_score string, "
    "review_comment_title string, review_comment_message string, review_creation_date string, "
    "review_answer_timestamp string, " + TAIL,
    "raw_category_translation": "tenant_id string, product_category_name string, "
    "product_category_name_english string, " + TAIL,
}
DATA = {
    "raw_customers": CUSTOMERS,
    "raw_orders": ORDERS,
    "raw_order_items": ITEMS,
    "raw_products": PRODUCTS,
    "raw_order_reviews": REVIEWS,
    "raw_category_translation": TRANSLATION,
}


def raw_tables(spark, tenant: str = "golden", data: dict | None = None):
    data = data or DATA
    return {name: spark.createDataFrame(_rows(tenant, rows), SCHEMAS[name]) for name, rows in data.items()}
