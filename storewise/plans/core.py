"""Star schema: the item-grain order fact and the customer and product dimensions.

Join order is chosen by hand (cost-based reordering is off by default): small
order-grain relations are joined first so that the item table, the largest, is
shuffled once.  Aggregates are taken at order grain before joining wherever the
measure allows it.  Broadcast is left to adaptive execution, which broadcasts a
side only when its measured size is under the configured threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.plans.schema import conform

T = "tenant_id"
DELIVERED = "delivered"

FACT_ORDERS = (
    "tenant_id string, order_id string, order_item_seq int, customer_id string, "
    "customer_unique_id string, product_id string, order_status string, "
    "is_delivered boolean, is_canceled boolean, is_late boolean, "
    "purchased_at timestamp_ntz, approved_at timestamp_ntz, shipped_at timestamp_ntz, "
    "delivered_at timestamp_ntz, estimated_delivery timestamp_ntz, "
    "item_price decimal(12,2), freight_cost decimal(12,2), total_item_value decimal(13,2)"
)
FACT_ORDERS_KEY = ("tenant_id", "order_id", "order_item_seq")

CUSTOMER_PRIMARY_ADDRESS = "tenant_id string, customer_unique_id string, city string, state string"

DIM_CUSTOMER = (
    "tenant_id string, customer_unique_id string, city string, state string, "
    "first_order_date timestamp_ntz, last_order_date timestamp_ntz, total_orders bigint, "
    "total_item_price decimal(22,2), total_freight_cost decimal(22,2)"
)
DIM_CUSTOMER_KEY = ("tenant_id", "customer_unique_id")

TRANSLATE_CATEGORIES = "tenant_id string, product_id string, product_category string"

DIM_PRODUCT = (
    "tenant_id string, product_id string, product_category string, name_length int, "
    "description_length int, product_photos_qty int, product_weight_g int, "
    "product_length_cm int, product_height_cm int, product_width_cm int, "
    "first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, total_orders bigint, "
    "total_units_sold bigint, total_item_price decimal(22,2), total_freight_cost decimal(22,2)"
)
DIM_PRODUCT_KEY = ("tenant_id", "product_id")


def is_delivered(status="order_status"):
    """Delivered means the exported status is exactly 'delivered' (NULL stays NULL)."""
    return (F.col(status) if isinstance(status, str) else status) == F.lit(DELIVERED)


def orders_with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose account exists, with the account's person; one row per order."""
    people = customers.select(T, "customer_id", "customer_unique_id")
    return orders.join(people, [T, "customer_id"], "inner")


def fact_item_rows(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Items of known orders of known customers, all statuses, with every joined column
    (seller, customer place) and the fact's flags.  ``fact_orders`` is its projection."""
    people = customers.select(
        T, "customer_id", "customer_unique_id", "customer_city", "customer_state", "zip_code"
    )
    order_side = orders.join(people, [T, "customer_id"], "inner")
    joined = items.join(order_side, [T, "order_id"], "inner")
    status = F.col("order_status")
    return joined.withColumns({
        "is_delivered": is_delivered(status),
        "is_canceled": status.isin("canceled", "unavailable"),
        "is_late": F.coalesce(F.col("delivered_at") > F.col("estimated_delivery"), F.lit(False)),
        "total_item_value": F.col("item_price") + F.col("freight_cost"),
    })


def fact_orders(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Item-grain fact: items of known orders of known customers, all statuses.

    Unknown products stay.  ``is_late`` compares timestamps whatever the status and
    is false when either side is NULL.  The order side (orders joined to accounts)
    is built first, so the item table is shuffled once, on the order key.
    """
    return conform(fact_item_rows(items, orders, customers), FACT_ORDERS)


def customer_primary_address(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each person's most used (city, state); latest purchase, then text order, break ties.

    The vote is aggregated map-side per (person, address) before any shuffle, and
    the top-1 window plans as a group limit, so a person with very many orders never
    moves more than their distinct addresses.
    """
    top = address_votes(customers, orders).withColumn("_rn", _most_used()).where(F.col("_rn") == 1)
    return conform(top, CUSTOMER_PRIMARY_ADDRESS)


def _most_used() -> Column:
    """The place of an address among its person's, 1 for the primary one."""
    return F.row_number().over(Window.partitionBy(T, "customer_unique_id").orderBy(
        F.desc("n"), F.desc_nulls_first("t"), F.asc_nulls_last("city"), F.asc_nulls_last("state")
    ))


def address_votes(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person and address: orders, first and last purchase, delivered orders."""
    # Staged orders are unique, so a count of order rows is a distinct count.
    sold = (is_delivered() & F.col("order_id").isNotNull()).alias("_sold")
    return (
        customers.join(orders.select(T, "customer_id", "purchased_at", sold), [T, "customer_id"], "inner")
        .groupBy(T, "customer_unique_id", F.col("customer_city").alias("city"),
                 F.col("customer_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("purchased_at").alias("f"), F.max("purchased_at").alias("t"),
             F.count_if("_sold").alias("sold"))
    )


def dim_customer(
    customers: DataFrame, orders: DataFrame, items: DataFrame, fact: DataFrame | None = None,
) -> DataFrame:
    """One row per person with an order of any status.

    First and last order times cover every status; order count and money are delivered only.
    A person's addresses and money meet in one window, so the totals are not joined.  The money's
    row has no vote and therefore never comes first.  It is summed from ``fact`` if that is stored
    already.
    """
    if fact is None:
        fact = fact_orders(items, orders, customers)
    money = fact.where(F.col("is_delivered")).groupBy(T, "customer_unique_id").agg(
        F.sum("item_price").alias("price"), F.sum("freight_cost").alias("freight")).withColumn("n", F.lit(0))
    rows = address_votes(customers, orders).unionByName(money, allowMissingColumns=True)
    person = Window.partitionBy(T, "customer_unique_id")
    totals = rows.select(
        "*",
        _most_used().alias("_rn"),
        F.min("f").over(person).alias("first_order_date"),
        F.max("t").over(person).alias("last_order_date"),
        F.sum("sold").over(person).alias("total_orders"),
        F.coalesce(F.max("price").over(person), F.lit(0)).alias("total_item_price"),
        F.coalesce(F.max("freight").over(person), F.lit(0)).alias("total_freight_cost"),
    )
    return conform(totals.where(F.col("_rn") == 1), DIM_CUSTOMER)


def with_translated_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with ``product_category`` replaced by the tenant's English name.

    The English text of the lookup row whose Portuguese name equals the category
    exactly is used, byte for byte; without such a row the original stays.
    """
    lookup = translation.select(
        T,
        F.col("product_category_portuguese").alias("product_category"),
        F.col("product_category_english").alias("_english"),
        F.lit(True).alias("_translated"),
    )
    return (
        products.join(lookup, [T, "product_category"], "left")
        .withColumn(
            "product_category",
            F.when(F.col("_translated"), F.col("_english")).otherwise(F.col("product_category")),
        )
        .drop("_english", "_translated")
    )


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """English category where the tenant's lookup has the exact name, else the original."""
    return conform(with_translated_category(products, translation), TRANSLATE_CATEGORIES)


def product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered sales per product: first and last sale, orders, units and money."""
    delivered = orders.where(is_delivered()).select(T, "order_id", "purchased_at")
    return (
        items.join(delivered, [T, "order_id"], "inner")
        .groupBy(T, "product_id")
        .agg(
            F.min("purchased_at").alias("first_seen_at"),
            F.max("purchased_at").alias("last_seen_at"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count("order_item_seq").alias("total_units_sold"),
            F.sum("item_price").alias("total_item_price"),
            F.sum("freight_cost").alias("total_freight_cost"),
        )
    )


def dim_product(
    products: DataFrame,
    translation: DataFrame,
    items: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """One row per catalogue product, sold or not, with delivered-only measures."""
    attrs = with_translated_category(products, translation)
    joined = attrs.join(product_sales(items, orders), [T, "product_id"], "left")
    zero = F.lit(0)
    return conform(
        joined.withColumns({
            "total_orders": F.coalesce("total_orders", zero),
            "total_units_sold": F.coalesce("total_units_sold", zero),
            "total_item_price": F.coalesce("total_item_price", zero),
            "total_freight_cost": F.coalesce("total_freight_cost", zero),
        }),
        DIM_PRODUCT,
    )
