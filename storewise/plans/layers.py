"""The model graph: each layer's models computed from the layer below.

``Staged`` builds the six staging models from raw tables; ``Core`` the fact and
dimensions from staged models; ``Marts`` the analytics models from both.  Each
model is built once per object, so a plan that uses a model twice shares one
DataFrame and Spark can reuse its exchanges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.plans import core, marts, staging
from storewise.sources.raw import read_raw

DEFAULT_AS_OF = dt.date(2024, 1, 1)


class Staged:
    """Staging models over the raw tables below ``raw_dir``; ``moved`` names tables that lie
    in another folder."""

    def __init__(self, spark: SparkSession, raw_dir: str, moved: Mapping[str, str] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.moved = moved or {}

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.moved.get(name, self.raw_dir), name)

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("raw_customers"))

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("raw_orders"))

    @cached_property
    def items(self) -> DataFrame:
        return staging.stg_order_items(self.raw("raw_order_items"))

    @cached_property
    def products(self) -> DataFrame:
        return staging.stg_products(self.raw("raw_products"))

    @cached_property
    def reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw("raw_order_reviews"))

    @cached_property
    def category_translation(self) -> DataFrame:
        return staging.stg_category_translation(self.raw("raw_category_translation"))


class Core:
    """Fact and dimensions from staged models."""

    def __init__(self, staged: Staged):
        self.s = staged

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The fact with every joined column (seller, customer place)."""
        return core.fact_item_rows(self.s.items, self.s.orders, self.s.customers)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return core.fact_orders(self.s.items, self.s.orders, self.s.customers)

    @cached_property
    def customer_primary_address(self) -> DataFrame:
        return core.customer_primary_address(self.s.customers, self.s.orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        """Orders without an id are taken apart: the fact joins those that have one, so both read
        the same rows and a plan with both shuffles the order log once."""
        orders, known = self.s.orders, F.col("order_id").isNotNull()
        orders = orders.where(known).unionByName(orders.where(~known))
        return core.dim_customer(self.s.customers, orders, self.s.items, self.fact_orders)

    @cached_property
    def translate_categories(self) -> DataFrame:
        return core.translate_categories(self.s.products, self.s.category_translation)

    @cached_property
    def dim_product(self) -> DataFrame:
        return core.dim_product(
            self.s.products, self.s.category_translation, self.s.items, self.s.orders
        )


class Marts:
    """Analytics models from the fact, the dimensions and staged items and reviews."""

    def __init__(self, fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                 items: DataFrame, reviews: DataFrame, as_of: dt.date | None = None):
        self.fact = fact
        self.dim_customer = dim_customer
        self.dim_product = dim_product
        self.items = items
        self.reviews = reviews
        self.as_of = as_of or dt.date.today()

    @classmethod
    def from_core(cls, c: Core, as_of: dt.date | None = None) -> "Marts":
        return cls(c.fact_orders, c.dim_customer, c.dim_product, c.s.items, c.s.reviews, as_of)

    def customer_profile(self) -> DataFrame:
        return marts.customer_profile(self.dim_customer, self.as_of)

    def daily_sales_summary(self) -> DataFrame:
        return marts.daily_sales_summary(self.fact, self.dim_customer)

    def customer_lifetime_value(self) -> DataFrame:
        return marts.customer_lifetime_value(self.fact, self.dim_customer)

    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.dim_product, self.items, self.reviews)

    MODELS = ("customer_profile", "daily_sales_summary", "customer_lifetime_value",
              "product_performance")
