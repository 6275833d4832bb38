"""Staging: type each raw export's current state.

Each model reduces its raw log to the current state (latest load per record, exact
repeats once, conflicting latest rows fail the job), then renames and casts.  None
filters rows.  Guarded casts trim spaces and turn blank text into NULL first; strict
casts fail on blank or unparsable text (ANSI casts).

The typing of each model is a list of Spark SQL expressions, shared by the
DataFrame functions here and by the per-tenant views that ``warehouse.publish``
stores in the catalogue, so both always compute the same thing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from storewise.operators.current_state import current_state, reduce_repeated
from storewise.plans.schema import conform
from storewise.sources.raw import LOADER_COLUMNS, RAW_COLUMNS

STG_CUSTOMERS = (
    "tenant_id string, customer_id string, customer_unique_id string, zip_code int, "
    "customer_city string, customer_state string"
)
STG_ORDERS = (
    "tenant_id string, order_id string, customer_id string, order_status string, "
    "purchased_at timestamp_ntz, approved_at timestamp_ntz, shipped_at timestamp_ntz, "
    "delivered_at timestamp_ntz, estimated_delivery timestamp_ntz"
)
STG_ORDER_ITEMS = (
    "tenant_id string, order_id string, order_item_seq int, product_id string, "
    "seller_id string, item_price decimal(12,2), freight_cost decimal(12,2), "
    "shipping_limit_at timestamp_ntz"
)
STG_PRODUCTS = (
    "tenant_id string, product_id string, product_category string, name_length int, "
    "description_length int, product_photos_qty int, product_weight_g int, "
    "product_length_cm int, product_height_cm int, product_width_cm int"
)
STG_REVIEWS = (
    "tenant_id string, review_id string, order_id string, review_score int, "
    "review_comment_title string, review_comment_message string, "
    "review_at timestamp_ntz, answered_at timestamp_ntz"
)
STG_CATEGORY_TRANSLATION = (
    "tenant_id string, product_category_portuguese string, product_category_english string"
)


def _guarded(col: str, to: str) -> str:
    return f"CAST(NULLIF(TRIM({col}), '') AS {to})"


def _strict(col: str, to: str) -> str:
    return f"CAST({col} AS {to})"


@dataclass(frozen=True)
class StagingModel:
    """How one staging model types one raw export."""

    name: str
    raw: str
    key: tuple[str, ...]
    exprs: tuple[str, ...]
    schema: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The export's columns and the load's; the file a row came from doesn't make it another row."""
        return (*LOADER_COLUMNS, *RAW_COLUMNS[self.raw])

    def build(self, raw: DataFrame) -> DataFrame:
        return self._typed(self._current(raw.select(*self.columns)))

    def build_to_store(self, raw: DataFrame) -> DataFrame:
        """The same rows for a table that is stored at once: a first pass over the keys finds those
        that occur more than once, and only their rows are moved."""
        return self._typed(reduce_repeated(raw.select(*self.columns), ["tenant_id", *self.key], self._current))

    def _current(self, log: DataFrame) -> DataFrame:
        return current_state(log, list(self.key), what=self.raw)

    def _typed(self, current: DataFrame) -> DataFrame:
        return conform(current.selectExpr(*self.exprs), self.schema)

    def view_sql(self, table: str, tenant: str) -> str:
        """Spark SQL for this model over a stored raw table, one tenant's rows only."""
        part = ", ".join(["tenant_id", *self.key])
        return f"""
SELECT {', '.join(self.exprs)} FROM (
  SELECT * FROM (
    SELECT *, count(1) OVER (PARTITION BY {part}) AS _versions FROM (
      SELECT DISTINCT * FROM (
        SELECT {', '.join(self.columns)}, max(_loaded_at) OVER (PARTITION BY {part}) AS _latest
        FROM {table} WHERE tenant_id = '{tenant}'
      ) WHERE _loaded_at = _latest
    )
  ) WHERE CASE WHEN _versions > 1 THEN raise_error('key conflict in {self.raw}') ELSE true END
)"""


TS = "TIMESTAMP_NTZ"

MODELS = {
    m.name: m
    for m in (
        StagingModel(
            "stg_customers", "raw_customers", ("customer_id",),
            ("tenant_id", "customer_id", "customer_unique_id",
             f"{_strict('customer_zip_code_prefix', 'INT')} AS zip_code",
             "customer_city", "customer_state"),
            STG_CUSTOMERS,
        ),
        StagingModel(
            "stg_orders", "raw_orders", ("order_id",),
            ("tenant_id", "order_id", "customer_id", "order_status",
             f"{_guarded('order_purchase_timestamp', TS)} AS purchased_at",
             f"{_guarded('order_approved_at', TS)} AS approved_at",
             f"{_guarded('order_delivered_carrier_date', TS)} AS shipped_at",
             f"{_guarded('order_delivered_customer_date', TS)} AS delivered_at",
             f"{_guarded('order_estimated_delivery_date', TS)} AS estimated_delivery"),
            STG_ORDERS,
        ),
        StagingModel(
            "stg_order_items", "raw_order_items", ("order_id", "order_item_id"),
            ("tenant_id", "order_id",
             f"{_strict('order_item_id', 'INT')} AS order_item_seq",
             "product_id", "seller_id",
             f"{_strict('price', 'DECIMAL(12,2)')} AS item_price",
             f"{_strict('freight_value', 'DECIMAL(12,2)')} AS freight_cost",
             f"{_strict('shipping_limit_date', TS)} AS shipping_limit_at"),
            STG_ORDER_ITEMS,
        ),
        StagingModel(
            "stg_products", "raw_products", ("product_id",),
            ("tenant_id", "product_id",
             "NULLIF(TRIM(product_category_name), '') AS product_category",
             f"{_guarded('product_name_lenght', 'INT')} AS name_length",
             f"{_guarded('product_description_lenght', 'INT')} AS description_length",
             *[f"{_guarded(c, 'INT')} AS {c}" for c in (
                 "product_photos_qty", "product_weight_g", "product_length_cm",
                 "product_height_cm", "product_width_cm")]),
            STG_PRODUCTS,
        ),
        StagingModel(
            "stg_reviews", "raw_order_reviews", ("review_id", "order_id"),
            ("tenant_id", "review_id", "order_id",
             f"{_strict('review_score', 'INT')} AS review_score",
             "NULLIF(TRIM(review_comment_title), '') AS review_comment_title",
             "NULLIF(TRIM(review_comment_message), '') AS review_comment_message",
             f"{_strict('review_creation_date', TS)} AS review_at",
             f"{_strict('review_answer_timestamp', TS)} AS answered_at"),
            STG_REVIEWS,
        ),
        StagingModel(
            "stg_category_translation", "raw_category_translation", ("product_category_name",),
            ("tenant_id",
             "product_category_name AS product_category_portuguese",
             "product_category_name_english AS product_category_english"),
            STG_CATEGORY_TRANSLATION,
        ),
    )
}


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer accounts: zip prefix to int (strict, leading zeros lost), text as is."""
    return MODELS["stg_customers"].build(raw_customers)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders: five guarded zone-less timestamps; status left exactly as exported."""
    return MODELS["stg_orders"].build(raw_orders)


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order items, one row per unit: strict sequence, money and shipping limit."""
    return MODELS["stg_order_items"].build(raw_order_items)


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Products: guarded category and seven guarded ints, misspelt names fixed."""
    return MODELS["stg_products"].build(raw_products)


def stg_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """Reviews: strict score and timestamps, guarded title and message."""
    return MODELS["stg_reviews"].build(raw_order_reviews)


def stg_category_translation(raw_category_translation: DataFrame) -> DataFrame:
    """Category lookup renamed to Portuguese and English, values byte for byte."""
    return MODELS["stg_category_translation"].build(raw_category_translation)
