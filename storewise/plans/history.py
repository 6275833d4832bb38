"""Every exported version of an order with the period in which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.plans.schema import conform
from storewise.sources.raw import LOADER_COLUMNS, RAW_COLUMNS

T = "tenant_id"

ORDER_HISTORY = (
    "tenant_id string, order_id string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string"
)


def order_history(raw_orders: DataFrame) -> DataFrame:
    """One row per version: a load starts a new one where any exported value changed.

    Exact repeats count once and rows without an order id are left out.  Rows of one order that
    differ within a load fail the job.  The windows run over one order's loads.
    """
    business = RAW_COLUMNS["raw_orders"]
    rows = raw_orders.where(F.col("order_id").isNotNull()).select(*LOADER_COLUMNS, *business).distinct()
    loads = Window.partitionBy(T, "order_id").orderBy("_loaded_at")
    values = F.struct(*business)
    conflict = F.raise_error(F.concat(
        F.lit("key conflict in raw_orders: rows of one load differ for order "), F.col("order_id")))
    starts = rows.select(
        "*", F.lag("_loaded_at").over(loads).alias("_before"), F.lag(values).over(loads).alias("_old"),
    ).where(
        F.when(F.col("_before") == F.col("_loaded_at"), conflict)
        .otherwise(F.col("_before").isNull() | ~F.col("_old").eqNullSafe(values))
    )
    until = F.lead("_loaded_at").over(loads)
    return conform(
        starts.select(
            T, *business, F.row_number().over(loads).alias("version"),
            F.col("_loaded_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current")),
        ORDER_HISTORY,
    )


def orders_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """All orders as they stood at ``moment``."""
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
