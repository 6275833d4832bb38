"""Predict at purchase time whether a delivered order will arrive after its
estimated date.

Only what is known when the order is placed is used: purchase time, the promised
date, the customer's and sellers' places, and the items, prices and freight.
Approval, carrier and delivery times and reviews are never read, and places are those of the
first load that brought the account or seller, as a later one may follow the purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.functions import whole_hours
from storewise.models.features import positive_probability, stored_scores

T = "tenant_id"
TRAIN_BEFORE = dt.date(2023, 7, 1)
CATEGORICAL = ["tenant_id", "customer_state", "seller_state"]
NUMERIC = [
    "purchase_hour", "purchase_dow", "purchase_month", "promised_hours", "items", "sellers",
    "products", "price", "freight", "freight_share", "max_price",
]


def first_places(log: DataFrame, key: str, state: str) -> DataFrame:
    """The state of each record as its first load gave it."""
    return log.groupBy(T, key).agg(F.min(F.struct("_loaded_at", state))[state].alias(state))


def purchase_features(orders: DataFrame, raw_customers: DataFrame, items: DataFrame,
                      raw_sellers: DataFrame) -> DataFrame:
    """The orders with a purchase time, with all their columns and what was known at the purchase."""
    sellers = first_places(raw_sellers, "seller_id", "seller_state")
    customers = first_places(raw_customers, "customer_id", "customer_state")
    basket = (
        items.join(sellers, [T, "seller_id"], "left")
        .groupBy(T, "order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("seller_id").alias("sellers"),
            F.approx_count_distinct("product_id").alias("products"),
            F.sum("item_price").cast("double").alias("price"),
            F.sum("freight_cost").cast("double").alias("freight"),
            F.max("item_price").cast("double").alias("max_price"),
            F.min("seller_state").alias("seller_state"),
        )
    )
    p = F.col("purchased_at")
    return (
        orders.where(p.isNotNull())
        .join(customers, [T, "customer_id"], "left")
        .join(basket, [T, "order_id"], "left")
        .select(
            *orders.columns,
            F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
            F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
            F.hour(p).cast("double").alias("purchase_hour"),
            F.dayofweek(p).cast("double").alias("purchase_dow"),
            F.month(p).cast("double").alias("purchase_month"),
            whole_hours("purchased_at", "estimated_delivery").cast("double").alias("promised_hours"),
            *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
              for c in ("items", "sellers", "products", "price", "freight", "max_price")],
            F.coalesce(F.col("freight") / (F.col("price") + F.col("freight")), F.lit(0.0)).alias("freight_share"),
        )
    )


def order_examples(orders: DataFrame, raw_customers: DataFrame, items: DataFrame,
                   raw_sellers: DataFrame) -> DataFrame:
    """One row per delivered order with purchase, delivery and promise times: the
    purchase-time features and the label (delivered after the estimate)."""
    delivered = orders.where(
        (F.col("order_status") == "delivered")
        & F.col("delivered_at").isNotNull()
        & F.col("estimated_delivery").isNotNull()
    )
    return purchase_features(delivered, raw_customers, items, raw_sellers).select(
        T, "order_id", "purchased_at", *CATEGORICAL[1:], *NUMERIC,
        (F.col("delivered_at") > F.col("estimated_delivery")).cast("double").alias("label"))


def pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_ix" for c in CATEGORICAL], outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5,
                        maxBins=64, seed=7)
    return Pipeline(stages=[*indexers, assembler, gbt])


def train_and_score(examples: DataFrame, folder: str,
                    train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Fit on orders purchased before ``train_before``, score the rest.

    The new ``folder`` gets the model and the scores.
    """
    cut = F.lit(train_before.isoformat()).cast("date").cast("timestamp_ntz")
    examples = examples.checkpoint(eager=True)
    train = examples.where(F.col("purchased_at") < cut)
    model = pipeline().fit(train)
    model.save(f"{folder}/model")
    scored = PipelineModel.load(f"{folder}/model").transform(examples.where(F.col("purchased_at") >= cut))
    return stored_scores(scored.select(T, "order_id", positive_probability().alias("p_late")), folder)
