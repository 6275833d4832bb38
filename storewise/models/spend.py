"""Predict each buyer's delivered spend in the next quarter from their history.

Training examples are (person, cut-off) pairs at several quarter starts: features
from delivered rows before the cut-off, label the spend in the following three
months.  A logistic regression estimates the chance of buying next quarter, a linear model
(trained on buying examples only) the spend if they buy.  The prediction is their product, the
expected spend, so predictions add up to what a store can expect.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.models.features import stored_scores

T = "tenant_id"
P = "customer_unique_id"
TRAIN_CUTOFFS = (dt.date(2022, 7, 1), dt.date(2022, 10, 1), dt.date(2023, 1, 1), dt.date(2023, 4, 1))
PREDICT_CUTOFF = dt.date(2023, 10, 1)
FEATURES = [
    "spend_3m", "spend_6m", "spend_12m", "spend_all", "orders_3m", "orders_12m", "orders_all",
    "days_since_last", "days_since_first", "tenant_ix",
]


def _months_before(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    return dt.date(y, m + 1, 1)


def _ts(d: dt.date):
    return F.lit(d.isoformat()).cast("date").cast("timestamp_ntz")


def person_orders(fact: DataFrame) -> DataFrame:
    """Delivered spend per person and order (order-level rows)."""
    return (
        fact.where(F.col("is_delivered") & F.col("purchased_at").isNotNull())
        .groupBy(T, P, "order_id", "purchased_at")
        .agg(F.sum("total_item_value").cast("double").alias("value"))
    )


def snapshot(orders: DataFrame, cutoff: dt.date, with_label: bool) -> DataFrame:
    """Features of every person with a delivered order before ``cutoff``; with the
    spend in the three months from ``cutoff`` as label if asked."""
    c = _ts(cutoff)
    before = F.col("purchased_at") < c

    def within(months: int):
        return before & (F.col("purchased_at") >= _ts(_months_before(cutoff, months)))

    aggs = [
        F.sum(F.when(within(3), F.col("value"))).alias("spend_3m"),
        F.sum(F.when(within(6), F.col("value"))).alias("spend_6m"),
        F.sum(F.when(within(12), F.col("value"))).alias("spend_12m"),
        F.sum(F.when(before, F.col("value"))).alias("spend_all"),
        F.count(F.when(within(3), 1)).alias("orders_3m"),
        F.count(F.when(within(12), 1)).alias("orders_12m"),
        F.count(F.when(before, 1)).alias("orders_all"),
        F.max(F.when(before, F.col("purchased_at"))).alias("_last"),
        F.min(F.when(before, F.col("purchased_at"))).alias("_first"),
    ]
    if with_label:
        nxt = (F.col("purchased_at") >= c) & (F.col("purchased_at") < _ts(_months_before(cutoff, -3)))
        aggs.append(F.coalesce(F.sum(F.when(nxt, F.col("value"))), F.lit(0.0)).alias("label"))
    per = orders.groupBy(T, P).agg(*aggs).where(F.col("orders_all") > 0)
    return per.select(
        T, P,
        *[F.coalesce(F.col(x), F.lit(0.0)).cast("double").alias(x)
          for x in ("spend_3m", "spend_6m", "spend_12m", "spend_all", "orders_3m", "orders_12m", "orders_all")],
        F.extract(F.lit("DAY"), c - F.col("_last")).cast("double").alias("days_since_last"),
        F.extract(F.lit("DAY"), c - F.col("_first")).cast("double").alias("days_since_first"),
        *(["label"] if with_label else []),
    )


def _features() -> list:
    return [
        StringIndexer(inputCol=T, outputCol="tenant_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
    ]


def buy_pipeline() -> Pipeline:
    """Chance of buying next quarter: a logistic regression on log-scaled history."""
    logs = ", ".join(f"log1p(greatest({c}, 0D)) AS log_{c}" for c in FEATURES if c != "tenant_ix")
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES if c != "tenant_ix"], outputCol="buy_features"),
        LogisticRegression(featuresCol="buy_features", labelCol="buys", regParam=0.001, maxIter=200),
    ])


AMOUNT_FEATURES = ["spend_3m", "spend_6m", "spend_12m", "orders_3m", "orders_12m"]


def amount_pipeline() -> Pipeline:
    """Mean spend of a buyer who buys: linear in recent spend, so it extrapolates to the largest
    buyers."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=AMOUNT_FEATURES, outputCol="amount_features"),
        LinearRegression(featuresCol="amount_features", labelCol="label", regParam=1.0, elasticNetParam=0.0),
    ])


def train_and_predict(fact: DataFrame, folder: str) -> DataFrame:
    """Train both models and predict; the new ``folder`` gets the models and the predictions."""
    orders = person_orders(fact).checkpoint(eager=True)
    train = (
        reduce(DataFrame.unionByName, [snapshot(orders, c, True) for c in TRAIN_CUTOFFS])
        .withColumn("buys", (F.col("label") > 0).cast("double"))
        .checkpoint(eager=True)
    )
    buy_pipeline().fit(train).save(f"{folder}/buys")
    amount_pipeline().fit(train.where(F.col("buys") == 1)).save(f"{folder}/amount")
    people = snapshot(orders, PREDICT_CUTOFF, False).checkpoint(eager=True)
    chance = PipelineModel.load(f"{folder}/buys").transform(people).select(
        T, P, vector_to_array("probability")[1].alias("_p"))
    amount = PipelineModel.load(f"{folder}/amount").transform(people).select(
        T, P, F.greatest(F.col("prediction"), F.lit(0.0)).alias("_amount"))
    return stored_scores(chance.join(amount, [T, P]).select(
        T, P, (F.col("_p") * F.col("_amount")).alias("predicted_spend")), folder)
