"""Promise at purchase a delivery date that nine of ten orders will keep.

Boosted trees learn how many days a delivery takes.  How far real deliveries exceed that is measured
on orders that the trees have not seen, and the promise is stretched by as much as
nine of ten of them need.  Only what is known at the purchase is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.models.features import stored_scores
from storewise.models.late_delivery import CATEGORICAL, NUMERIC, T, purchase_features
from storewise.session import ensure_checkpoint_dir

TRAIN_BEFORE = dt.date(2023, 7, 1)
KEPT = 0.9
# Of orders younger than this, the slow ones are still on their way, so they would teach haste.
SETTLED_DAYS = 90
PARTS = 5  # one part in five measures the stretch
DEFAULT_DAYS = 30  # promised where no past delivery can be learnt from
DAYS = "promised_days"


def promise_examples(orders: DataFrame, raw_customers: DataFrame, items: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Every order with a purchase time: its features and ``days``, the days until its delivery."""
    rows = purchase_features(orders, raw_customers, items, raw_sellers)
    return rows.na.fill(-1.0, ["promised_hours"]).withColumn(
        "days", F.greatest(F.date_diff("delivered_at", "purchased_at"), F.lit(0)).cast("double"))


def _duration_model() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_ix" for c in CATEGORICAL], outputCol="features")
    trees = GBTRegressor(featuresCol="features", labelCol="days", maxIter=30, maxDepth=5, maxBins=64, seed=7)
    return Pipeline(stages=[*indexers, assembler, trees])


def fit_promise(past: DataFrame, kept: float = KEPT) -> PipelineModel:
    """A model that adds ``promised_days`` to orders, from ``past`` ones whose ``days`` are known."""
    part = F.pmod(F.xxhash64(T, "order_id"), F.lit(PARTS))
    learnt, unseen = past.where(part > 0), past.where(part == 0)
    if learnt.isEmpty() or unseen.isEmpty():
        return PipelineModel([SQLTransformer(statement=f"SELECT *, {DAYS_OF.format(days=DEFAULT_DAYS)} FROM __THIS__")])
    trees = _duration_model().fit(learnt)
    stretch = F.col("days") / F.greatest("prediction", F.lit(1.0))
    needed = trees.transform(unseen).agg(F.percentile_approx(stretch, kept, 10_000)).first()[0]
    days = f"greatest(prediction, 1.0D) * {needed!r}D"
    return PipelineModel([*trees.stages, SQLTransformer(statement=f"SELECT *, {DAYS_OF.format(days=days)} FROM __THIS__")])


DAYS_OF = f"CAST(ceil({{days}}) AS INT) AS {DAYS}"


def train_and_promise(examples: DataFrame, folder: str, train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Learn from deliveries made before ``train_before`` and promise a date for every order purchased
    from then on; the new ``folder`` gets the model and the dates."""
    ensure_checkpoint_dir(examples.sparkSession)
    examples = examples.checkpoint(eager=True)
    cut = F.lit(train_before).cast("timestamp_ntz")
    settled = F.lit(train_before - dt.timedelta(days=SETTLED_DAYS)).cast("timestamp_ntz")
    past = examples.where((F.col("purchased_at") < settled) & (F.col("delivered_at") < cut))
    fit_promise(past).save(f"{folder}/model")
    promised = PipelineModel.load(f"{folder}/model").transform(examples.where(F.col("purchased_at") >= cut))
    return stored_scores(
        promised.select(T, "order_id", F.date_add(F.to_date("purchased_at"), F.col(DAYS)).alias("promised_date")), folder)
