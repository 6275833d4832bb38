"""Forecast the units that a store sells per product category and week.

Sales are laid out on a grid of all weeks, so weeks without sales count as zero.  From any week
on the grid, the next thirteen are predicted from the category's mean sales over the last
4 to 52 weeks and from what it sold around the same week a year earlier.  One linear model
serves all stores and distances; it is trained on every past week whose next quarter is known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.models.features import stored_scores
from storewise.session import ensure_checkpoint_dir

T, C, W = "tenant_id", "product_category", "week_start"
FIRST_WEEK = dt.date(2023, 10, 2)
WEEKS = 13
YEAR = 364  # days, so weekdays stay
SPANS = (4, 13, 26, 52)
FEATURES = [f"mean_{n}" for n in SPANS] + ["year_ago"]


def weekly_units(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Delivered units per tenant, category and week (starting on Monday)."""
    sold = fact.where(F.col("is_delivered") & F.col("purchased_at").isNotNull())
    return (
        sold.join(categories, [T, "product_id"], "left")
        .groupBy(T, F.coalesce(C, F.lit("Unknown")).alias(C), F.date_trunc("week", "purchased_at").cast("date").alias(W))
        .agg(F.count(F.lit(1)).cast("double").alias("units"))
    )


def _week_grid(weekly: DataFrame, first: dt.date, until: dt.date) -> DataFrame:
    """Units of every series in every week from ``first`` to ``until``, 0 where nothing was sold."""
    weeks = F.sequence(F.lit(first), F.lit(until), F.expr("INTERVAL 7 DAYS"))
    series = weekly.select(T, C).distinct().select(T, C, F.explode(weeks).alias(W))
    return series.join(weekly, [T, C, W], "left").select(T, C, W, F.coalesce("units", F.lit(0.0)).alias("units"))


def examples(grid: DataFrame) -> DataFrame:
    """The features of each week of the grid for itself and the twelve weeks after it."""
    weeks = Window.partitionBy(T, C).orderBy(W)
    known = grid.select(
        T, C, F.col(W).alias("origin"),
        *[F.coalesce(F.avg("units").over(weeks.rowsBetween(-n, -1)), F.lit(0.0)).alias(f"mean_{n}") for n in SPANS])
    season = grid.select(T, C, F.date_add(W, YEAR).alias(W), F.avg("units").over(weeks.rowsBetween(-2, 2)).alias("year_ago"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1)))
    return (
        known.select("*", ahead.alias("_ahead")).withColumn(W, F.expr("date_add(origin, 7 * _ahead)")).drop("_ahead")
        .join(season, [T, C, W], "left").na.fill(0.0, ["year_ago"])
    )


def train_and_forecast(fact: DataFrame, categories: DataFrame, folder: str, first_week: dt.date = FIRST_WEEK) -> DataFrame:
    """Learn from sales before ``first_week`` and forecast the thirteen weeks from it on, for every
    category sold before; the new ``folder`` gets the model and the forecast."""
    ensure_checkpoint_dir(fact.sparkSession)
    weekly = weekly_units(fact, categories).where(F.col(W) < F.lit(first_week)).checkpoint(eager=True)
    first = weekly.agg(F.min(W)).first()[0]
    if first is None or first > first_week - dt.timedelta(weeks=WEEKS + 1):
        raise ValueError(f"a forecast needs sales of at least {WEEKS + 1} weeks before {first_week}")
    grid = _week_grid(weekly, first, first_week).checkpoint(eager=True)
    table = examples(grid)
    # A year of history if there is one, so that all features mean what they say.
    begin = min(first + dt.timedelta(days=YEAR), first_week - dt.timedelta(weeks=WEEKS))
    past = table.where((F.col("origin") >= F.lit(begin)) & (F.date_add("origin", 7 * WEEKS) <= F.lit(first_week)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="units", regParam=0.01, elasticNetParam=0.0),
    ])
    model.fit(past.join(grid, [T, C, W])).save(f"{folder}/model")
    coming = PipelineModel.load(f"{folder}/model").transform(table.where(F.col("origin") == F.lit(first_week)))
    return stored_scores(
        coming.select(T, C, W, F.greatest("prediction", F.lit(0.0)).alias("predicted_units")), folder)
