"""Learn from review text whether a review is negative (score 2 or less).

Title and message are folded (case, accents, surrounding space), split into words,
hashed with word pairs into a fixed-width vector, weighted by IDF and fed to a
logistic regression.  Only the text is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.functions.text import fold_name
from storewise.models.features import positive_probability, stored_scores

T = "tenant_id"
TRAIN_BEFORE = dt.date(2023, 7, 1)
HASH_WIDTH = 1 << 18


def review_examples(reviews: DataFrame) -> DataFrame:
    """Staged reviews with a title or message: folded text and the label."""
    text = F.concat_ws(" ", F.coalesce("review_comment_title", F.lit("")),
                       F.coalesce("review_comment_message", F.lit("")))
    return reviews.where(
        F.col("review_comment_title").isNotNull() | F.col("review_comment_message").isNotNull()
    ).select(
        T, "review_id", "order_id", "review_at",
        fold_name(text).alias("text"),
        (F.col("review_score") <= 2).cast("double").alias("label"),
    )


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}!?]+", minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=HASH_WIDTH),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])


def train_and_score(examples: DataFrame, folder: str,
                    train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Fit on reviews before ``train_before``, score the rest.

    The new ``folder`` gets the model and the scores.
    """
    cut = F.lit(train_before.isoformat()).cast("date").cast("timestamp_ntz")
    examples = examples.checkpoint(eager=True)
    labelled = examples.where(F.col("label").isNotNull())
    model = pipeline().fit(labelled.where(F.col("review_at") < cut))
    model.save(f"{folder}/model")
    scored = PipelineModel.load(f"{folder}/model").transform(
        examples.where(F.col("review_at").isNull() | (F.col("review_at") >= cut))
    )
    return stored_scores(
        scored.select(T, "review_id", "order_id", positive_probability().alias("p_negative")), folder)
