"""Tables behind dashboards: sales with every subtotal, and the words of reviews."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.functions import month_start, ratio
from storewise.functions.text import strip_accents
from storewise.operators.joins import null_safe_join
from storewise.operators.ranking import positions
from storewise.plans.schema import conform

T = "tenant_id"
P = "customer_unique_id"

SALES_CUBE = (
    "tenant_id string, month date, customer_state string, product_category string, all_months boolean, "
    "all_states boolean, all_categories boolean, items bigint, orders bigint, buyers bigint, gmv decimal(23,2)"
)
REVIEW_TEXT_TOPICS = (
    "tenant_id string, score_band string, product_category string, word string, reviews bigint, "
    "share decimal(38,4), rank int"
)
DIMENSIONS = {"month": "all_months", "customer_state": "all_states", "product_category": "all_categories"}


def _with_category(rows: DataFrame, categories: DataFrame) -> DataFrame:
    named = rows.join(categories.select(T, "product_id", "product_category"), [T, "product_id"], "left")
    return named.withColumn("product_category", F.coalesce("product_category", F.lit("Unknown")))


def sales_cube(fact_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Delivered sales for all eight subsets of month, customer state and product category.

    Rows are summed per order before they are repeated for the subsets, then per buyer, so
    orders and buyers are counted without distinct aggregates.
    """
    sold = fact_rows.where(F.col("is_delivered") & F.col("purchased_at").isNotNull())
    named = _with_category(sold, categories)
    fixed = [T, P, "order_id"]
    per_order = named.groupBy(*fixed, month_start("purchased_at").alias("month"), "customer_state", "product_category") \
        .agg(F.count(F.lit(1)).alias("items"), F.sum("total_item_value").alias("gmv"))
    subsets = [[*fixed, *kept] for n in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, n)]
    sums = [F.sum("items").alias("items"), F.sum("gmv").alias("gmv")]
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in DIMENSIONS.items()]
    cells = [T, *DIMENSIONS, *DIMENSIONS.values()]
    return conform(
        per_order.groupingSets(subsets, *fixed, *DIMENSIONS).agg(*sums, *flags)
        .groupBy(*cells, P).agg(*sums, F.count(F.lit(1)).alias("orders"))
        .groupBy(*cells).agg(*sums, F.sum("orders").alias("orders"), F.count(P).alias("buyers")),
        SALES_CUBE,
    )


def review_text_topics(reviews: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """How many reviews of each score band and category use each word, most frequent first.

    Words ignore case and accents.  A review counts in every category of its order, once per word.
    """
    of_order = _with_category(items, categories).select(T, "order_id", "product_category").distinct()
    score = F.col("review_score")
    band = F.when(score <= 2, "negative").when(score >= 4, "positive").otherwise("neutral")
    text = strip_accents(F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message")))
    worded = reviews.where(score.isNotNull()).select(
        T, "order_id", band.alias("score_band"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))).alias("words"),
    ).where(F.size("words") > 0)
    group = [T, "score_band", "product_category"]
    # The added NULL word counts the group's reviews in the same pass.
    counts = worded.join(of_order, [T, "order_id"]).select(
        *group, F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"),
    ).groupBy(*group, "word").agg(F.count(F.lit(1)).alias("reviews"))
    totals = counts.where(F.col("word").isNull()).select(*group, F.col("reviews").alias("_all"))
    shares = null_safe_join(counts.where(F.col("word").isNotNull()), totals, group)
    ranked = positions(shares, group, [F.desc("reviews"), F.asc("word")], "rank")
    return conform(ranked.withColumn("share", ratio("reviews", "_all", 4)), REVIEW_TEXT_TOPICS)
