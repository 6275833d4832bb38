"""Model jobs evaluated on held-out data: ranking quality (ROC AUC) and error against
simple baselines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storewise import jobs
from storewise.models import spend


def auc(scores, labels) -> float:
    scores, labels = np.asarray(scores, float), np.asarray(labels, bool)
    neg = np.sort(scores[~labels])
    pos = scores[labels]
    lo = np.searchsorted(neg, pos, side="left")
    hi = np.searchsorted(neg, pos, side="right")
    return float((lo + 0.5 * (hi - lo)).sum() / (len(pos) * len(neg)))


def test_late_delivery_ranks_late_orders_first(spark, sf001):
    scored = jobs.late_delivery_model(spark, sf001)
    truth = jobs.stg_orders(spark, sf001).select(
        "tenant_id", "order_id", (F.col("delivered_at") > F.col("estimated_delivery")).alias("late"))
    rows = scored.join(truth, ["tenant_id", "order_id"]).collect()
    assert rows and all(0.0 <= r.p_late <= 1.0 for r in rows)
    by: dict = {}
    for r in rows:
        by.setdefault(r.tenant_id, []).append((r.p_late, r.late))
    big = {t: v for t, v in by.items() if len(v) >= 200}
    assert big
    for t, v in big.items():
        assert auc([p for p, _ in v], [y for _, y in v]) >= 0.60, t


def test_review_sentiment_ranks_negative_reviews_first(spark, sf001):
    scored = jobs.review_sentiment_model(spark, sf001)
    truth = jobs.stg_reviews(spark, sf001).select(
        "tenant_id", "review_id", "order_id", (F.col("review_score") <= 2).alias("neg"))
    rows = scored.join(truth, ["tenant_id", "review_id", "order_id"]).collect()
    assert auc([r.p_negative for r in rows], [r.neg for r in rows]) >= 0.80


def test_spend_adds_up_and_beats_last_quarter(spark):
    import os

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pred = jobs.next_quarter_spend_model(spark, sf)
    orders = spend.person_orders(jobs.fact_orders(spark, sf))

    def spent(lo, hi):
        return orders.where((F.col("purchased_at") >= lo) & (F.col("purchased_at") < hi)) \
            .groupBy("tenant_id", "customer_unique_id").agg(F.sum("value").alias("v"))

    rows = (pred.join(spent("2023-10-01", "2024-01-01").withColumnRenamed("v", "y"),
                      ["tenant_id", "customer_unique_id"], "left")
            .join(spent("2023-07-01", "2023-10-01").withColumnRenamed("v", "lq"),
                  ["tenant_id", "customer_unique_id"], "left").collect())
    y = np.array([r.y or 0.0 for r in rows])
    p = np.array([r.predicted_spend for r in rows])
    lq = np.array([r.lq or 0.0 for r in rows])
    assert (p >= 0).all()
    assert y.sum() / 2 < p.sum() < 2 * y.sum()
    assert p[y > 0].mean() > p[y == 0].mean()
    assert np.abs(y - p).mean() < np.abs(y - lq).mean()


@pytest.mark.parametrize("k", [4])
def test_kmeans_segments_cover_every_buyer(spark, sf0001, k):
    seg = jobs.buyer_kmeans_segments(spark, sf0001).collect()
    profile = jobs.customer_profile(spark, sf0001).count()
    assert len(seg) == profile
    assert {r.segment for r in seg} <= set(range(k))
