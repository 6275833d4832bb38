"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storewise import jobs
from storewise.operators.sketches import sample_by_key


def test_daily_buyers_within_error(spark, sf001):
    est = {(r.tenant_id, r.sales_date): r.buyers_estimate for r in jobs.approx_daily_buyers(spark, sf001).collect()}
    exact = {(r.tenant_id, r.sales_date): r.unique_customers
             for r in jobs.daily_orders(spark, sf001).where(F.col("sales_date").isNotNull()).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
    assert close >= 0.99 * len(exact)
    assert all(abs(est[k] - exact[k]) <= 0.15 * exact[k] + 1 for k in exact)


def test_price_quantiles_are_prices_of_the_right_rank(spark, sf001):
    q = jobs.approx_price_quantiles(spark, sf001).collect()
    fact = jobs.fact_orders(spark, sf001).where("is_delivered AND item_price IS NOT NULL")
    cats = jobs.translate_categories(spark, sf001)
    rows = (fact.join(cats, ["tenant_id", "product_id"], "left")
            .select("tenant_id", F.coalesce("product_category", F.lit("Unknown")).alias("c"), "item_price")
            .collect())
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.tenant_id, r.c), []).append(r.item_price)
    assert {(r.tenant_id, r.product_category) for r in q} == set(groups)
    for r in q:
        prices = sorted(groups[(r.tenant_id, r.product_category)])
        n = len(prices)
        assert r["items"] == n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(prices) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_top_sellers_shares(spark, sf001):
    got = {(r.tenant_id, r.seller_id): r.items_estimate for r in jobs.approx_top_sellers(spark, sf001).collect()}
    d = jobs.seller_scorecard(spark, sf001).collect()
    totals: dict = {}
    for r in d:
        totals[r.tenant_id] = totals.get(r.tenant_id, 0) + r["items"]
    for r in d:
        share = r["items"] / totals[r.tenant_id]
        key = (r.tenant_id, r.seller_id)
        if share >= 0.01:
            assert key in got and abs(got[key] - r["items"]) <= 0.001 * totals[r.tenant_id]
        if share < 0.005:
            assert key not in got


def test_sample_is_reproducible_and_sized(spark, sf001):
    orders = jobs.stg_orders(spark, sf001)
    a = {(r.tenant_id, r.order_id) for r in jobs.sample_orders_per_tenant(spark, sf001).collect()}
    b = {(r.tenant_id, r.order_id) for r in
         sample_by_key(orders.repartition(3), 0.01, 20240101, ["tenant_id", "order_id"]).collect()}
    assert a == b
    counts = {r.tenant_id: r["count"] for r in orders.groupBy("tenant_id").count().collect()}
    for t, n in counts.items():
        kept = sum(1 for k in a if k[0] == t)
        assert abs(kept - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


@pytest.mark.parametrize("seed", [1, 2])
def test_sample_decision_ignores_other_rows(spark, seed):
    df = spark.createDataFrame([("t", str(i)) for i in range(2000)], "tenant_id string, order_id string")
    whole = {r.order_id for r in sample_by_key(df, 0.1, seed, ["tenant_id", "order_id"]).collect()}
    half = {r.order_id for r in sample_by_key(df.where("order_id < '5'"), 0.1, seed,
                                              ["tenant_id", "order_id"]).collect()}
    assert half == {o for o in whole if o < "5"}
