"""Promised delivery dates and recommendations: laws on small rows, quality on later orders."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from storewise.models import promise, recommend
from storewise.plans.layers import Core, Staged

T = "tenant_id"


@pytest.fixture(scope="module")
def core(spark):
    return Core(Staged(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")))


@pytest.fixture(scope="module")
def examples(core):
    s = core.s
    return promise.promise_examples(s.orders, s.raw("raw_customers"), s.items, s.raw("raw_sellers")).checkpoint()


def test_nine_of_ten_orders_keep_a_tighter_promise(spark, examples, tmp_path):
    got = promise.train_and_promise(examples, str(tmp_path / "all"))
    coming = examples.where("purchased_at >= '2023-07-01'")
    rows = got.join(coming, [T, "order_id"])
    assert rows.count() == got.count() == coming.count()
    assert rows.where("promised_date IS NULL OR promised_date < to_date(purchased_at)").isEmpty()
    done = rows.where("delivered_at IS NOT NULL AND estimated_delivery IS NOT NULL")
    kept, ours, theirs = done.agg(
        F.avg((F.to_date("delivered_at") <= F.col("promised_date")).cast("int")),
        F.avg(F.date_diff("promised_date", "purchased_at")), F.avg(F.date_diff("estimated_delivery", "purchased_at"))).first()
    assert 0.85 <= kept <= 0.95 and ours < theirs
    # Saved whole, with the stretch.
    assert promise.DAYS in PipelineModel.load(str(tmp_path / "all" / "model")).transform(coming.limit(5)).columns


def test_promises_ignore_what_came_later(examples, tmp_path):
    """Deliveries from the cut on don't change a promise, nor does a lack of past ones break it."""
    hidden = examples.where("order_id < '4'")
    blind = hidden.withColumns({
        c: F.when(F.col("delivered_at") < "2023-07-01", F.col(c)) for c in ("delivered_at", "days")})
    one, two = (sorted(map(tuple, promise.train_and_promise(df, str(tmp_path / n)).collect()))
                for n, df in (("a", hidden), ("b", blind)))
    assert one == two
    new = promise.train_and_promise(examples.where("purchased_at >= '2023-12-01'"), str(tmp_path / "new"))
    assert not new.isEmpty() and new.where("promised_date IS NULL").isEmpty()


def test_recommendations_find_what_buyers_buy_next(spark, core, tmp_path):
    fact = core.fact_orders.checkpoint()
    got = recommend.train_and_recommend(fact, str(tmp_path / "all")).checkpoint()
    key = [T, "customer_unique_id", "product_id"]
    bought = recommend.purchases(fact, recommend.LEARN_BEFORE)
    later = fact.where("is_delivered AND purchased_at >= '2023-10-01' AND purchased_at < '2024-01-01'").select(*key).distinct()
    nothing = spark.createDataFrame([], f"{T} string, product_id string, companion_id string, gain double")
    best = recommend.recommend(bought, recommend.best_sellers(bought), nothing)
    hits, simple = got.join(later, key).count(), best.join(later, key).count()
    assert simple >= 50 and hits >= simple / 2
    assert got.join(bought, key).isEmpty()
    assert got.exceptAll(best).count() > 0  # the choice is personal


def test_every_buyer_gets_ten_new_products_or_all_there_are(spark):
    chance = np.random.default_rng(2)
    when = dt.datetime(2023, 1, 1)
    # Invented purchases: tb has 8 products only, and u0 owns nearly everything in ta.
    rows = [("ta", f"o{i}{k}", f"u{i}", f"p{p}", when, True) for i in range(30) for k in range(2) for p in chance.integers(0, 40, 2)]
    rows += [("ta", "big", "u0", f"p{p}", when, True) for p in range(37)]
    rows += [("tb", f"o{i}", f"u{i}", f"p{i % 8}", when, True) for i in range(12)]
    rows += [("ta", "x", None, "p1", when, True), ("ta", "x", "u1", None, when, True), ("ta", "x", "u99", "p1", when, False),
             ("ta", "x", "u98", "p1", dt.datetime(2023, 10, 1), True), ("ta", "x", "u97", "p1", None, True)]
    fact = spark.createDataFrame(rows, f"{T} string, order_id string, customer_unique_id string, product_id string, "
                                       "purchased_at timestamp_ntz, is_delivered boolean")
    bought = recommend.purchases(fact, recommend.LEARN_BEFORE).checkpoint()
    sellers = recommend.best_sellers(bought).checkpoint()
    got = recommend.recommend(bought, sellers, recommend.companions(bought, sellers)).collect()
    owned, products, found = defaultdict(set), defaultdict(set), defaultdict(dict)
    for r in bought.collect():
        owned[r.tenant_id, r.customer_unique_id].add(r.product_id)
        products[r.tenant_id].add(r.product_id)
    for r in got:
        found[r.tenant_id, r.customer_unique_id][r.rank] = r.product_id
    assert len(got) == sum(map(len, found.values()))
    for buyer, own in owned.items():
        others = products[buyer[0]] - own
        assert sorted(found[buyer]) == list(range(1, min(10, len(others)) + 1))
        assert len(set(found[buyer].values()) & others) == len(found[buyer])
    assert set(found) == {b for b in owned if products[b[0]] - owned[b]}


def test_candidates_are_dealt_out_by_the_number_of_purchases(spark, monkeypatch):
    # Invented purchases of 60 buyers.
    rows = [("ta", f"o{i}", f"u{i % 60}", f"p{i % 25}") for i in range(300)]
    bought = spark.createDataFrame(rows, f"{T} string, order_id string, customer_unique_id string, product_id string").checkpoint()
    sellers = recommend.best_sellers(bought).checkpoint()
    gains = recommend.companions(bought, sellers).checkpoint()
    few = recommend.recommend(bought, sellers, gains)
    monkeypatch.setattr(recommend, "TASK_ROWS", 10, raising=False)
    many = recommend.recommend(bought, sellers, gains)
    assert many.rdd.getNumPartitions() == 30
    assert sorted(many.collect()) == sorted(few.collect())
