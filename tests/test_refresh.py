"""Refreshing layers per tenant: published results equal the direct plans."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from storewise import jobs
from storewise.plans.staging import MODELS as STAGING_MODELS
from storewise.sources.tenants import write_tenant_partitions
from storewise.warehouse import refresh
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def tenants(spark, sf0001):
    return sorted(r[0] for r in spark.read.parquet(f"{sf0001}/raw_orders.parquet")
                  .select("tenant_id").distinct().collect())


def test_refresh_publishes_what_the_plans_compute(spark, sf0001, tenants):
    root = tempfile.mkdtemp(prefix="refresh-")
    r = refresh.Refresh(spark, sf0001, root, tenants)
    r.run()
    for model in ("fact_orders", "dim_product", "daily_sales_summary", "customer_lifetime_value"):
        assert_same_rows(r.published(model).collect(), getattr(jobs, model)(spark, sf0001).collect(), model)
    expected = jobs.stg_orders(spark, sf0001)
    assert_same_rows(r.staged("stg_orders").collect(), expected.collect(), "stg_orders")
    view = spark.table(f"{tenants[0]}_core.stg_orders")
    assert_same_rows(view.collect(), expected.where(F.col("tenant_id") == tenants[0]).collect(), "view")


def test_one_layer_for_some_tenants_and_resume(spark, sf0001, tenants):
    root = tempfile.mkdtemp(prefix="refresh-")
    first = refresh.Refresh(spark, sf0001, root, tenants)
    with pytest.raises(refresh.StopRequested):
        first.run(stop_after_models=8)
    assert len(first.finished()) == 8
    resumed = refresh.Refresh(spark, sf0001, root, tenants, run_id=first.run_id)
    resumed.run()
    assert len(resumed.finished()) == 13
    before = {t: resumed.published("daily_sales_summary").where(f"tenant_id = '{t}'").collect() for t in tenants}
    one = refresh.Refresh(spark, sf0001, root, tenants[:1])
    one.run(layers=["analytics"])
    after = resumed.published("daily_sales_summary")
    for t in tenants:
        assert_same_rows(after.where(f"tenant_id = '{t}'").collect(), before[t], t)
    assert_same_rows(after.collect(), jobs.daily_sales_summary(spark, sf0001).collect(), "all")


def test_a_load_between_stop_and_resume_changes_nothing(spark, sf0001, tenants):
    raw, root = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="refresh-")
    names = [m.raw for m in STAGING_MODELS.values()]
    logs = {n: spark.read.parquet(f"{sf0001}/{n}.parquet").where(F.col("tenant_id") == tenants[0]) for n in names}
    for name, log in logs.items():
        write_tenant_partitions(log, f"{raw}/{name}.parquet")
    first = refresh.Refresh(spark, raw, root, tenants[:1])
    with pytest.raises(refresh.StopRequested):
        first.run(stop_after_models=7)
    expected = first.staged("stg_orders").collect()
    write_tenant_partitions(logs["raw_orders"].limit(1), f"{raw}/raw_orders.parquet")
    resumed = refresh.Refresh(spark, raw, root, tenants[:1], run_id=first.run_id)
    assert_same_rows(resumed.staged("stg_orders").collect(), expected, "resumed")
    assert refresh.Refresh(spark, raw, root, tenants[:1]).staged("stg_orders").count() == 1


def test_a_run_reduces_each_raw_log_once(spark, sf0001, tenants):
    root = tempfile.mkdtemp(prefix="refresh-")
    r = refresh.Refresh(spark, sf0001, root, tenants[:1])
    r.run(layers=["intermediate"])
    for model in ("stg_customers", "stg_orders", "stg_order_items", "stg_products", "stg_category_translation"):
        assert all(root in f for f in r.staged(model).inputFiles()), model
