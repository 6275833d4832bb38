"""Plan shape and laws that hold whatever the data: tenant isolation, gap-free
spines, ranks that are permutations, failures on conflicting or unparsable input."""

from __future__ import annotations

import datetime as dt
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storewise import jobs
from storewise.plans import core, marts, staging
from storewise.sources.raw import RAW_COLUMNS
from tests import golden_data
from tests.helpers import assert_same_rows

PLAN_CHECKED = [
    "fact_orders", "dim_customer", "dim_product", "customer_profile", "daily_sales_summary",
    "customer_lifetime_value", "product_metrics", "product_reviews", "seller_scorecard",
    "tenant_monthly_kpis", "category_monthly_share", "cohort_retention", "payment_reconciliation",
    "canonical_city_names", "zip_centroids", "approx_daily_buyers",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_stay_in_the_jvm_and_never_cross(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_raw_scans_prune_columns(spark, sf0001):
    plan = jobs.daily_sales_summary(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # The daily mart never needs review or product columns.
    assert "raw_order_reviews" not in plan and "raw_products" not in plan


def test_fact_and_customers_share_the_order_log(spark, sf0001):
    daily = jobs.daily_orders(spark, sf0001)
    daily.collect()
    scans = [line for line in _plan(daily).split("Initial Plan")[0].splitlines()
             if "FileScan" in line and "order_purchase_timestamp" in line]
    assert len([s for s in scans if "isnull(order_id" not in s]) == 1


def _raw_frames(spark, raw_dir, tenant=None):
    out = {}
    for name in RAW_COLUMNS:
        df = spark.read.parquet(f"{raw_dir}/{name}.parquet")
        out[name] = df if tenant is None else df.where(F.col("tenant_id") == tenant)
    return out


def _daily(raw):
    customers = staging.stg_customers(raw["raw_customers"])
    orders = staging.stg_orders(raw["raw_orders"])
    items = staging.stg_order_items(raw["raw_order_items"])
    fact = core.fact_orders(items, orders, customers)
    return marts.daily_sales_summary(fact, core.dim_customer(customers, orders, items))


def test_all_tenants_equal_union_of_single_tenants(spark, sf0001):
    everyone = _daily(_raw_frames(spark, sf0001)).collect()
    tenants = sorted({r.tenant_id for r in everyone})
    one_by_one = []
    for t in tenants:
        one_by_one += _daily(_raw_frames(spark, sf0001, t)).collect()
    assert_same_rows(everyone, one_by_one, "tenant isolation")


def test_colliding_ids_across_tenants_do_not_mix(spark):
    raw = golden_data.raw_tables(spark, "ta")
    other = dict(golden_data.DATA)
    # The second store reuses every id with other prices.
    other["raw_order_items"] = [r[:5] + ("99.00", "9.00") for r in golden_data.ITEMS]
    raw_b = golden_data.raw_tables(spark, "tb", other)
    both = {k: raw[k].unionByName(raw_b[k]) for k in raw}
    alone = _daily(raw).collect()
    mixed = [r for r in _daily(both).collect() if r.tenant_id == "ta"]
    assert_same_rows(mixed, alone, "ta unchanged")


def test_spines_are_gap_free_and_ranks_are_permutations(spark, sf0001):
    days = jobs.day_spine(spark, sf0001).collect()
    by_tenant: dict = {}
    for r in days:
        by_tenant.setdefault(r.tenant_id, []).append(r.sales_date)
    for ds in by_tenant.values():
        ds.sort()
        assert all(b - a == dt.timedelta(days=1) for a, b in zip(ds, ds[1:]))
    perf = jobs.product_performance(spark, sf0001).collect()
    for t in {r.tenant_id for r in perf}:
        rows = [r for r in perf if r.tenant_id == t]
        n = len(rows)
        assert sorted(r.gmv_rank for r in rows) == list(range(1, n + 1))
        assert sorted(r.units_rank for r in rows) == list(range(1, n + 1))
        by_rank = sorted(rows, key=lambda r: r.gmv_rank)
        for a, b in zip(by_rank, by_rank[1:]):
            assert a.total_gmv > b.total_gmv or (a.total_gmv == b.total_gmv and a.product_id < b.product_id)


def test_repartitioning_changes_nothing(spark, sf0001):
    raw = _raw_frames(spark, sf0001)
    shuffled = {k: v.repartition(7) for k, v in raw.items()}
    assert_same_rows(_daily(raw).collect(), _daily(shuffled).collect(), "repartitioned")


def test_conflicting_latest_rows_fail_staging(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    with pytest.raises(Exception, match="key conflict"):
        staging.stg_orders(raw).collect()


def test_strict_casts_fail_on_blank_text(spark):
    data = dict(golden_data.DATA)
    data["raw_order_items"] = golden_data.ITEMS + [("o9", "1", "p1", "s1", "2018-02-02 00:00:00", "", "1.00")]
    raw = golden_data.raw_tables(spark, "ta", data)
    with pytest.raises(Exception):
        staging.stg_order_items(raw["raw_order_items"]).collect()
    data["raw_order_items"] = golden_data.ITEMS + [("o9", "1.0", "p1", "s1", "2018-02-02 00:00:00", "1", "1")]
    with pytest.raises(Exception):
        staging.stg_order_items(golden_data.raw_tables(spark, "ta", data)["raw_order_items"]).collect()


def test_exact_repeats_and_older_versions_are_reduced(spark):
    raw = golden_data.raw_tables(spark, "ta")
    older = raw["raw_orders"].withColumn("_loaded_at", F.lit(dt.datetime(2018, 3, 1)).cast("timestamp_ntz")) \
        .withColumn("order_status", F.lit("approved"))
    log = raw["raw_orders"].unionByName(raw["raw_orders"]).unionByName(older)
    assert_same_rows(staging.stg_orders(log).collect(), staging.stg_orders(raw["raw_orders"]).collect(), "reduced")


def test_quality_checks_find_odd_rows(spark, odd_dir):
    items = spark.read.parquet(f"{odd_dir}/raw_order_items.parquet")
    from storewise.plans import quality

    violations = quality.item_key_violations(items).collect()
    assert any(r.order_id is None or r.order_item_id is None for r in violations)
    assert any(r.row_count > r.distinct_rows for r in violations)
    conflicts = quality.raw_key_conflicts(spark.read.parquet(f"{odd_dir}/raw_orders.parquet")).collect()
    assert conflicts and all(r.distinct_rows > 1 for r in conflicts)


def test_ranked_and_windowed_positions_agree(spark, sf0001):
    from storewise.operators.ranking import positions

    metrics = jobs.product_metrics(spark, sf0001).select("tenant_id", "product_id", "total_gmv")
    order = [F.desc("total_gmv"), F.asc("product_id")]
    plain = metrics.withColumn("p", F.row_number().over(Window.partitionBy("tenant_id").orderBy(*order)).cast("bigint"))
    assert_same_rows(positions(metrics, ["tenant_id"], order, "p").collect(), plain.collect(), "positions")
