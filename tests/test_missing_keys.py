"""Rows with a missing id, worked out by hand: they stay, once, with their values."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storewise import jobs
from storewise.functions.text import fold_name
from storewise.operators.current_state import current_state, latest_conflicts
from storewise.operators.ranking import positions
from storewise.plans import core, insights, marts, payments, staging
from storewise.sources.tenants import read_all_tenants, write_tenant_partitions
from storewise.warehouse import merge
from tests import golden_data


@pytest.fixture(scope="module")
def staged(spark):
    """The hand-checked store, with person u1 and product p1 unknown."""
    raw = golden_data.raw_tables(spark)
    customers = staging.stg_customers(raw["raw_customers"]).withColumn(
        "customer_unique_id", F.expr("nullif(customer_unique_id, 'u1')"))
    orders = staging.stg_orders(raw["raw_orders"])
    items = staging.stg_order_items(raw["raw_order_items"]).withColumn("product_id", F.expr("nullif(product_id, 'p1')"))
    return customers, orders, items


def test_unknown_person_keeps_address_and_scores(staged):
    customers, orders, items = staged
    dim = core.dim_customer(customers, orders, items)
    (unknown,) = dim.where("customer_unique_id IS NULL").collect()
    assert (unknown.city, unknown.state) == ("sao paulo", "SP")  # two orders from there, one from Rio
    profile = marts.customer_profile(dim, dt.date(2018, 4, 1))
    scored = insights.rfm_segments(profile).collect()
    assert len(scored) == profile.count() and sum(r.customer_unique_id is None for r in scored) == 1
    history = insights.customer_address_history(customers, orders, core.customer_primary_address(customers, orders))
    rows = history.where("customer_unique_id IS NULL").collect()
    assert sorted((r.city, r.is_primary) for r in rows) == [("rio", False), ("sao paulo", True)]


def test_orders_without_an_id_count_for_their_person(spark, tmp_path):
    raw = golden_data.raw_tables(spark)
    no_id = raw["raw_orders"].withColumn("order_id", F.expr("nullif(order_id, 'o1')"))  # the first order of u1
    for name, df in (raw | {"raw_orders": no_id}).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    dim = {r.customer_unique_id: r for r in jobs.dim_customer(spark, str(tmp_path)).collect()}
    assert dim["u1"].first_order_date == dt.datetime(2018, 1, 30, 23)
    assert (dim["u1"].city, dim["u1"].state, dim["u1"].total_orders) == ("sao paulo", "SP", 2)


def test_scores_count_strictly_worse_buyers(spark):
    rows = [("a", f"u{i}", d, n, None if m is None else D(m)) for i, (d, n, m) in enumerate(
        [(10, 1, 5), (20, 1, 5), (30, 1, 7), (40, 2, 9), (None, 1, None)])]
    profile = spark.createDataFrame(
        rows, "tenant_id string, customer_unique_id string, days_since_last_order int, total_orders long, total_spent decimal(20,2)")
    got = {r.customer_unique_id: r.segment for r in insights.rfm_segments(profile).collect()}
    assert got == {"u0": "512", "u1": "412", "u2": "314", "u3": "255", "u4": "111"}


def test_payments_and_items_of_an_unknown_order_meet(spark):
    paid = spark.createDataFrame([("a", None, D("5.00"), True), ("a", "o1", D("3.00"), True)],
                                 "tenant_id string, order_id string, payment_value decimal(12,2), valid boolean")
    items = spark.createDataFrame([("a", None, D("4.00"), D("1.00")), ("a", "o2", D("2.00"), D("0.50"))],
                                  "tenant_id string, order_id string, item_price decimal(12,2), freight_cost decimal(12,2)")
    got = {r.order_id: (r.payments, r.paid, r.due, r.status) for r in payments.payment_reconciliation(paid, items).collect()}
    assert got == {None: (1, D(5), D(5), "match"), "o1": (1, D(3), None, "no_items"), "o2": (0, None, D("2.5"), "no_payment")}


def test_percentiles_of_delivery_hours(spark):
    start = dt.datetime(2020, 1, 1)
    hours = [1, 2, 2, 3, 50, 60, 70, 80, 90, 100]
    orders = spark.createDataFrame(
        [("a", f"o{i}", "c", "delivered", start, start + dt.timedelta(hours=h)) for i, h in enumerate(hours)],
        "tenant_id string, order_id string, customer_id string, order_status string, purchased_at timestamp_ntz, delivered_at timestamp_ntz")
    customers = spark.createDataFrame([("a", "c", None)], "tenant_id string, customer_id string, customer_state string")
    (row,) = insights.delivery_time_percentiles(orders, customers).collect()
    assert (row.state, row.orders, row.p50_hours, row.p90_hours) == (None, 10, 50, 90)


LOG = "tenant_id string, order_id string, status string, _loaded_at timestamp_ntz, _batch_id bigint"


def _log(spark, rows):
    return spark.createDataFrame([(t, o, s, dt.datetime(2020, 1, day), day) for t, o, s, day in rows], LOG)


def test_many_rows_without_a_key_conflict_clearly(spark):
    log = _log(spark, [("a", None, f"s{i}", 1) for i in range(2000)] + [("a", "o", "x", 1)] * 3)
    (found,) = latest_conflicts(log, ["order_id"]).collect()
    assert (found.order_id, found.distinct_rows) == (None, 2000)
    with pytest.raises(Exception, match="key conflict"):
        current_state(log, ["order_id"]).collect()
    assert current_state(log.where("order_id = 'o'"), ["order_id"]).count() == 1


def test_merge_result_does_not_depend_on_commits(spark):
    log = _log(spark, [("a", "o", "x", 1), ("a", "o", "y", 1), ("a", "o", "z", 2), ("a", None, "n", 1), ("a", None, "m", 3)])
    for per_commit in (None, 1, 2):
        got = merge.merge_updates(spark, log, tempfile.mkdtemp(prefix="m-"), ["order_id"], batches_per_commit=per_commit)
        assert sorted((str(r.order_id), r.status) for r in got.collect()) == [("None", "m"), ("o", "z")]


def test_positions_span_partitions(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 10 > 0, F.lit("big")).alias("g"), "id")
    got = positions(rows, ["g"], [F.desc("id")]).collect()
    for group in ("big", None):
        ordered = sorted((r for r in got if r.g == group), key=lambda r: -r.id)
        assert [r.position for r in ordered] == list(range(1, len(ordered) + 1))


def test_accents_of_any_script_fold(spark):
    df = spark.createDataFrame([(" São ",), ("Йод",), ("ΆΛΦΑ",), ("Łódź",)], "n string")
    assert [r[0] for r in df.select(fold_name(F.col("n"))).collect()] == ["sao", "иод", "αλφα", "łodz"]


def test_an_empty_export_empties_the_tenant(spark):
    path = tempfile.mkdtemp(prefix="t-") + "/raw"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "tenant_id string, v int")
    write_tenant_partitions(rows, path, ["a", "b"])
    write_tenant_partitions(rows.where("tenant_id = 'a'"), path, ["a", "b"])
    assert [tuple(r) for r in read_all_tenants(spark, path).select("tenant_id", "v").collect()] == [("a", 1)]


def test_positions_move_rows_once(spark):
    rows = spark.range(100).selectExpr("if(id % 3 = 0, null, id % 3) g", "id")
    placed = positions(rows, ["g"], [F.desc("id")])
    assert "hashpartitioning" not in placed._jdf.queryExecution().executedPlan().toString()
    last = {r.g: r.n for r in placed.groupBy("g").agg(F.max("position").alias("n")).collect()}
    assert last == {None: 34, 1: 33, 2: 33}
