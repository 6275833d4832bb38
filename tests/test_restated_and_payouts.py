"""Restated sales against reports computed month by month, payouts and profiles on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from storewise import jobs
from storewise.plans import insights, payouts, profiles, restated, returning, statements
from storewise.plans.layers import Core, Staged
from tests.golden_data import SCHEMAS
from tests.helpers import assert_same_rows, duck_with_raw

TABLES = ("raw_orders", "raw_order_items", "raw_customers")


def _reports_one_by_one(read, months):
    """{(tenant, sales month, report month): (orders, gmv)} from the monthly figures over cut tables."""
    found = {}
    for month in months:
        end = (month + dt.timedelta(days=32)).replace(day=1)
        staged = Staged(None, "")
        staged.raw = lambda name: read(name).where(F.col("_loaded_at") < F.lit(end).cast("timestamp_ntz"))
        for r in insights.tenant_monthly_kpis(Core(staged).fact_orders).collect():
            found[r.tenant_id, r.month, month] = (r.delivered_orders, r.delivered_gmv)
    want = set()
    for tenant, sales in {k[:2] for k in found if k[1] <= k[2]}:
        before = None
        for month in (m for m in months if m >= sales):
            orders, gmv = found.get((tenant, sales, month), (0, Decimal(0)))
            want.add((tenant, sales, month, orders, gmv, None if before is None else gmv - before))
            before = gmv
    return want


def test_restated_sales_equal_reports_computed_one_by_one(spark):
    chance = np.random.default_rng(5)
    months = [dt.date(2021, m, 1) for m in range(1, 7)]
    # Invented loads: orders, items and accounts arrive in any month, and later change or move.
    rows = {name: [] for name in TABLES}

    def load(name, record, *values):
        for at in sorted(chance.choice(180, chance.integers(1, 4), replace=False)):
            loaded = dt.datetime(2021, 1, 1, 2) + dt.timedelta(days=int(at))
            rows[name].append(("ta" if len(record[0]) % 2 else "tb", *record, *[v() for v in values], loaded, int(at)))

    def pick(*options):
        return lambda: options[chance.integers(len(options))]

    for i in range(60):
        order = f"o{i}"
        load("raw_orders", (order,), pick(f"c{i}", f"c{i}", f"c{i + 1}", None), pick("delivered", "delivered", "shipped", None),
             pick("2021-02-03 10:00:00", "2021-03-31 23:59:59", "2021-05-01 00:00:00", "2022-01-01 00:00:00", " "),
             *[lambda: ""] * 4)
        for item in range(chance.integers(0, 3)):
            load("raw_order_items", (order, str(item)), lambda: "p", lambda: "s", lambda: "2021-01-01 00:00:00",
                 pick("10.00", "7.50", None), pick("1.00", "0.00"))
        if i % 5:
            load("raw_customers", (f"c{i}",), pick("u1", "u2", None), lambda: "1", lambda: "x", lambda: "SP")
    frames = {name: spark.createDataFrame(found + found[:3], SCHEMAS[name]).persist() for name, found in rows.items()}
    newest = max(r[-2] for found in rows.values() for r in found).date().replace(day=1)
    got = {tuple(r) for r in restated.restated_sales(*[frames[n] for n in TABLES]).collect()}
    want = _reports_one_by_one(frames.__getitem__, [m for m in months if m <= newest])
    assert any(r[5] for r in want) and got == want


def test_last_report_equals_the_present_figures(spark, sf0001):
    got = jobs.restated_sales(spark, sf0001)
    last = got.agg(F.max("report_month")).first()[0]
    now = jobs.tenant_monthly_kpis(spark, sf0001).select("tenant_id", "month", "delivered_orders", "delivered_gmv")
    assert_same_rows(got.where(F.col("report_month") == F.lit(last)).drop("report_month", "revision").collect(), now.collect())


def test_restated_sales_of_nothing_and_of_conflicts(spark):
    none = [spark.createDataFrame([], SCHEMAS[n]) for n in TABLES]
    assert restated.restated_sales(*none).collect() == []
    # Two rows of January's last load disagree; a load of February would settle it for later reports only.
    def row(status, day):
        return ("ta", "o", "c", status, "2021-01-01 10:00:00", "", "", "", "", dt.datetime(2021, 1, 1) + dt.timedelta(days=day), day)

    orders = spark.createDataFrame([row("shipped", 5), row("delivered", 5), row("delivered", 40)], SCHEMAS["raw_orders"])
    items = spark.createDataFrame([("ta", "o", "1", "p", "s", "2021-01-01 00:00:00", "1", "1", dt.datetime(2021, 1, 9), 9)],
                                  SCHEMAS["raw_order_items"])
    with pytest.raises(Exception, match="key conflict in raw_orders"):
        restated.restated_sales(orders, items, none[2]).collect()


def test_payouts_share_every_cent(spark):
    def cents(*amounts):
        return [Decimal(a) for a in amounts]

    paid = {"o1": "10.00", "o2": "0.02", "o3": "5.00", "o4": "7.00", "o5": "1.00"}
    validated = spark.createDataFrame(
        [("ta", o, Decimal(p), True) for o, p in paid.items()] + [("ta", "o1", Decimal(9), False)],
        "tenant_id string, order_id string, payment_value decimal(12,2), valid boolean")
    orders = spark.createDataFrame([("ta", o, "shipped" if o == "o5" else "delivered") for o in [*paid, "o6"]],
                                   "tenant_id string, order_id string, order_status string")
    items = spark.createDataFrame(
        [("ta", o, s, *cents(price, freight)) for o, s, price, freight in [
            ("o1", "a", "1", "0"), ("o1", "b", "1", "0"), ("o1", None, "0.5", "0.5"), ("o2", "b", "3", "0"), ("o2", "a", "3", "0"),
            ("o2", "c", "3", "0"), ("o2", "c", "-9", "0"), ("o3", "a", "0", "0"), ("o3", "b", "-1", "0"), ("o5", "a", "1", "0")]],
        "tenant_id string, order_id string, seller_id string, item_price decimal(12,2), freight_cost decimal(12,2)")
    got = {(r.order_id, r.seller_id): (r.items, str(r.item_value), str(r.payout))
           for r in payouts.seller_payouts(validated, items, orders).collect()}
    assert got == {
        ("o1", "a"): (1, "1.00", "3.34"), ("o1", "b"): (1, "1.00", "3.33"), ("o1", None): (1, "1.00", "3.33"),
        ("o2", "a"): (1, "3.00", "0.01"), ("o2", "b"): (1, "3.00", "0.01"), ("o2", "c"): (2, "3.00", "0.00"),
        ("o3", None): (2, "0.00", "5.00"), ("o4", None): (0, "0.00", "7.00")}


def test_profile_tells_texts_apart(spark):
    # Made-up values, one column.
    values = ["1", " -2.50 ", "3.", "+4", "1\n", "", "  ", None, "b", "b", "B", "B", "é😀", "2021-02-29 00:00:00",
              " 2020-02-29 23:59:59", "2020-02-29", "\t"]
    table = spark.createDataFrame([("ta", v) for v in values] + [("tb", " ")], "tenant_id string, text string")
    got = {r.tenant_id: tuple(r)[1:] for r in profiles.profile_tables({"notes": table}).collect()}
    assert got == {"ta": ("notes", "text", 17, 1, 2, 12, 2, 1, 1, 20, "B", 2),
                   "tb": ("notes", "text", 1, 0, 1, 0, 0, 0, None, None, None, 0)}


def test_waiting_buyers_count_as_long_as_they_were_watched(spark):
    def order(person, name, day, late=False, delivered=True):
        return ("ta", person, name, dt.datetime(2021, 1, day, 12), late, delivered)

    fact = spark.createDataFrame(
        [order("a", "1", 1), order("a", "1", 1), order("a", "2", 3), order("a", "3", 4), order("b", "4", 1), order("b", "5", 6),
         order("c", "6", 8), order("d", "7", 9), order("d", "8", 10, delivered=False), order("e", "9", 1, True),
         order("e", "10", 1), order(None, "11", 1), order(None, "12", 2), order("f", "13", 12)],
        "tenant_id string, customer_unique_id string, order_id string, purchased_at timestamp_ntz, is_late boolean, is_delivered boolean")
    got = [tuple(r)[1:] for r in returning.repurchase_curve(fact, dt.date(2021, 1, 11)).orderBy("days").collect()]
    # c waits for 2 days and d for 1; e's two orders tie, and "10" sorts first.
    assert [r[:4] for r in got] == [(False, 0, 5, 1), (False, 2, 3, 1), (False, 5, 1, 1)]
    assert np.allclose([r[4] for r in got], [1 / 5, 1 - 4 / 5 * 2 / 3, 1])


def test_profile_of_odd_tables_equals_sql(spark, odd_dir):
    want = duck_with_raw(odd_dir).execute(statements.sql_for("profile_raw_tables")).fetchall()
    assert_same_rows(jobs.profile_raw_tables(spark, odd_dir).collect(), want)
