"""Loading exports up to the marts, broken references and order versions, on made-up rows."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest

from storewise.plans import history, quality
from storewise.plans.layers import DEFAULT_AS_OF
from storewise.sources.loading import load_exports
from storewise.sources.raw import RAW_COLUMNS, read_raw
from storewise.warehouse.build import build_marts
from tests.golden_data import DATA, SCHEMAS

# A made-up payment type with the characters that the exporter escapes.
PAYMENTS = [("o1", "1", 'vale "a\\b"', "1", "55.00")]


def _export(root, data) -> str:
    for name, columns in RAW_COLUMNS.items():
        os.makedirs(root / name / "ta")
        backslash = name == "raw_order_payments"
        with open(root / name / "ta" / "part.csv", "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n", doublequote=not backslash,
                             escapechar="\\" if backslash else None)
            out.writerows([columns, *data.get(name, [])])
    return str(root)


def test_exports_become_marts_and_failed_loads_change_nothing(spark, tmp_path):
    raw = str(tmp_path / "raw")
    data = DATA | {"raw_order_payments": PAYMENTS}
    load_exports(spark, _export(tmp_path / "first", data), ["ta"], raw, dt.datetime(2018, 4, 1, 2))

    payment = read_raw(spark, raw, "raw_order_payments").first()
    assert (payment.payment_type, payment._batch_id, payment.source_file) == (PAYMENTS[0][2], 17622, "part.csv")
    marts = build_marts(spark, raw, str(tmp_path / "marts"), DEFAULT_AS_OF)
    days = {r.sales_date: r.total_orders for r in marts["daily_sales_summary"].collect()}
    assert len(days) == 31 and days[dt.date(2018, 1, 31)] == 1 and days[dt.date(2018, 2, 1)] == 0
    assert {name: df.count() for name, df in marts.items()} == {
        "customer_profile": 3, "daily_sales_summary": 31, "customer_lifetime_value": 3, "product_performance": 4}

    short = data | {"raw_geolocation": [("01310", "-23.5")]}
    with pytest.raises(Exception):
        load_exports(spark, _export(tmp_path / "short", short), ["ta"], raw)
    assert read_raw(spark, raw, "raw_orders").count() == len(DATA["raw_orders"])

    load_exports(spark, _export(tmp_path / "none", {}), ["ta"], raw)
    assert read_raw(spark, raw, "raw_orders").count() == 0


def test_broken_references_name_the_missing_value(spark):
    at, later = dt.datetime(2018, 4, 1), dt.datetime(2018, 4, 2)
    rows = {
        "raw_products": [("ta", "p1", " toys ", *[None] * 7, at, 1), ("ta", "p2", "pets", *[None] * 7, at, 1),
                         ("ta", "p2", "pets", *[None] * 7, at, 1), ("ta", "p2", "pets", *[None] * 7, later, 2),
                         ("ta", "p3", "  ", *[None] * 7, at, 1), ("tb", "p1", "toys", *[None] * 7, at, 1)],
        "raw_category_translation": [("ta", "toys", "toys", at, 1)],
    }

    def raw(name):
        schema = SCHEMAS.get(name) or "tenant_id string, " + "".join(
            f"{c} string, " for c in RAW_COLUMNS[name]) + "_loaded_at timestamp_ntz, _batch_id bigint"
        return spark.createDataFrame(rows.get(name, []), schema)

    column = ("raw_products", "product_category_name")
    assert sorted(tuple(r) for r in quality.broken_references(raw).collect()) == [
        ("ta", *column, "pets", 2), ("tb", *column, "toys", 1)]


def test_order_versions_cover_the_time_without_overlap(spark):
    def load(day, status, order="o1"):
        return ("ta", order, "c1", status, None, "", "", "", "", dt.datetime(2018, 4, day), day)

    rows = [load(1, "approved"), load(1, "approved"), load(2, "approved"), load(3, "shipped"),
            load(5, "approved"), load(1, "approved", None)]
    found = history.order_history(spark.createDataFrame(rows, SCHEMAS["raw_orders"]))
    assert [(r.version, r.order_status, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
            for r in found.orderBy("version").collect()] == [
        (1, "approved", 1, 3, False), (2, "shipped", 3, 5, False), (3, "approved", 5, None, True)]
    assert [r.version for r in history.orders_at(found, dt.datetime(2018, 4, 3)).collect()] == [2]
    assert history.orders_at(found, dt.datetime(2018, 3, 31)).count() == 0
    with pytest.raises(Exception, match="key conflict"):
        history.order_history(spark.createDataFrame(
            [load(1, "approved"), load(1, "shipped")], SCHEMAS["raw_orders"])).collect()
