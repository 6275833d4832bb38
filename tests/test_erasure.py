"""Erasing people from every table that holds them."""

from __future__ import annotations

import pytest

from storewise.sources.raw import RAW_COLUMNS, read_raw
from storewise.warehouse.erasure import TABLES, erase_rows

# Invented rows: p1 is erased in store ta; account c2 passed from p1 to p2 between loads.
ROWS = {
    "raw_customers": [("ta", "c1", "p1"), ("ta", "c1", "p1"), ("ta", "c2", "p1"), ("ta", "c2", "p2"),
                      ("ta", "c3", "p3"), ("ta", None, None), ("tb", "c1", "p1")],
    "raw_orders": [("ta", "o1", "c1"), ("ta", "o1", "c9"), ("ta", "o2", "c2"), ("ta", "o3", "c3"),
                   ("ta", None, None), ("tb", "o1", "c1")],
    "raw_order_items": [("ta", "o1", "1"), ("ta", "o1", "2"), ("ta", "o3", "1"), ("ta", None, "1"), ("tb", "o1", "1")],
    "raw_order_payments": [("ta", "o2", "1"), ("tb", "o1", "1")],
    "raw_order_reviews": [("ta", "r1", "o2"), ("ta", "r1", "o3")],
}


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, rows in ROWS.items():
        first, second = RAW_COLUMNS[name][:2]
        spark.createDataFrame(rows, f"tenant_id string, {first} string, {second} string").write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def test_people_go_with_their_accounts_and_orders(spark, raw_dir, tmp_path):
    requests = spark.createDataFrame([("ta", "p1"), ("ta", None)], "tenant_id string, customer_unique_id string")
    out = str(tmp_path / "clean")
    counts = {(r.tenant_id, r.table_name): (r.rows_before, r.rows_erased, r.rows_left)
              for r in erase_rows(spark, raw_dir, requests, out).collect()}
    assert counts == {
        ("ta", "raw_customers"): (6, 4, 2), ("tb", "raw_customers"): (1, 0, 1),
        ("ta", "raw_orders"): (5, 3, 2), ("tb", "raw_orders"): (1, 0, 1),
        ("ta", "raw_order_items"): (4, 2, 2), ("tb", "raw_order_items"): (1, 0, 1),
        ("ta", "raw_order_payments"): (1, 1, 0), ("tb", "raw_order_payments"): (1, 0, 1),
        ("ta", "raw_order_reviews"): (2, 1, 1),
    }
    left = read_raw(spark, out, "raw_orders").select("tenant_id", "order_id").collect()
    assert {tuple(r) for r in left} == {("ta", "o3"), ("ta", None), ("tb", "o1")}
    resumed = erase_rows(spark, raw_dir, requests, out).collect()
    assert sum(r.rows_erased for r in resumed) == 11
    again = erase_rows(spark, out, requests, str(tmp_path / "again")).collect()
    assert {r.table_name for r in again} == set(TABLES) and not any(r.rows_erased for r in again)


def test_report_does_not_read_the_source_again(spark, raw_dir, tmp_path):
    requests = spark.createDataFrame([("ta", "p1")], "tenant_id string, customer_unique_id string")
    report = erase_rows(spark, raw_dir, requests, str(tmp_path / "clean"))
    assert not [file for file in report.inputFiles() if raw_dir in file]


def test_rows_without_an_id_go_with_their_owner(spark, tmp_path):
    # Invented rows: p1 has an account without an id, and account c1 an order without one.
    rows = ROWS | {"raw_customers": [("ta", "c1", "p1"), ("ta", None, "p1"), ("ta", None, "p2")],
                   "raw_orders": [("ta", None, "c1"), ("ta", None, "c2"), ("ta", "o2", "c2")]}
    for name, values in rows.items():
        first, second = RAW_COLUMNS[name][:2]
        spark.createDataFrame(values, f"tenant_id string, {first} string, {second} string").write.parquet(
            f"{tmp_path}/raw/{name}.parquet")
    requests = spark.createDataFrame([("ta", "p1")], "tenant_id string, customer_unique_id string")
    out = str(tmp_path / "clean")
    erase_rows(spark, str(tmp_path / "raw"), requests, out)
    left = {name: {tuple(r) for r in read_raw(spark, out, name).select(*RAW_COLUMNS[name][:2]).collect()}
            for name in ("raw_customers", "raw_orders")}
    assert left == {"raw_customers": {(None, "p2")}, "raw_orders": {(None, "c2"), ("o2", "c2")}}
