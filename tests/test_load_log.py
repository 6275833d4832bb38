"""Loads of several tables switch together, and views follow them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storewise.sources import tenants
from storewise.sources.raw import read_raw
from storewise.warehouse.publish import publish_view
from tests.golden_data import SCHEMAS


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "tenant_id string, v int")


def _read(spark, folder, name):
    return sorted(tuple(r) for r in tenants.read_all_tenants(spark, f"{folder}/{name}").select("tenant_id", "v").collect())


def test_tables_switch_together_and_a_stopped_load_is_finished(spark, tmp_path):
    folder = str(tmp_path / "raw")
    tenants.replace_tables(spark, folder, {n: _rows(spark, ("ta", 1), ("tb", 1)) for n in "xyz"}, ["ta", "tb"])
    new = {"x": _rows(spark, ("ta", 2)), "y": _rows(spark, ("ta", 2), ("ta", 2)), "z": _rows(spark, ("ta", 2))}
    stopped = new | {"y": new["y"].where(F.raise_error(F.lit("stop")).isNull())}
    with pytest.raises(Exception, match="stop"):
        tenants.replace_tables(spark, folder, stopped, ["ta", "tb"], run="night-2")
    assert all(_read(spark, folder, n) == [("ta", 1), ("tb", 1)] for n in "xyz")
    before = dt.datetime.now(dt.timezone.utc)
    lost = {"x": _rows(spark, ("ta", 99)), "y": new["y"], "z": new["z"]}  # x was written before the stop
    for _ in range(2):  # the second time changes nothing
        tenants.replace_tables(spark, folder, lost, ["ta", "tb"], run="night-2")
        assert [_read(spark, folder, n) for n in "xyz"] == [[("ta", 2)], [("ta", 2), ("ta", 2)], [("ta", 2)]]
    assert tenants.read_all_tenants(spark, f"{folder}/y", before).count() == 2
    tenants.write_tenant_partitions(_rows(spark, ("tb", 3)), f"{folder}/x")
    assert _read(spark, folder, "x") == [("ta", 2), ("tb", 3)] and _read(spark, folder, "z") == [("ta", 2)]


def test_a_staged_view_follows_later_loads(spark, tmp_path):
    def orders(*ids):
        return spark.createDataFrame([("vw", i, "c", "delivered", "", "", "", "", "", dt.datetime(2020, 1, 1), 1) for i in ids],
                                     SCHEMAS["raw_orders"])

    path = f"{tmp_path}/raw/raw_orders.parquet"
    tenants.write_tenant_partitions(orders("o1", "o2", "o3"), path)
    (view,) = publish_view(spark, "stg_orders", tenants.tenant_source(spark, path, "vw"), ["vw"])
    assert spark.table(view).count() == 3
    tenants.write_tenant_partitions(orders("o4"), path)
    assert [r.order_id for r in spark.table(view).collect()] == ["o4"]
    assert read_raw(spark, f"{tmp_path}/raw", "raw_orders").count() == 1
    spark.sql(f"DROP VIEW {view}")
