"""Raw sources: CSV exports, header names, lineage, tenant scans and stacking."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storewise.sources import tenants

COLS = ["review_id", "order_id", "review_comment_message"]


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_scan_tenant_and_union_tenants(spark):
    df = spark.createDataFrame(
        [("ta", "1", None), ("ta", "1", None), ("tb", "2", "x")], "tenant_id string, k string, v string")
    assert tenants.scan_tenant(df, "ta").count() == 2
    assert tenants.scan_tenant(df, "zz").count() == 0
    with pytest.raises(ValueError):
        tenants.scan_tenant(df, "TA")
    parts = {t: df.where(F.col("tenant_id") == t).drop("tenant_id") for t in ("ta", "tb")}
    stacked = tenants.union_tenants(parts)
    assert sorted(tuple(r) for r in stacked.select(*df.columns).collect()) == sorted(
        tuple(r) for r in df.collect())


def test_reload_with_new_columns_reads_by_name(spark):
    path = tempfile.mkdtemp(prefix="sellers-") + "/t"
    old = spark.createDataFrame([("ta", "s1", "city"), ("tb", "s2", "town")],
                                "tenant_id string, seller_id string, seller_city string")
    tenants.write_tenant_partitions(old, path)
    new = spark.createDataFrame([("tb", "s3", "n")], "tenant_id string, seller_id string, seller_note string")
    tenants.write_tenant_partitions(new, path)
    got = sorted(tuple(r) for r in tenants.read_all_tenants(spark, path).select(
        "tenant_id", "seller_id", "seller_city", "seller_note").collect())
    assert got == [("ta", "s1", "city", None), ("tb", "s3", None, "n")]


def test_a_load_names_its_tenants_without_reading_rows(spark, tmp_path):
    # Invented names with characters that folder names and addresses escape.
    names = ["ta", "t b", "a:b", "50%", "x%20y"]
    df = spark.createDataFrame([(t, 1) for t in names], "tenant_id string, n int")
    df.write.partitionBy("tenant_id").parquet(str(tmp_path / "table"))
    table = spark.read.schema(df.schema).parquet(str(tmp_path / "table"))
    sc = spark.sparkContext
    sc.setJobGroup("tenants", "names of the tenants")
    try:
        assert tenants.written_tenants(table) == set(names)
        assert not sc.statusTracker().getJobIdsForGroup("tenants")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_a_load_with_and_without_rows_lists_every_tenant(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("ta", 1), ("ta", 1), ("tb", 2)], "tenant_id string, n int")
    tenants.write_tenant_partitions(df, path, ["tb", "tc"])
    assert set(tenants.current_loads(spark, path)) == {"ta", "tb", "tc"}
    assert sorted(tuple(r) for r in tenants.read_all_tenants(spark, path).select("tenant_id", "n").collect()) == [
        ("ta", 1), ("ta", 1), ("tb", 2)]
    tenants.write_tenant_partitions(df.where("false"), path, ["ta", "tb"])
    assert tenants.read_all_tenants(spark, path).count() == 0
