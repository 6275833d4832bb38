"""Publishing tables and views per tenant, and restartable merges."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from storewise.operators.current_state import current_state, reduce_repeated
from storewise.operators.quality import CheckFailed, is_primary_key
from storewise.warehouse import merge, publish
from storewise.warehouse.merge import CurrentTable
from storewise.warehouse.names import validate_tenant
from tests.helpers import assert_same_rows


def _facts(spark, rows):
    return spark.createDataFrame(rows, "tenant_id string, order_id string, seq int, v int")


def test_publish_switches_only_chosen_tenants(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    first = _facts(spark, [("ta", "o1", 1, 10), ("ta", "o1", 2, 20), ("tb", "o1", 1, 30)])
    publish.publish_table(spark, first, "facts", ["ta", "tb"], ["tenant_id", "order_id", "seq"], root)
    second = _facts(spark, [("ta", "o9", 1, 99), ("tb", "o1", 1, 31)])
    publish.publish_table(spark, second, "facts", ["ta"], ["tenant_id", "order_id", "seq"], root)
    ta = publish.read_published(spark, "facts", ["ta"]).collect()
    tb = publish.read_published(spark, "facts", ["tb"]).collect()
    assert [(r.order_id, r.v) for r in ta] == [("o9", 99)]
    assert [(r.order_id, r.v) for r in tb] == [("o1", 30)]


def test_failed_key_check_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    key = ["tenant_id", "order_id", "seq"]
    publish.publish_table(spark, _facts(spark, [("tc", "o1", 1, 1)]), "facts2", ["tc"], key, root)
    for bad in ([("tc", "o2", 1, 1), ("tc", "o2", 1, 2)], [("tc", "o3", None, 1)]):
        with pytest.raises(CheckFailed):
            publish.publish_table(spark, _facts(spark, bad), "facts2", ["tc"], key, root)
    assert [(r.order_id, r.v) for r in publish.read_published(spark, "facts2", ["tc"]).collect()] == [("o1", 1)]


def test_empty_tenant_reads_empty_and_new_column_appears(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    key = ["tenant_id", "order_id", "seq"]
    publish.publish_table(spark, _facts(spark, [("td", "o1", 1, 1), ("te", "o1", 1, 2)]),
                          "facts3", ["td", "te"], key, root)
    wider = _facts(spark, [("te", "o1", 1, 3)]).withColumn("extra", F.lit("x"))
    publish.publish_table(spark, wider, "facts3", ["td", "te"], key, root)
    assert publish.read_published(spark, "facts3", ["td"]).count() == 0
    te = publish.read_published(spark, "facts3", ["te"]).collect()
    assert [(r.v, r.extra) for r in te] == [(3, "x")]


def test_tenant_names_are_validated(spark):
    for bad in ("Amazon", "a-b", "x; drop", "", "t'1"):
        with pytest.raises(ValueError):
            validate_tenant(bad)
    with pytest.raises(ValueError):
        publish.publish_view(spark, "stg_orders", "whatever", ["ok", "Not Ok"])
    assert not spark.catalog.databaseExists("ok_core")


def test_staging_view_reads_one_tenant_and_follows_raw(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="raw-orders-")
    raw = spark.read.parquet(f"{sf0001}/raw_orders.parquet")
    tenant = sorted(r[0] for r in raw.select("tenant_id").distinct().collect())[0]
    raw.where(F.col("_batch_id") < 19000).write.mode("overwrite").parquet(folder + "/part=a")
    table = f"parquet.`{folder}/*`"
    (view,) = publish.publish_view(spark, "stg_orders", table, [tenant])
    before = spark.table(view).count()
    raw.where(F.col("_batch_id") >= 19000).write.mode("overwrite").parquet(folder + "/part=b")
    after = spark.table(view)
    expected = current_state(raw.where(F.col("tenant_id") == tenant), ["order_id"]).count()
    assert after.count() == expected >= before
    assert {r[0] for r in after.select("tenant_id").distinct().collect()} == {tenant}


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "tenant_id string, order_id string, status string, _loaded_at timestamp_ntz, _batch_id bigint")


def _t(day):
    return dt.datetime(2021, 1, day, 2)


LOG_ROWS = [
    ("a", "o1", "created", _t(1), 1), ("a", "o1", "created", _t(1), 1),
    ("a", "o2", "created", _t(1), 1), ("b", "o1", "created", _t(1), 1),
    ("a", "o1", "approved", _t(2), 2), ("b", "o2", "created", _t(2), 2),
    ("a", "o1", "delivered", _t(3), 3), ("a", "o2", "canceled", _t(4), 4),
    ("b", "o1", "delivered", _t(5), 5),
]


def test_merge_restart_equals_one_run(spark):
    log = _log(spark, LOG_ROWS)
    once = merge.merge_updates(spark, log, tempfile.mkdtemp(prefix="m-"), ["order_id"])
    root = tempfile.mkdtemp(prefix="m-")
    merge.merge_updates(spark, log, root, ["order_id"], batches_per_commit=1, stop_after_commits=2)
    partial = merge.CurrentTable(spark, root, ["order_id"]).last_commit()
    assert partial[0] == 2
    resumed = merge.merge_updates(spark, log, root, ["order_id"], batches_per_commit=1)
    again = merge.merge_updates(spark, log, root, ["order_id"], batches_per_commit=1)
    assert_same_rows(resumed.collect(), once.collect(), "resume")
    assert_same_rows(again.collect(), once.collect(), "replay")
    assert sorted((r.tenant_id, r.order_id, r.status) for r in once.collect()) == [
        ("a", "o1", "delivered"), ("a", "o2", "canceled"), ("b", "o1", "delivered"), ("b", "o2", "created")]


def test_merge_fails_on_conflicting_latest_rows(spark):
    log = _log(spark, LOG_ROWS + [("a", "o2", "shipped", _t(4), 4)])
    with pytest.raises(Exception, match="key conflict"):
        merge.merge_updates(spark, log, tempfile.mkdtemp(prefix="m-"), ["order_id"]).collect()


def test_a_commit_of_many_partitions_writes_few_files(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "sums"), ["sales_date"])
    rows = spark.range(400).selectExpr("concat('t', id % 2) tenant_id", "date_from_unix_date(int(id)) sales_date",
                                       "1L delivered_orders", "1L cents", "1L priced")
    table.append(rows.repartition(50), 0)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions")) ** 0.5
    assert len(table.read().inputFiles()) <= 2 * slices and table.read().count() == 400


def test_current_state_carries_each_row_once(spark):
    log = spark.createDataFrame([("ta", "o1", dt.datetime(2021, 1, 1), "x")], "tenant_id string, order_id string, _loaded_at timestamp_ntz, v string")
    plan = current_state(log, ["order_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max_by(") == 1


def test_only_rows_of_repeated_keys_are_reduced(spark):
    log = _log(spark, LOG_ROWS + [("b", None, "created", _t(6), 6), ("b", None, "created", _t(6), 6)])
    moved = []

    def reduce(rows):
        moved.append({(r.tenant_id, r.order_id) for r in rows.collect()})
        return current_state(rows, ["order_id"])

    expected = current_state(log, ["order_id"]).collect()
    key = ["tenant_id", "order_id"]
    assert_same_rows(reduce_repeated(log, key, reduce).collect(), expected, "repeated")
    assert_same_rows(reduce_repeated(log, key, reduce, most=3).collect(), expected, "all")
    repeated = {("a", "o1"), ("a", "o2"), ("b", "o1"), ("b", None)}
    assert moved == [repeated, repeated | {("b", "o2")}]


def test_a_key_is_checked_by_its_hashes(spark):
    key = ["tenant_id", "order_id", "seq"]
    rows = [("ta", "o1", 1, 1), ("ta", "o1", 2, 1), ("tb", "o1", 1, 1)]
    assert is_primary_key(_facts(spark, rows), key)
    assert not is_primary_key(_facts(spark, rows + rows[:1]), key)
    assert not is_primary_key(_facts(spark, rows + [("tb", None, 1, 1)]), key)
