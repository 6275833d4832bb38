"""Streaming jobs restarted from their checkpoints give the batch result, without
double counting."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from storewise.operators.current_state import current_state
from storewise.streaming import jobs as sj
from tests.helpers import assert_same_rows


def _orders(spark):
    rows = []
    for day in range(1, 9):
        loaded = dt.datetime(2021, 1, day, 2)
        for k in range(day):
            status = "delivered" if (k + day) % 3 else "shipped"
            rows.append(("ta", f"o{k}", f"c{k}", status, f"2021-01-0{max(1, k)} 10:00:00", "", "", "", "",
                         loaded, 18628 + day))
        rows.append(("tb", "o1", "c1", "created", " 2021-01-01 09:00:00", "", "", "", "", loaded, 18628 + day))
    rows.append(rows[-1])  # an exact repeat
    # First loaded six days after its purchase hour, then loaded again.
    for day in (8, 9):
        rows.append(("ta", "late1", "c9", "delivered", "2021-01-02 10:30:00", "", "", "", "",
                     dt.datetime(2021, 1, day, 2), 18628 + day))
    return spark.createDataFrame(rows, sj.raw_schema("raw_orders"))


def _land(df, folder, batches):
    """One file per load, modification times ascending with the load."""
    for i, b in enumerate(batches):
        path = f"{folder}/b{b}"
        df.where(F.col("_batch_id") == b).coalesce(1).write.mode("overwrite").parquet(path)
        stamp = time.time() - 1000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def test_order_merge_survives_restart(spark):
    orders = _orders(spark)
    landing, root, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "cur-", "ckpt-"))
    batches = sorted(r[0] for r in orders.select("_batch_id").distinct().collect())
    _land(orders, landing, batches[:4])
    stream = sj.export_stream(spark, f"{landing}/*", "raw_orders", files_per_trigger=2)
    sj.stream_order_merge(stream, root, ckpt)
    _land(orders, landing, batches[4:])
    sj.stream_order_merge(sj.export_stream(spark, f"{landing}/*", "raw_orders", files_per_trigger=3), root, ckpt)
    sj.stream_order_merge(sj.export_stream(spark, f"{landing}/*", "raw_orders"), root, ckpt)
    got = sj.CurrentTable(spark, root, ["order_id"], schema=sj.raw_schema("raw_orders")).read()
    assert_same_rows(got.collect(), current_state(orders, ["order_id"]).collect(), "merged")


def _stream(spark, landing, name="raw_orders", files=2):
    return sj.export_stream(spark, f"{landing}/*", name, files)


def test_hours_are_written_once_when_they_close(spark):
    orders = _orders(spark)
    landing, root, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "seen-", "ckpt-"))
    batches = sorted(r[0] for r in orders.select("_batch_id").distinct().collect())

    def written():
        rows = spark.read.schema(sj.HOURLY_ORDERS).parquet(f"{root}/hours").collect()
        assert len({(r.tenant_id, r.window_start) for r in rows}) == len(rows)
        return {(r.tenant_id, r.window_start): r.orders for r in rows}

    _land(orders, landing, batches[:4])  # up to the fourth, 2 o'clock
    sj.stream_hourly_orders_cutoff(_stream(spark, landing, files=5), root, ckpt)
    first = written()
    # tb's order comes 16 hours after its hour and counts once; o0 and o1 share an hour.
    assert first == {("tb", dt.datetime(2021, 1, 1, 9)): 1, ("ta", dt.datetime(2021, 1, 1, 10)): 2}
    _land(orders, landing, batches[4:])
    sj.stream_hourly_orders_cutoff(_stream(spark, landing), root, ckpt)
    second = written()
    assert first.items() <= second.items()
    # late1 came more than 48 hours after its hour ended: only o2 counts.
    assert second[("ta", dt.datetime(2021, 1, 2, 10))] == 1 and second[("ta", dt.datetime(2021, 1, 3, 10))] == 1
    assert ("ta", dt.datetime(2021, 1, 7, 10)) not in second  # still open at the last load


def test_new_buyers_leave_out_unknown_people(spark):
    landing, root, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "new-", "ckpt-"))
    people = {1: ["a", "b", None], 2: ["b", "c", "c"], 3: ["a", None]}
    rows = spark.createDataFrame(
        [("ta", f"{p}{d}", p, "", "", "", dt.datetime(2021, 1, d, 2), d) for d, ps in people.items() for p in ps],
        sj.raw_schema("raw_customers"))
    for day in (1, 2, 3):
        _land(rows, landing, [day])
        sj.stream_new_buyers(_stream(spark, landing, "raw_customers"), root, ckpt)
    got = {r.load_date.day: r.new_people for r in sj.new_buyers_table(spark, root).read().collect()}
    assert got == {1: 2, 2: 1}


def test_an_alert_is_written_when_a_day_gets_it(spark):
    landing, root, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("land-", "alert-", "ckpt-"))
    # Made-up reviews of one day: the fifth bad one comes with the second load, again with the third.
    loads = {1: [1, 1, 2, 2, 5], 2: [1, 1, 2, 2, 5, 1], 3: [1, 1, 2, 2, 5, 1, 1]}
    rows = spark.createDataFrame(
        [("ta", f"r{i}", "o", str(score), "", "", "2021-01-01 00:00:00", "", dt.datetime(2021, 1, d, 2), d)
         for d, scores in loads.items() for i, score in enumerate(scores)], sj.raw_schema("raw_order_reviews"))
    for day in (1, 2, 3):
        _land(rows, landing, [day])
        sj.stream_negative_review_alerts(_stream(spark, landing, "raw_order_reviews"), root, ckpt)
    assert [(r.reviews, r.negative, r._loaded_at.day) for r in sj.raised_alerts(spark, root).collect()] == [(6, 5, 2)]
    assert [tuple(r)[2:] for r in sj.with_alert(sj.review_days_table(spark, root).read()).collect()] == [(7, 6, True)]


def test_daily_gmv_takes_back_what_changed(spark):
    root, ckpt, orders, items = (tempfile.mkdtemp(prefix=p) for p in ("gmv-", "ckpt-", "orders-", "items-"))

    def load(day, statuses, prices):
        at = dt.datetime(2021, 1, day, 2)
        _land(spark.createDataFrame([("ta", o, "c", s, "2021-01-01 10:00:00", "", "", "", "", at, day) for o, s in statuses],
                                    sj.raw_schema("raw_orders")), orders, [day])
        _land(spark.createDataFrame([("ta", o, i, "p", "s", "", price, "1.00", at, day) for o, i, price in prices],
                                    sj.raw_schema("raw_order_items")), items, [day])
        sj.stream_daily_gmv(_stream(spark, orders), _stream(spark, items, "raw_order_items"), root, ckpt)
        return [(r.delivered_orders, str(r.gmv)) for r in sj.daily_gmv(sj.gmv_sums(spark, root).read()).collect()]

    assert load(1, [("o1", "delivered"), ("o2", "shipped")], [("o1", "1", "10.00"), ("o2", "1", "5.00")]) == [(1, "11.00")]
    assert load(2, [("o2", "delivered")], [("o1", "1", "12.50"), ("o1", "2", "1.00"), ("o1", "2", "1.00")]) == [(2, "21.50")]
    assert load(3, [("o1", "canceled")], []) == [(1, "6.00")]
    assert load(4, [("o2", "canceled")], [("o3", "1", "9.00")]) == []


def test_differing_latest_rows_of_an_order_fail_the_sums(spark):
    columns = "tenant_id string, order_id string, record string, loaded int, value long"
    # Invented versions of an order and its items.
    rows = [("ta", "o", "order", 1, None), ("ta", "o", "order", 2, 18000), ("ta", "o", "#1", 1, 500), ("ta", "o", "#1", 1, 500),
            ("ta", "o", "#2", 1, 700), ("ta", "o", "#2", 2, None)]
    assert [tuple(r) for r in sj.order_changes(spark.createDataFrame(rows, columns)).collect()] == [("ta", 18000, 1, 500, 1)]
    with pytest.raises(Exception, match="key conflict"):
        sj.order_changes(spark.createDataFrame([*rows, ("ta", "o", "#2", 2, 700)], columns)).collect()


def test_one_state_holds_the_hours_of_a_week():
    class State:
        """Stands in for the stream's state of one store and week."""
        exists, get, timeout, now = False, None, None, 0

        def update(self, value):
            self.exists, self.get = True, value

        def remove(self):
            self.exists, self.get = False, None

        def setTimeoutTimestamp(self, at):
            self.timeout = at

        def getCurrentWatermarkMs(self):
            return self.now

    def call(*hours):
        batch = pd.DataFrame({"hour": [h * 3600 for h in hours], "orders": 1})
        return [tuple(r) for out in sj._closing(("ta", 0), [batch] if hours else [], state) for r in out.itertuples(index=False)]

    state = State()
    assert call(1, 2, 1) == [] and call(2, 5) == []
    assert state.timeout == 50 * 3_600_000 + 1
    state.now = 51 * 3_600_000 + 2
    assert call(5) == [("ta", 3600, 2), ("ta", 7200, 2)]
    assert state.timeout == 54 * 3_600_000 + 1
    state.now = state.timeout + 1
    assert call() == [("ta", 5 * 3600, 2)] and not state.exists
