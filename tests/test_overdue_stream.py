"""Overdue alerts, loaded night by night or all at once, against a plain walk through the loads."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from storewise.streaming import jobs as sj
from storewise.streaming import overdue
from tests.test_streaming import _land, _stream


def _night(day):
    return dt.datetime(2021, 1, 1, 2) + dt.timedelta(days=int(day))


def _walk(rows):
    """{(tenant, order): (status, estimate, night)} by looking at all orders every night."""
    latest, found = {}, {}
    for night in sorted({r[9] for r in rows}):
        latest.update({(r[0], r[1]): r for r in rows if r[9] == night and r[1] is not None})
        for key, r in latest.items():
            estimate = r[8].strip() and dt.datetime.fromisoformat(r[8].strip())
            is_open = not r[7].strip() and r[3] not in ("delivered", "canceled", "unavailable")
            if is_open and estimate and estimate <= night and key not in found:
                found[key] = (r[3], estimate, night)
    return found


@pytest.mark.parametrize("per_run, files", [(3, 1), (12, 5)])
def test_each_overdue_order_alerts_once(spark, tmp_path, per_run, files):
    chance = np.random.default_rng(9)
    rows = []
    # Invented orders of 1 to 4 versions; no store loads every night.
    for i in range(80):
        for day in sorted(chance.choice(12, chance.integers(1, 5), replace=False)):
            status = ["created", "shipped", "delivered", "canceled", "Delivered", None][chance.integers(6)]
            delivered = ["", "", " ", "2021-01-03 10:00:00"][chance.integers(4)]
            estimate = [f"2021-01-{chance.integers(1, 20):02d} 00:00:00", "2021-01-05 02:00:00 ", ""][chance.integers(3)]
            rows.append((f"t{i % 3}", f"o{i // 2}" if i else None, "c", status, "", "", "", delivered, estimate, _night(day), int(day)))
    table = spark.createDataFrame(rows + rows[:5], sj.raw_schema("raw_orders"))
    landing, root, ckpt = (str(tmp_path / n) for n in ("landing", "root", "ckpt"))
    days = sorted({r[10] for r in rows})
    for start in range(0, len(days), per_run):
        _land(table, landing, days[start:start + per_run])
        overdue.stream_overdue_orders(_stream(spark, landing, files=files), root, ckpt)
    got = [tuple(r) for r in overdue.overdue_alerts(spark, root).collect()]
    want = _walk(rows)
    assert len(got) == len(want) and {r[:2]: r[2:] for r in got} == want


def test_differing_rows_of_a_load_fail(spark):
    rows = [("ta", "o", "c", s, "", "", "", "", "", _night(1), 1) for s in ("created", None)]
    table = spark.createDataFrame(rows, sj.raw_schema("raw_orders"))
    with pytest.raises(Exception, match="key conflict"):
        overdue.order_versions(table).collect()
