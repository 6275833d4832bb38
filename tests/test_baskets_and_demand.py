"""Companion products against a plain count, and the demand forecast against simple baselines."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storewise.models import demand
from storewise.plans import baskets
from storewise.plans.layers import Core, Staged


def test_also_bought_equals_a_plain_count(spark):
    chance = np.random.default_rng(3)
    # Invented orders; p0 is in nearly all of them.
    orders = {f"o{i}": ["p0", *(f"p{j}" for j in chance.integers(0, 30, chance.integers(0, 5)))] for i in range(400)}
    rows = [("ta", o, p) for o, ps in orders.items() for p in ps] + [("tb", "o1", "p1"), ("tb", "o1", "p1"), ("tb", "o2", "p2")]
    rows += [("ta", None, "p1"), ("ta", None, "p2"), ("ta", "o3", None)]
    got = baskets.also_bought(spark.createDataFrame(rows, "tenant_id string, order_id string, product_id string"), top=7)
    together, alone = Counter(), Counter()
    for ps in orders.values():
        alone.update(set(ps))
        together.update(permutations(set(ps), 2))

    def ratio(n, d, places):
        return (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)

    best = defaultdict(list)
    for (a, b), n in together.items():
        best[a].append((-n, alone[b], b))
    want = {("ta", a, i, b, -n, ratio(-n, alone[a], 4), ratio(-n * len(orders), alone[a] * alone[b], 2))
            for a, found in best.items() for i, (n, _, b) in enumerate(sorted(found)[:7], 1)}
    assert {tuple(r) for r in got.collect()} == want


@pytest.fixture(scope="module")
def core(spark, sf001):
    return Core(Staged(spark, sf001))


def test_forecast_beats_zero_and_the_last_weeks(spark, core, tmp_path):
    got = demand.train_and_forecast(core.fact_orders, core.translate_categories, str(tmp_path / "all")).toPandas()
    weekly = demand.weekly_units(core.fact_orders, core.translate_categories).toPandas()
    first = demand.FIRST_WEEK
    last = weekly[(weekly.week_start < first) & (weekly.week_start >= first - dt.timedelta(weeks=4))]
    key = ["tenant_id", "product_category"]
    both = got.merge(weekly, "left", on=[*key, "week_start"]).merge(
        last.groupby(key).units.sum().div(4).rename("recent").reset_index(), "left", on=key).fillna({"units": 0, "recent": 0})

    def error(guess):
        return np.sqrt(((both.units - guess) ** 2).mean())

    assert len(got) == 13 * len(weekly[weekly.week_start < first].groupby(key)) == len(got.drop_duplicates([*key, "week_start"]))
    assert (got.predicted_units >= 0).all()
    assert error(both.predicted_units) < min(error(0), error(both.recent))


def test_forecast_ignores_later_sales(spark, core, tmp_path):
    early = core.fact_orders.where(F.col("purchased_at") < F.lit("2023-10-02").cast("timestamp_ntz"))
    one, two = (demand.train_and_forecast(f, core.translate_categories, str(tmp_path / n)).toPandas()
                .sort_values(["tenant_id", "product_category", "week_start"]).predicted_units.to_numpy()
                for n, f in (("early", early), ("whole", core.fact_orders)))
    assert np.allclose(one, two)
    with pytest.raises(ValueError, match="needs sales"):
        demand.train_and_forecast(early.where("false"), core.translate_categories, str(tmp_path / "none"))
