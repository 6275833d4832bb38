"""K-means over all tenants at once: known groups, and every buyer in the nearest one."""

from __future__ import annotations

import numpy as np

from storewise.models import segments

PROFILE = ("tenant_id string, customer_unique_id string, days_since_last_order bigint, total_orders bigint, "
           "total_spent decimal(23,2)")


def _profile(spark, rows):
    from decimal import Decimal

    return spark.createDataFrame([(t, p, int(d), int(n), None if v is None else Decimal(int(v))) for t, p, d, n, v in rows], PROFILE)


def test_known_groups_are_found_in_every_tenant(spark, tmp_path):
    chance = np.random.default_rng(4)
    # Invented buyers around other values in each tenant.
    groups = {"ta": [(5, 40, 9000), (700, 1, 20), (60, 8, 500)], "tb": [(1, 2, 50), (900, 2, 50), (30, 2, 90000)]}
    rows = [(t, f"{g}-{i}", *(np.array(at) * chance.uniform(0.95, 1.05, 3)).round())
            for t, found in groups.items() for g, at in enumerate(found) for i in range(40 * (g + 1))]
    got = segments.buyer_kmeans_segments(_profile(spark, rows), k=3, model_root=str(tmp_path / "model")).collect()
    assert len(got) == len(rows)
    for tenant in groups:
        pairs = {(r.customer_unique_id[0], r.segment) for r in got if r.tenant_id == tenant}
        assert len(pairs) == 3 == len({s for _, s in pairs})
    assert spark.read.parquet(str(tmp_path / "model" / "centres")).count() == 2


def test_everyone_is_nearest_to_the_mean_of_their_segment(spark):
    chance = np.random.default_rng(8)
    rows = [("ta", f"u{i}", *chance.integers(1, 500, 3)) for i in range(300)]
    rows += [("tb", f"u{i}", 3, 1, 10) for i in range(5)] + [("tc", "u", 1, 1, None)]
    profile = _profile(spark, rows)
    got = {(r.tenant_id, r.customer_unique_id): r.segment for r in segments.buyer_kmeans_segments(profile).collect()}
    assert len(got) == len(rows) and len({s for (t, _), s in got.items() if t == "tb"}) == 1
    x = np.log1p(np.array([r[2:] for r in rows[:300]], float))
    x = (x - x.mean(0)) / x.std(0)
    mine = np.array([got["ta", f"u{i}"] for i in range(300)])
    means = np.array([x[mine == s].mean(0) for s in range(4)])
    away = ((x[:, None] - means) ** 2).sum(2)
    assert (away[np.arange(300), mine] <= away.min(1) + 0.02).all()


def test_nobody_gives_nothing(spark):
    assert segments.buyer_kmeans_segments(_profile(spark, [])).collect() == []
