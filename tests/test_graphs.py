"""Graph jobs against brute-force versions on the items of a real table."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from storewise import jobs
from storewise.operators.graph import incidence, pagerank_through_groups
from storewise.plans import graphs


def _orders(items_rows):
    by = defaultdict(lambda: defaultdict(set))
    nodes = defaultdict(set)
    for t, o, p in items_rows:
        if p is None:
            continue
        nodes[t].add(p)
        if o is not None:
            by[t][o].add(p)
    return by, nodes


@pytest.fixture(scope="module")
def items(spark, sf0001):
    return jobs.stg_order_items(spark, sf0001)


@pytest.fixture(scope="module")
def small(items):
    rows = [tuple(r) for r in items.select("tenant_id", "order_id", "product_id").collect()]
    return _orders(rows)


def test_components_match_union_find(items, small):
    by, nodes = small
    got = {(r.tenant_id, r.product_id): (r.component, r.component_size)
           for r in graphs.product_copurchase_components(items).collect()}
    for t in nodes:
        parent = {p: p for p in nodes[t]}

        def find(a):
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a

        for prods in by[t].values():
            ps = sorted(prods)
            for q in ps[1:]:
                ra, rb = find(ps[0]), find(q)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
        comp = defaultdict(list)
        for p in nodes[t]:
            comp[find(p)].append(p)
        for members in comp.values():
            smallest = min(members)
            for p in members:
                assert got[(t, p)] == (smallest, len(members))


def test_long_chains_are_one_component(spark):
    names = np.random.default_rng(6).permutation(600)
    # Invented orders of two products each: one chain of 400 and one of 150; the rest are alone.
    rows = [("ta", f"o{i}", f"p{names[j]:03d}") for i in range(549) if i != 399 for j in (i, i + 1)]
    rows += [("ta", "x", f"p{names[j]:03d}") for j in (550,)] + [("ta", None, f"p{names[j]:03d}") for j in range(551, 600)]
    rows += [("tb", "o1", "p001"), ("tb", "o2", "p002")]
    table = spark.createDataFrame(rows, "tenant_id string, order_id string, product_id string")
    got = {(r.tenant_id, r.product_id): (r.component, r.component_size)
           for r in graphs.product_copurchase_components(table).collect()}
    want = {("tb", "p001"): ("p001", 1), ("tb", "p002"): ("p002", 1)}
    for part in (names[:400], names[400:550], *names[550:, None]):
        want.update({("ta", f"p{n:03d}"): (f"p{part.min():03d}", len(part)) for n in part})
    assert got == want


def test_pagerank_matches_dense_power_iteration(items, small):
    by, nodes = small
    got = {(r.tenant_id, r.product_id): r.rank for r in graphs.product_copurchase_rank(items).collect()}
    for t in nodes:
        names = sorted(nodes[t])
        idx = {p: i for i, p in enumerate(names)}
        n = len(names)
        w = np.zeros((n, n))
        for prods in by[t].values():
            for a in prods:
                for b in prods:
                    if a != b:
                        w[idx[a], idx[b]] += 1
        out = w.sum(axis=1)
        r = np.full(n, 1.0 / n)
        for _ in range(2000):
            share = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 0)
            dangling = r[out == 0].sum()
            r = 0.15 / n + 0.85 * (share.T @ r + dangling / n)
        assert abs(sum(got[(t, p)] for p in names) - 1) < 1e-9
        for p in names:
            assert got[(t, p)] == pytest.approx(r[idx[p]], rel=1e-6)


def test_pagerank_settles_in_few_steps(spark):
    # Invented orders: a ring of 9 products, one of them in 30 more orders with a tenth; p99 is alone.
    rows = [("ta", f"o{i}", f"p{(i + k) % 9}") for i in range(9) for k in (0, 1)]
    rows += [("ta", f"x{i}", p) for i in range(30) for p in ("p0", "p9")] + [("ta", "y", "p99"), ("tb", "y", "p1")]
    table = spark.createDataFrame(rows, "tenant_id string, order_id string, product_id string")
    got = pagerank_through_groups(incidence(table), table.select("tenant_id", "product_id").distinct(), max_iterations=50)
    rank = {(r.tenant_id, r.product_id): r.rank for r in got.collect()}
    assert rank.pop(("tb", "p1")) == pytest.approx(1)
    assert len(rank) == 11 and sum(rank.values()) == pytest.approx(1, abs=1e-9)
    alone = 0.15 / (11 - 0.85)
    everyone = 0.15 / 11 + 0.85 * alone / 11
    assert rank["ta", "p99"] == pytest.approx(alone, rel=1e-6)
    assert rank["ta", "p9"] == pytest.approx(everyone + 0.85 * rank["ta", "p0"] * 30 / 32, rel=1e-6)
