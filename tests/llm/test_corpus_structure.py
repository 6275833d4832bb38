"""Hard negatives, manifests and fingerprints against plain versions on small invented rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storewise.llm import hard_negatives as hn
from storewise.llm import syncmers
from storewise.llm.manifest import folded_root, merkle_proofs, proof_digest, row_digest
from tests.llm.test_text_operators import empty, odd, odd_texts, prose

__all__ = ["empty", "odd"]


# ------------------------------------------------------------ hard negatives

VECTORS = "vec_id long, label long, vector array<long>, anchor int, score string"


def plain_negatives(rows: list[tuple], every: int, positives: int, negatives: int, percent: int) -> Counter:
    rows = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[2]]
    found = Counter()
    for k, (i, label, v) in enumerate(rows):
        if i is None or i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j is not None, j or 0, other, n)
                        for n, (j, other, w) in enumerate(rows) if n != k)
        for s, _, p, *_ in [x for x in scored if x[3] == label][:positives]:
            near = [x for x in scored if x[3] != label and percent * -s <= 100 * -x[0] <= 100 * -s][:negatives]
            found.update((i, p, rank, n[2], -s, -n[0]) for rank, n in enumerate(near, 1))
    return found


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    chance = random.Random(5)
    rows = [(i, chance.randrange(3), [chance.randrange(-9, 30) for _ in range(4)]) for i in range(400)]
    rows += [(400 + i, i % 3, [7, 7, 7, 7]) for i in range(150)]  # one common vector
    rows += [(10, 1, [7, 7, 7, 7]), (20, *rows[20][1:]), (20, *rows[20][1:])]  # repeated ids and rows
    rows += [(600, None, [1, 2, 3, 4]), (610, 1, None), (620, 1, [1, None, 3, 4]), (630, 2, []), (640, 0, [9, 9]),
             (650, 2, [0, 0, 0, 0]), (660, 0, [-5, -5, -5, -5]), (670, 1, [1 << 40, 1, -(1 << 40), 1])]
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 20)  # several blocks
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS).repartition(5)
    got = hn.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=4, negatives=3, percent=70)
    assert Counter(map(tuple, got.collect())) == plain_negatives(rows, 10, 4, 3, 70)
    assert hn.hard_negatives(df.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert hn.hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_products_are_exact_at_any_size():
    big = np.array([[3 << 40, 5], [1 << 62, 1 << 62], [2, 3]])
    want = [[sum(x * y for x, y in zip(a, b)) for b in big.tolist()] for a in big.tolist()]
    assert hn.products(big, big).tolist() == [[min(x, 2 ** 63 - 1) for x in row] for row in want]


# ------------------------------------------------------------------ manifest

def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The last remaining digest and each node's runs on the way to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for n, place in enumerate(at):
            proofs[n].append((place % 16, runs[place // 16]))
            at[n] = place // 16
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    # A group over two rounds of blocks, full runs, a lone leaf, a NULL group and 20 groups in all.
    sizes = {"big": 4_200, "sixteen": 16, "seventeen": 17, "one": 1, None: 300, "é": 2, **{f"g{i}": i for i in range(1, 15)}}
    rows = [(n, g) for g, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame([(i, g, g and f"{g} {i}", 0, "x") for i, g in rows], "id long, part string, text string, rank int, digest string")
    got = merkle_proofs(docs.repartition(7), row_digest("id", "text"), "part", "id", id=F.col("id"), part=F.col("part"))
    got = got.withColumns({"folded": folded_root(F.col("leaf"), F.col("proof")), "forged": folded_root(F.lit("x"), F.col("proof")),
                           "siblings": proof_digest(F.col("proof"))}).collect()
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([sha("".join(f"{len(t.encode())}:{t}" for t in (str(i), f"{g} {i}" if g else None) if t) + "-" * (not g))
                            for i in range(n)]) for g, n in sizes.items()}
    root, tops = plain_tree([trees[g][0] for g in order])
    want = {(g, i): proof + top for g, top in zip(order, tops) for i, proof in enumerate(trees[g][1])}
    assert len(got) == len(want)
    for r in got:
        proof = want.pop((r.part, r.id))
        assert [(s.place, s.run) for s in r.proof] == proof
        assert (r.subroot, r.root, r.folded) == (trees[r.part][0], root, root) and r.forged != root
        assert r.siblings == sha("".join("".join(run[:p] + run[p + 1:]) for p, run in proof))


def test_manifest_of_odd_rows(odd, empty):
    def proofs(docs):
        return merkle_proofs(docs, row_digest("doc_id", "text"), "source", "doc_id", doc_id=F.col("doc_id"))

    got = proofs(odd).select("doc_id", "root", folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in odd_texts())
    assert {r.folded for r in got} == {r.root for r in got} and len({r.root for r in got}) == 1
    assert proofs(empty).count() == 0
    assert proofs(odd.where("doc_id = 8")).select("proof", F.col("root") == F.col("leaf")).first()[:] == ([], True)


# -------------------------------------------------------------- fingerprints

def plain_anchors(text: str) -> list[int]:
    """Closed syncmers found one by one with the operator's hash of short substrings."""
    def inner(s: str) -> int:
        x = np.uint64(sum((ord(c) + 1) * pow(syncmers._BASE, len(s) - 1 - i, 1 << 64) for i, c in enumerate(s)) % (1 << 64))
        return int(syncmers._mixed(np.array([x]))[0])

    k, s = syncmers.ANCHOR, syncmers.INNER
    codes = [inner(text[i:i + s]) for i in range(len(text) - s + 1)]
    windows = [codes[i:i + k - s + 1] for i in range(len(text) - k + 1)]
    return [i for i, w in enumerate(windows) if min(w) in (w[0], w[-1])]


def test_anchors_depend_on_their_stretch_alone(monkeypatch):
    monkeypatch.setattr(syncmers, "STEP", 100)
    text = prose(21, 150) + " Ünï cödé 🙂 " + prose(22, 20)
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    starts, hashes = syncmers.anchors(points)
    assert starts.tolist() == plain_anchors(text)
    assert np.diff(starts).max() <= syncmers.ANCHOR - syncmers.INNER
    moved, same = syncmers.anchors(points[37:])
    assert (moved + 37).tolist() == starts[starts >= 37].tolist() and (same == hashes[starts >= 37]).all()


def test_fingerprints_don_t_depend_on_the_batch():
    texts = [t or "" for _, t in odd_texts()]
    together = syncmers.fingerprints(texts)
    assert together == [syncmers.fingerprints([t])[0] for t in texts]
    by_text = defaultdict(set)
    for t, p in zip(texts, together):
        by_text[t].add(p)
    assert all(len(p) == 1 for p in by_text.values()) and by_text[""] == {""}
    assert len(syncmers.fingerprints(["=" * 100_000])[0]) < 10


def test_likeness_follows_shared_text():
    a, b, c = (prose(s, 300) for s in (31, 32, 33))
    near = dict(zip("abchmir", syncmers.fingerprints([a, b, c, a[:len(a) // 2] + b[:len(a) // 2], b + a, a[:900] + "new words " + a[900:], a * 3])))

    def like(x, y):
        return syncmers.likeness(near[x], near[y])

    assert like("a", "a") == 1 and like("a", "b") < 0.05 and abs(like("a", "h") - 0.5) < 0.1
    assert 0.6 < like("a", "m") < 0.72 and like("a", "i") > 0.95 and abs(like("a", "r") - 0.5) < 0.05
    assert all(like(x, y) == pytest.approx(like(y, x), abs=0.05) for x in near for y in near)
    assert syncmers.likeness("", near["a"]) == 0 and syncmers.likeness("", "") == 1


def test_comparison_of_odd_rows(odd, empty):
    rows = syncmers.compare_texts(odd.withColumn("near", F.lit("x")), "text", "text", "lang").select("doc_id", "text", "prints", "near").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(odd_texts())
    assert all(r.near[0] == 1 and r.prints[0] == r.prints[1] for r in rows)
    assert syncmers.compare_texts(empty, "text", "lang").count() == 0
