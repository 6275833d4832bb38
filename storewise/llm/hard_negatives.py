"""Hard-negative mining by slot-decomposed selection.

An anchor's nearest rows of its own label are its positives.  A hard negative of a positive is
a row of another label that scores at most as high, and not much lower.  These windows
overlap, but the positives' scores, their upper limits, cut all scores into disjoint slots.
Every task keeps the best few rows of each slot; merging the slots from the lowest upwards
then answers every window, because a window's best rows are those of its slot and the ones below.

Anchors are searched in blocks of bounded size against all vectors, so a search costs two
passes over the vectors for each block.

Defined cases: rows with a NULL label, a NULL vector or a NULL component take no part; shorter
vectors are padded with zeros; repeated rows count each; scores beyond the range of a long
are its ends; an empty table or one without anchors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.llm.tables import written

ANCHORS_PER_BLOCK = 8_192
CELLS = 2_000_000  # scores that a task holds at once
EXACT = 2.0 ** 53  # whole numbers below are exact as doubles
LEAST, MOST = -2 ** 63, 2 ** 63 - 1
_FOUND = "anchor int, slot int, score long, id long"


class Best:
    """The first ``size`` entries of each key: higher scores first, ties by smaller id."""

    def __init__(self, keys: int, size: int):
        self.size = size
        self.least = np.full(keys, LEAST)  # an entry below can't be among them
        self.key, self.score, self.id = (np.empty(0, "i8") for _ in range(3))

    def add(self, key: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        near = score >= self.least[key]
        key, score, ids = (np.concatenate(x) for x in (
            (self.key, key[near]), (self.score, score[near]), (self.id, ids[near])))
        order = np.lexsort((ids, ~score, key))
        place = np.arange(len(order)) - np.searchsorted(key[order], key[order])
        kept = order[place < self.size]
        last = order[place == self.size - 1]
        self.key, self.score, self.id = key[kept], score[kept], ids[kept]
        self.least[key[last]] = score[last]


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors of whole numbers as rows of equal width, padded with zeros."""
    length = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype("i8")
    width = int(length.max(initial=0)) if width is None else width
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    inside = np.arange(width) < length[:, None]
    out = np.zeros((len(length), width), "i8")
    out[inside] = values[((np.cumsum(length) - length)[:, None] + np.arange(width))[inside]]
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``left`` with all of ``right``."""
    a, b = left.astype("f8"), right.astype("f8")
    bound = np.outer(np.abs(a).max(axis=1, initial=0), np.abs(b).max(axis=1, initial=0)) * max(1, left.shape[1])
    with np.errstate(invalid="ignore"):
        out = (a @ b.T).astype("i8")
    for i, j in zip(*np.nonzero(bound >= EXACT)):
        out[i, j] = min(MOST, max(LEAST, sum(x * y for x, y in zip(left[i].tolist(), right[j].tolist()))))
    return out


def _search(vectors: DataFrame, anchors: dict[str, np.ndarray], keys: int, size: int, chosen) -> DataFrame:
    """The best ``size`` rows per anchor and slot in every task's share of ``vectors``.

    ``chosen(anchors, labels, scores)`` gives the wanted (anchor, row) pairs and their slots.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        count, width = block["vector"].shape
        best = Best(count * keys, size)
        step = max(1, CELLS // count)
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows = matrix(batch.column(2), width)
            for at in range(0, len(ids), step):
                part = slice(at, at + step)
                scores = products(block["vector"], rows[part])
                anchor, row, slot = chosen(block, labels[part], scores)
                best.add(anchor * keys + slot, scores[anchor, row], ids[part][row])
        yield pa.RecordBatch.from_arrays(
            [pa.array((best.key // keys).astype("i4")), pa.array((best.key % keys).astype("i4")),
             pa.array(best.score), pa.array(best.id)], names=["anchor", "slot", "score", "id"])

    found = vectors.select("vec_id", "label", "vector").mapInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("_rank", rank).where(F.col("_rank") <= size).drop("_rank")


def _same_label(block: dict, labels: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    anchor, row = np.nonzero(block["label"][:, None] == labels)
    return anchor, row, np.zeros_like(anchor)


def _in_slots(block: dict, labels: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of other labels inside a window.  A slot is named after the last positive that scores
    as high as its rows; if the row is too low for that one's window, it is for all."""
    limit, least = block["limit"], block["least"]
    anchor, row = np.nonzero((scores <= limit[:, :1]) & (scores >= least.min(axis=1, keepdims=True))
                             & (block["label"][:, None] != labels))
    score = scores[anchor, row]
    slot = (limit[anchor] >= score[:, None]).sum(axis=1) - 1
    inside = score >= least[anchor, slot]
    return anchor[inside], row[inside], slot[inside]


def _nearest(vectors: DataFrame, block: dict[str, np.ndarray], positives: int) -> list[list[tuple[int, int]]]:
    """(score, id) of each anchor's positives.  One more row is asked for, because the anchor is
    found as well."""
    near: list[list[tuple[int, int]]] = [[] for _ in block["id"]]
    rows = _search(vectors, block, 1, positives + 1, _same_label).collect()  # bounded by the block
    for r in sorted(rows, key=lambda r: (-r.score, r.id)):
        near[r.anchor].append((r.score, r.id))
    for i, found in enumerate(near):
        own = (int(products(block["vector"][i:i + 1], block["vector"][i:i + 1])[0, 0]), int(block["id"][i]))
        if own in found:
            found.remove(own)
        del found[positives:]
    return near


def _block_negatives(vectors: DataFrame, chosen: DataFrame, positives: int, negatives: int, percent: int) -> DataFrame:
    spark = vectors.sparkSession
    table = chosen.select("vec_id", "label", "vector").toArrow()  # a block
    block = {"id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy(),
             "vector": matrix(table["vector"].combine_chunks())}
    near = _nearest(vectors, block, positives)
    # Places without a positive get a window that holds nothing.
    block["limit"], block["least"] = np.full((2, len(near), positives), LEAST)
    block["least"][:] = MOST
    pairs = []
    for a, found in enumerate(near):
        for place, (score, other) in enumerate(found):
            least = min(MOST, -(-percent * score // 100))
            block["limit"][a, place], block["least"][a, place] = score, least
            pairs.append((a, int(block["id"][a]), place, other, score, least))
    slots = _search(vectors, block, positives, negatives, _in_slots)
    merged = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
        "slot", F.bitwise_not("score").alias("order"), "id", "score"))).alias("found"))
    asked = spark.createDataFrame(pairs, "anchor int, anchor_id long, place int, positive_id long, positive_score long, least long")
    # Slots are in falling order of score, so those from the positive's own downwards are one sorted run.
    window = F.slice(F.filter("found", lambda x: x["slot"] >= F.col("place")), 1, negatives)
    return (
        asked.join(merged, "anchor")
        .select("anchor_id", "positive_id", "positive_score",
                F.posexplode(F.filter(window, lambda x: x["score"] >= F.col("least"))).alias("_at", "_row"))
        .select("anchor_id", "positive_id", (F.col("_at") + 1).alias("rank"), F.col("_row.id").alias("negative_id"),
                "positive_score", F.col("_row.score").alias("negative_score"))
    )


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label (both long) and vector (array<long>, so inner products are
    exact); ``anchors`` says which rows are anchors.  A negative scores at least ``percent``
    per cent of its positive.
    """
    whole = ~F.exists("vector", lambda x: x.isNull())
    rows = written(
        vectors.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector",
                F.coalesce(anchors, F.lit(False)).alias("asked"), F.monotonically_increasing_id().alias("row")), "vectors")
    asked = rows.where("asked")
    blocks = -(-asked.count() // ANCHORS_PER_BLOCK)
    of = F.pmod(F.xxhash64("row"), F.lit(max(1, blocks)))
    found = [written(_block_negatives(rows, asked.where(of == b), positives, negatives, percent), "negatives")
             for b in range(blocks)]
    if not found:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, found)
