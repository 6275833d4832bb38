"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most three bits differ, outside one of four
16-bit blocks, in at most two; flipping one bit on each side then makes them equal.
So every fingerprint emits, per block, the remaining 48 bits and all their variants
within one flipped bit (196 keys).  Fingerprints meet on equal keys, and the meeting
ones are verified by their whole distance.

Defined cases: a NULL, empty or blank text has fingerprint zero and links like any
other; repeated rows and copies share a fingerprint; a row with NULL doc_id takes part
and gets the smallest doc_id of its component (NULL if the component has none).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.llm.components import component_labels
from storewise.llm.tables import text_key, written

BITS, BLOCK, SEED = 64, 16, 42
MAX_DISTANCE = 3
_COUNT_ROWS = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash over hashed word shingles: a bit is set if over half the hashes set it."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), _COUNT_ROWS):
        part = hashes[i:i + _COUNT_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _ball_keys(prints: DataFrame) -> DataFrame:
    """(key, fp): each fingerprint with one block blanked, as it is and with one bit flipped.

    The blanked block holds the block's number, so keys of different blocks rarely meet.
    """
    masks = []
    for block in range(BITS // BLOCK):
        low = block * BLOCK
        hidden = ((1 << BLOCK) - 1) << low
        keep = _signed(~hidden & ((1 << BITS) - 1))
        flips = [0] + [1 << i for i in range(BITS) if not hidden >> i & 1]
        masks += [F.struct(F.lit(keep).alias("keep"), F.lit(_signed(flip | (block + 1) << low)).alias("flip"))
                  for flip in flips]
    return prints.select("fp", F.explode(F.array(*masks)).alias("m")).select(
        F.col("fp").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("key"), "fp")


def _distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(group: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within ``distance`` that connect whatever such links connect in ``group``:
    at most one per member, whatever the number of close pairs."""
    left, links = group, []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            x = frontier.pop()
            near = _distance(left, x) <= distance
            found, left = left[near], left[~near]
            links += [(int(x), int(y)) for y in found]
            frontier += list(found)
    return links


def _meet(distance: int):
    """Verify the fingerprints that share a key; rows come sorted by key and fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(pairs: np.ndarray) -> pa.RecordBatch:
            pairs = np.unique(pairs, axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        keys, prints = np.empty(0, "i8"), np.empty(0, "i8")
        done: set[bytes] = set()
        for last, batch in _marked_last(batches):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                prints = np.concatenate([prints, batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
            ends = np.r_[starts[1:], len(keys)] if len(keys) else starts
            if not last and len(starts):  # the last key may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            size = ends - starts
            two = starts[size == 2]
            a, b = prints[two], prints[two + 1]
            near = _distance(a, b) <= distance
            pairs = [np.stack([a[near], b[near]], axis=1)]
            for s, e in zip(starts[size > 2], ends[size > 2]):
                group = prints[s:e]
                mark = group.tobytes()
                if mark not in done:  # the same fingerprints meet on many keys
                    if len(done) > 100_000:
                        done.clear()
                    done.add(mark)
                    pairs.append(np.array(spanning_links(group, distance), "i8").reshape(-1, 2))
            rest = ends[-1] if len(ends) else 0
            keys, prints = keys[rest:], prints[rest:]
            pairs = np.concatenate(pairs)
            if len(pairs):
                yield out(pairs)

    return run


def _marked_last(batches):
    """(is last, batch) with a closing (True, None)."""
    for batch in batches:
        yield False, batch
    yield True, None


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    A key gathers at most the distinct fingerprints of one small ball, never documents,
    so copies add nothing to it.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances up to {MAX_DISTANCE}")
    met = _ball_keys(prints).repartition("key").sortWithinPartitions("key", "fp")
    return met.mapInArrow(_meet(max_distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, text_hash, fp, component, component_id) for every row of ``docs`` (doc_id, text).

    Rows share a ``component`` if links of at most ``max_distance`` differing bits connect
    them; ``component_id`` is its smallest doc_id.
    """
    rows = written(docs.select(
        "doc_id", text_key(F.col("text")).alias("text_hash"),
        fingerprint_column(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    prints = written(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "prints")
    labels = component_labels(fingerprint_links(prints, max_distance))
    known = prints.join(labels, prints.fp == labels.node, "left").select(
        "fp", "first_id", F.coalesce("label", "fp").alias("label"))
    smallest = known.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = known.join(smallest, "label").select("fp", F.col("label").alias("component"), "component_id")
    return rows.join(named, "fp").select("doc_id", "text_hash", "fp", "component", "component_id")
