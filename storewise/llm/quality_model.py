"""Text quality classifier: a factorisation machine over hashed words, structure and length.

Each text becomes a sparse vector: its words hashed to buckets, and bucketed structure
statistics (symbols, capitals, repetition, line shape, length).  The machine adds to a linear
model the interaction of every two features through short factor vectors, which the
sum-of-squares identity scores in time linear in the features.

Defined cases: NULL and empty texts have only length and structure features and are scored
like any other; repeated rows get equal scores; without labels every text scores near 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 14
STEPS = 12  # buckets of each structure statistic
STATISTICS = 9
FEATURES = WORD_BUCKETS + STEPS * STATISTICS
_CACHED_WORDS = 400_000
_SYMBOLS = b"#*$%&|<>!@^~=+_\\/{}[]"
_bucket_of: dict[bytes, int] = {}


def _structure(raw: bytes, words: list[bytes], lines: list[str]) -> list[float]:
    """Statistics between 0 and 1."""
    size, n = max(1, len(raw)), max(1, len(words))
    kept = len(raw.translate(None, _SYMBOLS))
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    ends = len(raw) - len(raw.translate(None, b".?!"))
    return [
        min(1.0, 4 * (len(raw) - kept) / size),
        capitals / size,
        len(set(words)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, 5 * ends / n),
        min(1.0, size / n / 20),
        min(1.0, n / max(1, len(lines)) / 100),
        (len(raw) - len(raw.translate(None, b"0123456789"))) / size,
        min(1.0, float(np.log1p(n)) / 12),
    ]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values.  Words share a length of 1, each statistic counts 1/3."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if len(_bucket_of) > _CACHED_WORDS:
        _bucket_of.clear()
    buckets = []
    for word in set(words):
        bucket = _bucket_of.get(word)
        if bucket is None:
            bucket = _bucket_of[word] = crc32(word) % WORD_BUCKETS
        buckets.append(bucket)
    steps = [min(STEPS - 1, int(x * STEPS)) + WORD_BUCKETS + STEPS * i
             for i, x in enumerate(_structure(raw, words, text.split("\n")))]
    values = np.full(len(buckets) + len(steps), 1 / 3)
    values[:len(buckets)] = 1 / np.sqrt(max(1, len(buckets)))
    return np.array(buckets + steps, dtype=np.int64), values


class FactorisationMachine:
    """Binary classifier with ``rank`` factors per feature, fitted by AdaGrad."""

    def __init__(self, rank: int = 4, seed: int = 7):
        self.bias = 0.0
        self.linear = np.zeros(FEATURES)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, rank))

    def margin(self, at: np.ndarray, x: np.ndarray) -> float:
        """Linear part plus interactions: half of (sum squared minus sum of squares)."""
        v = self.factors[at] * x[:, None]
        total = v.sum(axis=0)
        return float(self.bias + self.linear[at] @ x + 0.5 * (total @ total - (v * v).sum()))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 36_000,
            rate: float = 0.15, decay: float = 1e-4, seed: int = 7) -> "FactorisationMachine":
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        self.bias = float(np.log(share / (1 - share)))
        past_linear, past_factors = np.full(FEATURES, 1e-2), np.full(self.factors.shape, 1e-2)
        order = np.random.default_rng(seed)
        for _ in range(min(100, steps // max(1, len(rows)))):
            for i in order.permutation(len(rows)):
                at, x = rows[i]
                v = self.factors[at] * x[:, None]
                total = v.sum(axis=0)
                margin = self.bias + self.linear[at] @ x + 0.5 * (total @ total - (v * v).sum())
                slip = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
                step = slip * x + decay * self.linear[at]
                past_linear[at] += step * step
                self.linear[at] -= rate * step / np.sqrt(past_linear[at])
                step = slip * x[:, None] * (total - v) + decay * self.factors[at]
                past_factors[at] += step * step
                self.factors[at] -= rate * step / np.sqrt(past_factors[at])
        return self


def score_quality(docs: DataFrame, labels: DataFrame, train_rows: int = 3_000) -> DataFrame:
    """``docs`` (doc_id, text) plus ``score``: how likely the text is of good quality.

    ``labels`` (doc_id, label 0 or 1) trains the model: the first ``train_rows`` of them in
    order of a hash.  Their features are built in Spark; the model is fitted on the driver.
    """
    @F.pandas_udf("at array<int>, x array<double>")
    def featured(texts: pd.Series) -> pd.DataFrame:
        rows = [features(t) for t in texts]
        return pd.DataFrame({"at": [a for a, _ in rows], "x": [x for _, x in rows]})

    chosen = labels.where("label is not null and doc_id is not null").select("doc_id", "label") \
        .orderBy(F.xxhash64("doc_id"), "label").limit(train_rows)  # so few that they can be broadcast
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id", "text"), "label").limit(train_rows)
        .select(featured("text").alias("f"), "label").collect()
    )
    rows = [(np.array(r.f.at), np.array(r.f.x)) for r in sample]
    model = FactorisationMachine().fit(rows, np.array([r.label for r in sample], dtype=float))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = shared.value
        for texts in batches:
            margins = np.array([machine.margin(*features(t)) for t in texts], dtype="float64")
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    kept = docs.drop("score")
    return kept.select("*", scored("text").alias("score"))
