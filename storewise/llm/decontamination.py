"""Benchmark decontamination by a prefix-filtered join on word windows.

A benchmark item is cut into windows of 13 consecutive words.  A document that contains a
window contains all its words, so it is enough to join on the window's rarest word over all
documents; length and position bounds then leave few places, at which the whole window is
compared.  Everything is a DataFrame expression; documents are never shuffled.

Defined cases: NULL and wordless texts have no words and no hits; a benchmark text of fewer
than 13 words is one window, without words none; repeated rows get equal results; items with
a NULL id count towards the hits but are not listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.llm.tables import text_key, written

WINDOW_WORDS = 13
BLOCK_BYTES = 32 << 20
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The text's words: runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _blocks(table: DataFrame, key: str, size: Column) -> list[DataFrame]:
    """``table`` in parts of at most about BLOCK_BYTES, each small enough to broadcast."""
    total = table.agg(F.sum(size + 64)).first()[0] or 0
    n = int(total // BLOCK_BYTES) + 1
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i)) for i in range(n)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def benchmark_windows(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(rarest, offset, length, window, items): the distinct windows of ``benchmark`` (item_id,
    text), each with its rarest word in ``docs`` and that word's place in it."""
    items = written(
        benchmark.select("item_id", text_key(F.col("text")).alias("item"), words_of(F.col("text")).alias("words"))
        .select("item_id", "item", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
        .distinct().withColumn("folded", F.lower("word")), "benchmark_words")
    found = docs.select(F.explode(words_of(F.col("text"))).alias("word")).select(F.lower("word").alias("folded"))
    counts = _union([
        found.join(part, "folded").groupBy("folded").agg(F.count(F.lit(1)).alias("uses"))
        for part in _blocks(items.select("folded").distinct(), "folded", F.octet_length("folded"))])
    ahead = Window.partitionBy("item_id", "item").orderBy("at").rowsBetween(0, window_words - 1)
    return written(
        items.join(counts, "folded", "left")
        .select("item_id", "n", "at",
                F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "at", "folded")).over(ahead).alias("rare"),
                F.translate(F.array_join(F.collect_list("word").over(ahead), " "), _UPPER, _LOWER).alias("window"))
        .where((F.col("at") == 0) | (F.col("at") + window_words <= F.col("n")))
        .where(F.col("rare.uses") > 0)
        .groupBy(F.col("rare.folded").alias("rarest"), (F.col("rare.at") - F.col("at")).alias("offset"),
                 F.least("n", F.lit(window_words)).alias("length"), "window")
        .agg(F.collect_set("item_id").alias("items")), "benchmark_windows")


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end, items): each place where a window occurs.

    The join condition holds the bounds and the exact comparison, so the word array of a
    document is copied only for places that match.
    """
    placed = docs.select("doc_id", text_key(F.col("text")).alias("text_hash"), words_of(F.col("text")).alias("words")) \
        .select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    here = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length"))
    same = (
        (F.lower("word") == F.col("rarest")) & (start >= 0) & (start + F.col("length") <= F.size("words"))
        & (F.translate(F.array_join(here, " "), _UPPER, _LOWER) == F.col("window"))
    )
    return _union([
        placed.join(part, same).select("doc_id", "text_hash", start.alias("start"),
                                       (start + F.col("length")).alias("end"), "items")
        for part in _blocks(windows, "window", F.octet_length("window") + 8 * F.size("items"))])


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  one_in: int = 20) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, items, contaminated) for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``items`` lists
    the items such windows come from; a document is contaminated if at least one in
    ``one_in`` of its words is hit.
    """
    places = _occurrences(docs, benchmark_windows(docs, benchmark, window_words))
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), "start"))
    hits = (
        places.withColumn("fresh", F.greatest(F.col("end") - reached, F.lit(0)))
        .groupBy("doc_id", "text_hash")
        .agg(F.sum("fresh").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "n_hit", "items")
    )
    sizes = docs.select("doc_id", text_key(F.col("text")).alias("text_hash"),
                        F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left") \
        .select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
                F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
                ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"))
