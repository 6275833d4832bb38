"""Steps that turn raw documents into packed training sequences.

Each takes documents (doc_id, text, lang, source, n_chars) and returns what it keeps with the
same columns; the last returns token pieces.  ``folder`` holds the tables beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.llm.decontamination import contamination
from storewise.llm.language_id import UNKNOWN, identify_languages
from storewise.llm.packing import pack_documents
from storewise.llm.secrets import mask_secrets
from storewise.llm.simhash import near_duplicates
from storewise.llm.tables import text_key, written


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a recognisable language (no letters); a missing ``lang`` is
    filled with the prediction."""
    found = identify_languages(docs, docs).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate component."""
    rows = near_duplicates(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    kept = written(rows.groupBy("component").agg(first).select("first.doc_id", "first.text_hash"), "kept")
    keyed = docs.withColumn("_hash", text_key(F.col("text")))
    chosen = keyed.join(
        kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash")),
        F.col("_hash").eqNullSafe(F.col("_kept_hash")) & F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
    repeated = rows.groupBy("doc_id", "text_hash").count().where("count > 1").join(
        kept, rows.text_hash == kept.text_hash, "left_semi")
    if not repeated.isEmpty():  # rows repeated as a whole: a join can't part them
        chosen = chosen.dropDuplicates(["doc_id", "_hash"])
    return chosen.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more lies in benchmark passages."""
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated")
    found = written(found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "contaminated")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key(F.col("text")) == F.col("_hash"))
    return docs.join(found, same, "left_anti")


def mask_document_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in texts by a mark and counts ``n_chars`` anew."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens."""
    return pack_documents(docs)
