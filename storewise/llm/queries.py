"""One function per job: ``(spark, folder) -> DataFrame`` over the folder's Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.llm import chat
from storewise.llm.decontamination import contamination
from storewise.llm.hard_negatives import hard_negatives
from storewise.llm.html_text import extract_main_text
from storewise.llm.language_id import identify_languages
from storewise.llm.line_quality import quality_rules
from storewise.llm.manifest import folded_root, merkle_proofs, proof_digest, row_digest
from storewise.llm.packing import pack_documents
from storewise.llm.quality_model import score_quality
from storewise.llm.secrets import SHAPES, find_secrets
from storewise.llm.sharding import balanced_shards
from storewise.llm.simhash import near_duplicates
from storewise.llm.syncmers import compare_texts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 40 shards of nearly equal bytes, copies of a text together."""
    return balanced_shards(_table(spark, folder, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts, a digest of the fixed shapes' spans, and all spans."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    shaped = F.filter("secrets", lambda s: s["kind"].isin(*SHAPES))
    return found.select("doc_id", *map(count, SHAPES), F.sha2(listed(shaped).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token pieces placed in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which."""
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality: text statistics and boilerplate lines per source."""
    return quality_rules(_table(spark, folder, "documents"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores learned from the labelled documents outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, labels.where(_fold(5) != 0)).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: turns, loss text and lengths with digests."""
    made = chat.format_conversations(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs.select("doc_id", "text"), docs.where(_fold(4) != 2)).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector; components count in whole 256ths, and rows with
    a missing or infinite one are left out."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives(embeddings.where(finite).select("vec_id", "label", vector.alias("vector")), F.col("vec_id") % 100 == 0)


def verified_manifest(docs: DataFrame) -> DataFrame:
    """Manifest of documents and, per document, whether ``found_text``, its text as found later,
    still leads to the root."""
    values = ("doc_id", "source", "lang", "n_chars")
    proofs = merkle_proofs(docs, row_digest(*values, "text"), "source", "doc_id", doc_id=F.col("doc_id"),
                           found=row_digest(*values, "found_text"))
    folded = folded_root(F.col("found"), F.col("proof"))
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their ``edited_text``, and how like a document is to its
    edited text and to ``next_text``, the document after it."""
    return compare_texts(docs, "text", "edited_text", "next_text").select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"), F.col("prints")[0].alias("fingerprint"),
        F.col("prints")[1].alias("edited_fingerprint"), F.col("near")[0].alias("near_edited"), F.col("near")[1].alias("near_next"))
