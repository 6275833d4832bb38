"""From raw documents to packed training sequences.

    corpus_pipeline.run(spark, "/data/corpus")  # reads documents.parquet and benchmark.parquet there

STAGES lists the steps in order.  Each reads what its predecessor wrote, so a failed step can
be run again without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewise.llm import stages
from storewise.llm.tables import written

STAGES = [
    ("language", stages.drop_unknown_languages),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("secrets", stages.mask_document_secrets),
    ("packing", stages.pack_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
