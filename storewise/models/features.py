"""Shared feature expressions."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive_probability(col: str = "probability") -> Column:
    """The probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(col))[1]


def stored_scores(scores: DataFrame, folder: str) -> DataFrame:
    """``scores`` written to the new table ``folder``/scores, and read again."""
    path = f"{folder.rstrip('/')}/scores"
    scores.write.parquet(path)
    return scores.sparkSession.read.schema(scores.schema).parquet(path)
