"""Written intermediate tables and small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.session import run_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read again.

    Cuts lineage: a lost executor costs the tasks that were running, not the steps
    before.  Later steps also see the table's real size when they choose a join.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda Spark evaluates an outer expression again for every element;
    binding it as a lambda variable avoids that.
    """
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """Hash that stands for a whole text (NULL has its own)."""
    return F.xxhash64(text.isNull(), text)
