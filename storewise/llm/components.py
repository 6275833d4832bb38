"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.llm.tables import written


def _with_smallest(edges: DataFrame) -> DataFrame:
    """(u, v, m) with m the smallest neighbour of u; the minimum is taken map-side first."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u")


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (columns a, b); label is the component's
    smallest node.

    Alternates two contractions until the edges stop changing: every larger neighbour
    of a node moves to the node's smallest neighbour, then every node's neighbours
    below it do.  Both keep components intact, never add edges, and end in stars around
    the smallest nodes after logarithmically many steps.  Only a count and a checksum
    reach the Spark driver.
    """
    edges = written(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            _with_smallest(both).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        )
        small = _with_smallest(large)
        edges = written(
            small.select(F.explode(F.array(
                F.struct(F.col("u"), F.col("m").alias("v")),
                F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            )).alias("e")).select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct(),
            "links",
        )
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
