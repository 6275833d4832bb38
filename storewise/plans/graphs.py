"""Co-purchase graph analyses: products linked by shared orders, per tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.operators.graph import connected_components, incidence, pagerank_through_groups
from storewise.plans.schema import conform
from storewise.session import ensure_checkpoint_dir

T = "tenant_id"

PRODUCT_COPURCHASE_COMPONENTS = (
    "tenant_id string, product_id string, component string, component_size bigint"
)
PRODUCT_COPURCHASE_RANK = "tenant_id string, product_id string, rank double"


def _nodes(items: DataFrame) -> DataFrame:
    return items.where(F.col("product_id").isNotNull()).select(T, "product_id").distinct()


def _bought(items: DataFrame) -> DataFrame:
    """Distinct (tenant, order, product), stored so that the items are worked out once."""
    ensure_checkpoint_dir(items.sparkSession)
    return items.select(T, "order_id", "product_id").distinct().checkpoint(eager=True)


def product_copurchase_components(items: DataFrame) -> DataFrame:
    """Each product's connected component (smallest product id in it) and its size."""
    labels = connected_components(incidence(items), _nodes(items))
    sizes = labels.groupBy(T, "label").agg(F.count(F.lit(1)).alias("component_size"))
    return conform(
        labels.join(sizes, [T, "label"]).withColumnRenamed("label", "component"),
        PRODUCT_COPURCHASE_COMPONENTS,
    )


def product_copurchase_rank(items: DataFrame) -> DataFrame:
    """PageRank of products on the co-purchase graph weighted by shared orders."""
    bought = _bought(items)
    lines = bought.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return conform(pagerank_through_groups(lines, _nodes(bought)), PRODUCT_COPURCHASE_RANK)
