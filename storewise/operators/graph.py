"""Iterative graph algorithms on bipartite (order, product) incidence.

Products are linked when they share an order.  Materialising those links would
emit every pair of products within each order, which is quadratic in the order's
size; both algorithms here instead pass values through the order nodes, so each
iteration is two joins and two grouped aggregations over the incidence list.
The loop runs on the driver, but only counts and sums come back; the state is
checkpointed to the shared folder every few iterations to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.operators.joins import join_few
from storewise.session import ensure_checkpoint_dir

T = "tenant_id"


def incidence(items: DataFrame, group: str = "order_id", node: str = "product_id") -> DataFrame:
    """Distinct (tenant, group, node) pairs with both ids present."""
    return (
        items.where(F.col(group).isNotNull() & F.col(node).isNotNull())
        .select(T, group, node)
        .distinct()
    )


def connected_components(
    edges: DataFrame, nodes: DataFrame, group: str = "order_id", node: str = "product_id",
) -> DataFrame:
    """Label every node with the smallest node id reachable through shared groups.

    In each round all nodes get a random order (a hash), and each merges into the first among itself and its
    neighbours.  That leaves at most three quarters of the linked nodes on average, so the
    rounds grow with the logarithm of the nodes, however long the chains between them are.
    Groups with one node left link nothing and drop out.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = edges.select(T, group, F.col(node).alias("_at")).checkpoint(eager=True)
    merged = nodes.select(T, node, F.col(node).alias("_at"))
    number = 0
    while True:
        first = F.min(F.struct(F.xxhash64("_at", F.lit(number)), "_at"))
        groups = links.groupBy(T, group).agg(first.alias("_first"), F.count(F.lit(1)).alias("_n"))
        live = links.join(groups.where("_n > 1").drop("_n"), [T, group]).checkpoint(eager=True)
        if live.isEmpty():
            break
        moves = live.groupBy(T, "_at").agg(F.min("_first")["_at"].alias("_to")).checkpoint(eager=True)
        links = live.join(moves, [T, "_at"]).select(T, group, F.col("_to").alias("_at")).distinct()
        merged = merged.join(moves, [T, "_at"], "left").select(T, node, F.coalesce("_to", "_at").alias("_at")).checkpoint(eager=True)
        number += 1
    smallest = merged.groupBy(T, "_at").agg(F.min(node).alias("label"))
    return merged.join(smallest, [T, "_at"]).select(T, node, "label")


def pagerank_through_groups(
    edges: DataFrame, nodes: DataFrame, group: str = "order_id", node: str = "product_id",
    damping: float = 0.85, relative_tolerance: float = 1e-9, max_iterations: int = 500,
) -> DataFrame:
    """PageRank on the node graph whose link weight is the number of shared groups.

    With x(u) = rank(u) / W(u), W(u) the node's total link weight, the flow into v
    is the sum over v's groups g of (S_g - x(v)), S_g the sum of x over g's nodes.
    Nodes without links (W = 0) spread their rank evenly over their tenant; they
    receive no flow, so with z of them among n their common rank has the closed
    form r = (1 - d) / (n - d z), and only linked nodes iterate.  Stops when a step
    would change no rank by more than ``relative_tolerance`` of itself.

    Links run both ways, so the steps can be sped up by Chebyshev's weights: each result is drawn on
    from the one before the last, which needs about a third of the steps.  Nodes and groups are
    numbered first, so a step only shuffles numbers.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    d = float(damping)
    # Groups of one node link nothing.
    groups = edges.groupBy(T, group).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1").checkpoint(eager=True)
    shared = edges.join(groups.withColumn("_g", F.monotonically_increasing_id()), [T, group]).select(
        T, node, "_g", "_size").checkpoint(eager=True)
    stats = shared.groupBy(T, node).agg(F.sum(F.col("_size") - 1).alias("_w"), F.count(F.lit(1)).alias("_c"))
    all_nodes = nodes.select(T, node).join(stats, [T, node], "left").checkpoint(eager=True)
    constants = all_nodes.groupBy(T).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_w").isNull(), 1)).alias("_z"), F.sum("_w").alias("_total"),
    ).withColumn("_r_iso", F.lit(1 - d) / (F.col("_n") - F.lit(d) * F.col("_z"))).select(
        T, "_r_iso",
        # _c0: what every node receives regardless of links (teleport plus the isolated
        # nodes' evenly spread rank); _even and _by_weight: the linked nodes' rank,
        # dealt out evenly and by weight, of which the first ranks are mixed.
        (F.lit(1 - d) / F.col("_n") + F.lit(d) * F.col("_z") * F.col("_r_iso") / F.col("_n")).alias("_c0"),
        F.try_divide(1 - F.col("_z") * F.col("_r_iso"), F.col("_n") - F.col("_z")).alias("_even"),
        F.try_divide(1 - F.col("_z") * F.col("_r_iso"), F.col("_total")).alias("_by_weight"))
    numbered = join_few(all_nodes, constants, [T]).withColumn("_u", F.monotonically_increasing_id()).checkpoint(eager=True)
    linked = numbered.where(F.col("_w").isNotNull())
    links = shared.join(linked.select(T, node, "_u"), [T, node]).select("_u", "_g").checkpoint(eager=True)
    fixed = ["_u", "_w", "_c", "_c0"]
    first = F.lit(1 - d) * F.col("_even") + F.lit(d) * F.col("_by_weight") * F.col("_w")
    ranks = linked.select(*fixed, first.alias("rank"), first.alias("_last")).checkpoint(eager=True)
    weight = 1.0
    for number in range(max_iterations):
        x = ranks.select("_u", (F.col("rank") / F.col("_w")).alias("_x"))
        s = links.join(x, "_u").groupBy("_g").agg(F.sum("_x").alias("_s"))
        into = links.join(s, "_g").groupBy("_u").agg(F.sum("_s").alias("_in"))
        stepped = ranks.join(into, "_u").withColumn(
            "_step", F.col("_c0") + F.lit(d) * (F.col("_in") - F.col("_c") * F.col("rank") / F.col("_w")))
        ranks = stepped.select(
            *fixed, (F.lit(weight) * (F.col("_step") - F.col("_last")) + F.col("_last")).alias("rank"),
            F.col("rank").alias("_last"),
            (F.abs(F.col("_step") - F.col("rank")) >= F.lit(relative_tolerance) * F.abs("rank")).alias("_moves"),
        ).checkpoint(eager=True)
        if not ranks.agg(F.max("_moves")).first()[0]:
            break
        weight = 1 / (1 - d * d * weight / (2 if number == 0 else 4))
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} iterations")
    return numbered.join(ranks.select("_u", "rank"), "_u", "left").select(
        T, node, F.coalesce("rank", "_r_iso").alias("rank"))
