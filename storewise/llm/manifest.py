"""Merkle manifest of a dataset: a digest per row, per group and for the whole, with proofs.

Every row's digest is a leaf.  Within a group, runs of 16 consecutive nodes are hashed into
one, again and again, until a single node remains; the groups' nodes then form one more tree.
A row's proof is the runs on its way to the root, so its membership can be checked without the
other rows.

Rows are ranked within their group, and the rank's digits are grouped away one after the
other, which nests child structs into their parents.  A block nests 256 nodes at most;
the blocks are the nodes of the next round.  Proofs are read off the nested structs from the top
round down, so only blocks are joined, never rows.

Defined cases: a NULL value is told apart from every text; NULL groups and ids come first;
repeated rows are leaves of their own; a lone leaf is its group's digest; an empty table gives
no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.llm.tables import written

RUN = 16
_PROOF = "array<struct<place: int, run: array<string>>>"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column | str) -> Column:
    """Digest of a row: ``-`` for NULL, else byte count, colon and value, for each column."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def ranked(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, order, digest, item) with ``rank`` from 0 within the group and its ``size``.

    Rows are sorted by range, so a large group spans many tasks, and numbered while they are
    written; a group's count per range gives each range its start.
    """
    ranges = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.asc("group"), F.asc_nulls_first("order"), F.asc("digest"), F.asc("row")]
    rows = written(nodes.withColumn("row", F.monotonically_increasing_id()), "leaves")  # hashes texts once
    rows = written(
        rows.repartitionByRange(ranges, *sort).sortWithinPartitions(*sort)
        .select("group", "digest", "item", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
        "ranked_leaves")
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("at").alias("n")).select(
        "group", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"))
    return rows.join(starts, ["group", "part"]).select(
        "group", (F.col("at") + F.col("shift")).alias("rank"), "size", "digest", "item")


def _parent(size: Column, children: Column) -> Column:
    """Digest over the children's digests; the last remaining node of a group stays as it is."""
    return F.when(size > 1, digest(F.array_join(children["digest"], ""))).otherwise(children[0]["digest"])


def _fewer(size: Column) -> Column:
    return F.ceil(size / RUN)


def _rolled(nodes: DataFrame) -> DataFrame:
    """A row per block of 256 nodes: its rank, digest and nested runs, and the group's blocks."""
    rank, size = F.col("rank"), F.col("size")
    block = F.floor(rank / RUN ** 2)
    leaves = nodes.select("group", "size", block.alias("rank"), F.floor(rank / RUN % RUN).cast("int").alias("run"),
                          F.struct((rank % RUN).cast("int").alias("place"), "digest", "item").alias("node"))
    runs = leaves.repartition("group", "size", "rank").groupBy("group", "size", "rank", "run").agg(
        F.sort_array(F.collect_list("node")).alias("nodes"))
    runs = runs.select("group", "size", "rank", F.struct(
        F.col("run").alias("place"), _parent(size, F.col("nodes")).alias("digest"), "nodes").alias("run"))
    blocks = runs.groupBy("group", "size", "rank").agg(F.sort_array(F.collect_list("run")).alias("runs"))
    return blocks.select("group", "rank", "size", _fewer(_fewer(size)).alias("blocks"),
                         _parent(_fewer(size), F.col("runs")).alias("digest"), "runs")


def _tree(nodes: DataFrame) -> list[DataFrame]:
    """The rounds of blocks from the leaves to one block per group."""
    rounds = [written(_rolled(ranked(nodes)), "manifest")]
    while not rounds[-1].where("blocks > 1").isEmpty():
        rounds.append(written(_rolled(rounds[-1].select(
            "group", "rank", F.col("blocks").alias("size"), "digest", F.col("rank").alias("item"))), "manifest"))
    return rounds


def _proofs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """(group, item, digest, proof, tops) of every leaf; ``above`` has each group's own proof and
    the digests on top of it."""
    above = above.withColumn("rank", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        size = F.col("size")
        found = (
            blocks.join(above, ["group", "rank"])
            .select("group", "size", "proof", "tops", F.col("runs")["digest"].alias("digests"), F.explode("runs").alias("run"))
            .select("group", "size", "proof", "tops", "digests", "run.place", F.col("run.nodes")["digest"].alias("leaves"),
                    F.explode("run.nodes").alias("node"))
        )
        none = F.array().cast(_PROOF)
        steps = [
            F.when(n > 1, F.array(F.struct(place.alias("place"), F.col(run).alias("run")))).otherwise(none)
            for n, place, run in ((size, F.col("node.place"), "leaves"), (_fewer(size), F.col("place"), "digests"))]
        above = found.select("group", F.col("node.item").alias("item"), F.col("node.digest").alias("digest"),
                             F.concat(*steps, "proof").alias("proof"), "tops")
        if blocks is not rounds[0]:
            above = above.select("group", F.col("item").alias("rank"), "proof", "tops")
    return above


def merkle_proofs(rows: DataFrame, leaf: Column, group: str, order: str, **carried: Column) -> DataFrame:
    """The columns ``carried``, ``leaf``, ``proof``, ``subroot`` (the group's digest) and ``root`` of
    every row of ``rows``.

    Leaves are ordered by ``order`` within ``group`` (text), groups bytewise.  A proof lists, from
    the leaf upwards, the runs on the way to the root with the own node's place in each.
    """
    named = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))  # NULL first
    item = F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in carried.items()])
    groups = _tree(rows.select(named.alias("group"), F.col(order).alias("order"), leaf.alias("digest"), item.alias("item")))
    tree = _tree(groups[-1].select(F.lit("").alias("group"), F.col("group").alias("order"), "digest", F.col("group").alias("item")))
    top = tree[-1].select("group", F.array().cast(_PROOF).alias("proof"), F.array("digest").alias("tops"))
    subroots = _proofs(tree, top).select(
        F.col("item").alias("group"), "proof", F.concat(F.array("digest"), "tops").alias("tops"))
    return _proofs(groups, written(subroots, "subroots")).select(
        *[F.col("item")[n].alias(n) for n in carried], F.col("digest").alias("leaf"), "proof",
        F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along ``proof``; equal to the manifest's for an unchanged row."""
    def up(node: Column, step: Column) -> Column:
        left = F.slice(step["run"], 1, step["place"])
        right = F.slice(step["run"], step["place"] + 2, RUN)
        return digest(F.concat(F.array_join(left, ""), node, F.array_join(right, "")))

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf upwards and left to right."""
    siblings = F.transform(proof, lambda step: F.array_join(F.filter(step["run"], lambda _, i: i != step["place"]), ""))
    return digest(F.array_join(siblings, ""))
