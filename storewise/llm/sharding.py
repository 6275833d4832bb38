"""Balanced sharding: label propagation under capacity quotas, then exact levelling.

Documents start in hashed shards.  In each round every group of linked documents (equal
texts) pulls its members towards the shard that holds most of it, or as many shards as it
needs; quotas between shards decide how much of each stream may move, so no shard outgrows its
capacity.  Between rounds unlinked documents make room, until hardly more can move.  Last, shards
above the mean hand documents to those below it, unlinked ones first, in passes over ever
smaller documents.

Defined cases: a NULL text has size 16 and is equal to other NULL texts; repeated rows are
rows of their own; a group larger than a shard fills several; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.llm.tables import text_key, written

ROW_BYTES = 16
ROWS_PER_PART = 20_000
GROUP_ROWS = 1_000  # larger groups are moved row by row


def running_total(df: DataFrame, groups: list[str], part: Column, amount: Column, out: str) -> DataFrame:
    """Add ``out``: the amounts of the rows before each row of its group, in order of
    (part, unit, row).

    Totals per part give each part's start, so a group is numbered by as many tasks as it
    has parts and never by one.
    """
    keys = [*groups, "_part"]
    cut = df.withColumn("_part", part).withColumn("_amount", amount.cast("long"))
    starts = cut.groupBy(*keys).agg(F.sum("_amount").alias("_total")).withColumn(
        "_start", F.coalesce(F.sum("_total").over(
            Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_total")
    inside = F.sum("_amount").over(Window.partitionBy(*keys).orderBy("unit", "row")) - F.col("_amount")
    return cut.withColumn("_inside", inside).join(starts, keys).withColumn(
        out, F.col("_start") + F.col("_inside")).drop("_part", "_amount", "_inside", "_start")


def quotas(wanted: np.ndarray, load: np.ndarray, capacity: float) -> np.ndarray:
    """How much may move between each two shards: at most ``wanted``, and no shard ends above
    ``capacity`` through what it takes.  Streams into a full shard shrink alike until all hold."""
    flow = wanted.astype(float)
    for _ in range(100):
        coming, room = flow.sum(axis=0), np.maximum(0, capacity - load + flow.sum(axis=1))
        share = np.where(coming > room, room / np.maximum(coming, 1e-9), 1.0)
        if (share > 0.999).all():
            break
        flow = flow * share
    return flow


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("unit"), F.lit(parts)).cast("int")


def _loads(rows: DataFrame, shards: int) -> np.ndarray:
    load = np.zeros(shards)
    for r in rows.groupBy("shard").agg(F.sum("size").alias("n")).collect():  # a row per shard
        load[r.shard] = r.n
    return load


def _propagate(rows: DataFrame, shards: int, slack: float, turn: int) -> tuple[DataFrame, float]:
    """One round: rows move towards the shards where most of their group lies.  Also returns the
    bytes that lay elsewhere before.

    Groups are joined by shard, so a huge group is spread over as many tasks as it has shards.
    """
    spark = rows.sparkSession
    load = _loads(rows, shards)
    held = rows.where("linked").groupBy("text_hash", "shard").agg(F.sum("size").alias("held"))
    group = Window.partitionBy("text_hash")
    ranked = F.sort_array(F.collect_list(F.struct("held", F.xxhash64("text_hash", "shard"), "shard")).over(group), asc=False)
    needed = F.ceil(F.sum("held").over(group) / F.lit(float(load.sum() / shards))).cast("int")
    goals = held.select("text_hash", "shard", F.slice(ranked["shard"], 1, needed).alias("goals"))
    pick = F.get("goals", F.pmod(F.xxhash64(F.lit(-turn - 1), "row"), F.size("goals")).cast("int"))
    away = F.col("goals").isNotNull() & ~F.array_contains("goals", F.col("shard"))
    aimed = rows.join(goals, ["text_hash", "shard"], "left").withColumn("goal", F.when(away, pick).otherwise(F.col("shard")))
    wanted = np.zeros((shards, shards))
    streams = aimed.where("goal != shard").groupBy("shard", "goal").agg(F.sum("size").alias("n"))
    for r in streams.collect():  # at most a row for each two shards
        wanted[r.shard, r.goal] = r.n
    if not wanted.any():
        return rows, 0.0
    flow = quotas(wanted, load, load.sum() / shards * (1 + slack))
    share = [(i, j, float(flow[i, j] / wanted[i, j])) for i, j in zip(*map(list, np.nonzero(wanted)))]
    shares = spark.createDataFrame([(int(i), int(j), s) for i, j, s in share], "shard int, goal int, share double")
    chance = F.pmod(F.xxhash64(F.lit(turn), "row"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    moved = written(
        aimed.join(F.broadcast(shares), ["shard", "goal"], "left")
        .withColumn("shard", F.when(chance < F.col("share"), F.col("goal")).otherwise(F.col("shard")))
        .select(*rows.columns), "shards")
    return moved, float(wanted.sum())


def _level(rows: DataFrame, shards: int, parts: int, largest: float, unlinked: bool = False) -> DataFrame:
    """Shards above the mean give rows of up to ``largest`` bytes to those below it, or only
    unlinked ones."""
    spark = rows.sparkSession
    load = _loads(rows, shards)
    over = load - load.sum() / shards
    need = np.maximum(0, -over)
    if not need.sum():
        return rows
    excess = spark.createDataFrame([(i, float(x)) for i, x in enumerate(over) if x > 0], "shard int, excess double")
    ends = [float(x) for x in np.cumsum(need) / need.sum()]
    part = _part(parts)
    free = rows.where((F.col("size") <= largest) & ~(F.col("linked") & F.lit(unlinked))).join(F.broadcast(excess), "shard")
    given = running_total(free, ["shard"], part + F.when(F.col("linked"), parts).otherwise(0), F.col("size"), "before") \
        .where(F.col("before") + F.col("size") <= F.col("excess")).select("row", "unit", "size")
    given = written(given, "given")
    total = given.agg(F.sum("size")).first()[0]
    if not total:
        return rows
    at = (F.col("before") + F.col("size") / 2) / F.lit(float(total))
    taker = F.lit(int(np.flatnonzero(need)[-1]))
    for i in reversed(np.flatnonzero(need)[:-1]):
        taker = F.when(at < ends[i], int(i)).otherwise(taker)
    moved = running_total(given.withColumn("_all", F.lit(0)), ["_all"], part, F.col("size"), "before") \
        .select("row", taker.cast("int").alias("taker"))
    return written(rows.join(moved, "row", "left").withColumn("shard", F.coalesce("taker", "shard"))
                   .select(*rows.columns), "shards")


def balanced_shards(docs: DataFrame, shards: int = 40, slack: float = 0.2) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 16; shard sizes end nearly equal.  ``slot``
    numbers a shard's rows without gaps from 0.  ``slack`` is how far a shard may exceed the
    mean while groups move.
    """
    text = F.col("text")
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), text_key(text).alias("text_hash"),
    ).withColumn("row", F.monotonically_increasing_id())
    rows = written(rows, "shards")  # fixes the row numbers
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    copies = rows.groupBy("text_hash", "shard").agg(F.count("row").alias("n")).select(
        "text_hash", "shard", F.sum("n").over(Window.partitionBy("text_hash")).alias("copies"))
    rows = written(rows.join(copies, ["text_hash", "shard"]).select(
        *rows.columns, (F.col("copies") > 1).alias("linked"),
        F.when(F.col("copies") <= GROUP_ROWS, F.col("text_hash")).otherwise(F.col("row")).alias("unit")), "shards")
    parts = max(4, rows.count() // (shards * ROWS_PER_PART))
    mean = float(_loads(rows, shards).sum() / shards)
    rows = _level(rows, shards, parts, mean)  # else a shard that starts too full takes nothing
    before = np.inf
    for turn in count():
        rows, cut = _propagate(rows, shards, slack, turn)
        if cut >= 0.95 * before or not cut:
            break
        before = cut
        rows = _level(rows, shards, parts, mean, unlinked=True)
    for step in range(4):
        rows = _level(rows, shards, parts, mean / 8 ** step)
    return running_total(rows, ["shard"], _part(parts), F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
