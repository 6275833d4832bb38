"""Pick for every buyer products of the store that they have not bought yet.

A product's chance is how often the store's orders hold it, raised by how much more often it
is found in one order with something that the buyer owns.  Companions of rare products are
trusted little: each product counts as if it had been in some more average orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.models.features import stored_scores
from storewise.operators.graph import incidence
from storewise.operators.joins import join_few
from storewise.operators.ranking import positions
from storewise.plans.baskets import bought_together
from storewise.plans.schema import conform
from storewise.session import ensure_checkpoint_dir

T, P, ITEM = "tenant_id", "customer_unique_id", "product_id"
LEARN_BEFORE = dt.date(2023, 10, 1)
AVERAGE_ORDERS = 200  # added to each product's own orders when companions are judged
COMPANIONS = 20  # kept per product
TOP = 10
HEAD = 100  # best sellers per store that are looked up without a shuffle
TASK_ROWS = 100_000  # purchases whose candidates one task works out

BUYER_RECOMMENDATIONS = "tenant_id string, customer_unique_id string, rank int, product_id string"


def purchases(fact: DataFrame, before: dt.date) -> DataFrame:
    """(tenant, order, person, product) of delivered items with all ids, purchased before a day."""
    return fact.where(
        F.col("is_delivered") & (F.col("purchased_at") < F.lit(before).cast("timestamp_ntz"))
        & F.col(ITEM).isNotNull() & F.col(P).isNotNull()
    ).select(T, "order_id", P, ITEM).distinct()


def best_sellers(bought: DataFrame) -> DataFrame:
    """(tenant, product, orders, share, place): every product by the number of orders that hold it."""
    lines = incidence(bought)
    totals = lines.select(T, "order_id").distinct().groupBy(T).agg(F.count(F.lit(1)).alias("_all"))
    sold = join_few(lines.groupBy(T, ITEM).agg(F.count(F.lit(1)).alias("orders")), totals, [T])
    return positions(sold, [T], [F.desc("orders"), F.col(ITEM)], "place").select(
        T, ITEM, "orders", (F.col("orders") / F.col("_all")).alias("share"), "place")


def companions(bought: DataFrame, sellers: DataFrame, keep: int = COMPANIONS) -> DataFrame:
    """(tenant, product, companion, gain): by how much owning a product raises a companion's chance,
    for the ``keep`` companions with the largest gain."""
    other = sellers.select(T, F.col(ITEM).alias("companion_id"), "share")
    pairs = bought_together(bought).join(sellers.select(T, ITEM, "orders"), [T, ITEM]).join(other, [T, "companion_id"])
    gain = (F.col("orders_together") - F.col("orders") * F.col("share")) / (F.col("orders") + AVERAGE_ORDERS)
    best = Window.partitionBy(T, ITEM).orderBy(F.desc("gain"), "companion_id")
    return pairs.withColumn("gain", gain).where("gain > 0").withColumn("_n", F.row_number().over(best)).where(
        F.col("_n") <= keep).select(T, ITEM, "companion_id", "gain")


def recommend(bought: DataFrame, sellers: DataFrame, gains: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` products for every buyer, fewer only where the store has no others left.

    A buyer of n products gets the first n + ``top`` best sellers as candidates, of which at least
    ``top`` are new to them, so the candidates grow with the purchases, not with buyers times products.
    There are many candidates per purchase, so the tasks are dealt out by the number of purchases.
    """
    parts = max(int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions")), bought.count() // TASK_ROWS)
    owned = bought.select(T, P, ITEM).distinct().repartition(parts, T, P)
    places = owned.groupBy(T, P).agg(F.count(F.lit(1)).alias("_n")).select(
        T, P, F.explode(F.sequence(F.lit(1), (F.col("_n") + top).cast("int"))).alias("place"))
    ranked = sellers.select(T, "place", ITEM, "share")
    # Everybody gets the first places: as join keys they would be hot.
    popular = join_few(places.where(F.col("place") <= HEAD), ranked.where(F.col("place") <= HEAD), [T, "place"]).unionByName(
        places.where(F.col("place") > HEAD).join(ranked.where(F.col("place") > HEAD), [T, "place"]))
    shares = sellers.select(T, F.col(ITEM).alias("companion_id"), "share")
    related = owned.repartition(parts, T, ITEM).join(gains.join(shares, [T, "companion_id"]), [T, ITEM]).select(
        T, P, F.col("companion_id").alias(ITEM), "gain", "share")
    # What a buyer owns is marked in the same aggregate that adds up the gains.
    marked = related.unionByName(popular.select(T, P, ITEM, "share"), allowMissingColumns=True).withColumn("_own", F.lit(0)).unionByName(
        owned.withColumn("_own", F.lit(1)), allowMissingColumns=True)
    new = marked.repartition(parts, T, P).groupBy(T, P, ITEM).agg(
        F.sum("gain").alias("gain"), F.max("share").alias("share"), F.max("_own").alias("_own")).where("_own = 0")
    chance = F.coalesce("gain", F.lit(0.0)) + F.col("share")
    best = Window.partitionBy(T, P).orderBy(F.desc("_chance"), ITEM)
    return conform(
        new.withColumn("_chance", chance).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top),
        BUYER_RECOMMENDATIONS,
    )


def train_and_recommend(fact: DataFrame, folder: str, learn_before: dt.date = LEARN_BEFORE) -> DataFrame:
    """Learn from purchases before a day and recommend products to everyone who bought until then; the
    new ``folder`` gets the model (best sellers and companions) and the recommendations."""
    spark = fact.sparkSession
    ensure_checkpoint_dir(spark)
    bought = purchases(fact, learn_before).checkpoint(eager=True)
    parts = {}
    for name, build in (("best_sellers", lambda: best_sellers(bought)),
                        ("companions", lambda: companions(bought, parts["best_sellers"]))):
        table = build()
        table.write.parquet(f"{folder}/model/{name}")
        parts[name] = spark.read.schema(table.schema).parquet(f"{folder}/model/{name}")
    return stored_scores(recommend(bought, parts["best_sellers"], parts["companions"]), folder)
