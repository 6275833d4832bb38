"""Buyer segments per tenant: k-means on recency, frequency and spend.

Features are log-scaled and standardised within each tenant.  The centres of all tenants are rows of
one small table, so each step is one pass over the buyers of all tenants together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.operators.joins import join_few
from storewise.plans.schema import conform
from storewise.session import ensure_checkpoint_dir

T = "tenant_id"
P = "customer_unique_id"
MEASURES = ("recency_days", "frequency", "monetary")
STEPS = 30
SETTLED = 1e-3  # the steps end when no centre moves further

BUYER_SEGMENTS = (
    "tenant_id string, customer_unique_id string, recency_days bigint, frequency bigint, "
    "monetary decimal(23,2), segment int"
)


def log_measures(profile: DataFrame) -> DataFrame:
    base = profile.select(
        T, P,
        F.col("days_since_last_order").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("total_spent").alias("monetary"),
    )
    return base.select(
        "*",
        *[F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))).alias(f"_{m}") for m in MEASURES],
    )


def scales(logs: DataFrame) -> DataFrame:
    """Each tenant's mean and deviation per measure."""
    return logs.groupBy(T).agg(
        *[F.avg(f"_{m}").alias(f"_{m}_mu") for m in MEASURES],
        *[F.stddev_pop(f"_{m}").alias(f"_{m}_sd") for m in MEASURES],
    )


def standardised(logs: DataFrame, stats: DataFrame) -> DataFrame:
    """The buyers with ``point``, an array of the standardised measures."""
    return join_few(logs, stats, [T]).select(
        T, P, *MEASURES,
        F.array(*[F.coalesce((F.col(f"_{m}") - F.col(f"_{m}_mu")) / F.nullif(F.col(f"_{m}_sd"), F.lit(0.0)),
                             F.lit(0.0)) for m in MEASURES]).alias("point"),
    )


def _distance(a: Column, b: Column) -> Column:
    """Squared distance of two points."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, d: total + d)


def _nearest(points: DataFrame, centres: DataFrame) -> DataFrame:
    """The points with ``nearest``: the distance to the nearest centre of their tenant, and its number."""
    each = F.transform("centres", lambda c, i: F.struct(_distance(F.col("point"), c).alias("distance"), i.alias("segment")))
    return join_few(points, centres, [T]).withColumn("nearest", F.array_min(each))


def first_centres(points: DataFrame, k: int) -> DataFrame:
    """(tenant, centres): ``k`` buyers per tenant, drawn one after the other with a chance that grows
    with the squared distance to those drawn before (k-means++).

    The draw is a race: each buyer gets an exponential time at a rate of that distance, and the
    smallest wins.  The times come from a hash of the buyer, so a repeated task draws the same.
    """
    def drawn(rows: DataFrame, rate: Column, number: int) -> DataFrame:
        chance = (F.pmod(F.xxhash64(P, F.lit(number)), F.lit(1 << 53)) + 1) / float((1 << 53) + 1)
        time = F.when(rate > 0, -F.log(chance) / rate).otherwise(F.lit(float("inf")))
        return rows.groupBy(T).agg(F.min(F.struct(time.alias("time"), "point"))["point"].alias("new"))

    centres = drawn(points, F.lit(1.0), 0).select(T, F.array("new").alias("centres")).checkpoint(eager=True)
    for number in range(1, k):
        new = drawn(_nearest(points, centres), F.col("nearest.distance"), number)
        centres = centres.join(new, T).select(T, F.array_append("centres", F.col("new")).alias("centres")).checkpoint(eager=True)
    return centres


def moved_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    """(tenant, centres, moved): each centre moved to the mean of its buyers, and the longest move.  One
    that has no buyers stays."""
    means = _nearest(points, centres).groupBy(T, F.col("nearest.segment").alias("segment")).agg(
        F.array(*[F.avg(F.col("point")[i]) for i in range(len(MEASURES))]).alias("mean"))
    old = centres.select(T, F.posexplode("centres").alias("segment", "centre"))
    both = old.join(means, [T, "segment"], "left").withColumn("mean", F.coalesce("mean", "centre"))
    return both.groupBy(T).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("segment", "mean"))), lambda c: c["mean"]).alias("centres"),
        F.sqrt(F.max(_distance(F.col("centre"), F.col("mean")))).alias("moved"))


def buyer_kmeans_segments(profile: DataFrame, k: int = 4, model_root: str | None = None) -> DataFrame:
    """The buyers with their segment, 0 to ``k`` - 1 within each tenant.

    The new folder ``model_root`` gets the model: the tables ``centres`` and ``scales``.  A tenant
    with fewer different buyers than ``k`` has fewer segments.
    """
    ensure_checkpoint_dir(profile.sparkSession)
    logs = log_measures(profile).checkpoint(eager=True)
    stats = scales(logs).checkpoint(eager=True)
    points = standardised(logs, stats).checkpoint(eager=True)
    centres = first_centres(points.select(T, P, "point"), k)
    for _ in range(STEPS):
        step = moved_centres(points.select(T, "point"), centres).checkpoint(eager=True)
        centres = step.select(T, "centres")
        if (step.agg(F.max("moved")).first()[0] or 0.0) <= SETTLED:
            break
    if model_root:
        centres.write.parquet(f"{model_root}/centres")
        stats.write.parquet(f"{model_root}/scales")
    return conform(_nearest(points, centres).withColumn("segment", F.col("nearest.segment")), BUYER_SEGMENTS)
