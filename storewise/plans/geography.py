"""Places: zip-prefix centroids, seller-to-customer distances, canonical city names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.functions.geo import haversine_km
from storewise.functions.text import fold_name
from storewise.operators.current_state import current_state
from storewise.plans.schema import conform

T = "tenant_id"

ZIP_CENTROIDS = "tenant_id string, zip_code_prefix string, points bigint, lat double, lng double"
SELLER_CUSTOMER_DISTANCE = (
    "tenant_id string, seller_id string, items bigint, measured bigint, avg_km double, max_km double"
)
CANONICAL_CITY_NAMES = (
    "tenant_id string, state string, folded string, spellings bigint, rows bigint, canonical string"
)

# Bounding box of plausible coordinates for the marketplace's country.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def zip_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """Mean coordinates per zip prefix from distinct, parseable, in-range points."""
    pts = raw_geolocation.dropDuplicates().select(
        T,
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").try_cast("double").alias("lat"),
        F.col("geolocation_lng").try_cast("double").alias("lng"),
    )
    kept = pts.where(
        F.col("lat").between(*LAT_RANGE) & F.col("lng").between(*LNG_RANGE)
    )
    return conform(
        kept.groupBy(T, "zip_code_prefix").agg(
            F.count(F.lit(1)).alias("points"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng")
        ),
        ZIP_CENTROIDS,
    )


def seller_customer_distance(
    fact_rows: DataFrame,
    raw_customers: DataFrame,
    raw_sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Mean and largest customer-to-seller distance over each seller's delivered items.

    Item rows are first counted per (seller, customer zip), so each distinct pair's
    distance is computed once and weighted by its rows.
    """
    customer_zip = current_state(raw_customers, ["customer_id"], what="raw_customers").select(
        T, "customer_id", F.col("customer_zip_code_prefix").alias("_czip")
    )
    seller_zip = current_state(raw_sellers, ["seller_id"], what="raw_sellers").select(
        T, "seller_id", F.col("seller_zip_code_prefix").alias("_szip")
    )
    pairs = (
        fact_rows.where(F.col("is_delivered"))
        .select(T, "seller_id", "customer_id")
        .join(customer_zip, [T, "customer_id"], "left")
        .groupBy(T, "seller_id", "_czip")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .join(seller_zip, [T, "seller_id"], "left")
    )
    c = centroids.select(T, F.col("zip_code_prefix").alias("_czip"), F.col("lat").alias("_clat"),
                         F.col("lng").alias("_clng"))
    s = centroids.select(T, F.col("zip_code_prefix").alias("_szip"), F.col("lat").alias("_slat"),
                         F.col("lng").alias("_slng"))
    located = pairs.join(c, [T, "_czip"], "left").join(s, [T, "_szip"], "left")
    km = haversine_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng"))
    rows = F.col("_rows")
    per = located.withColumn("_km", km).groupBy(T, "seller_id").agg(
        F.sum(rows).alias("items"),
        F.coalesce(F.sum(F.when(F.col("_km").isNotNull(), rows)), F.lit(0)).alias("measured"),
        F.sum(rows * F.col("_km")).alias("_km_sum"),
        F.max("_km").alias("max_km"),
    )
    return conform(
        per.withColumn("avg_km", F.col("_km_sum") / F.col("measured")),
        SELLER_CUSTOMER_DISTANCE,
    )


def canonical_city_names(
    raw_customers: DataFrame, raw_sellers: DataFrame, raw_geolocation: DataFrame
) -> DataFrame:
    """Group city spellings equal up to case, accents and surrounding white space;
    the most frequent spelling (then the smallest) is the canonical one."""
    places = (
        raw_customers.select(T, F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
        .unionByName(raw_sellers.select(T, F.col("seller_city").alias("city"), F.col("seller_state").alias("state")))
        .unionByName(raw_geolocation.select(
            T, F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state")))
        .where(F.col("city").isNotNull() & (F.trim(F.regexp_replace("city", r"\s", " ")) != ""))
    )
    spellings = places.groupBy(T, "state", fold_name(F.col("city")).alias("folded"), "city").agg(
        F.count(F.lit(1)).alias("_n")
    )
    groups = spellings.groupBy(T, "state", "folded").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_n").alias("rows"),
        F.min_by("city", F.struct((-F.col("_n")).alias("n"), F.col("city").alias("c"))).alias("canonical"),
    )
    return conform(groups, CANONICAL_CITY_NAMES)
