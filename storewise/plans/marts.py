"""Marts: customer profile, gap-filled daily sales, monthly lifetime value and
product performance.

The daily and monthly marts are defined over delivered fact rows.  Every measure
they need is additive at order grain (item rows, highest item sequence, money), so
the fact is first rolled up to one row per delivered order, then to person and day
or month, and only then joined to the customer dimension.  The item-grain fact is
shuffled once, with map-side partial aggregation, and several distinct counts per
day need no row-multiplying expansion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions import as_midnight, month_start, ratio, whole_days
from storewise.operators.joins import join_few
from storewise.operators.ranking import positions
from storewise.plans.schema import conform
from storewise.session import ensure_checkpoint_dir

T = "tenant_id"
P = "customer_unique_id"

CUSTOMER_PROFILE = (
    "tenant_id string, customer_unique_id string, city string, state string, "
    "first_order_date timestamp_ntz, last_order_date timestamp_ntz, total_orders bigint, "
    "total_item_price decimal(22,2), total_freight_cost decimal(22,2), total_spent decimal(23,2), "
    "avg_item_price decimal(38,2), avg_freight_per_order decimal(38,2), "
    "avg_order_value decimal(38,2), customer_lifetime_days bigint, "
    "days_since_last_order bigint, order_frequency_days decimal(38,1)"
)
DAY_SPINE = "tenant_id string, sales_date date"
DAILY_ORDERS = (
    "tenant_id string, sales_date date, total_orders bigint, unique_customers bigint, "
    "returning_customers bigint, total_gmv decimal(23,2), total_revenue decimal(22,2), "
    "total_freight decimal(22,2)"
)
DAILY_BASKET_SIZE = (
    "tenant_id string, sales_date date, avg_items_per_order decimal(38,2), total_items_sold bigint"
)
DAILY_SALES_SUMMARY = (
    "tenant_id string, sales_date date, total_orders bigint, unique_customers bigint, "
    "returning_customers bigint, pct_returning_customers decimal(38,2), "
    "total_revenue decimal(22,2), total_gmv decimal(23,2), total_freight decimal(22,2), "
    "freight_ratio decimal(38,3), avg_order_value decimal(38,2), "
    "avg_order_value_excl_freight decimal(38,2), avg_items_per_order decimal(38,2), "
    "avg_item_price decimal(38,2), revenue_growth_pct decimal(38,2), has_sales boolean"
)
MONTH_SPINE = "tenant_id string, period_month date"
CUSTOMER_MONTHLY_ACTIVITY = (
    "tenant_id string, period_month date, customer_unique_id string, "
    "orders_in_period bigint, revenue_in_period decimal(23,2)"
)
CUSTOMER_LIFETIME_VALUE = (
    "tenant_id string, period_month date, clv decimal(38,2), "
    "total_revenue_in_period decimal(33,2), total_orders_in_period bigint, "
    "customers_in_period bigint, avg_lifespan_months decimal(38,2)"
)
PRODUCT_METRICS = (
    "tenant_id string, product_id string, product_category string, name_length int, "
    "description_length int, product_photos_qty int, weight_kg decimal(38,2), "
    "volume_m3 decimal(38,3), first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, "
    "total_orders bigint, total_units_sold bigint, total_item_price decimal(22,2), "
    "total_freight_cost decimal(22,2), total_gmv decimal(23,2), gmv_per_order decimal(38,2), "
    "pct_of_category_gmv decimal(38,4), pct_of_total_units_sold decimal(38,4)"
)
PRODUCT_REVIEWS = (
    "tenant_id string, product_id string, total_reviews bigint, avg_review_score decimal(38,2), "
    "positive_reviews bigint, negative_reviews bigint, pct_positive_review decimal(38,4), "
    "pct_negative_review decimal(38,4)"
)
PRODUCT_PERFORMANCE = (
    PRODUCT_METRICS
    + ", total_reviews bigint, avg_review_score decimal(38,2), positive_reviews bigint, "
    "pct_positive_review decimal(38,4), negative_reviews bigint, pct_negative_review decimal(38,4), "
    "gmv_rank bigint, units_rank bigint"
)

# Average month length in days, 30.4375 = 487/16, kept as a fraction so the
# lifetime-value product has a single exact division.
MONTH_DAYS_NUM, MONTH_DAYS_DEN = 487, 16


# --------------------------------------------------------------------------- customers

def customer_profile(dim_customer: DataFrame, as_of: dt.date) -> DataFrame:
    """Buyers with a delivered order: spend, per-order averages, lifetime, recency.

    Runs row by row on the dimension (no shuffle).  ``as_of`` fixes "today".
    """
    span = whole_days("first_order_date", "last_order_date")
    as_of_midnight = F.lit(as_of.isoformat()).cast("date").cast("timestamp_ntz")
    spent = F.col("total_item_price") + F.col("total_freight_cost")
    return conform(
        dim_customer.where(F.col("total_orders") > 0).select(
            "*",
            spent.alias("total_spent"),
            ratio("total_item_price", "total_orders", 2).alias("avg_item_price"),
            ratio("total_freight_cost", "total_orders", 2).alias("avg_freight_per_order"),
            ratio(spent, F.col("total_orders"), 2).alias("avg_order_value"),
            (span + 1).alias("customer_lifetime_days"),
            whole_days(F.col("last_order_date"), as_of_midnight).alias("days_since_last_order"),
            ratio(span, F.col("total_orders"), 1).alias("order_frequency_days"),
        ),
        CUSTOMER_PROFILE,
    )


# --------------------------------------------------------------- delivered order lines

def delivered_order_lines(fact: DataFrame) -> DataFrame:
    """Delivered fact rows rolled up to one row per order.

    Person and purchase time depend on the order alone, so they ride along as
    grouping keys.  ``top_seq`` is the order's highest item sequence.
    """
    return (
        fact.where(F.col("is_delivered"))
        .groupBy(T, "order_id", P, "purchased_at")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.max("order_item_seq").alias("top_seq"),
            F.sum("item_price").alias("revenue"),
            F.sum("freight_cost").alias("freight"),
            F.sum("total_item_value").alias("gmv"),
        )
    )


def _spine(dated: DataFrame, date_col: str, step: str | None = None) -> DataFrame:
    """Every date (or month start) from each tenant's first to last non-NULL date."""
    bounds = dated.where(F.col(date_col).isNotNull()).groupBy(T).agg(
        F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi")
    )
    seq = (
        F.sequence("_lo", "_hi")
        if step is None
        else F.sequence("_lo", "_hi", F.expr(f"INTERVAL 1 {step}"))
    )
    return bounds.select(T, F.explode(seq).alias(date_col))


def gap_filled(dated: DataFrame, date_col: str, step: str = "DAY") -> DataFrame:
    """``dated`` (one row per tenant and date) with a row for every date, or month start, up to the
    tenant's last one; the added rows have NULL measures and ``gap`` true.

    Each row brings the missing dates up to the next one, so the measures are computed once and
    nothing is joined.  The window holds one row per date.
    """
    following = F.lead(date_col).over(Window.partitionBy(T).orderBy(date_col))
    one = F.expr(f"INTERVAL 1 {step}")
    last = F.coalesce((following - one).cast("date"), F.col(date_col))
    rows = dated.withColumn("_last", last).withColumn("_date", F.explode(F.sequence(date_col, "_last", one)))
    gap = F.col("_date") != F.col(date_col)
    measures = [F.when(~gap, F.col(c)).alias(c) for c in dated.columns if c not in (T, date_col)]
    return rows.select(T, F.col("_date").alias(date_col), gap.alias("gap"), *measures)


def _daily_measures(fact: DataFrame, dim_customer: DataFrame | None) -> DataFrame:
    """Per (tenant, purchase date): orders, people, returning people, money, basket.

    Rows with a NULL purchase time form one NULL-date row.
    """
    lines = delivered_order_lines(fact)
    person_days = lines.groupBy(T, F.to_date("purchased_at").alias("sales_date"), P).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.sum("gmv").alias("gmv"),
        F.sum(F.col("top_seq") * F.col("item_rows")).alias("items_m"),
        F.sum("item_rows").alias("item_rows"),
    )
    aggs = [
        F.sum("orders").alias("total_orders"),
        F.count(P).alias("unique_customers"),
        F.sum("gmv").alias("total_gmv"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("freight").alias("total_freight"),
        F.sum("items_m").alias("total_items_sold"),
        F.sum("item_rows").alias("item_rows"),
    ]
    if dim_customer is not None:
        firsts = dim_customer.select(T, P, "first_order_date")
        person_days = person_days.join(firsts, [T, P], "left")
        returning = F.when(
            F.col("first_order_date") < as_midnight("sales_date"), F.col(P)
        )
        aggs.append(F.count(returning).alias("returning_customers"))
    return person_days.groupBy(T, "sales_date").agg(*aggs)


def day_spine(fact: DataFrame) -> DataFrame:
    """Every calendar date from each tenant's first to last delivered purchase date."""
    dates = fact.where(F.col("is_delivered")).select(T, F.to_date("purchased_at").alias("sales_date"))
    return conform(_spine(dates, "sales_date"), DAY_SPINE)


def daily_orders(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per purchase date: delivered orders, buyers, returning buyers and money."""
    return conform(_daily_measures(fact, dim_customer), DAILY_ORDERS)


def _basket(daily: DataFrame) -> DataFrame:
    return daily.withColumn(
        "avg_items_per_order", ratio("total_items_sold", "item_rows", 2)
    )


def daily_basket_size(fact: DataFrame) -> DataFrame:
    """Per purchase date: the order's highest item sequence, summed and averaged over
    delivered item rows (an order of n items contributes its top sequence n times)."""
    return conform(_basket(_daily_measures(fact, None)), DAILY_BASKET_SIZE)


def daily_sales_summary(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Gap-filled daily KPIs with basket size, returning share and revenue growth.

    Counts and money are 0 on days without sales and on days whose sum is NULL, and ratios use
    these values.  Growth compares the sums as they are with those of the calendar date before.
    """
    daily = _basket(_daily_measures(fact, dim_customer)).where(F.col("sales_date").isNotNull())
    days = Window.partitionBy(T).orderBy("sales_date")
    revenue = F.col("total_revenue")
    before = F.when(F.lag("sales_date").over(days) == F.date_sub("sales_date", 1), F.lag(revenue).over(days))
    daily = daily.withColumn("_before", before).withColumn(
        "growth", ratio((revenue - F.col("_before")) * 100, F.col("_before"), 2)).drop("_before")
    counts = ["total_orders", "unique_customers", "returning_customers", "total_revenue", "total_gmv",
              "total_freight", "avg_items_per_order"]
    d = gap_filled(daily, "sales_date").na.fill(0, counts)
    return conform(
        d.select(
            T, "sales_date", *counts,
            ratio(F.col("returning_customers") * 100, F.col("unique_customers"), 2).alias("pct_returning_customers"),
            ratio("total_freight", "total_revenue", 3).alias("freight_ratio"),
            ratio("total_gmv", "total_orders", 2).alias("avg_order_value"),
            ratio("total_revenue", "total_orders", 2).alias("avg_order_value_excl_freight"),
            ratio("total_revenue", "total_items_sold", 2).alias("avg_item_price"),
            F.col("growth").alias("revenue_growth_pct"),
            (revenue > 0).alias("has_sales"),
        ),
        DAILY_SALES_SUMMARY,
    )


# --------------------------------------------------------------------------- months

def month_spine(fact: DataFrame) -> DataFrame:
    """Every month start from each tenant's first to last delivered purchase month."""
    months = fact.where(F.col("is_delivered")).select(T, month_start("purchased_at").alias("period_month"))
    return conform(_spine(months, "period_month", "MONTH"), MONTH_SPINE)


def _monthly_activity(fact: DataFrame) -> DataFrame:
    return (
        delivered_order_lines(fact)
        .groupBy(T, month_start("purchased_at").alias("period_month"), P)
        .agg(F.count(F.lit(1)).alias("orders_in_period"), F.sum("gmv").alias("revenue_in_period"))
    )


def customer_monthly_activity(fact: DataFrame) -> DataFrame:
    """Delivered orders and spend including freight per person and purchase month."""
    return conform(_monthly_activity(fact), CUSTOMER_MONTHLY_ACTIVITY)


def customer_lifetime_value(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Monthly CLV = value per order x orders per buyer x mean all-time lifespan in months.

    With R revenue, N orders, C buyers and L their summed lifespans in days, that is
    (R/N)(N/C)(L/C)/30.4375 = 16RL / 487C^2, rounded once; a NULL measure is 0.  Lifespans are all-time,
    so a new order changes past months and every month is rebuilt.
    """
    activity = _monthly_activity(fact)
    lifespans = dim_customer.select(
        T, P, (whole_days("first_order_date", "last_order_date") + 1).alias("lifespan_days")
    )
    monthly = (
        activity.join(lifespans, [T, P], "left")
        .groupBy(T, "period_month")
        .agg(
            F.sum("revenue_in_period").alias("R"),
            F.sum("orders_in_period").alias("N"),
            F.count(P).alias("C"),
            F.sum("lifespan_days").alias("L"),
        )
        .where(F.col("period_month").isNotNull())
    )
    revenue, orders, people, days = map(F.col, "RNCL")
    zero = F.lit(0)
    return conform(
        gap_filled(monthly, "period_month", "MONTH").select(
            T, "period_month",
            F.coalesce(ratio(revenue * days * MONTH_DAYS_DEN, people * people * MONTH_DAYS_NUM, 2), zero).alias("clv"),
            F.coalesce(revenue, zero).alias("total_revenue_in_period"),
            F.coalesce(orders, zero).alias("total_orders_in_period"),
            F.coalesce(people, zero).alias("customers_in_period"),
            F.coalesce(ratio(days * MONTH_DAYS_DEN, people * MONTH_DAYS_NUM, 2), zero).alias("avg_lifespan_months"),
        ),
        CUSTOMER_LIFETIME_VALUE,
    )


# --------------------------------------------------------------------------- products

def product_metrics(dim_product: DataFrame) -> DataFrame:
    """Metric sizes, GMV, GMV per order and shares of category GMV and of all orders."""
    return conform(_with_metrics(dim_product), PRODUCT_METRICS)


def _with_metrics(dim_product: DataFrame) -> DataFrame:
    """The dimension with its metric sizes, GMV, GMV per order and shares of category GMV and of all orders.

    Category totals are aggregated and joined back rather than computed by a window, which
    would put a whole category in one task; a tenant's total is the sum of its categories'.
    The dimension is stored first, so the sales behind it are read once for both.
    """
    ensure_checkpoint_dir(dim_product.sparkSession)
    gmv = F.col("total_item_price") + F.col("total_freight_cost")
    base = dim_product.select(
        "*",
        F.coalesce("product_category", F.lit("Unknown")).alias("_category"),
        gmv.alias("total_gmv"),
    ).drop("product_category").withColumnRenamed("_category", "product_category").checkpoint(eager=True)
    by_category = base.groupBy(T, "product_category").agg(
        F.sum("total_gmv").alias("_category_gmv"), F.sum("total_orders").alias("_orders"),
    ).withColumn("_tenant_orders", F.sum("_orders").over(Window.partitionBy(T)))
    volume = (
        F.col("product_length_cm").cast("bigint")
        * F.col("product_height_cm").cast("bigint")
        * F.col("product_width_cm").cast("bigint")
    )
    return join_few(base, by_category, [T, "product_category"], "left").select(
        "*",
        ratio("product_weight_g", F.lit(1000), 2).alias("weight_kg"),
        ratio(volume, F.lit(1000000), 3).alias("volume_m3"),
        F.when(F.col("total_orders") == 0, F.lit(0))
        .otherwise(ratio("total_gmv", "total_orders", 2))
        .alias("gmv_per_order"),
        ratio("total_gmv", "_category_gmv", 4).alias("pct_of_category_gmv"),
        ratio("total_orders", "_tenant_orders", 4).alias("pct_of_total_units_sold"),
    )


def product_reviews(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review measures per product, each review counted once per item row of its order.

    The item-by-review pairs of an order are never materialised: reviews are summed
    per order, and each item row takes its order's sums along.
    """
    score = F.col("review_score")
    per_order = reviews.groupBy(T, "order_id").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.sum(score).alias("_score_sum"),
        F.count(score).alias("_scored"),
        F.count(F.when(score >= 4, 1)).alias("_positive"),
        F.count(F.when(score <= 2, 1)).alias("_negative"),
    )
    rows = items.select(T, "order_id", "product_id").join(per_order, [T, "order_id"], "inner")
    per_product = rows.groupBy(T, "product_id").agg(
        F.sum("_reviews").alias("total_reviews"),
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_scored").alias("_scored"),
        F.sum("_positive").alias("positive_reviews"),
        F.sum("_negative").alias("negative_reviews"),
    )
    return conform(
        per_product.select(
            "*",
            ratio("_score_sum", "_scored", 2).alias("avg_review_score"),
            ratio("positive_reviews", "total_reviews", 4).alias("pct_positive_review"),
            ratio("negative_reviews", "total_reviews", 4).alias("pct_negative_review"),
        ),
        PRODUCT_REVIEWS,
    )


def product_performance(dim_product: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Product metrics plus review measures and tenant-wide GMV and order ranks.

    Ranks are row numbers by measure descending, ties by product id, computed by the
    range-partitioned ``positions`` operator instead of a window over a whole tenant.  Rows
    carry their columns through both rankings, so no row can be lost by joining back; they are
    ranked first, while they are narrow.
    """
    gmv = F.col("total_item_price") + F.col("total_freight_cost")
    by_gmv = positions(dim_product, [T], [gmv.desc_nulls_last(), F.asc("product_id")], "gmv_rank")
    ranked = positions(by_gmv, [T], [F.desc_nulls_last("total_orders"), F.asc("product_id")], "units_rank")
    joined = _with_metrics(ranked).join(product_reviews(items, reviews), [T, "product_id"], "left")
    return conform(joined.na.fill(0, [
        "total_reviews", "avg_review_score", "positive_reviews", "pct_positive_review",
        "negative_reviews", "pct_negative_review",
    ]), PRODUCT_PERFORMANCE)
