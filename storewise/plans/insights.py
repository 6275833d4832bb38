"""Analyses on the star schema: sellers, delivery, reviews, tenants, cohorts,
segments, categories and corrected basket and frequency measures.

Measures that need several distinct counts are rolled up to order grain first
(one row per order carries its person, time, flags and money), so no plan expands
rows per distinct aggregate.  Ranks and exact percentiles use the range-partitioned
``running_total`` operator instead of windows over whole tenants or states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.functions import month_start, ratio, whole_days, whole_hours, whole_months
from storewise.operators.current_state import current_state
from storewise.operators.joins import join_few, null_safe_join
from storewise.operators.ranking import running_total
from storewise.plans.marts import delivered_order_lines, gap_filled
from storewise.plans.schema import conform
from storewise.session import ensure_checkpoint_dir

T = "tenant_id"
P = "customer_unique_id"

SELLER_SCORECARD = (
    "tenant_id string, seller_id string, seller_state string, items bigint, orders bigint, "
    "gmv decimal(23,2), late_orders bigint, pct_late decimal(38,4), avg_review_score decimal(38,2)"
)
LATE_DELIVERY_BY_STATE = (
    "tenant_id string, state string, month date, orders bigint, late_orders bigint, "
    "pct_late decimal(38,4), avg_delivery_days decimal(38,1)"
)
DELIVERY_TIME_PERCENTILES = (
    "tenant_id string, state string, orders bigint, p50_hours bigint, p90_hours bigint"
)
REVIEW_RESPONSE_TIMES = (
    "tenant_id string, month date, reviews bigint, answered bigint, avg_answer_hours decimal(38,1), "
    "within_48h bigint, pct_within_48h decimal(38,4)"
)
TENANT_MONTHLY_KPIS = (
    "tenant_id string, month date, orders bigint, delivered_orders bigint, canceled_orders bigint, "
    "delivered_gmv decimal(23,2), buyers bigint, cancel_rate decimal(38,4)"
)
COHORT_RETENTION = (
    "tenant_id string, cohort_month date, months_since int, cohort_size bigint, "
    "active_buyers bigint, retention decimal(38,4)"
)
RFM_SEGMENTS = (
    "tenant_id string, customer_unique_id string, recency_days bigint, frequency bigint, "
    "monetary decimal(23,2), r_score int, f_score int, m_score int, segment string"
)
CATEGORY_MONTHLY_SHARE = (
    "tenant_id string, month date, product_category string, gmv decimal(23,2), items bigint, "
    "share_of_month decimal(38,4)"
)
TOP_PRODUCTS_PER_CATEGORY = (
    "tenant_id string, product_category string, rank int, product_id string, "
    "total_gmv decimal(23,2), total_orders bigint"
)
DAILY_TRUE_BASKET = (
    "tenant_id string, sales_date date, items_sold bigint, orders bigint, revenue decimal(22,2), "
    "true_items_per_order decimal(38,2), true_item_price decimal(38,2)"
)
ORDER_STATUS_FUNNEL = (
    "tenant_id string, month date, order_status string, orders bigint, share decimal(38,4)"
)
ORDER_FREQUENCY_CORRECTED = (
    "tenant_id string, customer_unique_id string, total_orders bigint, span_days bigint, "
    "mean_gap_days decimal(38,1)"
)
CUSTOMER_ADDRESS_HISTORY = (
    "tenant_id string, customer_unique_id string, city string, state string, orders bigint, "
    "address_count bigint, is_primary boolean"
)


def _delivered(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_delivered"))


def _order_reviews(reviews: DataFrame) -> DataFrame:
    score = F.col("review_score")
    return reviews.groupBy(T, "order_id").agg(
        F.sum(score).alias("_score_sum"), F.count(score).alias("_scored")
    )


def seller_scorecard(fact_rows: DataFrame, reviews: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Per seller with delivered item rows: volume, money, lateness, review score, state.

    Review pairs (item row x review of its order) are counted from per-order review
    sums, never materialised.
    """
    per_order = (
        _delivered(fact_rows)
        .groupBy(T, "seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("total_item_value").alias("_gmv"),
            F.max(F.col("is_late").cast("int")).alias("_late"),
        )
        .join(_order_reviews(reviews), [T, "order_id"], "left")
    )
    r = F.col("_rows")
    per_seller = per_order.groupBy(T, "seller_id").agg(
        F.sum(r).alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_gmv").alias("gmv"),
        F.count(F.when(F.col("_late") == 1, 1)).alias("late_orders"),
        F.sum(r * F.col("_score_sum")).alias("_score_sum"),
        F.sum(r * F.col("_scored")).alias("_scored"),
    )
    states = current_state(raw_sellers, ["seller_id"], what="raw_sellers").select(
        T, "seller_id", "seller_state"
    )
    return conform(
        per_seller.join(states, [T, "seller_id"], "left").select(
            "*",
            ratio("late_orders", "orders", 4).alias("pct_late"),
            ratio("_score_sum", "_scored", 2).alias("avg_review_score"),
        ),
        SELLER_SCORECARD,
    )


def late_delivery_by_state(fact_rows: DataFrame) -> DataFrame:
    """Monthly delivered orders, late orders and mean delivery days per customer state."""
    orders = (
        _delivered(fact_rows)
        .where(F.col("purchased_at").isNotNull())
        .select(T, "order_id", F.col("customer_state").alias("state"), "purchased_at",
                "delivered_at", "is_late")
        .dropDuplicates([T, "order_id"])
    )
    per = orders.groupBy(T, "state", month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_orders"),
        F.sum(whole_days("purchased_at", "delivered_at")).alias("_days"),
        F.count("delivered_at").alias("_delivered"),
    )
    return conform(
        per.select(
            "*",
            ratio("late_orders", "orders", 4).alias("pct_late"),
            ratio("_days", "_delivered", 1).alias("avg_delivery_days"),
        ),
        LATE_DELIVERY_BY_STATE,
    )


def delivery_time_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivery hours per state.

    Orders are counted per whole hour; the running count over the distinct hours, a few
    thousand per state, tells in which hour the percentile's order lies.
    """
    delivered = orders.where(
        (F.col("order_status") == "delivered")
        & F.col("purchased_at").isNotNull()
        & F.col("delivered_at").isNotNull()
    )
    hours = delivered.join(customers.select(T, "customer_id", "customer_state"), [T, "customer_id"]).groupBy(
        T, F.col("customer_state").alias("state"), whole_hours("purchased_at", "delivered_at").alias("h"),
    ).agg(F.count(F.lit(1)).alias("n"))
    state = Window.partitionBy(T, "state")
    counted = hours.select(
        T, "state", "h", F.sum("n").over(state).alias("orders"),
        F.sum("n").over(state.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)).alias("reached"))
    return conform(
        counted.groupBy(T, "state", "orders").agg(
            F.min(F.when(F.col("reached") >= F.expr("(orders + 1) div 2"), F.col("h"))).alias("p50_hours"),
            F.min(F.when(F.col("reached") >= F.expr("(9 * orders + 9) div 10"), F.col("h"))).alias("p90_hours"),
        ),
        DELIVERY_TIME_PERCENTILES,
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per review month: reviews, answered, mean answer hours and share within 48 hours."""
    r = reviews.where(F.col("review_at").isNotNull())
    within = F.col("answered_at") <= F.col("review_at") + F.expr("INTERVAL 48 HOURS")
    per = r.groupBy(T, month_start("review_at").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("answered_at").alias("answered"),
        F.sum(whole_hours("review_at", "answered_at")).alias("_hours"),
        F.count(F.when(within, 1)).alias("within_48h"),
    )
    return conform(
        per.select(
            "*",
            ratio("_hours", "answered", 1).alias("avg_answer_hours"),
            ratio("within_48h", "reviews", 4).alias("pct_within_48h"),
        ),
        REVIEW_RESPONSE_TIMES,
    )


def tenant_monthly_kpis(fact: DataFrame) -> DataFrame:
    """Per tenant and purchase month: orders by outcome, delivered GMV and buyers."""
    per_order = (
        fact.where(F.col("purchased_at").isNotNull())
        .groupBy(T, "order_id", P, "purchased_at", "is_delivered", "is_canceled")
        .agg(F.sum(F.when(F.col("is_delivered"), F.col("total_item_value"))).alias("_gmv"))
    )
    per = per_order.groupBy(T, month_start("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("is_delivered"), 1)).alias("delivered_orders"),
        F.count(F.when(F.col("is_canceled"), 1)).alias("canceled_orders"),
        F.coalesce(F.sum("_gmv"), F.lit(0)).alias("delivered_gmv"),
        F.count_distinct(F.when(F.col("is_delivered"), F.col(P))).alias("buyers"),
    )
    return conform(
        per.select("*", ratio("canceled_orders", "orders", 4).alias("cancel_rate")),
        TENANT_MONTHLY_KPIS,
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Buyers by month of first delivered purchase and their activity in later months."""
    person_months = (
        _delivered(fact)
        .where(F.col("purchased_at").isNotNull() & F.col(P).isNotNull())
        .select(T, P, month_start("purchased_at").alias("month"))
        .distinct()
    )
    cohort = Window.partitionBy(T, P)
    tagged = person_months.withColumn("cohort_month", F.min("month").over(cohort))
    active = tagged.groupBy(T, "cohort_month", "month").agg(F.count(F.lit(1)).alias("active_buyers"))
    sizes = (
        tagged.where(F.col("month") == F.col("cohort_month"))
        .groupBy(T, "cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    j = active.join(sizes, [T, "cohort_month"], "inner")
    return conform(
        j.select(
            "*",
            whole_months("cohort_month", "month").alias("months_since"),
            ratio("active_buyers", "cohort_size", 4).alias("retention"),
        ),
        COHORT_RETENTION,
    )


def _scored(rows: DataFrame, value: str, worst_first: Column, name: str) -> DataFrame:
    """Add ``name``: 1 + floor(5 s / n), s = rows of the tenant strictly worse; NULL scores 1.

    Only the distinct values are ordered; a running total over their counts gives s.
    """
    values = rows.groupBy(T, value).agg(F.count(F.lit(1)).alias("_n"))
    reached = running_total(values, [T], [worst_first], F.col("_n"), "_reached")
    sizes = values.groupBy(T).agg(F.sum("_n").alias("_rows"))
    scores = join_few(reached, sizes, [T]).select(
        T, value,
        F.when(F.col(value).isNull(), F.lit(1))
        .otherwise(F.lit(1) + F.expr("(5 * (_reached - _n)) div _rows")).cast("int").alias(name))
    return null_safe_join(rows, scores, [T, value], "left")


def rfm_segments(customer_profile: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 within each tenant."""
    ensure_checkpoint_dir(customer_profile.sparkSession)
    j = customer_profile.select(
        T, P,
        F.col("days_since_last_order").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("total_spent").alias("monetary"),
    ).checkpoint(eager=True)
    j = _scored(j, "recency_days", F.desc_nulls_first("recency_days"), "r_score")
    j = _scored(j, "frequency", F.asc_nulls_first("frequency"), "f_score")
    j = _scored(j, "monetary", F.asc_nulls_first("monetary"), "m_score")
    return conform(
        j.select(
            "*",
            F.concat(
                F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                F.col("m_score").cast("string"),
            ).alias("segment"),
        ),
        RFM_SEGMENTS,
    )


def category_monthly_share(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Delivered GMV per translated category and month, with its share of the month.

    Rows are summed per (month, product) before the product join.
    """
    per_product = (
        _delivered(fact)
        .where(F.col("purchased_at").isNotNull())
        .groupBy(T, month_start("purchased_at").alias("month"), "product_id")
        .agg(F.sum("total_item_value").alias("gmv"), F.count(F.lit(1)).alias("items"))
    )
    named = per_product.join(categories.select(T, "product_id", "product_category"), [T, "product_id"], "left")
    per = named.groupBy(
        T, "month", F.coalesce("product_category", F.lit("Unknown")).alias("product_category")
    ).agg(F.sum("gmv").alias("gmv"), F.sum("items").alias("items"))
    totals = per.groupBy(T, "month").agg(F.sum("gmv").alias("_month_gmv"))
    return conform(
        per.join(totals, [T, "month"]).select(
            "*", ratio("gmv", "_month_gmv", 4).alias("share_of_month")
        ),
        CATEGORY_MONTHLY_SHARE,
    )


def top_products_per_category(product_metrics: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the highest delivered GMV per category (ties by id).

    The window's top-k filter plans as a group limit that also runs before the
    shuffle, so a huge category moves at most k rows per partition.
    """
    w = Window.partitionBy(T, "product_category").orderBy(F.desc("total_gmv"), F.asc("product_id"))
    top = product_metrics.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return conform(top, TOP_PRODUCTS_PER_CATEGORY)


def daily_true_basket(fact: DataFrame) -> DataFrame:
    """Daily basket measures counting delivered item rows, gap-filled on the day spine."""
    lines = delivered_order_lines(fact)
    per = lines.groupBy(T, F.to_date("purchased_at").alias("sales_date")).agg(
        F.sum("item_rows").alias("_items"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("revenue").alias("_revenue"),
    ).where(F.col("sales_date").isNotNull())
    zero = F.lit(0)
    return conform(
        gap_filled(per, "sales_date").select(
            T, "sales_date",
            F.coalesce("_items", zero).alias("items_sold"),
            F.coalesce("_orders", zero).alias("orders"),
            F.when(F.col("gap"), zero).otherwise(F.col("_revenue")).alias("revenue"),
            ratio("_items", "_orders", 2).alias("true_items_per_order"),
            ratio("_revenue", "_items", 2).alias("true_item_price"),
        ),
        DAILY_TRUE_BASKET,
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per exported status text and purchase month, with share of the month."""
    per = (
        orders.where(F.col("purchased_at").isNotNull())
        .groupBy(T, month_start("purchased_at").alias("month"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    totals = per.groupBy(T, "month").agg(F.sum("orders").alias("_month_orders"))
    return conform(
        per.join(totals, [T, "month"]).select("*", ratio("orders", "_month_orders", 4).alias("share")),
        ORDER_STATUS_FUNNEL,
    )


def order_frequency_corrected(dim_customer: DataFrame) -> DataFrame:
    """Mean days between a repeat buyer's orders: span over gaps, not over orders."""
    span = whole_days("first_order_date", "last_order_date")
    return conform(
        dim_customer.where(F.col("total_orders") >= 2).select(
            "*",
            span.alias("span_days"),
            ratio(span, F.col("total_orders") - 1, 1).alias("mean_gap_days"),
        ),
        ORDER_FREQUENCY_CORRECTED,
    )


def customer_address_history(
    customers: DataFrame, orders: DataFrame, primary_address: DataFrame
) -> DataFrame:
    """People who ordered from two or more (city, state) pairs, with orders per pair."""
    per_address = (
        customers.join(orders.select(T, "customer_id"), [T, "customer_id"], "inner")
        .groupBy(T, P, F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("address_count", F.count(F.lit(1)).over(Window.partitionBy(T, P)))
        .where(F.col("address_count") >= 2)
    )
    primary = primary_address.select(
        T, P, F.col("city").alias("_pcity"), F.col("state").alias("_pstate")
    )
    j = null_safe_join(per_address, primary, [T, P], "left")
    return conform(
        j.select(
            "*",
            (F.col("city").eqNullSafe(F.col("_pcity")) & F.col("state").eqNullSafe(F.col("_pstate"))).alias(
                "is_primary"
            ),
        ),
        CUSTOMER_ADDRESS_HISTORY,
    )


SELLER_MONTHLY_SCORECARD = (
    "tenant_id string, seller_id string, month date, items bigint, orders bigint, "
    "gmv decimal(23,2), late_orders bigint, pct_late decimal(38,4)"
)


def seller_monthly_scorecard(fact_rows: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered items, orders, GMV and late orders,
    to follow a seller over time.  Rolled up per order first, so the two distinct
    counts need no row expansion."""
    per_order = (
        _delivered(fact_rows)
        .where(F.col("purchased_at").isNotNull())
        .groupBy(T, "seller_id", month_start("purchased_at").alias("month"), "order_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("total_item_value").alias("_gmv"),
            F.max(F.col("is_late").cast("int")).alias("_late"),
        )
    )
    per = per_order.groupBy(T, "seller_id", "month").agg(
        F.sum("_rows").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_gmv").alias("gmv"),
        F.count(F.when(F.col("_late") == 1, 1)).alias("late_orders"),
    )
    return conform(
        per.select("*", ratio("late_orders", "orders", 4).alias("pct_late")),
        SELLER_MONTHLY_SCORECARD,
    )
