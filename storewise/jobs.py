"""One function per published query: ``(spark, raw_dir) -> DataFrame``.

Each reads the raw export tables stored below ``raw_dir`` as ``<name>.parquet`` and
returns the query's result.  Jobs that rank, iterate or write run Spark jobs while they
build it; no table is collected.  These are the entry points a scheduler or notebook calls; the model logic lives in ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.plans import (
    approximate,
    baskets,
    core,
    dashboards,
    geography,
    graphs,
    history,
    insights,
    marts,
    payments,
    payouts,
    profiles,
    quality,
    restated,
    returning,
)
from storewise.plans.layers import DEFAULT_AS_OF, Core, Marts, Staged
from storewise.models import demand, late_delivery, promise, recommend, review_sentiment, segments, spend
from storewise.session import run_dir
from storewise.sources import tenants as tenants_src
from storewise.sources.raw import RAW_COLUMNS, read_raw
from storewise.warehouse import merge, publish, refresh
from storewise.warehouse.names import validate_tenant


def _core(spark: SparkSession, raw_dir: str) -> Core:
    return Core(Staged(spark, raw_dir))


# ------------------------------------------------------------------- staging

def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Staged(spark, raw_dir).customers


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Staged(spark, raw_dir).orders


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Staged(spark, raw_dir).items


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Staged(spark, raw_dir).products


def stg_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Staged(spark, raw_dir).reviews


def stg_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Staged(spark, raw_dir).category_translation


# ---------------------------------------------------------------- star schema

def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _core(spark, raw_dir).fact_orders


def customer_primary_address(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _core(spark, raw_dir).customer_primary_address


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _core(spark, raw_dir).dim_customer


def translate_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _core(spark, raw_dir).translate_categories


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _core(spark, raw_dir).dim_product


# ---------------------------------------------------------------------- marts

def customer_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.customer_profile(_core(spark, raw_dir).dim_customer, DEFAULT_AS_OF)


def day_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.day_spine(_core(spark, raw_dir).fact_orders)


def daily_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return marts.daily_orders(c.fact_orders, c.dim_customer)


def daily_basket_size(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.daily_basket_size(_core(spark, raw_dir).fact_orders)


def daily_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return marts.daily_sales_summary(c.fact_orders, c.dim_customer)


def month_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.month_spine(_core(spark, raw_dir).fact_orders)


def customer_monthly_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.customer_monthly_activity(_core(spark, raw_dir).fact_orders)


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return marts.customer_lifetime_value(c.fact_orders, c.dim_customer)


def product_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.product_metrics(_core(spark, raw_dir).dim_product)


def product_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = Staged(spark, raw_dir)
    return marts.product_reviews(s.items, s.reviews)


def product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return Marts.from_core(c).product_performance()


# -------------------------------------------------------------------- quality

def repeated_review_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.repeated_review_ids(Staged(spark, raw_dir).reviews)


def null_purchase_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.null_purchase_times(Staged(spark, raw_dir).orders)


def item_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.item_key_violations(read_raw(spark, raw_dir, "raw_order_items"))


def raw_key_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.raw_key_conflicts(read_raw(spark, raw_dir, "raw_orders"))


def broken_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.broken_references(lambda name: read_raw(spark, raw_dir, name))


def profile_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiles.profile_tables({name: read_raw(spark, raw_dir, name) for name in RAW_COLUMNS})


# ------------------------------------------------------------------- payments

def validate_payment_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stages the payments whose numbers parse, puts the others in quarantine, and returns both."""
    validated = payments.validate_payment_rows(read_raw(spark, raw_dir, "raw_order_payments"))
    staged, quarantine = run_dir(spark, "payments"), run_dir(spark, "payments_quarantine")
    payments.write_validated_payments(validated, staged, quarantine)
    reader = spark.read.schema(validated.schema)
    good = reader.parquet(staged).withColumns({"valid": F.lit(True), "reason": F.lit(None).cast("string")})
    return good.unionByName(reader.parquet(quarantine)).select(*validated.columns)


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = Staged(spark, raw_dir)
    validated = payments.validate_payment_rows(s.raw("raw_order_payments"))
    return payments.payment_reconciliation(validated, s.items)


def payment_mix_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = Staged(spark, raw_dir)
    validated = payments.validate_payment_rows(s.raw("raw_order_payments"))
    return payments.payment_mix_by_month(validated, s.orders)


def payment_installment_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = Staged(spark, raw_dir)
    validated = payments.validate_payment_rows(s.raw("raw_order_payments"))
    return payments.payment_installment_risk(validated, s.orders)


def seller_payouts(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = Staged(spark, raw_dir)
    validated = payments.validate_payment_rows(s.raw("raw_order_payments"))
    return payouts.seller_payouts(validated, s.items, s.orders)


# ------------------------------------------------------------------- analyses

def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return insights.seller_scorecard(c.fact_rows, c.s.reviews, c.s.raw("raw_sellers"))


def seller_monthly_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.seller_monthly_scorecard(_core(spark, raw_dir).fact_rows)


def late_delivery_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.late_delivery_by_state(_core(spark, raw_dir).fact_rows)


def delivery_time_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = Staged(spark, raw_dir)
    return insights.delivery_time_percentiles(s.orders, s.customers)


def review_response_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.review_response_times(Staged(spark, raw_dir).reviews)


def tenant_monthly_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.tenant_monthly_kpis(_core(spark, raw_dir).fact_orders)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.cohort_retention(_core(spark, raw_dir).fact_orders)


def rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    profile = marts.customer_profile(_core(spark, raw_dir).dim_customer, DEFAULT_AS_OF)
    return insights.rfm_segments(profile)


def category_monthly_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return insights.category_monthly_share(c.fact_orders, c.translate_categories)


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.top_products_per_category(marts.product_metrics(_core(spark, raw_dir).dim_product))


def daily_true_basket(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.daily_true_basket(_core(spark, raw_dir).fact_orders)


def order_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.order_status_funnel(Staged(spark, raw_dir).orders)


def order_frequency_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.order_frequency_corrected(_core(spark, raw_dir).dim_customer)


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return insights.customer_address_history(c.s.customers, c.s.orders, c.customer_primary_address)


def repurchase_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    return returning.repurchase_curve(_core(spark, raw_dir).fact_orders, DEFAULT_AS_OF)


# ---------------------------------------------------------- history, dashboards

def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table partitioned by tenant in a fresh folder, and read again."""
    path = run_dir(df.sparkSession, name)
    df.write.partitionBy("tenant_id").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def order_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stored(history.order_history(read_raw(spark, raw_dir, "raw_orders")), "order_history")


def restated_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return restated.restated_sales(
        *[read_raw(spark, raw_dir, name) for name in ("raw_orders", "raw_order_items", "raw_customers")])


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return _stored(dashboards.sales_cube(c.fact_rows, c.translate_categories), "sales_cube")


def review_text_topics(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return dashboards.review_text_topics(c.s.reviews, c.s.items, c.translate_categories)


# ------------------------------------------------------------------ geography

def zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return geography.zip_centroids(read_raw(spark, raw_dir, "raw_geolocation"))


def seller_customer_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return geography.seller_customer_distance(
        c.fact_rows, c.s.raw("raw_customers"), c.s.raw("raw_sellers"),
        geography.zip_centroids(c.s.raw("raw_geolocation")),
    )


def canonical_city_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = Staged(spark, raw_dir)
    return geography.canonical_city_names(
        s.raw("raw_customers"), s.raw("raw_sellers"), s.raw("raw_geolocation")
    )


# ------------------------------------------------------------------ warehouse

def _tenants(df: DataFrame) -> list[str]:
    """Tenant ids present in a table (one small row per tenant)."""
    return sorted(r[0] for r in df.select("tenant_id").distinct().collect())


def scan_tenant(spark: SparkSession, raw_dir: str, tenant: str = "faro") -> DataFrame:
    return tenants_src.scan_tenant(read_raw(spark, raw_dir, "raw_order_payments"), tenant)


def publish_view(spark: SparkSession, raw_dir: str, tenant: str = "duna") -> DataFrame:
    """Expose stg_orders as a view in the tenant's staging namespace; read it back."""
    validate_tenant(tenant)
    raw_table = f"parquet.`{raw_dir.rstrip('/')}/raw_orders.parquet`"
    (view,) = publish.publish_view(spark, "stg_orders", raw_table, [tenant])
    return spark.table(view)


def publish_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish fact_orders for every tenant present into a fresh warehouse folder
    below the shared folder, then read each tenant's published rows back."""
    fact = _core(spark, raw_dir).fact_orders
    tenant_ids = _tenants(read_raw(spark, raw_dir, "raw_orders"))
    root = run_dir(spark, "warehouse")
    publish.publish_table(spark, fact, "fact_orders", tenant_ids, core.FACT_ORDERS_KEY, root)
    return publish.read_published(spark, "fact_orders", tenant_ids)


def _merge(spark: SparkSession, raw_dir: str, raw: str, key: list[str]) -> DataFrame:
    root = run_dir(spark, f"merge_{raw}")
    return merge.merge_updates(
        spark, read_raw(spark, raw_dir, raw), root, key, what=raw
    )


def merge_order_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _merge(spark, raw_dir, "raw_orders", ["order_id"])


def merge_customer_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _merge(spark, raw_dir, "raw_customers", ["customer_id"])


def merge_product_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _merge(spark, raw_dir, "raw_products", ["product_id"])


# --------------------------------------------------------- approximate, sample

def approx_daily_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_daily_buyers(_core(spark, raw_dir).fact_orders)


def approx_price_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return approximate.approx_price_quantiles(c.fact_orders, c.translate_categories)


def approx_top_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_top_sellers(_core(spark, raw_dir).fact_rows)


def sample_orders_per_tenant(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.sample_orders_per_tenant(Staged(spark, raw_dir).orders)


# --------------------------------------------------------------------- graphs

def product_copurchase_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    return graphs.product_copurchase_components(Staged(spark, raw_dir).items)


def product_copurchase_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    return graphs.product_copurchase_rank(Staged(spark, raw_dir).items)


def also_bought(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.also_bought(Staged(spark, raw_dir).items)


# ---------------------------------------------------------------------- models

def late_delivery_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = Staged(spark, raw_dir)
    examples = late_delivery.order_examples(
        s.orders, s.raw("raw_customers"), s.items, s.raw("raw_sellers"))
    return late_delivery.train_and_score(examples, run_dir(spark, "late_delivery_model"))


def delivery_promise_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = Staged(spark, raw_dir)
    examples = promise.promise_examples(s.orders, s.raw("raw_customers"), s.items, s.raw("raw_sellers"))
    return promise.train_and_promise(examples, run_dir(spark, "delivery_promise_model"))


def buyer_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return recommend.train_and_recommend(_core(spark, raw_dir).fact_orders, run_dir(spark, "buyer_recommendations"))


def review_sentiment_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    examples = review_sentiment.review_examples(Staged(spark, raw_dir).reviews)
    return review_sentiment.train_and_score(examples, run_dir(spark, "review_sentiment_model"))


def next_quarter_spend_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spend.train_and_predict(_core(spark, raw_dir).fact_orders, run_dir(spark, "spend_model"))


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    c = _core(spark, raw_dir)
    return demand.train_and_forecast(c.fact_orders, c.translate_categories, run_dir(spark, "demand_model"))


def buyer_kmeans_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    profile = marts.customer_profile(_core(spark, raw_dir).dim_customer, DEFAULT_AS_OF)
    return segments.buyer_kmeans_segments(profile, model_root=run_dir(spark, "buyer_segments"))


# --------------------------------------------------------------------- refresh

def refresh_all_tenants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All three layers for every tenant into a fresh warehouse folder; returns the
    published row counts per layer, model and tenant."""
    tenant_ids = _tenants(read_raw(spark, raw_dir, "raw_orders"))
    r = refresh.Refresh(spark, raw_dir, run_dir(spark, "refresh"), tenant_ids, DEFAULT_AS_OF)
    r.run()
    return r.summary()


def refresh_one_layer(spark: SparkSession, raw_dir: str, layer: str = "analytics") -> DataFrame:
    """Publish every layer for all tenants, then rebuild one layer for the first two
    tenants only; returns that layer's row counts for all tenants."""
    tenant_ids = _tenants(read_raw(spark, raw_dir, "raw_orders"))
    root = run_dir(spark, "refresh")
    refresh.Refresh(spark, raw_dir, root, tenant_ids, DEFAULT_AS_OF).run()
    refresh.Refresh(spark, raw_dir, root, tenant_ids[:2], DEFAULT_AS_OF).run(layers=[layer])
    return refresh.Refresh(spark, raw_dir, root, tenant_ids, DEFAULT_AS_OF).summary().where(f"layer = '{layer}'")


def resume_refresh_after_stop(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A refresh stopped after five models, then resumed under the same run id."""
    tenant_ids = _tenants(read_raw(spark, raw_dir, "raw_orders"))
    root = run_dir(spark, "refresh")
    first = refresh.Refresh(spark, raw_dir, root, tenant_ids, DEFAULT_AS_OF)
    try:
        first.run(stop_after_models=5)
    except refresh.StopRequested:
        pass
    resumed = refresh.Refresh(spark, raw_dir, root, tenant_ids, DEFAULT_AS_OF, run_id=first.run_id)
    resumed.run()
    return resumed.summary()
