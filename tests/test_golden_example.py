"""The model graph on a small store whose expected results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storewise.plans import core, marts, staging
from tests import golden_data


@pytest.fixture(scope="module")
def models(spark):
    raw = golden_data.raw_tables(spark)
    customers = staging.stg_customers(raw["raw_customers"])
    orders = staging.stg_orders(raw["raw_orders"])
    items = staging.stg_order_items(raw["raw_order_items"])
    products = staging.stg_products(raw["raw_products"])
    reviews = staging.stg_reviews(raw["raw_order_reviews"])
    translation = staging.stg_category_translation(raw["raw_category_translation"])
    fact = core.fact_orders(items, orders, customers)
    dim_c = core.dim_customer(customers, orders, items)
    dim_p = core.dim_product(products, translation, items, orders)
    return {
        "fact": fact,
        "dim_customer": dim_c,
        "profile": marts.customer_profile(dim_c, dt.date(2018, 4, 1)),
        "daily": marts.daily_sales_summary(fact, dim_c),
        "clv": marts.customer_lifetime_value(fact, dim_c),
        "products": marts.product_performance(dim_p, items, reviews),
        "reviews": reviews,
    }


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_fact(models):
    fact = models["fact"].collect()
    assert len(fact) == 8
    assert {r.order_id for r in fact if r.is_late} == {"o1"}
    assert sum(r.is_late for r in fact) == 3
    assert {r.order_id for r in fact if r.is_canceled} == {"o4"}
    assert [r.item_price for r in fact if r.order_id == "o3"] == [D("5.01")]


def test_dim_customer_and_profile(models):
    dim = by(models["dim_customer"], "customer_unique_id")
    assert set(dim) == {"u1", "u2", "u3", "u5"}
    assert (dim["u1"].city, dim["u2"].city, dim["u3"].city, dim["u5"].city) == (
        "sao paulo", "curitiba", "salvador", "fortaleza")
    assert [dim[u].total_orders for u in ("u1", "u2", "u3", "u5")] == [3, 1, 0, 1]
    assert dim["u1"].total_item_price == D("85.01") and dim["u1"].total_freight_cost == D("8.01")
    assert dim["u5"].total_item_price == D("0.00")
    prof = by(models["profile"], "customer_unique_id")
    assert set(prof) == {"u1", "u2", "u5"}
    u1 = prof["u1"]
    assert (u1.total_spent, u1.avg_item_price, u1.avg_freight_per_order, u1.avg_order_value) == (
        D("93.02"), D("28.34"), D("2.67"), D("31.01"))
    assert (u1.customer_lifetime_days, u1.days_since_last_order, u1.order_frequency_days) == (
        30, 30, D("9.7"))
    assert (prof["u2"].customer_lifetime_days, prof["u2"].days_since_last_order,
            prof["u2"].order_frequency_days) == (20, 60, D("19.0"))
    assert (prof["u5"].customer_lifetime_days, prof["u5"].days_since_last_order,
            prof["u5"].avg_order_value) == (1, 59, D("0.00"))


def test_daily_sales_summary(models):
    daily = by(models["daily"], "sales_date")
    assert len(daily) == 31
    d30, d31, m1 = daily[dt.date(2018, 1, 30)], daily[dt.date(2018, 1, 31)], daily[dt.date(2018, 3, 1)]
    assert (d30.total_orders, d30.unique_customers, d30.returning_customers) == (2, 2, 1)
    assert (d30.pct_returning_customers, d30.total_revenue, d30.total_gmv, d30.total_freight) == (
        D("50.00"), D("60.00"), D("67.00"), D("7.00"))
    assert (d30.freight_ratio, d30.avg_order_value, d30.avg_order_value_excl_freight) == (
        D("0.117"), D("33.50"), D("30.00"))
    assert (d30.avg_items_per_order, d30.avg_item_price, d30.revenue_growth_pct, d30.has_sales) == (
        D("2.50"), D("6.00"), None, True)
    assert (d31.returning_customers, d31.total_gmv, d31.freight_ratio, d31.revenue_growth_pct) == (
        1, D("33.01"), D("0.100"), D("-50.00"))
    feb = daily[dt.date(2018, 2, 10)]
    assert (feb.total_orders, feb.pct_returning_customers, feb.total_revenue, feb.avg_items_per_order,
            feb.avg_item_price, feb.revenue_growth_pct, feb.has_sales) == (
        0, None, D("0.00"), D("0.00"), None, None, False)
    assert (m1.total_revenue, m1.freight_ratio, m1.avg_item_price, m1.revenue_growth_pct) == (
        D("5.01"), D("0.000"), D("5.01"), None)


def test_customer_lifetime_value(models):
    clv = by(models["clv"], "period_month")
    assert list(sorted(clv)) == [dt.date(2018, 1, 1), dt.date(2018, 2, 1), dt.date(2018, 3, 1)]
    jan, feb, mar = (clv[dt.date(2018, m, 1)] for m in (1, 2, 3))
    assert (jan.clv, jan.total_revenue_in_period, jan.total_orders_in_period,
            jan.customers_in_period, jan.avg_lifespan_months) == (D("41.07"), D("100.01"), 3, 2, D("0.82"))
    assert (feb.clv, feb.total_revenue_in_period, feb.total_orders_in_period,
            feb.customers_in_period, feb.avg_lifespan_months) == (D("0.00"), D("0.00"), 0, 0, D("0.00"))
    assert (mar.clv, mar.customers_in_period, mar.avg_lifespan_months) == (D("4.94"), 1, D("0.99"))


def test_days_and_months_without_a_known_amount_count_as_zero(spark):
    # One order a day; the money of the second and the whole of February is missing.
    days = [(1, 1, "10.00"), (1, 2, None), (1, 3, "5.00"), (2, 1, None), (3, 1, "4.00")]
    fact = spark.createDataFrame(
        [("ta", f"o{i}", 1, "u1", True, dt.datetime(2020, m, d, 9), p and D(p), p and D("1.00"), p and D(p) + 1)
         for i, (m, d, p) in enumerate(days)],
        "tenant_id string, order_id string, order_item_seq int, customer_unique_id string, is_delivered boolean, "
        "purchased_at timestamp_ntz, item_price decimal(12,2), freight_cost decimal(12,2), total_item_value decimal(13,2)")
    people = spark.createDataFrame([("ta", "u1", dt.datetime(2020, 1, 1, 9), dt.datetime(2020, 3, 1, 9))],
                                   "tenant_id string, customer_unique_id string, first_order_date timestamp_ntz, last_order_date timestamp_ntz")
    daily = by(marts.daily_sales_summary(fact, people), "sales_date")
    assert len(daily) == 61
    second, third, gap = (daily[dt.date(2020, 1, d)] for d in (2, 3, 4))
    assert (second.total_orders, second.returning_customers, second.total_revenue, second.total_gmv, second.total_freight,
            second.freight_ratio, second.avg_order_value, second.avg_item_price, second.revenue_growth_pct, second.has_sales) == (
        1, 1, D("0.00"), D("0.00"), D("0.00"), None, D("0.00"), D("0.00"), None, False)
    assert (third.total_revenue, third.revenue_growth_pct) == (D("5.00"), None)
    assert (gap.total_orders, gap.total_revenue, gap.avg_items_per_order, gap.avg_order_value) == (0, D("0.00"), D("0.00"), None)
    clv = by(marts.customer_lifetime_value(fact, people), "period_month")
    feb, mar = clv[dt.date(2020, 2, 1)], clv[dt.date(2020, 3, 1)]
    assert (feb.clv, feb.total_revenue_in_period, feb.total_orders_in_period, feb.customers_in_period,
            feb.avg_lifespan_months) == (D("0.00"), D("0.00"), 1, 1, D("2.00"))
    assert mar.total_revenue_in_period == D("5.00") and mar.clv == D("10.02")


def test_product_performance(models):
    p = by(models["products"], "product_id")
    assert [p[x].product_category for x in ("p1", "p2", "p3", "p4")] == [
        "health_beauty", "pc_gamer", "Unknown", "health_beauty"]
    assert [p[x].weight_kg for x in ("p1", "p2", "p3", "p4")] == [D("1.01"), D("0.50"), None, D("0.10")]
    assert [p[x].volume_m3 for x in ("p1", "p2", "p3", "p4")] == [D("0.003"), D("0.003"), None, D("0.001")]
    assert [p[x].total_orders for x in ("p1", "p2", "p3", "p4")] == [2, 2, 1, 0]
    assert [p[x].total_units_sold for x in ("p1", "p2", "p3", "p4")] == [3, 2, 1, 0]
    assert [p[x].total_gmv for x in ("p1", "p2", "p3", "p4")] == [D("34.00"), D("66.01"), D("5.01"), D("0.00")]
    assert [p[x].gmv_per_order for x in ("p1", "p2", "p3", "p4")] == [D("17.00"), D("33.01"), D("5.01"), D("0.00")]
    assert [p[x].pct_of_category_gmv for x in ("p1", "p2", "p3", "p4")] == [
        D("1.0000"), D("1.0000"), D("1.0000"), D("0.0000")]
    assert [p[x].pct_of_total_units_sold for x in ("p1", "p2", "p3", "p4")] == [
        D("0.4000"), D("0.4000"), D("0.2000"), D("0.0000")]
    assert [p[x].total_reviews for x in ("p1", "p2", "p3", "p4")] == [5, 3, 0, 0]
    assert [p[x].avg_review_score for x in ("p1", "p2", "p3", "p4")] == [D("3.00"), D("3.33"), D("0"), D("0")]
    assert [p[x].pct_positive_review for x in ("p1", "p2")] == [D("0.4000"), D("0.3333")]
    assert [p[x].pct_negative_review for x in ("p1", "p2")] == [D("0.6000"), D("0.3333")]
    assert [p[x].gmv_rank for x in ("p1", "p2", "p3", "p4")] == [2, 1, 3, 4]
    assert [p[x].units_rank for x in ("p1", "p2", "p3", "p4")] == [1, 2, 3, 4]


def test_review_text_is_trimmed_but_kept(models):
    r1 = by(models["reviews"], "review_id")["r1"]
    assert r1.review_comment_title == "ótimo"
    assert r1.review_comment_message == 'disse "bom",\nchegou'


def test_delivered_gmv_agrees_across_marts(models):
    daily = sum(r.total_gmv for r in models["daily"].collect())
    clv = sum(r.total_revenue_in_period for r in models["clv"].collect())
    products = sum(r.total_gmv for r in models["products"].collect())
    assert daily == clv == D("105.02")
    assert products == D("105.02")
