"""DuckDB restatements of the analyses (see ``insights``), written from their
definitions with plain joins, distinct counts and windows."""

from storewise.plans.duck import ratio

FACT_ROWS = """
SELECT f.*, i.seller_id, c.customer_state
FROM fact_orders f
JOIN stg_order_items i ON i.tenant_id = f.tenant_id AND i.order_id = f.order_id
                      AND i.order_item_seq = f.order_item_seq
JOIN stg_customers c ON c.tenant_id = f.tenant_id AND c.customer_id = f.customer_id"""

SELLER_SCORECARD = f"""
SELECT s.tenant_id, s.seller_id, sel.seller_state, s.items, s.orders, s.gmv, s.late_orders,
       {ratio('s.late_orders', 's.orders', 4)} AS pct_late,
       {ratio('r.score_sum', 'r.scored', 2)} AS avg_review_score
FROM (SELECT tenant_id, seller_id, CAST(count(*) AS BIGINT) AS items,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(sum(total_item_value) AS DECIMAL(23,2)) AS gmv,
             CAST(count(DISTINCT CASE WHEN is_late THEN order_id END) AS BIGINT) AS late_orders
      FROM fact_rows WHERE is_delivered GROUP BY 1, 2) s
LEFT JOIN (SELECT f.tenant_id, f.seller_id, sum(r.review_score) AS score_sum, count(r.review_score) AS scored
           FROM fact_rows f JOIN stg_reviews r ON r.tenant_id = f.tenant_id AND r.order_id = f.order_id
           WHERE f.is_delivered GROUP BY 1, 2) r USING (tenant_id, seller_id)
LEFT JOIN (SELECT DISTINCT tenant_id, seller_id, seller_state FROM (
             SELECT *, max(_loaded_at) OVER (PARTITION BY tenant_id, seller_id) AS _m FROM raw_sellers)
           WHERE _loaded_at = _m) sel USING (tenant_id, seller_id)"""

LATE_DELIVERY_BY_STATE = f"""
SELECT tenant_id, state, month, orders, late_orders,
       {ratio('late_orders', 'orders', 4)} AS pct_late,
       {ratio('days', 'delivered', 1)} AS avg_delivery_days
FROM (SELECT tenant_id, customer_state AS state, CAST(date_trunc('month', purchased_at) AS DATE) AS month,
             CAST(count(*) AS BIGINT) AS orders, CAST(count(CASE WHEN is_late THEN 1 END) AS BIGINT) AS late_orders,
             sum(date_sub('day', purchased_at, delivered_at)) AS days, count(delivered_at) AS delivered
      FROM (SELECT DISTINCT tenant_id, order_id, customer_state, purchased_at, delivered_at, is_late
            FROM fact_rows WHERE is_delivered AND purchased_at IS NOT NULL)
      GROUP BY 1, 2, 3)"""

DELIVERY_TIME_PERCENTILES = """
SELECT tenant_id, state, CAST(n AS BIGINT) AS orders,
       CAST(max(CASE WHEN pos = (n + 1) // 2 THEN h END) AS BIGINT) AS p50_hours,
       CAST(max(CASE WHEN pos = (9 * n + 9) // 10 THEN h END) AS BIGINT) AS p90_hours
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, state ORDER BY h) AS pos,
             count(*) OVER (PARTITION BY tenant_id, state) AS n
      FROM (SELECT o.tenant_id, c.customer_state AS state, date_sub('hour', o.purchased_at, o.delivered_at) AS h
            FROM stg_orders o JOIN stg_customers c ON c.tenant_id = o.tenant_id AND c.customer_id = o.customer_id
            WHERE o.order_status = 'delivered' AND o.purchased_at IS NOT NULL AND o.delivered_at IS NOT NULL))
GROUP BY tenant_id, state, n"""

REVIEW_RESPONSE_TIMES = f"""
SELECT tenant_id, month, reviews, answered, {ratio('hours', 'answered', 1)} AS avg_answer_hours,
       within_48h, {ratio('within_48h', 'reviews', 4)} AS pct_within_48h
FROM (SELECT tenant_id, CAST(date_trunc('month', review_at) AS DATE) AS month,
             CAST(count(*) AS BIGINT) AS reviews, CAST(count(answered_at) AS BIGINT) AS answered,
             sum(date_sub('hour', review_at, answered_at)) AS hours,
             CAST(count(CASE WHEN answered_at <= review_at + INTERVAL 48 HOUR THEN 1 END) AS BIGINT) AS within_48h
      FROM stg_reviews WHERE review_at IS NOT NULL GROUP BY 1, 2)"""

TENANT_MONTHLY_KPIS = f"""
SELECT *, {ratio('canceled_orders', 'orders', 4)} AS cancel_rate
FROM (SELECT tenant_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(count(DISTINCT CASE WHEN is_delivered THEN order_id END) AS BIGINT) AS delivered_orders,
             CAST(count(DISTINCT CASE WHEN is_canceled THEN order_id END) AS BIGINT) AS canceled_orders,
             CAST(coalesce(sum(CASE WHEN is_delivered THEN total_item_value END), 0) AS DECIMAL(23,2)) AS delivered_gmv,
             CAST(count(DISTINCT CASE WHEN is_delivered THEN customer_unique_id END) AS BIGINT) AS buyers
      FROM fact_orders WHERE purchased_at IS NOT NULL GROUP BY 1, 2)"""

COHORT_RETENTION = f"""
WITH pm AS (SELECT DISTINCT tenant_id, customer_unique_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month
            FROM fact_orders
            WHERE is_delivered AND purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL),
     co AS (SELECT tenant_id, customer_unique_id, min(month) AS cohort_month FROM pm GROUP BY 1, 2),
     sz AS (SELECT tenant_id, cohort_month, count(*) AS cohort_size FROM co GROUP BY 1, 2)
SELECT a.tenant_id, a.cohort_month,
       CAST((year(a.month) - year(a.cohort_month)) * 12 + month(a.month) - month(a.cohort_month) AS INTEGER) AS months_since,
       CAST(sz.cohort_size AS BIGINT) AS cohort_size, CAST(a.active AS BIGINT) AS active_buyers,
       {ratio('a.active', 'sz.cohort_size', 4)} AS retention
FROM (SELECT pm.tenant_id, co.cohort_month, pm.month, count(*) AS active
      FROM pm JOIN co USING (tenant_id, customer_unique_id) GROUP BY 1, 2, 3) a
JOIN sz USING (tenant_id, cohort_month)"""


CATEGORY_MONTHLY_SHARE = f"""
SELECT tenant_id, month, product_category, gmv, items,
       {ratio('gmv', 'sum(gmv) OVER (PARTITION BY tenant_id, month)', 4, 2, 2)} AS share_of_month
FROM (SELECT f.tenant_id, CAST(date_trunc('month', f.purchased_at) AS DATE) AS month,
             coalesce(t.product_category, 'Unknown') AS product_category,
             CAST(sum(f.total_item_value) AS DECIMAL(23,2)) AS gmv, CAST(count(*) AS BIGINT) AS items
      FROM fact_orders f
      LEFT JOIN translate_categories t ON t.tenant_id = f.tenant_id AND t.product_id = f.product_id
      WHERE f.is_delivered AND f.purchased_at IS NOT NULL
      GROUP BY 1, 2, 3)"""


DAILY_TRUE_BASKET = f"""
SELECT s.tenant_id, s.sales_date, coalesce(d.items, 0) AS items_sold, coalesce(d.orders, 0) AS orders,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       {ratio('d.items', 'd.orders', 2)} AS true_items_per_order,
       {ratio('d.revenue', 'd.items', 2, 2, 0)} AS true_item_price
FROM day_spine s
LEFT JOIN (SELECT tenant_id, CAST(purchased_at AS DATE) AS sales_date, CAST(count(*) AS BIGINT) AS items,
                  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, sum(item_price) AS revenue
           FROM fact_orders WHERE is_delivered GROUP BY 1, 2) d USING (tenant_id, sales_date)"""

ORDER_STATUS_FUNNEL = f"""
SELECT tenant_id, month, order_status, orders,
       {ratio('orders', 'sum(orders) OVER (PARTITION BY tenant_id, month)', 4)} AS share
FROM (SELECT tenant_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month, order_status,
             CAST(count(*) AS BIGINT) AS orders
      FROM stg_orders WHERE purchased_at IS NOT NULL GROUP BY 1, 2, 3)"""


CUSTOMER_ADDRESS_HISTORY = """
SELECT a.tenant_id, a.customer_unique_id, a.city, a.state, a.orders, a.address_count,
       (a.city IS NOT DISTINCT FROM p.city AND a.state IS NOT DISTINCT FROM p.state) AS is_primary
FROM (SELECT *, CAST(count(*) OVER (PARTITION BY tenant_id, customer_unique_id) AS BIGINT) AS address_count
      FROM (SELECT c.tenant_id, c.customer_unique_id, c.customer_city AS city, c.customer_state AS state,
                   CAST(count(*) AS BIGINT) AS orders
            FROM stg_customers c JOIN stg_orders o ON o.tenant_id = c.tenant_id AND o.customer_id = c.customer_id
            GROUP BY 1, 2, 3, 4)) a
LEFT JOIN customer_primary_address p
  ON p.tenant_id = a.tenant_id AND p.customer_unique_id = a.customer_unique_id
WHERE a.address_count >= 2"""

SELLER_MONTHLY_SCORECARD = f"""
SELECT *, {ratio('late_orders', 'orders', 4)} AS pct_late
FROM (SELECT tenant_id, seller_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month,
             CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(sum(total_item_value) AS DECIMAL(23,2)) AS gmv,
             CAST(count(DISTINCT CASE WHEN is_late THEN order_id END) AS BIGINT) AS late_orders
      FROM fact_rows WHERE is_delivered AND purchased_at IS NOT NULL GROUP BY 1, 2, 3)"""

MODELS = {
    "fact_rows": (FACT_ROWS, ("fact_orders", "stg_order_items", "stg_customers")),
    "seller_scorecard": (SELLER_SCORECARD, ("fact_rows", "stg_reviews")),
    "seller_monthly_scorecard": (SELLER_MONTHLY_SCORECARD, ("fact_rows",)),
    "late_delivery_by_state": (LATE_DELIVERY_BY_STATE, ("fact_rows",)),
    "delivery_time_percentiles": (DELIVERY_TIME_PERCENTILES, ("stg_orders", "stg_customers")),
    "review_response_times": (REVIEW_RESPONSE_TIMES, ("stg_reviews",)),
    "tenant_monthly_kpis": (TENANT_MONTHLY_KPIS, ("fact_orders",)),
    "cohort_retention": (COHORT_RETENTION, ("fact_orders",)),
    "category_monthly_share": (CATEGORY_MONTHLY_SHARE, ("fact_orders", "translate_categories")),
    "daily_true_basket": (DAILY_TRUE_BASKET, ("day_spine", "fact_orders")),
    "order_status_funnel": (ORDER_STATUS_FUNNEL, ("stg_orders",)),
    "customer_address_history": (
        CUSTOMER_ADDRESS_HISTORY, ("stg_customers", "stg_orders", "customer_primary_address")
    ),
}
