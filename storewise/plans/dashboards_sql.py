"""DuckDB restatements of the dashboard tables (see ``dashboards``)."""

from storewise.plans.duck import ratio

SALES_CUBE = """
SELECT f.tenant_id, CAST(date_trunc('month', f.purchased_at) AS DATE) AS month, c.customer_state,
       coalesce(t.product_category, 'Unknown') AS product_category,
       grouping(CAST(date_trunc('month', f.purchased_at) AS DATE)) = 1 AS all_months,
       grouping(c.customer_state) = 1 AS all_states,
       grouping(coalesce(t.product_category, 'Unknown')) = 1 AS all_categories,
       count(*) AS items, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.customer_unique_id) AS buyers,
       CAST(sum(f.total_item_value) AS DECIMAL(23,2)) AS gmv
FROM fact_orders f
JOIN stg_customers c ON c.tenant_id = f.tenant_id AND c.customer_id = f.customer_id
LEFT JOIN translate_categories t ON t.tenant_id = f.tenant_id AND t.product_id = f.product_id
WHERE f.is_delivered AND f.purchased_at IS NOT NULL
GROUP BY f.tenant_id, CUBE (CAST(date_trunc('month', f.purchased_at) AS DATE), c.customer_state,
                            coalesce(t.product_category, 'Unknown'))"""

REVIEW_TEXT_TOPICS = f"""
WITH in_group AS (
  SELECT r.tenant_id, CASE WHEN review_score <= 2 THEN 'negative' WHEN review_score >= 4 THEN 'positive'
                           ELSE 'neutral' END AS score_band, k.product_category,
         list_distinct(regexp_extract_all(strip_accents(lower(
           concat_ws(' ', review_comment_title, review_comment_message))), '[\\p{{L}}\\p{{Nd}}]+')) AS words
  FROM stg_reviews r JOIN (
    SELECT DISTINCT i.tenant_id, i.order_id, coalesce(t.product_category, 'Unknown') AS product_category
    FROM stg_order_items i
    LEFT JOIN translate_categories t ON t.tenant_id = i.tenant_id AND t.product_id = i.product_id
  ) k ON k.tenant_id = r.tenant_id AND k.order_id = r.order_id
  WHERE review_score IS NOT NULL
), sizes AS (
  SELECT tenant_id, score_band, product_category, count(*) AS n FROM in_group WHERE len(words) > 0 GROUP BY ALL
), uses AS (
  SELECT tenant_id, score_band, product_category, word, count(*) AS reviews
  FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM in_group) GROUP BY ALL
)
SELECT u.tenant_id, u.score_band, u.product_category, u.word, u.reviews, {ratio('u.reviews', 's.n', 4)} AS share,
       CAST(row_number() OVER (PARTITION BY u.tenant_id, u.score_band, u.product_category
                               ORDER BY u.reviews DESC, u.word) AS INTEGER) AS rank
FROM uses u JOIN sizes s USING (tenant_id, score_band, product_category)"""

MODELS = {
    "sales_cube": (SALES_CUBE, ("fact_orders", "stg_customers", "translate_categories")),
    "review_text_topics": (REVIEW_TEXT_TOPICS, ("stg_reviews", "stg_order_items", "translate_categories")),
}
