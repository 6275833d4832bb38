"""DuckDB restatement of the seller payouts (see ``payouts``), in whole cents."""

SELLER_PAYOUTS = """
WITH paid AS (
  SELECT r.tenant_id, r.order_id, CAST(r.paid * 100 AS HUGEINT) AS cents
  FROM payment_reconciliation r JOIN stg_orders o ON o.tenant_id = r.tenant_id AND o.order_id = r.order_id
  WHERE r.paid IS NOT NULL AND o.order_status = 'delivered'
), item AS (
  SELECT tenant_id, order_id, seller_id,
         CAST(100 * greatest(coalesce(item_price + freight_cost, 0), 0) AS HUGEINT) AS worth
  FROM stg_order_items
), worth AS (
  SELECT tenant_id, order_id, sum(worth) AS total, count(*) AS n FROM item GROUP BY 1, 2
), seller AS (
  SELECT i.tenant_id, i.order_id, i.seller_id, count(*) AS items, CAST(sum(i.worth) AS HUGEINT) AS worth,
         CAST(any_value(w.total) AS HUGEINT) AS total, any_value(p.cents) AS cents
  FROM item i JOIN worth w ON w.tenant_id = i.tenant_id AND w.order_id = i.order_id
  JOIN paid p ON p.tenant_id = i.tenant_id AND p.order_id = i.order_id
  WHERE w.total > 0 GROUP BY 1, 2, 3
), cut AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, order_id
                               ORDER BY cents * worth % total DESC, seller_id NULLS LAST) AS place,
         cents - sum(cents * worth // total) OVER (PARTITION BY tenant_id, order_id) AS left_over
  FROM seller
)
SELECT tenant_id, order_id, seller_id, items, CAST(CAST(worth AS DECIMAL(21,0)) * 0.01 AS DECIMAL(23,2)) AS item_value,
       CAST(CAST(cents * worth // total + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(22,2)) AS payout
FROM cut
UNION ALL
SELECT p.tenant_id, p.order_id, NULL, coalesce(w.n, 0), 0, CAST(CAST(p.cents AS DECIMAL(20,0)) * 0.01 AS DECIMAL(22,2))
FROM paid p LEFT JOIN worth w ON w.tenant_id = p.tenant_id AND w.order_id = p.order_id
WHERE coalesce(w.total, 0) = 0"""

MODELS = {"seller_payouts": (SELLER_PAYOUTS, ("payment_reconciliation", "stg_order_items", "stg_orders"))}
