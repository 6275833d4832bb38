"""DuckDB restatement of the repurchase curve (see ``returning``)."""

REPURCHASE_CURVE = """
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, customer_unique_id ORDER BY purchased_at, order_id) AS place,
         lead(purchased_at) OVER (PARTITION BY tenant_id, customer_unique_id ORDER BY purchased_at, order_id) AS again
  FROM (SELECT DISTINCT tenant_id, customer_unique_id, order_id, purchased_at, is_late FROM fact_orders
        WHERE is_delivered AND purchased_at < TIMESTAMP '2024-01-01' AND customer_unique_id IS NOT NULL)
), waits AS (
  SELECT tenant_id, is_late AS late, again IS NOT NULL AS back,
         CAST(date_sub('day', purchased_at, coalesce(again, TIMESTAMP '2024-01-01')) AS BIGINT) AS days
  FROM placed WHERE place = 1
), risk AS (
  SELECT r.tenant_id, r.late, r.days, count(*) AS at_risk, count(*) FILTER (w.back AND w.days = r.days) AS returned
  FROM (SELECT DISTINCT tenant_id, late, days FROM waits WHERE back) r
  JOIN waits w ON w.tenant_id = r.tenant_id AND w.late = r.late AND w.days >= r.days
  GROUP BY 1, 2, 3
)
SELECT tenant_id, late AS first_order_late, days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY tenant_id, late ORDER BY days) AS share_returned
FROM risk"""

MODELS = {"repurchase_curve": (REPURCHASE_CURVE, ("fact_orders",))}
