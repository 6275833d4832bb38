"""DuckDB restatement of the order history (see ``history``)."""

ORDER_HISTORY = """
WITH seen AS (
  SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL
), marked AS (
  SELECT *, lag(s) OVER (PARTITION BY tenant_id, order_id ORDER BY _loaded_at) AS before
  FROM (SELECT *, concat_ws('|', coalesce('=' || customer_id, '-'), coalesce('=' || order_status, '-'),
               coalesce('=' || order_purchase_timestamp, '-'), coalesce('=' || order_approved_at, '-'),
               coalesce('=' || order_delivered_carrier_date, '-'),
               coalesce('=' || order_delivered_customer_date, '-'),
               coalesce('=' || order_estimated_delivery_date, '-')) AS s FROM seen)
)
SELECT tenant_id, order_id, CAST(row_number() OVER w AS INTEGER) AS version, _loaded_at AS valid_from,
       lead(_loaded_at) OVER w AS valid_to, lead(_loaded_at) OVER w IS NULL AS is_current,
       customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM marked WHERE before IS NULL OR before <> s
WINDOW w AS (PARTITION BY tenant_id, order_id ORDER BY _loaded_at)"""

MODELS = {"order_history": (ORDER_HISTORY, ())}
