"""DuckDB restatements of the payment models (see ``payments``)."""

from storewise.plans.duck import ratio


def _parse(col: str, pattern: str, typ: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, ' '), '{pattern}') "
            f"THEN TRY_CAST(trim({col}, ' ') AS {typ}) END")


_SEQ = _parse("payment_sequential", "[0-9]+", "INTEGER")
_INST = _parse("payment_installments", "[0-9]+", "INTEGER")
_VALUE = _parse("payment_value", r"[0-9]+(\.[0-9]{1,2})?", "DECIMAL(12,2)")

VALIDATE_PAYMENT_ROWS = f"""
SELECT tenant_id, order_id, seq AS payment_sequential, payment_type, inst AS payment_installments,
       val AS payment_value,
       (seq IS NOT NULL AND inst IS NOT NULL AND val IS NOT NULL) AS valid,
       CASE WHEN seq IS NULL THEN 'payment_sequential'
            WHEN inst IS NULL THEN 'payment_installments'
            WHEN val IS NULL THEN 'payment_value' END AS reason
FROM (SELECT *, {_SEQ} AS seq, {_INST} AS inst, {_VALUE} AS val
      FROM (SELECT DISTINCT * FROM raw_order_payments))"""

PAYMENT_RECONCILIATION = """
SELECT coalesce(p.tenant_id, d.tenant_id) AS tenant_id, coalesce(p.order_id, d.order_id) AS order_id,
       coalesce(p.payments, 0) AS payments, p.paid, d.due,
       CAST(p.paid - d.due AS DECIMAL(24,2)) AS difference,
       CASE WHEN p.paid IS NULL THEN 'no_payment' WHEN d.due IS NULL THEN 'no_items'
            WHEN abs(p.paid - d.due) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT tenant_id, order_id, CAST(count(*) AS BIGINT) AS payments,
             CAST(sum(payment_value) AS DECIMAL(22,2)) AS paid
      FROM validate_payment_rows WHERE valid GROUP BY 1, 2) p
FULL OUTER JOIN (
      SELECT tenant_id, order_id, CAST(sum(item_price + freight_cost) AS DECIMAL(23,2)) AS due
      FROM stg_order_items GROUP BY 1, 2) d
  ON p.tenant_id = d.tenant_id AND p.order_id = d.order_id"""

PAYMENT_MIX_BY_MONTH = f"""
SELECT tenant_id, month, payment_type, payments, value,
       {ratio('inst', 'payments', 2)} AS avg_installments,
       {ratio('value', 'sum(value) OVER (PARTITION BY tenant_id, month)', 4, 2, 2)} AS share_of_value
FROM (
  SELECT v.tenant_id, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month, v.payment_type,
         CAST(count(*) AS BIGINT) AS payments, CAST(sum(v.payment_value) AS DECIMAL(22,2)) AS value,
         sum(v.payment_installments) AS inst
  FROM validate_payment_rows v
  JOIN stg_orders o ON o.tenant_id = v.tenant_id AND o.order_id = v.order_id
  WHERE v.valid AND o.purchased_at IS NOT NULL
  GROUP BY 1, 2, 3)"""

PAYMENT_INSTALLMENT_RISK = f"""
SELECT *, {ratio('late_orders', 'orders', 4)} AS pct_late, {ratio('canceled_orders', 'orders', 4)} AS pct_canceled
FROM (SELECT p.tenant_id, p.payment_type, p.payment_installments, CAST(count(*) AS BIGINT) AS orders,
             CAST(count(CASE WHEN coalesce(o.delivered_at > o.estimated_delivery, false) THEN 1 END) AS BIGINT)
               AS late_orders,
             CAST(count(CASE WHEN o.order_status IN ('canceled', 'unavailable') THEN 1 END) AS BIGINT)
               AS canceled_orders
      FROM (SELECT DISTINCT tenant_id, order_id, payment_type, payment_installments
            FROM validate_payment_rows WHERE valid) p
      JOIN stg_orders o ON o.tenant_id = p.tenant_id AND o.order_id = p.order_id
      GROUP BY 1, 2, 3)"""

MODELS = {
    "validate_payment_rows": (VALIDATE_PAYMENT_ROWS, ()),
    "payment_reconciliation": (PAYMENT_RECONCILIATION, ("validate_payment_rows", "stg_order_items")),
    "payment_mix_by_month": (PAYMENT_MIX_BY_MONTH, ("validate_payment_rows", "stg_orders")),
    "payment_installment_risk": (PAYMENT_INSTALLMENT_RISK, ("validate_payment_rows", "stg_orders")),
}
