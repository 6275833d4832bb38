"""DuckDB restatement of the basket analyses (see ``baskets``)."""

from storewise.plans.duck import ratio

ALSO_BOUGHT = f"""
SELECT tenant_id, product_id, CAST(rank AS INTEGER) AS rank, companion_id, orders_together,
       {ratio('orders_together', 'n', 4)} AS confidence, {ratio('orders_together * total', 'n * companion_n', 2)} AS lift
FROM (SELECT p.*, a.n, b.n AS companion_n, t.total,
             row_number() OVER (PARTITION BY p.tenant_id, p.product_id
                                ORDER BY orders_together DESC, b.n, p.companion_id) AS rank
      FROM (SELECT x.tenant_id, x.product_id, y.product_id AS companion_id,
                   CAST(count(DISTINCT x.order_id) AS BIGINT) AS orders_together
            FROM stg_order_items x JOIN stg_order_items y
              ON x.tenant_id = y.tenant_id AND x.order_id = y.order_id AND x.product_id <> y.product_id
            GROUP BY 1, 2, 3) p
      JOIN (SELECT tenant_id, product_id, count(DISTINCT order_id) AS n FROM stg_order_items GROUP BY 1, 2) a
        ON a.tenant_id = p.tenant_id AND a.product_id = p.product_id
      JOIN (SELECT tenant_id, product_id, count(DISTINCT order_id) AS n FROM stg_order_items GROUP BY 1, 2) b
        ON b.tenant_id = p.tenant_id AND b.product_id = p.companion_id
      JOIN (SELECT tenant_id, count(DISTINCT order_id) AS total FROM stg_order_items
            WHERE product_id IS NOT NULL GROUP BY 1) t ON t.tenant_id = p.tenant_id)
WHERE rank <= 10"""

MODELS = {"also_bought": (ALSO_BOUGHT, ("stg_order_items",))}
