"""DuckDB restatements of the warehouse queries: tenant scans, published views and
tables, and merged current-state tables."""

from storewise.plans.duck import current_state

SCAN_TENANT = "SELECT * FROM raw_order_payments WHERE tenant_id = 'faro'"

PUBLISH_VIEW = "SELECT * FROM stg_orders WHERE tenant_id = 'duna'"

PUBLISH_TABLE = "SELECT * FROM fact_orders"

MERGE_ORDER_UPDATES = f"SELECT * FROM ({current_state('raw_orders', ['order_id'])})"
MERGE_CUSTOMER_UPDATES = f"SELECT * FROM ({current_state('raw_customers', ['customer_id'])})"
MERGE_PRODUCT_UPDATES = f"SELECT * FROM ({current_state('raw_products', ['product_id'])})"

MODELS = {
    "scan_tenant": (SCAN_TENANT, ()),
    "publish_view": (PUBLISH_VIEW, ("stg_orders",)),
    "publish_table": (PUBLISH_TABLE, ("fact_orders",)),
    "merge_order_updates": (MERGE_ORDER_UPDATES, ()),
    "merge_customer_updates": (MERGE_CUSTOMER_UPDATES, ()),
    "merge_product_updates": (MERGE_PRODUCT_UPDATES, ()),
}
