"""Warehouse: tenant namespaces, published tables and views, merges and refreshes."""
