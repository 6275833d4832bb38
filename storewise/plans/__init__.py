"""The models: staging, star schema, marts and analyses.

Every function takes DataFrames and returns a DataFrame; nothing is collected and
no Python runs per row.  ``tenant_id`` leads every output and is part of every join,
group and window key, so one plan serves all tenants without mixing them.
"""
