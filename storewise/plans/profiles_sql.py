"""DuckDB restatement of the table profiles (see ``profiles``), one column after the other."""

from storewise.sources.raw import RAW_COLUMNS

_COLUMN = r"""
SELECT c.*, t.v AS top_value, coalesce(t.n, 0) AS top_count FROM (
  SELECT tenant_id, '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
         count(*) - count({column}) AS nulls, count(*) FILTER (trim({column}, ' ') = '') AS blanks,
         count(DISTINCT {column}) FILTER (trim({column}, ' ') <> '') AS distinct_values,
         count(*) FILTER (regexp_full_match(trim({column}, ' '), '-?[0-9]+(\.[0-9]+)?')) AS numbers,
         count(*) FILTER (regexp_full_match(trim({column}, ' '), '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                          AND TRY_CAST({column} AS TIMESTAMP) IS NOT NULL) AS timestamps,
         CAST(min(length({column})) FILTER (trim({column}, ' ') <> '') AS INTEGER) AS shortest,
         CAST(max(length({column})) FILTER (trim({column}, ' ') <> '') AS INTEGER) AS longest
  FROM {table} GROUP BY tenant_id) c
LEFT JOIN (
  SELECT tenant_id, {column} AS v, count(*) AS n FROM {table} WHERE trim({column}, ' ') <> '' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, {column}) = 1) t
ON t.tenant_id = c.tenant_id"""

PROFILE_RAW_TABLES = "\nUNION ALL".join(
    _COLUMN.format(table=table, column=column) for table, columns in RAW_COLUMNS.items() for column in columns)

MODELS = {"profile_raw_tables": (PROFILE_RAW_TABLES, ())}
