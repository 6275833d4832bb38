"""All DuckDB restatements by model name, each as one self-contained statement
over the raw tables registered as views under their own names."""

from __future__ import annotations

from storewise.plans import (
    baskets_sql,
    core_sql,
    dashboards_sql,
    geography_sql,
    history_sql,
    insights_sql,
    marts_sql,
    payments_sql,
    payouts_sql,
    profiles_sql,
    quality_sql,
    returning_sql,
    staging_sql,
)
from storewise.plans.duck import statement
from storewise.warehouse import warehouse_sql

MODELS: dict[str, tuple[str, tuple[str, ...]]] = {}
for _layer in (staging_sql, core_sql, marts_sql, quality_sql, payments_sql, insights_sql,
               geography_sql, history_sql, dashboards_sql, baskets_sql, payouts_sql,
               profiles_sql, returning_sql, warehouse_sql):
    MODELS.update(_layer.MODELS)


def sql_for(name: str) -> str:
    return statement(MODELS, name)


# Building blocks that are not published queries of their own.
_INTERNAL = {"fact_rows"}


def names() -> list[str]:
    return [m for m in MODELS if m not in _INTERNAL]
