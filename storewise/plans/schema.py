"""Declared output schemas, enforced on every model's result."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Commas that separate columns, not those inside decimal(p,s).
_COLUMN_SPLIT = re.compile(r",(?![^()]*\))")


def columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a 'name type, name type' column list."""
    out = []
    for part in _COLUMN_SPLIT.split(ddl):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return out


def column_names(ddl: str) -> list[str]:
    return [name for name, _ in columns(ddl)]


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Built as one SQL projection so that a wide schema costs one call into the JVM.
    """
    return df.selectExpr(*[f"CAST(`{name}` AS {typ}) AS `{name}`" for name, typ in columns(ddl)])
