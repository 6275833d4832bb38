"""Helpers for writing DuckDB statements that restate a model independently.

The statements live beside each model (``*_sql.py``) and are used to cross-check
the Spark plans: the same raw tables are registered in DuckDB as views under their
own names, and each statement must return what the model returns.
"""

from __future__ import annotations


def ratio(n: str, d: str, k: int, n_scale: int = 0, d_scale: int = 0) -> str:
    """n/d rounded half away from zero to k places, as DECIMAL(38,k), exactly.

    Both sides are scaled to integers (HUGEINT) and divided once, because DuckDB
    divides decimals as doubles.  ``n_scale`` and ``d_scale`` are the decimal
    places of each side.
    """
    s = max(n_scale, d_scale)
    num = f"(CAST(({n}) * {10 ** n_scale} AS HUGEINT) * {10 ** (s - n_scale)})"
    den = f"(CAST(({d}) * {10 ** d_scale} AS HUGEINT) * {10 ** (s - d_scale)})"
    q = f"((2 * abs({num}) * {10 ** k} + abs({den})) // (2 * abs({den})))"
    unit = "1" if k == 0 else "0." + "0" * (k - 1) + "1"
    return (
        f"CAST(CASE WHEN {den} = 0 THEN NULL "
        f"WHEN ({num} < 0) <> ({den} < 0) THEN CAST(-{q} AS DECIMAL(38,0)) * {unit} "
        f"ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END AS DECIMAL(38,{k}))"
    )


def current_state(raw: str, key: list[str], exclude: str = "") -> str:
    """Latest distinct rows per (tenant_id, key) of a raw log; conflicts raise."""
    part = ", ".join(["tenant_id", *key])
    return f"""
    SELECT * EXCLUDE (_n) FROM (
      SELECT *, count(*) OVER (PARTITION BY {part}) AS _n FROM (
        SELECT DISTINCT * EXCLUDE (_m) FROM (
          SELECT *, max(_loaded_at) OVER (PARTITION BY {part}) AS _m FROM {raw}
        ) WHERE _loaded_at = _m
      )
    ) WHERE CASE WHEN _n > 1 THEN error('key conflict in {raw}') ELSE true END"""


def statement(models: dict[str, tuple[str, tuple[str, ...]]], name: str) -> str:
    """One statement for ``name``: its upstream models as CTEs in dependency order.

    ``models`` maps a model name to (its SELECT, the models it reads).
    """
    order: list[str] = []

    def visit(m: str) -> None:
        if m in order:
            return
        for dep in models[m][1]:
            visit(dep)
        order.append(m)

    visit(name)
    ctes = ",\n".join(f"{m} AS ({models[m][0]})" for m in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"
