"""Publishing models per tenant.

Views: each tenant gets namespaces (``<t>_core`` for staging, ``<t>_analytics``
for the star schema and marts).  Staged models are stored as views over the raw
tables, restricted to the tenant, so they always read the current raw rows.

Tables: a rebuilt model is written as a new table per run, partitioned by tenant,
its key is checked on what was written, and only then each chosen tenant's view is
switched to the new run.  Readers see the old rows or the new rows, never a mix; a
failed check switches nothing; a tenant whose new result is empty reads as empty;
added columns appear.  A run's table is dropped from the catalogue once no tenant
view refers to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.operators.quality import CheckFailed, check_primary_key, is_primary_key
from storewise.plans.staging import MODELS as STAGING_MODELS
from storewise.sources.raw import LOADER_COLUMNS, RAW_COLUMNS
from storewise.sources.tenants import tenant_source
from storewise.warehouse.names import (
    analytics_namespace,
    raw_namespace,
    staging_namespace,
    validate_tenant,
)

RUNS_NAMESPACE = "storewise_runs"
RUN_PROPERTY = "storewise.run"


def _quote_path(path: str) -> str:
    if "`" in path or "'" in path:
        raise ValueError(f"unsupported character in path {path!r}")
    return path


def ensure_namespaces(spark: SparkSession, tenant: str) -> None:
    validate_tenant(tenant)
    for ns in (staging_namespace(tenant), analytics_namespace(tenant)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")


def publish_view(spark: SparkSession, model: str, raw_table: str, tenants: Sequence[str]) -> list[str]:
    """Create or replace the staged model's view in each tenant's staging namespace.

    Tenant names are validated before any namespace is made.  Returns view names.
    """
    for t in tenants:
        validate_tenant(t)
    spec = STAGING_MODELS[model]
    views = []
    for t in tenants:
        ensure_namespaces(spark, t)
        view = f"{staging_namespace(t)}.{model}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {spec.view_sql(raw_table, t)}")
        views.append(view)
    return views


def publish_raw_views(spark: SparkSession, raw_dir: str, tenants: Sequence[str]) -> list[str]:
    """Create or replace a view of each raw table in each tenant's raw namespace.

    The views follow the load log, so they are made once: later loads show in all of them.
    """
    views = []
    for t in tenants:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {raw_namespace(t)}")
        for name, columns in RAW_COLUMNS.items():
            view = f"{raw_namespace(t)}.{name}"
            source = tenant_source(spark, f"{raw_dir.rstrip('/')}/{name}.parquet", t)
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join((*LOADER_COLUMNS, *columns))} "
                      f"FROM {source} WHERE tenant_id = '{t}'")
            views.append(view)
    return views


def _run_table(name: str, run: str) -> str:
    return f"{RUNS_NAMESPACE}.{name}__{run}"


def view_run(spark: SparkSession, view: str) -> str | None:
    """The run a published view reads, or None if the view does not exist."""
    if not spark.catalog.tableExists(view):
        return None
    props = spark.sql(f"SHOW TBLPROPERTIES {view}").collect()
    for r in props:
        if r["key"] == RUN_PROPERTY:
            return r["value"]
    return None


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    tenants: Sequence[str],
    key: Sequence[str],
    warehouse_root: str,
) -> str:
    """Write ``df`` as a new run of model ``name`` and switch the tenants' views to it.

    Raises ``CheckFailed`` (switching nothing) if the written rows have a NULL or
    repeated key.  Returns the run id.
    """
    for t in tenants:
        validate_tenant(t)
    if not name.replace("_", "").isalnum():
        raise ValueError(f"bad model name {name!r}")
    run = uuid.uuid4().hex[:16]
    path = _quote_path(f"{warehouse_root.rstrip('/')}/{name}/run={run}")
    chosen = df.where(df["tenant_id"].isin(list(tenants)))
    chosen.write.mode("errorifexists").option("compression", "zstd").partitionBy("tenant_id").parquet(path)
    written = spark.read.parquet(path)
    sure = is_primary_key(written, key)
    bad = [] if sure else check_primary_key(written.select(*key), list(key)).limit(5).collect()
    if bad:
        raise CheckFailed(f"{name}: key {tuple(key)} violated, e.g. {[r.asDict() for r in bad]}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {RUNS_NAMESPACE}")
    run_table = _run_table(name, run)
    spark.sql(f"CREATE TABLE {run_table} USING parquet LOCATION '{path}'")
    # The catalogue tracks the tenant partitions the write created.
    spark.sql(f"MSCK REPAIR TABLE {run_table}")
    previous = set()
    for t in tenants:
        ensure_namespaces(spark, t)
        view = f"{analytics_namespace(t)}.{name}"
        old = view_run(spark, view)
        if old:
            previous.add(old)
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{RUN_PROPERTY}' = '{run}') "
            f"AS SELECT * FROM {run_table} WHERE tenant_id = '{t}'"
        )
    _drop_unreferenced(spark, name, previous)
    return run


def _drop_unreferenced(spark: SparkSession, name: str, runs: set[str]) -> None:
    """Drop run tables of ``name`` that no tenant view reads any more.  The files
    stay in place for the retention policy of the warehouse folder."""
    if not runs:
        return
    in_use = set()
    for db in spark.catalog.listDatabases():
        if db.name.endswith("_analytics"):
            r = view_run(spark, f"{db.name}.{name}")
            if r:
                in_use.add(r)
    for run in runs - in_use:
        spark.sql(f"DROP TABLE IF EXISTS {_run_table(name, run)}")


def read_published(spark: SparkSession, name: str, tenants: Sequence[str]) -> DataFrame:
    """Rows of model ``name`` as the given tenants' views show them.

    Tenants published by the same run are read in one scan.
    """
    runs: dict[str | None, list[str]] = {}
    for t in tenants:
        runs.setdefault(view_run(spark, f"{analytics_namespace(validate_tenant(t))}.{name}"), []).append(t)
    if None in runs:
        raise ValueError(f"{name} is not published for {runs[None]}")
    frames = [spark.table(_run_table(name, run)).where(F.col("tenant_id").isin(ts)) for run, ts in runs.items()]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    # The tenant partition column reads last; models keep it in front.
    return df.select("tenant_id", *[c for c in df.columns if c != "tenant_id"])
