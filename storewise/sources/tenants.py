"""Tenant-scoped reads, stacking per-tenant tables, and per-tenant reloads with
schema changes."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.warehouse.names import validate_tenant

T = "tenant_id"
LOADS = "_loads"  # beside the tables: which load of each table and tenant is current
_LOG = f"table_name string, {T} string, load string, committed string, run string"
_STAMP = "%Y%m%dT%H%M%S%f"


def scan_tenant(table: DataFrame, tenant: str) -> DataFrame:
    """Rows of one tenant only, all columns, repeats kept.

    On a table partitioned by ``tenant_id`` the equality filter prunes to that
    tenant's folder; otherwise it is pushed into the Parquet scan.
    """
    return table.where(F.col(T) == F.lit(validate_tenant(tenant)))


def union_tenants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stack per-tenant copies of a table by column name, adding ``tenant_id``.

    Columns missing from some copies become NULL; duplicates and NULLs are kept and
    nothing is sorted.
    """
    if not tables:
        raise ValueError("no tables to stack")
    tagged = [
        df.select(F.lit(validate_tenant(t)).alias(T), *[F.col(c) for c in df.columns if c != T])
        for t, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def _folder_and_name(table_path: str) -> tuple[str, str]:
    folder, _, name = table_path.rstrip("/").rpartition("/")
    return folder, name


def written_tenants(table: DataFrame) -> set[str | None]:
    """The tenants of a table partitioned by tenant, from the folders of its files: no row is read."""
    folders = {file.rsplit("/", 2)[1] for file in table.inputFiles()}
    # A folder's name has special characters escaped, and the file's address escapes it once more.
    tenants = {unquote(unquote(folder)).removeprefix(f"{T}=") for folder in folders}
    return {None if t == "__HIVE_DEFAULT_PARTITION__" else t for t in tenants}


def _stage_load(df: DataFrame, table_path: str, tenants: Sequence[str]) -> list[tuple[str, str, str]]:
    """Write ``df`` to a folder of its own, partitioned by tenant, where no reader looks yet.
    Returns (table, tenant, load) for its tenants and those of ``tenants``, which may have no row."""
    spark = df.sparkSession
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"
    folder = f"{table_path.rstrip('/')}/load={load}"
    df.write.option("compression", "zstd").partitionBy(T).parquet(folder)
    found = written_tenants(spark.read.schema(df.schema).parquet(folder))
    for tenant in set(tenants) - found:
        df.where("false").drop(T).write.parquet(f"{folder}/{T}={validate_tenant(tenant)}")
    return [(_folder_and_name(table_path)[1], t, load) for t in sorted(found | set(tenants))]


def _commit_loads(spark: SparkSession, folder: str, loads: Sequence[tuple[str, str, str]], run: str | None = None) -> None:
    """Make ``loads`` current, all at once: one file is added to the folder's log."""
    now = f"{dt.datetime.now(dt.timezone.utc):{_STAMP}}"
    spark.createDataFrame([(*x, now, run) for x in loads], _LOG).coalesce(1).write.mode("append").parquet(f"{folder}/{LOADS}")


def _logged(spark: SparkSession, path: str) -> DataFrame:
    """A log, or no rows where there is none yet."""
    try:
        return spark.read.schema(_LOG).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], _LOG)


def write_tenant_partitions(df: DataFrame, table_path: str, tenants: Sequence[str] = ()) -> None:
    """Replace the rows of the tenants present in ``df``; other tenants' rows and schemas
    stay as they are.  Tenants named in ``tenants`` that have no row in ``df`` are emptied.

    The rows become current by an entry in the log beside the table.  So a stopped or failed
    load changes nothing, and the files of replaced loads stay for the retention policy of the
    storage.
    """
    _commit_loads(df.sparkSession, _folder_and_name(table_path)[0], _stage_load(df, table_path, tenants))


def replace_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame], tenants: Sequence[str], run: str | None = None,
) -> None:
    """Replace the tenants' rows in all ``tables`` below ``folder`` as one unit.

    Every table is written out of the readers' sight; then a single file in the log switches
    all of them for all tenants, so nobody reads tables of different loads.  Started again with
    the same ``run``, a stopped load writes only the tables that it lacks, and a finished one
    does nothing.
    """
    folder = folder.rstrip("/")
    run = run or uuid.uuid4().hex
    if not run.replace("_", "").replace("-", "").isalnum():
        raise ValueError(f"bad run name {run!r}")
    if not _logged(spark, f"{folder}/{LOADS}").where(F.col("run") == run).isEmpty():
        return
    progress = f"{folder}/_staged/{run}"
    ready = [(r.table_name, r[T], r.load) for r in _logged(spark, progress).collect()]  # a row per table and tenant
    for name, df in tables.items():
        if name not in {x[0] for x in ready}:
            loads = _stage_load(df, f"{folder}/{name}", tenants)
            spark.createDataFrame([(*x, None, run) for x in loads], _LOG).coalesce(1).write.mode("append").parquet(progress)
            ready += loads
    _commit_loads(spark, folder, ready, run)


def current_loads(spark: SparkSession, table_path: str, until: dt.datetime | None = None) -> dict[str, str] | None:
    """The folder with each tenant's current rows, or with those it had at ``until`` (UTC);
    None for a plain Parquet table."""
    folder, name = _folder_and_name(table_path)
    log = _logged(spark, f"{folder}/{LOADS}").where(F.col("table_name") == name)
    seen = F.lit(True) if until is None else F.col("committed") < f"{until:{_STAMP}}"
    rows = log.groupBy(T).agg(F.max_by(F.when(seen, F.col("load")), F.when(seen, F.col("committed"))).alias("load")).collect()
    if not rows:
        return None
    return {r[T]: f"{table_path.rstrip('/')}/load={r.load}/{T}={r[T]}" for r in rows if r.load}  # a row per tenant


def read_all_tenants(spark: SparkSession, table_path: str, until: dt.datetime | None = None) -> DataFrame:
    """Read every tenant's current rows together, matching columns by name: a column
    some tenants lack reads as NULL for them."""
    folders = current_loads(spark, table_path, until)
    reader = spark.read.option("mergeSchema", "true")
    if folders is None:
        return reader.parquet(table_path)
    if not folders:  # nothing was loaded by then
        return reader.parquet(table_path).where("false").drop("load")
    return reader.option("basePath", table_path).parquet(*folders.values()).drop("load")


def tenant_source(spark: SparkSession, table_path: str, tenant: str) -> str:
    """What a SQL statement names after FROM to read the tenant's current rows.

    For a table with a log, the current load is looked up whenever the statement runs, so a view
    made from it follows later loads.
    """
    folder, name = _folder_and_name(table_path)
    if any(c in table_path for c in "`'"):
        raise ValueError(f"unsupported character in path {table_path!r}")
    folders = current_loads(spark, table_path)
    if folders is None:
        return f"parquet.`{table_path}`"
    if tenant not in folders:
        raise ValueError(f"{tenant!r} was never loaded into {table_path}")
    own = f"{T} = '{validate_tenant(tenant)}'"
    return f"""(SELECT * FROM parquet.`{table_path}` WHERE {own} AND load = (
  SELECT max_by(load, committed) FROM parquet.`{folder}/{LOADS}` WHERE table_name = '{name}' AND {own}))"""
