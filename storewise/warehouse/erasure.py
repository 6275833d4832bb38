"""Erasing people who asked for it from the raw tables, so that no rebuild brings them back."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.session import run_dir
from storewise.sources.raw import read_raw
from storewise.sources.tenants import current_loads, write_tenant_partitions
from storewise.warehouse.build import build_marts

T = "tenant_id"
TABLES = ("raw_customers", "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews")


def erase_rows(spark: SparkSession, raw_dir: str, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the five tables that hold people to ``out_dir`` without the people of ``requests``
    (tenant_id, customer_unique_id); returns rows before, erased and left per tenant and table.

    Goes with a person: every account that any load gave them, every order of those accounts,
    and all versions of all rows of these.  Ids match exactly and within the tenant; a NULL id
    matches nothing.  Use a new ``out_dir`` for each set of requests; started again with the
    same one, the job leaves finished tables as they are.  The old tables stay in place until
    their owner removes them.
    """
    def ids(df: DataFrame) -> DataFrame:
        path = run_dir(spark, "erased_ids")
        df.distinct().write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    people = ids(requests.select(T, "customer_unique_id"))
    accounts = ids(read_raw(spark, raw_dir, "raw_customers")
                   .join(people, people.columns, "left_semi").select(T, "customer_id"))
    orders = ids(read_raw(spark, raw_dir, "raw_orders")
                 .join(accounts, accounts.columns, "left_semi").select(T, "order_id"))
    owners = {"raw_customers": (accounts, people), "raw_orders": (orders, accounts)}
    counts = []
    for name in TABLES:
        rows = read_raw(spark, raw_dir, name)
        # A row per tenant, counted once for the list of tenants and for the report.
        before = rows.groupBy(T).agg(F.count(F.lit(1)).alias("rows_before"))
        before = spark.createDataFrame(before.collect(), before.schema)
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        if current_loads(spark, path) is None:
            own, *owner = owners.get(name, (orders,))
            kept = rows.join(own, own.columns, "left_anti")
            if owner:
                # Their own ids hold all records of the owners but those without an id.
                known = F.col(own.columns[1]).isNotNull()
                kept = kept.where(known).unionByName(kept.where(~known).join(owner[0], owner[0].columns, "left_anti"))
            write_tenant_partitions(kept.select(*rows.columns), path, [r[0] for r in before.collect()])
        left = read_raw(spark, out_dir, name).groupBy(T).agg(F.count(F.lit(1)).alias("_left"))
        rows_left = F.coalesce("_left", F.lit(0))
        counts.append(before.join(left, [T], "left").select(
            T, F.lit(name).alias("table_name"), "rows_before",
            (F.col("rows_before") - rows_left).alias("rows_erased"), rows_left.alias("rows_left")))
    return reduce(DataFrame.unionByName, counts)


def erase_people(
    spark: SparkSession, raw_dir: str, requests: DataFrame, out_dir: str, as_of: dt.date | None = None,
) -> DataFrame:
    """``erase_rows``, then all models built anew from what is left.

    The table ``<out_dir>/_models`` names the folder of the finished models.
    """
    counts = erase_rows(spark, raw_dir, requests, out_dir)
    done = f"{out_dir.rstrip('/')}/_models"
    try:
        spark.read.parquet(done)
    except AnalysisException:
        folder = f"{out_dir.rstrip('/')}/models_{uuid.uuid4().hex[:8]}"
        build_marts(spark, raw_dir, folder, as_of, moved=dict.fromkeys(TABLES, out_dir))
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(done)
    return counts
