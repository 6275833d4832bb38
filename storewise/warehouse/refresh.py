"""Refreshing the three layers for many tenants.

* staging:       per-tenant views over the raw tables, for readers.
* intermediate:  fact_orders, dim_customer, dim_product, computed for all chosen
                 tenants in one plan per model from the staged models, then published.
* analytics:     the four marts, computed from the published intermediate models.

A run records the newest load it reads and each model it finished below the warehouse
folder.  Resuming a run with the same id skips the finished models and redoes the rest
from the same loads, whatever has landed since, so every tenant ends with all layers of
one state.  Tenants not chosen keep their published rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storewise.plans import core, marts
from storewise.plans.staging import MODELS as STAGING_MODELS
from storewise.sources.raw import read_raw
from storewise.sources.tenants import tenant_source
from storewise.warehouse import publish
from storewise.warehouse.names import validate_tenant

LAYERS = ("staging", "intermediate", "analytics")
INTERMEDIATE = ("fact_orders", "dim_customer", "dim_product")
ANALYTICS = ("customer_profile", "daily_sales_summary", "customer_lifetime_value", "product_performance")
KEYS = {
    "fact_orders": core.FACT_ORDERS_KEY,
    "dim_customer": core.DIM_CUSTOMER_KEY,
    "dim_product": core.DIM_PRODUCT_KEY,
    "customer_profile": ("tenant_id", "customer_unique_id"),
    "daily_sales_summary": ("tenant_id", "sales_date"),
    "customer_lifetime_value": ("tenant_id", "period_month"),
    "product_performance": ("tenant_id", "product_id"),
}


class StopRequested(Exception):
    """Raised when a run is asked to stop after a number of models."""


class Refresh:
    def __init__(self, spark: SparkSession, raw_dir: str, warehouse_root: str,
                 tenants: Sequence[str], as_of: dt.date | None = None, run_id: str | None = None):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.root = warehouse_root.rstrip("/")
        self.tenants = [validate_tenant(t) for t in tenants]
        self.as_of = as_of or dt.date.today()
        self.run_id = run_id or uuid.uuid4().hex[:16]
        self._stop_after: int | None = None
        self._done_now = 0

    # ------------------------------------------------------------ progress log
    @property
    def _log_path(self) -> str:
        return f"{self.root}/_refresh/run={self.run_id}"

    def finished(self) -> set[str]:
        try:
            return {r[0] for r in self.spark.read.parquet(self._log_path).select("model").collect()}
        except AnalysisException:
            return set()

    def _mark(self, model: str) -> None:
        self.spark.createDataFrame([(model, dt.datetime.now())], "model string, finished_at timestamp") \
            .coalesce(1).write.mode("append").parquet(self._log_path)
        self._done_now += 1
        if self._stop_after is not None and self._done_now >= self._stop_after:
            raise StopRequested(f"stopped after {self._done_now} models")

    # ------------------------------------------------------------ inputs
    @cached_property
    def _newest(self) -> Row:
        """The newest load that the run reads, and when the run began to read."""
        path = f"{self.root}/_refresh/input={self.run_id}"
        try:
            return self.spark.read.parquet(path).first()
        except AnalysisException:
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            loads = reduce(DataFrame.unionByName, [
                read_raw(self.spark, self.raw_dir, m.raw, now).agg(F.max("_batch_id").alias("batch_id"))
                for m in STAGING_MODELS.values()])
            loads.agg(F.max("batch_id").alias("batch_id")).withColumn(
                "read_at", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")).write.mode("append").parquet(path)
            return self.spark.read.parquet(path).first()

    def staged(self, model: str) -> DataFrame:
        """A staging model of the chosen tenants, from the loads of this run."""
        spec = STAGING_MODELS[model]
        folder = self._stored().get(model)
        if folder:
            return self.spark.read.schema(spec.schema).parquet(folder)
        return spec.build(self._log(spec.raw))

    def _log(self, raw: str) -> DataFrame:
        """The chosen tenants' rows of a raw table, from the loads of this run."""
        return read_raw(self.spark, self.raw_dir, raw, self._newest.read_at).where(
            F.col("tenant_id").isin(self.tenants) & (F.col("_batch_id") <= F.lit(self._newest.batch_id)))

    @property
    def _stored_path(self) -> str:
        return f"{self.root}/_refresh/staged={self.run_id}"

    def _stored(self) -> dict[str, str]:
        """The folders of the staging models that this run has stored: a row per model."""
        try:
            return {r.model: r.folder for r in self.spark.read.parquet(self._stored_path).collect()}
        except AnalysisException:
            return {}

    def _store(self, *models: str) -> list[DataFrame]:
        """The staging models, stored so that a run reduces each raw log once.  A folder counts
        from when it is complete."""
        for model in models:
            if model not in self._stored():
                folder = f"{self.root}/staged/{model}/{uuid.uuid4().hex}"
                spec = STAGING_MODELS[model]
                spec.build_to_store(self._log(spec.raw)).write.option("compression", "zstd").parquet(folder)
                self.spark.createDataFrame([(model, folder)], "model string, folder string") \
                    .coalesce(1).write.mode("append").parquet(self._stored_path)
        return [self.staged(model) for model in models]

    def published(self, model: str) -> DataFrame:
        return publish.read_published(self.spark, model, self.tenants)

    # ------------------------------------------------------------ layers
    def _publish(self, name: str, df: DataFrame) -> None:
        publish.publish_table(self.spark, df, name, self.tenants, KEYS[name], f"{self.root}/tables")

    def refresh_layer(self, layer: str) -> None:
        done = self.finished()
        if layer == "staging":
            for model, spec in STAGING_MODELS.items():
                key = f"staging.{model}"
                if key not in done:
                    for t in self.tenants:
                        source = tenant_source(self.spark, f"{self.raw_dir}/{spec.raw}.parquet", t)
                        publish.publish_view(self.spark, model, source, [t])
                    self._mark(key)
        elif layer == "intermediate":
            if {f"intermediate.{name}" for name in INTERMEDIATE} <= done:
                return
            customers, orders, items = self._store("stg_customers", "stg_orders", "stg_order_items")
            builders = {
                "fact_orders": lambda: core.fact_orders(items, orders, customers),
                "dim_customer": lambda: core.dim_customer(customers, orders, items, self.published("fact_orders")),
                "dim_product": lambda: core.dim_product(
                    *self._store("stg_products", "stg_category_translation"), items, orders),
            }
            for name in INTERMEDIATE:
                if f"intermediate.{name}" not in done:
                    self._publish(name, builders[name]())
                    self._mark(f"intermediate.{name}")
        elif layer == "analytics":
            fact, dim_c, dim_p = (self.published(m) for m in INTERMEDIATE)
            builders = {
                "customer_profile": lambda: marts.customer_profile(dim_c, self.as_of),
                "daily_sales_summary": lambda: marts.daily_sales_summary(fact, dim_c),
                "customer_lifetime_value": lambda: marts.customer_lifetime_value(fact, dim_c),
                "product_performance": lambda: marts.product_performance(
                    dim_p, self.staged("stg_order_items"), *self._store("stg_reviews")),
            }
            for name in ANALYTICS:
                if f"analytics.{name}" not in done:
                    self._publish(name, builders[name]())
                    self._mark(f"analytics.{name}")
        else:
            raise ValueError(f"unknown layer {layer!r}; use one of {LAYERS}")

    def run(self, layers: Sequence[str] = LAYERS, stop_after_models: int | None = None) -> None:
        """Refresh the layers in dependency order; optionally stop (as a crash would)
        after finishing a number of models."""
        self._stop_after, self._done_now = stop_after_models, 0
        for layer in layers:
            self.refresh_layer(layer)

    # ------------------------------------------------------------ report
    def summary(self) -> DataFrame:
        """Rows per published model and tenant."""
        parts = [
            self.staged(m).groupBy("tenant_id").count().select(
                F.lit("staging").alias("layer"), F.lit(m).alias("model"), "tenant_id",
                F.col("count").alias("rows"))
            for m in STAGING_MODELS
        ]
        for layer, models in (("intermediate", INTERMEDIATE), ("analytics", ANALYTICS)):
            for m in models:
                parts.append(self.published(m).groupBy("tenant_id").count().select(
                    F.lit(layer).alias("layer"), F.lit(m).alias("model"), "tenant_id",
                    F.col("count").alias("rows")))
        return reduce(DataFrame.unionByName, parts)
