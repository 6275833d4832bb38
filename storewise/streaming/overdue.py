"""Alerts on orders that pass their estimated delivery date undelivered.

An order becomes overdue by the passing of time, often without a new row that mentions it.  So
the orders under way are kept as a table, and every night's load is held against them: a
micro-batch reads these orders and its own rows, never the finished ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storewise.functions import guarded
from storewise.sources.raw import RAW_COLUMNS
from storewise.streaming.jobs import TS, run_batches, first_rows
from storewise.warehouse.merge import CurrentTable

T, ORDER, LOADED = "tenant_id", "order_id", "_loaded_at"
FINISHED = ("delivered", "canceled", "unavailable")
UNDER_WAY = f"{T} string, {ORDER} string, order_status string, estimated_delivery timestamp_ntz, {LOADED} timestamp_ntz"
COLUMNS = [T, ORDER, "order_status", "estimated_delivery"]


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """One row per order and load, with ``open``: neither delivered nor given up.  Fails if an order's
    rows of one load differ."""
    row = F.struct(*[c for c in RAW_COLUMNS["raw_orders"] if c != ORDER])
    mark = F.xxhash64(*[c for f in RAW_COLUMNS["raw_orders"] for c in (F.col(f), F.col(f).isNull())])
    kept = raw_orders.where(F.col(ORDER).isNotNull()).groupBy(T, ORDER, LOADED).agg(
        F.max_by(row, mark).alias("row"), (F.max(mark) != F.min(mark)).alias("_differ"))
    message = F.concat(F.lit("key conflict in raw_orders: rows of one load differ for order "), ORDER)
    checked = kept.where(F.when(F.col("_differ"), F.raise_error(message)).otherwise(F.lit(True)))
    finished = F.coalesce(F.col("row.order_status").isin(*FINISHED), F.lit(False))
    return checked.select(
        T, ORDER, F.col("row.order_status").alias("order_status"),
        guarded("row.order_estimated_delivery_date", TS).alias("estimated_delivery"), LOADED,
        (guarded("row.order_delivered_customer_date", TS).isNull() & ~finished).alias("open"))


def with_due_time(versions: DataFrame, loads: Column) -> DataFrame:
    """Adds ``due_at``, the first of the load times at which a version is the order's latest, open and
    past its estimate, and ``latest``, whether no later version follows."""
    after = F.lead(LOADED).over(Window.partitionBy(T, ORDER).orderBy(LOADED))
    timed = versions.withColumn("_after", after)
    holds = F.filter(loads, lambda at: (at >= F.col("estimated_delivery")) & (at >= F.col(LOADED))
                     & F.coalesce(at < F.col("_after"), F.lit(True)))
    # Few versions reach their estimate, and only those are held against every load time.
    reached = F.col("open") & (F.col("estimated_delivery") <= F.array_max(loads)) & F.coalesce(
        F.col("estimated_delivery") < F.col("_after"), F.lit(True))
    return timed.withColumns({"due_at": F.when(reached, F.array_min(holds)), "latest": F.col("_after").isNull()}).drop("_after")


def _alerts(spark: SparkSession, root: str) -> CurrentTable:
    return CurrentTable(spark, f"{root}/alerts", [ORDER], "overdue_alerts", UNDER_WAY)


def overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts written so far."""
    found = _alerts(spark, root).read()
    rows = spark.createDataFrame([], UNDER_WAY) if found is None else found
    return rows.select(*COLUMNS, F.col(LOADED).alias("alerted_at"))


def stream_overdue_orders(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Write one alert per order at the first load, of any store, that finds it overdue.

    The first query writes orders when they become due and keeps the others under way; the second
    remembers the orders alerted on in its state, so one that is loaded again, or reopened,
    doesn't alert twice.  A load's rows have to arrive in one micro-batch.
    """
    spark = stream.sparkSession
    waiting = CurrentTable(spark, f"{root}/under_way", [ORDER], "under_way", UNDER_WAY)
    due = CurrentTable(spark, f"{root}/due", [ORDER], "due_orders", UNDER_WAY)

    # The second query needs the table to exist before the first order is due.
    due.append(spark.createDataFrame([], UNDER_WAY), -1)

    def hold_against_load(batch: DataFrame, epoch: int) -> None:
        if waiting.covered(epoch):
            return
        # One time per night.
        times = sorted(r[0] for r in batch.select(LOADED).distinct().collect())
        if not times:
            return
        versions, before = order_versions(batch), waiting.read_before(epoch)
        if before is not None:
            versions = versions.unionByName(before.withColumn("open", F.lit(True)))
        timed = with_due_time(versions, F.array(*[F.lit(t).cast(TS) for t in times])).persist()
        due.append(timed.where(F.col("due_at").isNotNull()).select(*COLUMNS, F.col("due_at").alias(LOADED)), epoch)
        still = F.col("latest") & F.col("open") & F.col("due_at").isNull() & F.col("estimated_delivery").isNotNull()
        waiting.replace(timed.where(still).select(*COLUMNS, LOADED), epoch)
        timed.unpersist()

    first = run_batches(stream, hold_against_load, f"{checkpoint}/due", available_now)
    found = spark.readStream.schema(UNDER_WAY).option("maxFilesPerTrigger", 1_000).parquet(f"{root}/due")
    once = first_rows(found, [ORDER], ["order_status", "estimated_delivery", LOADED])
    return first, run_batches(once, _alerts(spark, root).append, f"{checkpoint}/alerts", available_now)
