"""The streaming jobs.

What a job must remember between micro-batches lies in the stream's own state, so a micro-batch
reads only the keys it brings.  Sinks that must stay exactly-once across restarts are ``foreachBatch`` writers into
``CurrentTable``s, which skip any micro-batch id they have already committed, so a
replayed micro-batch changes nothing.  Append-only outputs use the file sink, whose
own log makes each row appear once.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from storewise.functions import guarded, whole_days
from storewise.sources.raw import RAW_COLUMNS
from storewise.operators.joins import null_safe_join
from storewise.warehouse.merge import CurrentTable, SumTable

__all__ = ["CurrentTable"]

T = "tenant_id"
TS = "timestamp_ntz"


def raw_schema(name: str) -> Ty.StructType:
    fields = [Ty.StructField(T, Ty.StringType())]
    fields += [Ty.StructField(c, Ty.StringType()) for c in RAW_COLUMNS[name]]
    fields += [Ty.StructField("_loaded_at", Ty.TimestampNTZType()),
               Ty.StructField("_batch_id", Ty.LongType())]
    return Ty.StructType(fields)


def export_stream(spark: SparkSession, landing: str, raw_name: str, files_per_trigger: int = 100) -> DataFrame:
    """The export ``raw_name`` as a stream of the Parquet files landing below ``landing``
    (oldest file first)."""
    return (
        spark.readStream.schema(raw_schema(raw_name))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _run(writer, available_now: bool):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- current orders

def stream_order_merge(stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True):
    """Keep the current-orders table (latest row per order) up to date."""
    table = CurrentTable(stream.sparkSession, table_root, ["order_id"], "raw_orders",
                         raw_schema("raw_orders"))
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: table.apply(df, epoch))
    )
    return _run(writer, available_now)


# ----------------------------------------------------------------- late arrivals

def late_arrival_rows(orders: DataFrame) -> DataFrame:
    """Order export rows loaded more than three days (259200 s) after purchase."""
    purchased = guarded("order_purchase_timestamp", TS)
    rows = orders.select(T, "order_id", "order_status", purchased.alias("purchased_at"),
                         "_loaded_at", "_batch_id")
    return rows.where(
        F.col("purchased_at").isNotNull()
        & (F.col("_loaded_at") > F.col("purchased_at") + F.expr("INTERVAL 259200 SECONDS"))
    ).withColumn("lateness_days", whole_days("purchased_at", "_loaded_at"))


def stream_late_arrivals(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    writer = (
        late_arrival_rows(stream).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).option("path", output).outputMode("append")
    )
    return _run(writer, available_now)


# ------------------------------------------------------------- first sightings

def first_rows(stream: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Each key's first row, in the micro-batch that brings it and never again.

    The stream's state remembers the keys, so a micro-batch reads none of the earlier ones.  It
    may hold several loads; the row with the earliest ``_loaded_at`` is the first.
    """
    kept = stream.withColumn("_now", F.current_timestamp()).groupBy(T, *key).agg(
        F.min_by(F.struct(*cols), "_loaded_at").alias("_first"), F.min("_now").alias("_since"))
    # The time is the micro-batch's own, also when it is run again.
    return kept.where(F.col("_since") == F.current_timestamp()).select(T, *key, "_first.*")


def run_batches(stream: DataFrame, write, checkpoint: str, available_now: bool):
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


# ---------------------------------------------------------------- new buyers

NEW_BUYERS = "tenant_id string, load_date date, new_people bigint"


def new_buyers_table(spark: SparkSession, root: str) -> SumTable:
    return SumTable(spark, root, ["load_date"], "new_buyers", NEW_BUYERS)


def stream_new_buyers(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Count people by the date of the load that brought them first."""
    table = new_buyers_table(stream.sparkSession, root)
    people = first_rows(stream.where("customer_unique_id is not null"), ["customer_unique_id"], ["_loaded_at"])
    counted = people.select(T, F.to_date("_loaded_at").alias("load_date"), F.lit(1).cast("bigint").alias("new_people"))
    return run_batches(counted, table.apply, checkpoint, available_now)


# ------------------------------------------------------------ negative reviews

REVIEW_DAYS = "tenant_id string, day date, reviews bigint, negative bigint"


def review_days_table(spark: SparkSession, root: str) -> SumTable:
    return SumTable(spark, f"{root}/days", ["day"], "review_days", REVIEW_DAYS)


def with_alert(days: DataFrame) -> DataFrame:
    """The alert: five or more negative reviews that make at least 30 percent of the day's."""
    return days.withColumn("alert", (F.col("negative") >= 5) & (F.col("negative") * 10 >= F.col("reviews") * 3))


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts written so far, with the counts that raised them."""
    return CurrentTable(spark, f"{root}/alerts", ["day"], schema=f"{REVIEW_DAYS}, alert boolean, _loaded_at timestamp_ntz").read()


def stream_negative_review_alerts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Count reviews and negative ones (score 1 or 2) per tenant and review day, and write an alert
    when a day gets one.  A review counts once, by its first row."""
    spark = stream.sparkSession
    days = review_days_table(spark, root)
    alerts = CurrentTable(spark, f"{root}/alerts", ["day"], "alerts")
    firsts = first_rows(stream, ["review_id", "order_id"], ["review_score", "review_creation_date", "_loaded_at"])
    counted = firsts.select(
        T, F.to_date(F.col("review_creation_date").cast(TS)).alias("day"), F.lit(1).cast("bigint").alias("reviews"),
        F.coalesce((F.col("review_score").cast("int") <= 2).cast("bigint"), F.lit(0)).alias("negative"), "_loaded_at")

    def write(batch: DataFrame, epoch: int) -> None:
        if alerts.covered(epoch):
            return
        batch = batch.groupBy(T, "day").agg(
            F.sum("reviews").alias("reviews"), F.sum("negative").alias("negative"), F.max("_loaded_at").alias("_loaded_at")).persist()
        known = days.read_before(epoch)
        days.apply(batch.drop("_loaded_at"), epoch)
        before = batch.limit(0).drop("_loaded_at") if known is None else known
        old = with_alert(before).select(T, "day", F.col("reviews").alias("_r"), F.col("negative").alias("_n"), F.col("alert").alias("_was"))
        now = null_safe_join(batch, old, [T, "day"], "left").na.fill(0, ["_r", "_n"]).select(
            T, "day", (F.col("reviews") + F.col("_r")).alias("reviews"), (F.col("negative") + F.col("_n")).alias("negative"),
            "_loaded_at", "_was")
        raised = with_alert(now).where(F.col("alert") & ~F.coalesce("_was", F.lit(False)))
        alerts.apply(raised.select(T, "day", "reviews", "negative", "alert", "_loaded_at"), epoch)
        batch.unpersist()

    return run_batches(counted, write, checkpoint, available_now)


# --------------------------------------------------------- hourly cut-off counts

CUTOFF_HOURS = 48
HOURLY_ORDERS = "tenant_id string, window_start timestamp_ntz, orders bigint"
_HOUR = 3600
_WEEK = 7 * 24 * _HOUR


def _closing(key: tuple, batches, state):
    """Adds up the orders of a store's week by hour and emits the hours whose cut-off has passed."""
    orders = {int(h): n for h, n in json.loads(state.get[0]).items()} if state.exists else {}
    for batch in batches:
        for hour, more in batch.groupby("hour")["orders"].sum().items():
            orders[int(hour)] = orders.get(int(hour), 0) + int(more)
    # A load at the cut-off itself still counts.
    closes = {hour: (hour + (CUTOFF_HOURS + 1) * _HOUR) * 1000 + 1 for hour in sorted(orders)}
    now = state.getCurrentWatermarkMs()
    closed = [hour for hour, at in closes.items() if at < now]
    rows = [(key[0], hour, orders.pop(hour)) for hour in closed]
    if orders:
        state.update((json.dumps(orders),))
        state.setTimeoutTimestamp(max(min(closes[hour] for hour in orders), now + 1))
    elif state.exists:
        state.remove()
    if rows:
        yield pd.DataFrame(rows, columns=["tenant_id", "hour", "orders"])


def stream_order_firsts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Write each order's purchase hour and first load, in a folder per micro-batch."""
    purchased = F.date_trunc("hour", guarded("order_purchase_timestamp", TS))
    firsts = first_rows(stream, ["order_id"], ["order_purchase_timestamp", "_loaded_at"]).select(
        T, F.unix_timestamp(purchased).alias("hour"), F.col("_loaded_at").cast("timestamp").alias("loaded"))
    table = CurrentTable(stream.sparkSession, root, ["hour"], "order_firsts")
    return run_batches(firsts, table.append, checkpoint, available_now)


def stream_hourly_orders_cutoff(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Count new orders per tenant and purchase hour; an hour is written once, when it closes.

    An order counts by its first row only, and only if that was loaded at most 48 hours after its
    hour ended.  The load times are the stream's clock: its watermark closes the hours.
    """
    spark = stream.sparkSession
    first = stream_order_firsts(stream, f"{root}/firsts", f"{checkpoint}/firsts", available_now)
    found = spark.readStream.schema(f"{T} string, hour long, loaded timestamp").option(
        "maxFilesPerTrigger", 1_000).parquet(f"{root}/firsts")
    timed = found.withWatermark("loaded", "0 seconds").where(
        F.col("hour").isNotNull() & (F.unix_timestamp("loaded") <= F.col("hour") + (CUTOFF_HOURS + 1) * _HOUR))
    # Each state costs a call into Python, so one holds all the hours of a week.
    week = F.floor(F.col("hour") / _WEEK).alias("week")
    closed = timed.select(T, week, "hour", "loaded", F.lit(1).alias("orders")).groupBy(T, "week").applyInPandasWithState(
        _closing, f"{T} string, hour long, orders long", "orders string", "append", "EventTimeTimeout")
    hours = closed.select(T, F.timestamp_seconds("hour").cast(TS).alias("window_start"), "orders")
    writer = hours.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", f"{checkpoint}/hours").option("path", f"{root}/hours")
    return first, _run(writer, available_now)


# ----------------------------------------------------------------- daily GMV

GMV_SUMS = "tenant_id string, sales_date date, delivered_orders bigint, cents bigint, priced bigint"
ORDER_RECORD = "order"


def gmv_sums(spark: SparkSession, root: str) -> SumTable:
    return SumTable(spark, root, ["sales_date"], "daily_gmv", GMV_SUMS)


def daily_gmv(sums: DataFrame) -> DataFrame:
    """Delivered orders and GMV per tenant and purchase date."""
    cents = F.when(F.col("priced") > 0, F.col("cents")).cast("decimal(20,0)")
    return sums.where("delivered_orders > 0").select(
        T, "sales_date", "delivered_orders", (cents * F.lit(Decimal("0.01"))).cast("decimal(23,2)").alias("gmv"))


def _latest(versions: str) -> Column:
    """The latest version of each record, from distinct versions sorted by record and load.  Fails
    if a record's latest versions differ."""
    def is_last(row: Column, i: Column) -> Column:
        last = ~F.get(versions, i + 1).version.record.eqNullSafe(row.version.record)
        before = F.get(versions, i - 1).version
        differ = (before.record == row.version.record) & (before.loaded == row.version.loaded)
        message = F.concat(F.lit("key conflict: latest rows of order "), "order_id", F.lit(" differ"))
        return F.when(last & differ, F.raise_error(message).cast("boolean")).otherwise(last)

    return F.transform(F.filter(versions, is_last), lambda row: row.version)


def _amount(latest: str, sign: int) -> Column:
    """What an order adds to its day (or takes back, with ``sign`` -1); NULL if it isn't counted."""
    day = F.get(F.filter(latest, lambda v: v.record == ORDER_RECORD), F.lit(0)).value
    items = F.filter(latest, lambda v: v.record != ORDER_RECORD)
    priced = F.filter(items, lambda v: v.value.isNotNull())
    cents = F.aggregate(priced, F.lit(0).cast("long"), lambda total, v: total + v.value)
    return F.when(day.isNotNull() & (F.size(items) > 0), F.struct(
        day.cast("int").alias("day"), F.lit(sign).cast("long").alias("delivered_orders"),
        (cents * sign).alias("cents"), (F.size(priced) * sign).cast("long").alias("priced")))


def order_changes(records: DataFrame) -> DataFrame:
    """What each micro-batch changes in the daily sums: an order's old amount is taken back and its
    new one added.

    The state holds the versions of an order and its items, each with the micro-batch that brought
    it, so what was counted before follows from the same state.
    """
    now = F.current_timestamp()
    version = F.struct("record", "loaded", "value").alias("version")
    kept = records.withColumn("since", now).groupBy(T, "order_id").agg(
        F.sort_array(F.collect_set(F.struct(version, "since"))).alias("_rows"))
    # A row that comes again is no other version.
    distinct = F.filter("_rows", lambda row, i: ~F.get("_rows", i - 1).version.eqNullSafe(row.version))
    versions = kept.select(T, "order_id", distinct.alias("_all"))
    latest = versions.withColumn("_known", F.filter("_all", lambda row: row.since != now)).select(
        T, _latest("_all").alias("_now"), _latest("_known").alias("_before"))
    amounts = latest.select(T, _amount("_now", 1).alias("_new"), _amount("_before", -1).alias("_old"))
    return amounts.select(T, F.inline(F.array_compact(F.array("_old", "_new"))))


def stream_daily_gmv(orders: DataFrame, items: DataFrame, root: str, checkpoint: str,
                     available_now: bool = True):
    """Delivered orders and GMV per day, revised as order statuses and items arrive.

    The stream's state keeps each order with its items, so a micro-batch touches only the orders
    it brings and adds their differences to the daily sums.
    """
    table = gmv_sums(orders.sparkSession, root)
    purchased = F.trim("order_purchase_timestamp").try_cast(TS)
    day = F.when(F.col("order_status") == "delivered", F.unix_date(F.to_date(purchased)))
    cents = (F.col("price").cast("decimal(12,2)") + F.col("freight_value").cast("decimal(12,2)")) * 100
    records = orders.select(
        T, "order_id", F.lit(ORDER_RECORD).alias("record"), "_loaded_at", day.cast("long").alias("value"),
    ).unionByName(items.select(
        T, "order_id", F.coalesce(F.concat(F.lit("#"), "order_item_id"), F.lit("")).alias("record"), "_loaded_at",
        cents.cast("long").alias("value")))
    changes = order_changes(records.where("order_id is not null").withColumnRenamed("_loaded_at", "loaded"))
    dated = changes.select(T, F.date_from_unix_date("day").alias("sales_date"), "delivered_orders", "cents", "priced")
    return run_batches(dated, table.apply, checkpoint, available_now)
