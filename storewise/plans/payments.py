"""Payments: typing with quarantine, reconciliation against items, monthly mix.

Unlike the other exports, payment rows with unparsable numbers are routed to a
quarantine with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.functions import month_start, ratio
from storewise.plans.schema import conform

T = "tenant_id"

VALIDATED_PAYMENTS = (
    "tenant_id string, order_id string, payment_sequential int, payment_type string, "
    "payment_installments int, payment_value decimal(12,2), valid boolean, reason string"
)
PAYMENT_RECONCILIATION = (
    "tenant_id string, order_id string, payments bigint, paid decimal(22,2), due decimal(23,2), "
    "difference decimal(24,2), status string"
)
PAYMENT_MIX_BY_MONTH = (
    "tenant_id string, month date, payment_type string, payments bigint, value decimal(22,2), "
    "avg_installments decimal(38,2), share_of_value decimal(38,4)"
)

# Accepted number formats once surrounding spaces are removed.
WHOLE_NUMBER = r"^[0-9]+$"
MONEY = r"^[0-9]+(\.[0-9]{1,2})?$"


def _parsed(text: str, pattern: str, to: str):
    t = F.trim(F.col(text))
    ok = t.rlike(pattern) & t.try_cast(to).isNotNull()
    return F.when(ok, t.try_cast(to)), F.coalesce(ok, F.lit(False))


def validate_payment_rows(raw_order_payments: DataFrame) -> DataFrame:
    """Type every distinct payment row; ``valid`` says whether all three numbers parse,
    ``reason`` names the first column that does not."""
    rows = raw_order_payments.dropDuplicates()
    seq, seq_ok = _parsed("payment_sequential", WHOLE_NUMBER, "int")
    inst, inst_ok = _parsed("payment_installments", WHOLE_NUMBER, "int")
    value, value_ok = _parsed("payment_value", MONEY, "decimal(12,2)")
    reason = (
        F.when(~seq_ok, F.lit("payment_sequential"))
        .when(~inst_ok, F.lit("payment_installments"))
        .when(~value_ok, F.lit("payment_value"))
    )
    return conform(
        rows.select(
            T, "order_id", seq.alias("payment_sequential"), "payment_type",
            inst.alias("payment_installments"), value.alias("payment_value"),
            (seq_ok & inst_ok & value_ok).alias("valid"), reason.alias("reason"),
        ),
        VALIDATED_PAYMENTS,
    )


def write_validated_payments(validated: DataFrame, staged_path: str, quarantine_path: str) -> None:
    """Write valid rows to the new staged payments table and the rest to the new quarantine."""
    validated.where("valid").drop("valid", "reason").write.partitionBy(T).parquet(staged_path)
    validated.where("NOT valid").write.partitionBy(T).parquet(quarantine_path)


def payment_reconciliation(validated: DataFrame, items: DataFrame) -> DataFrame:
    """Per order on either side: what was paid against item value plus freight."""
    paid = validated.where("valid").select(
        T, "order_id", F.lit(1).alias("payment"), F.col("payment_value").alias("paid"), F.lit(None).alias("due"))
    due = items.select(
        T, "order_id", F.lit(None).alias("payment"), F.lit(None).alias("paid"),
        (F.col("item_price") + F.col("freight_cost")).alias("due"))
    j = paid.unionByName(due).groupBy(T, "order_id").agg(
        F.count("payment").alias("payments"), F.sum("paid").alias("paid"), F.sum("due").alias("due"))
    diff = F.col("paid") - F.col("due")
    status = (
        F.when(F.col("paid").isNull(), F.lit("no_payment"))
        .when(F.col("due").isNull(), F.lit("no_items"))
        .when(F.abs(diff) <= F.lit(0.01).cast("decimal(3,2)"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return conform(
        j.select(
            T, "order_id", F.coalesce("payments", F.lit(0)).alias("payments"), "paid", "due",
            diff.alias("difference"), status.alias("status"),
        ),
        PAYMENT_RECONCILIATION,
    )


def payment_mix_by_month(validated: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments per type and purchase month with value, installments and value share."""
    months = orders.where(F.col("purchased_at").isNotNull()).select(
        T, "order_id", month_start("purchased_at").alias("month")
    )
    per_type = (
        validated.where("valid")
        .join(months, [T, "order_id"], "inner")
        .groupBy(T, "month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_value").alias("value"),
            F.sum("payment_installments").alias("_installments"),
        )
    )
    per_month = per_type.groupBy(T, "month").agg(F.sum("value").alias("_month_value"))
    return conform(
        per_type.join(per_month, [T, "month"], "inner").select(
            "*",
            ratio("_installments", "payments", 2).alias("avg_installments"),
            ratio("value", "_month_value", 4).alias("share_of_value"),
        ),
        PAYMENT_MIX_BY_MONTH,
    )


PAYMENT_INSTALLMENT_RISK = (
    "tenant_id string, payment_type string, payment_installments int, orders bigint, "
    "late_orders bigint, canceled_orders bigint, pct_late decimal(38,4), pct_canceled decimal(38,4)"
)


def payment_installment_risk(validated: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of late and of cancelled orders per payment type and installment count.

    An order counts once per (type, installments) it was paid with; late means
    delivered after the estimate, cancelled means status 'canceled' or 'unavailable'.
    """
    flags = orders.select(
        T, "order_id",
        F.coalesce(F.col("delivered_at") > F.col("estimated_delivery"), F.lit(False)).alias("_late"),
        F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False)).alias("_canceled"),
    )
    paid = validated.where("valid").select(T, "order_id", "payment_type", "payment_installments").distinct()
    per = paid.join(flags, [T, "order_id"], "inner").groupBy(T, "payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_late"), 1)).alias("late_orders"),
        F.count(F.when(F.col("_canceled"), 1)).alias("canceled_orders"),
    )
    return conform(
        per.select(
            "*",
            ratio("late_orders", "orders", 4).alias("pct_late"),
            ratio("canceled_orders", "orders", 4).alias("pct_canceled"),
        ),
        PAYMENT_INSTALLMENT_RISK,
    )
