"""Monitoring of the raw drops and of point-in-time coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import (
    money_sum,
    parse_timestamp,
    timestamp_text_failed,
    unknown_member_key,
)

# Time column of each raw dataset.
TIME_COLUMNS = {
    "orders": "order_timestamp",
    "customers": "updated_at",
    "clickstream": "event_timestamp",
}

# Delivery key of each raw dataset.
DELIVERY_KEYS = {
    "orders": ["order_id"],
    "customers": ["customer_id", "updated_at"],
    "clickstream": ["event_id"],
}


def _time_rows(raw: dict[str, DataFrame]) -> DataFrame:
    parts = [
        raw[name].select(
            F.lit(name).alias("dataset"), "batch_date", F.col(col).alias("time_text")
        )
        for name, col in TIME_COLUMNS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def timestamp_parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and drop: rows, NULL time texts and unparsable time texts."""
    rows = _time_rows(raw)
    return rows.groupBy("dataset", "batch_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("time_text").isNull()).alias("null_rows"),
        F.count_if(timestamp_text_failed("time_text")).alias("failed_rows"),
    )


def late_arrival_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per dataset, drop and lag in days (non-zero): rows dated off their drop."""
    rows = _time_rows(raw).withColumn("__d", F.to_date(parse_timestamp("time_text")))
    return (
        rows.filter(F.col("__d").isNotNull())
        .withColumn("lag_days", F.datediff("batch_date", "__d").cast("int"))
        .filter(F.col("lag_days") != 0)
        .groupBy("dataset", "batch_date", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _delivery_stats(name: str, df: DataFrame) -> DataFrame:
    keys = DELIVERY_KEYS[name]
    value_cols = [c for c in df.columns if c != "batch_date"]
    totals = df.groupBy("batch_date").agg(F.count(F.lit(1)).alias("total_rows"))
    keyed = df
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    # Exact copies collapse first, so a hot key ships one row per distinct copy.
    copies = keyed.groupBy("batch_date", *value_cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = copies.groupBy("batch_date", *keys).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__variants")
    )
    w_key = Window.partitionBy(*keys)
    per_key = per_key.withColumn("__first_drop", F.min("batch_date").over(w_key))
    stats = per_key.groupBy("batch_date").agg(
        (F.sum("__rows") - F.sum("__variants")).alias("exact_repeats"),
        F.count_if(F.col("__variants") >= 2).alias("conflicting_keys"),
        F.count_if(F.col("__first_drop") < F.col("batch_date")).alias("earlier_keys"),
    )
    return totals.join(stats, "batch_date", "left").select(
        F.lit(name).alias("dataset"),
        "batch_date",
        F.col("total_rows").cast("long"),
        F.coalesce(F.col("exact_repeats"), F.lit(0)).cast("long").alias("exact_repeats"),
        F.coalesce(F.col("conflicting_keys"), F.lit(0)).cast("long").alias("conflicting_keys"),
        F.coalesce(F.col("earlier_keys"), F.lit(0)).cast("long").alias("earlier_keys"),
    )


def duplicate_delivery_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and drop: exact repeats, conflicting copies, keys seen earlier."""
    parts = [_delivery_stats(name, raw[name]) for name in DELIVERY_KEYS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def amount_mismatch_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw orders whose total differs from quantity x unit price by more than a cent."""
    q = F.col("quantity").cast("double")
    diff = F.col("total_amount") - q * F.col("unit_price")

    def finite(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))

    return (
        raw_orders.filter(
            F.col("quantity").isNotNull() & finite("unit_price") & finite("total_amount")
        )
        .filter(F.abs(diff) > 0.01)
        .select(
            "order_id", "batch_date", "quantity", "unit_price", "total_amount",
            diff.alias("difference"),
        )
    )


def unknown_member_orders(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per order date and cause: fact orders that fell to the unknown customer key."""
    history = dim_customers.groupBy("customer_id").agg(
        F.min("valid_from").alias("__first_dated"), F.lit(True).alias("__known")
    )
    unknown = fact_orders.filter(F.col("customer_sk") == unknown_member_key())
    joined = unknown.join(history, "customer_id", "left")
    cause = (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("order_timestamp").isNull(), "null_time")
        .when(F.col("__known").isNull(), "no_history")
        .when(F.col("__first_dated") > F.col("order_timestamp"), "before_history")
        .otherwise("no_version")
    )
    return (
        joined.withColumn("cause", cause)
        .groupBy("order_date", "cause")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("amount"))
    )
