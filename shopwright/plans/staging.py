"""Staging views: typed, renamed and length-bounded columns over every loaded drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import (
    bounded_string,
    cast_money,
    normalize_lower,
    normalize_upper,
    trim_spaces,
)
from shopwright.operators.dedup import keep_first


def stg_orders(silver_orders: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Orders with bounded ids, cents-rounded money and normalized status.

    ``carry`` names further silver columns to keep as they are.
    """
    return silver_orders.filter(F.col("order_id").isNotNull()).select(
        bounded_string("order_id", 64).alias("order_id"),
        bounded_string("customer_id", 64).alias("customer_id"),
        bounded_string("product_id", 64).alias("product_id"),
        bounded_string("product_name", 255).alias("product_name"),
        bounded_string("product_category", 100).alias("product_category"),
        F.col("quantity").cast("int").alias("quantity"),
        cast_money("unit_price").alias("unit_price"),
        cast_money("total_amount").alias("total_amount"),
        normalize_upper("status").alias("status"),
        F.col("is_high_value_order").cast("boolean").alias("is_high_value_order"),
        F.col("order_timestamp").cast("timestamp_ntz").alias("order_timestamp"),
        F.col("order_date").cast("date").alias("order_date"),
        *carry,
    )


def latest_orders(silver_orders: DataFrame) -> DataFrame:
    """Staged orders with one row for each order: that of the last drop delivering it."""
    return stg_orders(keep_first(silver_orders, ["order_id"], [("batch_date", "desc_nulls_last")]))


def stg_customers(silver_customers: DataFrame) -> DataFrame:
    """Snapshots with trimmed names and places, lower-cased email, renamed tier."""
    return silver_customers.filter(F.col("customer_id").isNotNull()).select(
        bounded_string("customer_id", 64).alias("customer_id"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        normalize_lower("email").alias("email"),
        trim_spaces("tier").alias("customer_tier"),
        trim_spaces("city").alias("city"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )


def stg_clickstream(silver_clickstream: DataFrame, whole_urls: bool = False) -> DataFrame:
    """Events with bounded, renamed columns; anonymous visitors kept.

    ``whole_urls`` leaves ``page_url`` uncut, for reports that read its parameters.
    """
    url = F.col("url") if whole_urls else bounded_string("url", 255)
    return silver_clickstream.filter(F.col("event_id").isNotNull()).select(
        bounded_string("event_id", 64).alias("event_id"),
        bounded_string("session_id", 64).alias("session_id"),
        bounded_string("customer_id", 64).alias("customer_id"),
        url.alias("page_url"),
        bounded_string("device", 50).alias("device_type"),
        bounded_string("referral_source", 50).alias("referral_source"),
        bounded_string("page_type", 50).alias("page_type"),
        F.col("event_timestamp").cast("timestamp_ntz").alias("event_timestamp"),
        F.col("event_date").cast("date").alias("event_date"),
    )
