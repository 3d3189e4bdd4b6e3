"""Cleansing of raw drops into silver tables.

Every drop (``batch_date``) is cleansed on its own: deduplication keys include
``batch_date``, so one Spark job cleanses any number of drops at once and a rerun
of one drop gives the same rows as a run over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.config import run_instant
from shopwright.functions.columns import classify_page_type, flag_high_value, parse_timestamp
from shopwright.operators.dedup import keep_first, rank_within
from shopwright.operators.joins import lookup_join

SILVER_ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
    "status", "order_timestamp", "order_date", "ingested_at", "product_name",
    "product_category", "base_price", "is_high_value_order", "batch_date",
]

SILVER_CLICK_COLUMNS = [
    "event_id", "session_id", "customer_id", "url", "device", "referral_source",
    "event_timestamp", "event_date", "page_type", "ingested_at", "batch_date",
]

SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "tier", "city", "updated_at",
    "batch_date",
]


def _ingested(ingested_at: str | None):
    return F.lit(ingested_at or run_instant()).cast("timestamp_ntz")


def dedup_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per (drop, order_id): the largest amount (NaN highest, NULL lowest)."""
    return keep_first(raw_orders, ["batch_date", "order_id"], [("total_amount", "desc_nulls_last")])


def valid_order_filter(df: DataFrame) -> DataFrame:
    """Orders with an id and an amount above zero (NaN passes, NULL does not)."""
    return df.filter(F.col("order_id").isNotNull() & (F.col("total_amount") > 0))


def cleanse_orders(raw_orders: DataFrame) -> DataFrame:
    """Dedup, then filter, then parse times; before the catalog join.

    The dedup runs before the validity filter, so an invalid copy that wins the
    dedup removes its order from the drop.
    """
    ts = parse_timestamp("order_timestamp")
    return (
        valid_order_filter(dedup_orders(raw_orders))
        .withColumn("order_timestamp", ts)
        .withColumn("order_date", F.to_date("order_timestamp"))
    )


def catalog_lookup(product_catalog: DataFrame) -> DataFrame:
    return product_catalog.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        "base_price",
    )


def silver_orders(
    raw_orders: DataFrame, product_catalog: DataFrame, ingested_at: str | None = None
) -> DataFrame:
    """Cleansed orders enriched from the catalog and flagged.

    The catalog is joined on exact product_id without deduplication, so a product
    listed k times yields k rows; unknown products keep NULL attributes.
    """
    cleansed = cleanse_orders(raw_orders).withColumn("ingested_at", _ingested(ingested_at))
    joined = lookup_join(cleansed, catalog_lookup(product_catalog), "product_id", "left")
    return joined.withColumn(
        "is_high_value_order", flag_high_value("total_amount")
    ).select(*SILVER_ORDER_COLUMNS)


def rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows that cleansing drops, each with the first reason that applies.

    Reasons: 'duplicate' (lost the within-drop dedup), 'null_order_id',
    'null_amount', 'non_positive_amount'. NaN amounts are kept by cleansing.
    """
    ranked = rank_within(
        raw_orders, ["batch_date", "order_id"], [("total_amount", "desc_nulls_last")], "__rn"
    )
    reason = (
        F.when(F.col("__rn") > 1, "duplicate")
        .when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("total_amount").isNull(), "null_amount")
        .when(~(F.col("total_amount") > 0), "non_positive_amount")
    )
    return (
        ranked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*raw_orders.columns, "reason")
    )


def parsed_clicks(raw_clicks: DataFrame, ingested_at: str | None = None) -> DataFrame:
    """Click rows with parsed times and page types; no row is dropped."""
    return (
        raw_clicks.withColumn("event_timestamp", parse_timestamp("event_timestamp"))
        .withColumn("event_date", F.to_date("event_timestamp"))
        .withColumn("page_type", classify_page_type("url"))
        .withColumn("ingested_at", _ingested(ingested_at))
        .select(*SILVER_CLICK_COLUMNS)
    )


def silver_clickstream(raw_clicks: DataFrame, ingested_at: str | None = None) -> DataFrame:
    """One row per (drop, event_id), first by url then the other columns; classified."""
    deduped = keep_first(raw_clicks, ["batch_date", "event_id"], [("url", "asc_nulls_first")])
    return parsed_clicks(deduped, ingested_at)


def silver_customers(raw_customers: DataFrame) -> DataFrame:
    """One snapshot per (drop, customer_id): the latest parsed updated_at.

    Text stays raw. Every drop keeps its rows, so the history of snapshots across
    drops is preserved for the Type 2 dimension.
    """
    parsed = raw_customers.withColumn("updated_at", parse_timestamp("updated_at"))
    return keep_first(
        parsed, ["batch_date", "customer_id"], [("updated_at", "desc_nulls_last")]
    ).select(*SILVER_CUSTOMER_COLUMNS)
