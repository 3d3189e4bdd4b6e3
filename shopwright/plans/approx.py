"""Approximate dashboard figures: distinct visitors, amount quantiles, top pages, reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import month_start
from shopwright.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from shopwright.plans.clicks import product_interactions

# HLL sketch size 2^14: relative standard error about 0.8%, so the stated 5%
# bound is about six standard errors; small groups are counted exactly.
DISTINCT_LG_K = 14
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter count error: at most 0.1% of the month's rows.
TOP_PAGES_EPSILON = 0.001


def approx_daily_visitors(stg_clickstream: DataFrame) -> DataFrame:
    """Approximate distinct customers and sessions per day."""
    return stg_clickstream.filter(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        approx_distinct("customer_id", DISTINCT_LG_K).alias("approx_customers"),
        approx_distinct("session_id", DISTINCT_LG_K).alias("approx_sessions"),
    )


def approx_order_amount_quantiles(fact_orders: DataFrame) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of order amounts; exact n."""
    rows = fact_orders.filter(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    agg = rows.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"),
        approx_quantiles("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("__q"),
    )
    return agg.select(
        "order_date",
        "n",
        F.col("__q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("__q")[2].cast("decimal(10,2)").alias("p99"),
    )


def approx_top_pages(stg_clickstream: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most visited URLs per month, counts within 0.1% of the month's rows."""
    rows = stg_clickstream.filter(
        F.col("event_date").isNotNull() & F.col("page_url").isNotNull()
    ).select(month_start("event_date").alias("month"), "page_url")
    hits = heavy_hitters(rows, ["month"], "page_url", top, TOP_PAGES_EPSILON)
    return hits.select("month", "page_url", F.col("estimate").cast("long").alias("approx_events"))


def approx_product_reach(stg_clickstream: DataFrame) -> DataFrame:
    """Approximate distinct sessions viewing each product page."""
    views = product_interactions(stg_clickstream).filter(F.col("kind") == "view")
    return views.groupBy("product_id").agg(
        approx_distinct("session_id", DISTINCT_LG_K).alias("approx_view_sessions")
    )
