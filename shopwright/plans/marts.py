"""Marts: Type 2 customer dimension, product dimension, order fact, daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import (
    cents,
    completed_sum,
    money_sum,
    ratio_half_away,
    surrogate_key,
    unknown_member_key,
)
from shopwright.operators.dedup import distinct_rows
from shopwright.operators.history import scd2_versions, with_version_key
from shopwright.operators.joins import point_in_time_join

CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "email", "customer_tier", "city"]

DIM_CUSTOMER_COLUMNS = [
    "customer_sk", "customer_id", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to", "is_current",
]

FACT_ORDER_COLUMNS = [
    "order_id", "customer_id", "customer_sk", "product_id", "product_sk", "quantity",
    "unit_price", "total_amount", "status", "is_high_value_order", "order_timestamp",
    "order_date",
]

DAILY_METRIC_COLUMNS = [
    "order_date", "total_orders", "active_customers", "daily_gmv", "average_order_value",
    "high_value_orders_count", "completed_revenue", "rolling_7d_gmv", "cumulative_gmv",
    "prev_day_gmv", "dod_growth_rate_pct",
]


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """One version per (customer, snapshot time), valid until the next snapshot.

    Every snapshot opens a version, even when nothing changed. The surrogate key
    hashes the customer id and the version start.
    """
    versions = scd2_versions(stg_customers, "customer_id", "updated_at", CUSTOMER_ATTRIBUTES)
    return (
        with_version_key(versions, "customer_id")
        .withColumnRenamed("__sk", "customer_sk")
        .select(*DIM_CUSTOMER_COLUMNS)
    )


def dim_products(stg_orders: DataFrame) -> DataFrame:
    """Distinct (product, name, category, price) seen in orders, with a hashed key."""
    combos = distinct_rows(
        stg_orders, ["product_id", "product_name", "product_category", "unit_price"]
    )
    return combos.select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id",
        "product_name",
        "product_category",
        F.col("unit_price").alias("current_unit_price"),
    )


def fact_orders(
    stg_orders: DataFrame, dim_customers: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Each order tied to the customer version in force when it was placed.

    Orders before a customer's first snapshot, with a NULL time, or of customers
    without history get the unknown-member key. The product key is a hash of the
    product id, with no catalog lookup. ``carry`` names version attributes (such
    as customer_tier) to keep beside the fact columns, so reports by attribute at
    order time need no second join.
    """
    versions = dim_customers.select(
        "customer_id", "customer_sk", "valid_from", "valid_to", *carry
    )
    joined = point_in_time_join(
        stg_orders, versions, key="customer_id", ts="order_timestamp"
    )
    keyed = joined.withColumn(
        "customer_sk", F.coalesce(F.col("customer_sk"), unknown_member_key())
    ).withColumn("product_sk", surrogate_key("product_id"))
    return keyed.select(*FACT_ORDER_COLUMNS, *carry)


def daily_rollup(fact_orders: DataFrame) -> DataFrame:
    """Per order_date (NULL is a group): counts, GMV, average, high-value, completed."""
    agg = fact_orders.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        money_sum("total_amount").alias("daily_gmv"),
        F.count("total_amount").alias("__n_amounts"),
        F.count_if(F.col("is_high_value_order")).alias("high_value_orders_count"),
        completed_sum("total_amount").alias("completed_revenue"),
    )
    return agg.withColumn(
        "average_order_value",
        ratio_half_away(cents("daily_gmv"), F.col("__n_amounts") * 100),
    ).drop("__n_amounts")


def fct_daily_metrics(fact_orders: DataFrame) -> DataFrame:
    """Daily KPIs with 7-row rolling, cumulative, previous-row and growth figures.

    The windows run over the daily rollup, one row per date, so their single
    partition holds a few thousand rows at any data size. "7 days" and "previous
    day" count rows, not calendar days.
    """
    daily = daily_rollup(fact_orders)
    w = Window.orderBy(F.col("order_date").asc_nulls_last())
    prev = F.lag("daily_gmv", 1).over(w)
    out = (
        daily.withColumn(
            "rolling_7d_gmv", F.sum("daily_gmv").over(w.rowsBetween(-6, 0)).cast("decimal(20,2)")
        )
        .withColumn(
            "cumulative_gmv",
            F.sum("daily_gmv").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(20,2)"),
        )
        .withColumn("prev_day_gmv", prev.cast("decimal(20,2)"))
        .withColumn(
            "dod_growth_rate_pct",
            ratio_half_away(
                cents("daily_gmv") - cents("prev_day_gmv"), cents("prev_day_gmv"), scale_num=100
            ),
        )
    )
    return out.select(*DAILY_METRIC_COLUMNS).orderBy(F.col("order_date").desc_nulls_first())
