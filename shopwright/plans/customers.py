"""Reports over the Type 2 customer history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.operators.history import change_runs, with_version_key
from shopwright.plans.marts import CUSTOMER_ATTRIBUTES

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def customers_as_of(dim_customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's version in force at ``as_of`` (valid_from <= T < valid_to)."""
    t = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return dim_customers.filter((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select(
        "customer_id", "customer_sk", *CUSTOMER_ATTRIBUTES, "valid_from"
    )


def change_only_customer_history(dim_customers: DataFrame) -> DataFrame:
    """History that opens a version only when an attribute actually changes."""
    runs = change_runs(dim_customers, "customer_id", CUSTOMER_ATTRIBUTES)
    return with_version_key(runs, "customer_id").select(
        F.col("__sk").alias("customer_sk"),
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "is_current",
        F.col("snapshots").cast("long"),
    )


def tier_transition_matrix(dim_customers: DataFrame) -> DataFrame:
    """Counts of tier changes between consecutive dated versions, unchanged included."""
    dated = dim_customers.filter(F.col("valid_from").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    pairs = dated.select(
        "customer_id",
        F.lag("customer_tier").over(w).alias("from_tier"),
        F.col("customer_tier").alias("to_tier"),
        F.lag("valid_from").over(w).alias("__prev"),
    ).filter(F.col("__prev").isNotNull())
    return pairs.groupBy("from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("customer_id").alias("customers"),
    )
