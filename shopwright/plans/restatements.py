"""Published daily figures that late or repeated orders have changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import completed_sum, money_sum
from shopwright.plans.staging import stg_orders

FIGURES = ["total_orders", "daily_gmv", "completed_revenue"]


def metric_restatements(silver_orders: DataFrame) -> DataFrame:
    """One row for each landing day and order date whose published figures the day's drop changed.

    The figures of an order date only change with a drop that has orders of that date. So each
    drop's share of a date is worked out once, and running totals over the drops give the
    figures as they stood after each one; no earlier state of the daily metrics is built again. An
    order counts with the first drop that delivers it for the date.
    """
    orders = stg_orders(silver_orders, carry=("batch_date",)).filter("order_date is not null")
    first = orders.groupBy("order_date", "order_id").agg(F.min("batch_date").alias("batch_date"))
    new = first.groupBy("order_date", "batch_date").agg(F.count(F.lit(1)).alias("total_orders"))
    sums = orders.groupBy("order_date", "batch_date").agg(
        money_sum("total_amount").alias("daily_gmv"), completed_sum("total_amount").alias("completed_revenue")
    )
    shares = sums.join(new, ["order_date", "batch_date"], "left")
    drops = Window.partitionBy("order_date").orderBy("batch_date")
    kinds = {"total_orders": "bigint", "daily_gmv": "decimal(20,2)", "completed_revenue": "decimal(20,2)"}
    so_far = shares.select(
        "order_date", "batch_date", F.row_number().over(drops).alias("n"),
        F.coalesce(F.sum("total_orders").over(drops), F.lit(0)).cast("bigint").alias("new_total_orders"),
        *(F.sum(c).over(drops).cast(kinds[c]).alias(f"new_{c}") for c in FIGURES[1:]),
    )
    both = so_far.select("*", *(F.lag(f"new_{c}").over(drops).alias(f"old_{c}") for c in FIGURES))
    changed = ~F.col("old_total_orders").eqNullSafe(F.col("new_total_orders"))
    for c in FIGURES[1:]:
        changed |= ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    columns = [f"{age}_{c}" for c in FIGURES for age in ("old", "new")]
    return both.filter((F.col("n") > 1) & changed).select("batch_date", "order_date", *columns)
