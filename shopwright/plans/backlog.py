"""How the pile of pending orders grew and shrank with every drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import cast_money

COUNTS = ["opened", "closed", "open_orders", "stale_orders"]


def pending_order_backlog(order_drops: DataFrame, landing_days: DataFrame, stale_after: int = 14) -> DataFrame:
    """Orders pending after each landing day, their worth, how many came and went, how many are stale.

    ``order_drops`` has one cleansed row for each order and drop, ``landing_days`` a ``batch_date``
    for each day to report. An order keeps a state until a later drop brings the next. So every
    pending state is a few dated steps up and down, and running totals over the days give the backlog; no
    earlier table of orders is built again. An order is stale once its first drop lies more than
    ``stale_after`` days back.
    """
    drops = Window.partitionBy("order_id").orderBy("batch_date")
    pending = F.coalesce(F.col("status") == "PENDING", F.lit(False))
    states = order_drops.select(
        F.col("batch_date").alias("since"),
        F.lead("batch_date").over(drops).alias("until"),
        F.min("batch_date").over(drops).alias("first"),
        pending.alias("pending"),
        F.coalesce(F.lag(pending).over(drops), F.lit(False)).alias("was_pending"),
        F.coalesce(F.when(pending, cast_money("total_amount")), F.lit(0)).cast("decimal(20,2)").alias("amount"),
    ).filter("pending or was_pending").withColumn(
        "stale_from", F.greatest("since", F.date_add("first", stale_after + 1))
    )
    gets_stale = F.col("pending") & (F.col("until").isNull() | (F.col("stale_from") < F.col("until")))
    nothing = F.lit(0).cast("decimal(20,2)")

    def step(day, amount=nothing, **counts) -> F.Column:
        numbers = [F.lit(counts.get(c, 0)).cast("int").alias(c) for c in COUNTS]
        return F.struct(day.alias("batch_date"), amount.cast("decimal(20,2)").alias("open_amount"), *numbers)

    begins = step(
        F.col("since"), F.col("amount"), open_orders=F.col("pending"),
        opened=F.col("pending") & ~F.col("was_pending"), closed=F.col("was_pending") & ~F.col("pending"),
    )
    ends = step(
        F.when(F.col("pending"), F.col("until")), -F.col("amount"), open_orders=-1, stale_orders=-gets_stale.cast("int")
    )
    ages = step(F.when(gets_stale, F.col("stale_from")), stale_orders=1)
    steps = states.select(F.inline(F.array(begins, ends, ages))).filter("batch_date is not null")

    reported = landing_days.select("batch_date").distinct().select(
        "batch_date", nothing.alias("open_amount"), *(F.lit(0).alias(c) for c in COUNTS), F.lit(True).alias("reported")
    )
    days = steps.withColumn("reported", F.lit(False)).unionByName(reported).groupBy("batch_date").agg(
        F.max("reported").alias("reported"), *(F.sum(c).alias(c) for c in ["open_amount", *COUNTS])
    )
    so_far = Window.orderBy("batch_date")
    return days.select(
        "batch_date", "reported",
        F.sum("open_orders").over(so_far).alias("open_orders"),
        F.sum("open_amount").over(so_far).cast("decimal(20,2)").alias("open_amount"),
        F.sum("stale_orders").over(so_far).alias("stale_orders"),
        "opened", "closed",
    ).filter("reported").drop("reported")
