"""The catalog as it changed over time: orders at the listing of their day, and what price changes did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import cast_money, open_end, parse_timestamp
from shopwright.operators.joins import point_in_time_join

LISTING = ["name", "category", "base_price"]


def product_versions(catalog_changes: DataFrame) -> DataFrame:
    """Every state of each product with the time from and until which it holds.

    A change counts from its ``valid_from``, whenever it lands. Of several rows for the same product
    and time, the one delivered last holds; within a drop, that with the highest price.
    """
    dated = catalog_changes.withColumn("valid_from", parse_timestamp("valid_from")).filter(
        F.col("product_id").isNotNull() & F.col("valid_from").isNotNull()
    )
    latest = [F.col(c).desc_nulls_last() for c in ("batch_date", "base_price", "category", "name")]
    pick = Window.partitionBy("product_id", "valid_from").orderBy(*latest)
    following = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        dated.withColumn("__rn", F.row_number().over(pick))
        .filter("__rn = 1")
        .select(
            "product_id", *LISTING, "valid_from",
            F.coalesce(F.lead("valid_from").over(following), open_end()).alias("valid_to"),
        )
    )


def order_catalog_versions(order_states: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with the name, category and list price its product had when it was placed.

    They are NULL where the order has no time or its product was not listed yet.
    """
    orders = order_states.drop("first_batch_date", "last_batch_date")
    return point_in_time_join(orders, versions, "product_id", "order_timestamp").select(
        *orders.columns,
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("base_price").alias("list_price"),
        F.col("valid_from").alias("version_from"),
    )


def _units_sold_before(sales: DataFrame, instants: DataFrame) -> DataFrame:
    """Units of all sales before each ``instant``: those of whole days, plus a part of its own day.

    Only the days' sums are put in order, so the single ordered task sees dates and no sales.
    """
    marks = instants.select("instant", F.to_date("instant").alias("day"))
    days = sales.groupBy(F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
    earlier_days = Window.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    whole = (
        days.withColumn("instant", F.lit(None).cast("timestamp_ntz"))
        .unionByName(marks.withColumn("units", F.lit(0).cast("bigint")))
        .select("instant", F.sum("units").over(earlier_days).alias("whole"))
        .filter("instant is not null")
    )
    within = marks.filter(F.col("instant") > F.col("day").cast("timestamp_ntz"))
    part = (
        sales.join(within, (F.col("order_date") == F.col("day")) & (F.col("order_timestamp") < F.col("instant")))
        .groupBy("instant")
        .agg(F.sum("quantity").alias("part"))
    )
    total = F.coalesce("whole", F.lit(0)) + F.coalesce("part", F.lit(0))
    return whole.join(part, "instant", "left").select("instant", total.alias("units"))


def price_change_impact(order_states: DataFrame, versions: DataFrame, days: int = 28) -> DataFrame:
    """Each list price change with the product's completed sales in the ``days`` before and after it.

    The units of all products in the same two windows show whether trade as a whole moved.
    """
    span = F.make_dt_interval(F.lit(days))
    priced = versions.filter(F.col("base_price").isNotNull() & ~F.isnan("base_price"))
    history = Window.partitionBy("product_id").orderBy("valid_from")
    changes = (
        priced.withColumn("old_price", F.lag("base_price").over(history))
        .filter(F.col("old_price") != F.col("base_price"))
        .select("product_id", F.col("valid_from").alias("changed_at"), "old_price", F.col("base_price").alias("new_price"))
    )
    sales = order_states.filter(
        (F.col("status") == "COMPLETED") & (F.col("quantity") > 0) & F.col("order_timestamp").isNotNull()
    ).select("product_id", "order_timestamp", "order_date", "quantity", cast_money("total_amount").alias("amount"))

    sold = F.col("order_timestamp")
    near = (sold >= F.col("changed_at") - span) & (sold < F.col("changed_at") + span)
    before = sold < F.col("changed_at")
    own = (
        sales.join(changes.select(F.col("product_id").alias("changed_id"), "changed_at"),
                   (F.col("product_id") == F.col("changed_id")) & near)
        .groupBy("product_id", "changed_at")
        .agg(
            F.sum(F.when(before, F.col("quantity"))).alias("units_before"),
            F.sum(F.when(~before, F.col("quantity"))).alias("units_after"),
            F.sum(F.when(before, F.col("amount"))).alias("revenue_before"),
            F.sum(F.when(~before, F.col("amount"))).alias("revenue_after"),
        )
    )

    bounds = changes.select("changed_at").distinct().select(
        "changed_at",
        F.posexplode(F.array(F.col("changed_at") - span, F.col("changed_at"), F.col("changed_at") + span))
        .alias("place", "instant"),
    )
    totals = _units_sold_before(sales, bounds.select("instant").distinct())
    start, middle, end = (F.max(F.when(F.col("place") == place, F.col("units"))) for place in range(3))
    everything = bounds.join(totals, "instant").groupBy("changed_at").agg(
        (middle - start).alias("all_units_before"), (end - middle).alias("all_units_after")
    )
    kinds = {"units": "bigint", "revenue": "decimal(20,2)", "all_units": "bigint"}
    return (
        changes.join(own, ["product_id", "changed_at"], "left")
        .join(everything, "changed_at", "left")
        .select(
            "product_id", "changed_at", "old_price", "new_price",
            *(F.coalesce(f"{figure}_{side}", F.lit(0)).cast(kind).alias(f"{figure}_{side}")
              for figure, kind in kinds.items() for side in ("before", "after")),
        )
    )
