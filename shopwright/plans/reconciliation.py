"""Accounting for every landed row: what cleansing removed, what the catalog added, what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.config import prepare_session
from shopwright.plans import batch

KEYS = {"orders": "order_id", "customers": "customer_id", "clickstream": "event_id"}
COUNTS = ["landed_rows", "removed_rows", "added_rows", "silver_rows", "staged_rows"]


class ReconciliationFailed(RuntimeError):
    """Some drops have more or fewer stored rows than their landed rows explain."""


def _landed(raw: DataFrame, key: str) -> DataFrame:
    """Rows of each drop, and how many of them repeat a key; rows without one repeat each other."""
    distinct = F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))
    return raw.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("landed_rows"), (F.count(F.lit(1)) - distinct).alias("repeats")
    )


def _added_by_catalog(silver_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of each drop that are there because the catalog lists their product more than once."""
    copies = products.filter("product_id is not null").groupBy("product_id").agg(F.count(F.lit(1)).alias("copies"))
    rows = silver_orders.groupBy("batch_date", "product_id").agg(F.count(F.lit(1)).alias("rows"))
    more = rows.join(copies.filter("copies > 1"), "product_id")
    return more.groupBy("batch_date").agg(F.expr("sum(rows - rows div copies)").alias("added_rows"))


def reconcile_loads(spark: SparkSession, drops: batch.Drops, root: str, raise_on_failure: bool = True) -> DataFrame:
    """One row for each dataset and calendar day between its first and last drop.

    ``drops`` are the landed rows of everything loaded into the lake under ``root``. Silver rows and
    rejected orders are counted in the stored tables. Where a drop has not as many silver rows as it
    landed, less those removed, plus those added, the run fails with ``ReconciliationFailed``.
    """
    prepare_session(spark)
    parts = []
    for name, key in KEYS.items():
        stored = batch.read_silver(spark, root, name)
        counts = _landed(getattr(drops, name), key)
        silver = stored.groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("silver_rows"), F.count(key).alias("staged_rows")
        )
        counts = counts.join(silver, "batch_date", "full")
        if name == "orders":
            rejected = batch.read_rejected(spark, root).groupBy("batch_date").agg(F.count(F.lit(1)).alias("removed_rows"))
            counts = counts.join(rejected, "batch_date", "left").join(
                _added_by_catalog(stored, drops.products), "batch_date", "left"
            )
        else:
            counts = counts.withColumns({"removed_rows": F.col("repeats"), "added_rows": F.lit(0)})
        days = counts.agg(F.min("batch_date").alias("first"), F.max("batch_date").alias("last")).filter("first is not null")
        calendar = days.select(F.explode(F.sequence("first", "last")).alias("batch_date"))
        parts.append(
            calendar.join(counts, "batch_date", "left").select(
                F.lit(name).alias("dataset"), "batch_date", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS)
            )
        )
    found = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("missing_drop", F.col("landed_rows") == 0)
    found = found.cache()  # a row a day, read for the verdict and by the caller
    wrong = found.filter("silver_rows != landed_rows - removed_rows + added_rows").orderBy("dataset", "batch_date").take(10)
    if wrong and raise_on_failure:
        raise ReconciliationFailed("; ".join(f"{r.dataset} {r.batch_date}: {r.landed_rows} landed, {r.silver_rows} stored" for r in wrong))
    return found
