"""Landing round trip, daily run, reruns, warehouse export and incremental merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopwright.config import fresh_folder
from shopwright.jobs import models, reports
from shopwright.plans import batch, checks, incremental
from shopwright.plans.lake import RetailLake
from shopwright.sources import files, schemas
from shopwright.sources.tables import RawSource


def _same(a, b, exclude=()):
    cols = [c for c in a.columns if c not in exclude]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_landing_round_trip_keeps_text(spark):
    # Made-up rows with awkward text: padding, tabs, quotes, commas, newlines, non-ASCII.
    day = dt.date(2026, 1, 5)
    rows = [
        ("ORD-1", " CUST-1 ", "PROD-1", 2, 1.5, 3.0, "completed\t", '2026-01-05T10:00:00', day),
        ("ORD-2", 'say "hi", ok', "PROD-2", None, float("nan"), None, None, "line\nbreak", day),
        ("ORD-3", "Zoë Åström", "", 1, 2.0, 2.0, "  ", "junk", dt.date(2026, 1, 6)),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    root = fresh_folder(spark, "test-landing")
    files.land_dataset(df, root, "orders")
    back = files.read_landed(spark, root, "orders")
    got = sorted(back.collect(), key=lambda r: r.order_id)
    assert got[0].customer_id == " CUST-1 " and got[0].status == "completed\t"
    assert got[1].customer_id == 'say "hi", ok' and got[1].order_timestamp == "line\nbreak"
    assert str(got[1].unit_price) == "nan" and got[1].quantity is None
    assert got[2].customer_id == "Zoë Åström" and got[2].product_id in ("", None)
    assert got[2].status == "  " and got[2].batch_date == dt.date(2026, 1, 6)
    folders = sorted(p.name for p in __import__("pathlib").Path(root, "raw", "orders", "year=2026", "month=01").iterdir())
    assert folders == ["day=05", "day=06"]
    # Landing a day again replaces it.
    files.land_dataset(df.filter(F.col("order_id") == "ORD-1"), root, "orders")
    assert files.read_landed(spark, root, "orders").count() == 2


def test_daily_run_fails_after_writing_when_a_check_fails(spark, small_dir):
    root = fresh_folder(spark, "test-gate")
    drops = batch.Drops.from_raw_tables(RawSource(spark, small_dir))
    day = drops.landing_days()[-1]
    batch.load_drops(drops.before(day), root)
    with pytest.raises(Exception) as failed:
        batch.run_daily_batch(spark, drops, root, day, raise_on_failure=True)
    assert "checks failed" in str(failed.value)
    assert files.table_exists(spark, files.mart_path(root, "fct_daily_metrics"))


def test_rerunning_drops_changes_nothing(spark, small_dir):
    root = fresh_folder(spark, "test-rerun")
    drops = batch.Drops.from_raw_tables(RawSource(spark, small_dir))
    days = drops.landing_days()
    batch.load_drops(drops, root, "2026-07-01 00:00:00")
    first = batch.read_silver(spark, root, "orders").collect()
    batch.load_drops(drops.only(days[:3]), root, "2026-07-01 00:00:00")
    batch.load_drops(drops.only([days[-1]]), root, "2026-07-01 00:00:00")
    again = batch.read_silver(spark, root, "orders")
    _same(spark.createDataFrame(first, again.schema), again)
    _same(again, models.silver_orders(spark, small_dir), exclude=("ingested_at",))


def test_customer_merge_equals_rebuild_after_each_drop(spark, small_dir):
    src = RawSource(spark, small_dir)
    days = src.batch_dates("customer_snapshots")[:6]
    path = fresh_folder(spark, "test-merge")
    for i, d in enumerate(days):
        merged = incremental.merge_customer_drops(src.customer_snapshots.filter(F.col("batch_date") == d), path)
        rebuilt = RetailLake.from_folder(spark, small_dir, until=d).dim_customers
        _same(merged, rebuilt)
    again = incremental.merge_customer_drops(src.customer_snapshots.filter(F.col("batch_date") == days[-1]), path)
    _same(again, rebuilt)


def test_rejected_orders_partition_raw_rows(spark, odd_dir):
    src = RawSource(spark, odd_dir)
    rejected = models.rejected_orders(spark, odd_dir)
    kept = RetailLake.from_folder(spark, odd_dir).cleansed_orders
    assert rejected.count() + kept.count() == src.raw_orders.count()
