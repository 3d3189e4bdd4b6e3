"""Building-block jobs agree with the tables and with the full models."""

import pytest
from pyspark.sql import functions as F

from shopwright.jobs import blocks, models, reports
from shopwright.sources.tables import RawSource


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_typed_scans_round_trip(spark, small_dir):
    src = RawSource(spark, small_dir)
    _same(blocks.csv_scan_typed(spark, small_dir).select(*src.raw_orders.columns), src.raw_orders)
    _same(blocks.csv_scan_untyped(spark, small_dir).select(*src.customer_snapshots.columns),
          src.customer_snapshots)
    _same(blocks.jsonl_scan_typed(spark, small_dir).select(*src.click_events.columns), src.click_events)


def test_landing_day_scan_reads_one_day(spark, small_dir):
    src = RawSource(spark, small_dir)
    got = blocks.landing_day_scan(spark, small_dir)
    day = blocks.DEFAULT_DAY
    assert got.count() == src.raw_orders.filter(F.col("batch_date") == day).count()


def test_sinks_keep_rows(spark, small_dir):
    silver = models.silver_orders(spark, small_dir)
    assert blocks.parquet_partitioned_append(spark, small_dir).count() == silver.count()
    assert blocks.parquet_overwrite(spark, small_dir).count() == models.silver_customers(spark, small_dir).count()
    assert blocks.jdbc_append(spark, small_dir).count() == silver.count()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_named_and_stored_tables_keep_every_value(spark, request, tables):
    folder = request.getfixturevalue(tables)
    _same(blocks.named_table_scan(spark, folder), RawSource(spark, folder).raw_orders)
    _same(blocks.materialize_view(spark, folder), models.stg_orders(spark, folder))
    _same(blocks.materialize_table(spark, folder), models.fct_daily_metrics(spark, folder))


def test_landing_folders_are_named_by_day(spark, small_dir):
    found = {r.batch_date: r.path for r in blocks.date_partition_path(spark, small_dir).collect()}
    days = {r[0] for r in RawSource(spark, small_dir).raw_orders.select("batch_date").distinct().collect()}
    assert found == {d: f"year={d.year}/month={d.month:02}/day={d.day:02}" for d in days}


def test_checks_agree_with_reports(spark, small_dir):
    assert blocks.check_positive_amounts(spark, small_dir).count() == \
        reports.nonpositive_amount_orders(spark, small_dir).count()
    dup = reports.duplicate_key_report(spark, small_dir)
    _same(blocks.check_unique(spark, small_dir), dup)
    nn = {(r.model, r.column_name): r.n_records for r in blocks.check_not_null(spark, small_dir).collect()}
    rep = {(r.model, r.column_name): r.failures for r in reports.quality_report(spark, small_dir)
           .filter("check_name = 'not_null'").collect()}
    assert nn == rep
