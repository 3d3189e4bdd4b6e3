"""Physical plans have the intended shape: broadcast lookups of checked size,
no nested-loop joins, group limits on both sides of dedup shuffles, pruned scans
and no Python in the data path of the core models."""

from pyspark.sql import functions as F

from shopwright.jobs import models, reports
from shopwright.config import fresh_folder
from shopwright.sources import files
from shopwright.sources.tables import RawSource


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_join_is_broadcast_and_dedup_is_limited(spark, small_dir):
    plan = _plan(models.silver_orders(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_point_in_time_join_is_not_nested_loop(spark, small_dir):
    plan = _plan(models.fact_orders(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_in_core_models(spark, small_dir):
    for job in (models.fct_daily_metrics, models.fact_orders, models.stg_clickstream, reports.quality_report):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.amount_mismatch_orders(spark, small_dir))
    assert "status" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_landing_day_read_prunes_partitions(spark, small_dir):
    root = fresh_folder(spark, "test-prune")
    src = RawSource(spark, small_dir)
    files.land_dataset(src.raw_orders, root, "orders")
    day = src.batch_dates()[3]
    df = files.read_landing_day(spark, root, "orders", day)
    df.collect()
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert df.count() == src.raw_orders.filter(F.col("batch_date") == day).count()
