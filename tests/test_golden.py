"""Golden cases: dedup and filter, high-value flag, Type 2 history, point-in-time
attribution and daily metrics with gaps, on rows built here."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from shopwright.plans import marts, silver, staging
from shopwright.sources import schemas


def test_dedup_then_filter(spark):
    rows = [
        ("ORD-001", "CUST-001", 150.0), ("ORD-001", "CUST-001", 150.0), ("ORD-002", "CUST-002", -10.0),
        ("ORD-003", "CUST-003", 0.0), ("ORD-004", "CUST-004", 49.99),
    ]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, total_amount double")
    df = df.withColumn("batch_date", F.lit(dt.date(2026, 3, 20)))
    kept = silver.valid_order_filter(silver.dedup_orders(df))
    assert sorted(r.order_id for r in kept.collect()) == ["ORD-001", "ORD-004"]


def test_dedup_keeps_largest_amount_and_bad_copy_removes_order(spark):
    rows = [("ORD-9", 10.0), ("ORD-9", float("nan")), ("ORD-8", 5.0), ("ORD-8", -1.0), ("ORD-7", None), ("ORD-7", 3.0)]
    df = spark.createDataFrame(rows, "order_id string, total_amount double").withColumn(
        "batch_date", F.lit(dt.date(2026, 3, 20)))
    got = {r.order_id: r.total_amount for r in silver.dedup_orders(df).collect()}
    assert str(got["ORD-9"]) == "nan" and got["ORD-8"] == 5.0 and got["ORD-7"] == 3.0


def _raw_orders(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_ORDERS)


def _catalog(spark):
    return spark.createDataFrame([("PROD-001", "Widget", "Tools", 10.0)], schemas.PRODUCT_CATALOG)


def test_type2_history_and_point_in_time(spark):
    d = dt.date(2026, 3, 1)
    # Made-up customer snapshots and orders for the test.
    snaps = [
        ("CUST-0001", "Ann", "Lee", "a@x.example", "Bronze", "Oslo", "2026-03-01T00:00:00", dt.date(2026, 3, 1)),
        ("CUST-0001", "Ann", "Lee", "a@x.example", "Bronze", "Oslo", "2026-03-01T00:00:00", dt.date(2026, 3, 2)),
        ("CUST-0001", "Ann", "Lee", "a@x.example", "Gold", "Oslo", "2026-03-10T00:00:00", dt.date(2026, 3, 10)),
        ("CUST-0001", "Ann", "Lee", "a@x.example", "Gold", "Oslo", "2026-03-15", dt.date(2026, 3, 15)),
    ]
    cust = spark.createDataFrame(snaps, schemas.RAW_CUSTOMERS)
    dim = marts.dim_customers(staging.stg_customers(silver.silver_customers(cust)))
    versions = sorted(dim.collect(), key=lambda r: r.valid_from)
    assert [v.customer_sk for v in versions] == [
        "79eaccc1b4c48353ccbd5abbb2672c7f", "3dc15c4de83b667b5e5473d473d40842",
        "28b45108f4288967d2af1dfe5fe462cf"]
    assert [v.is_current for v in versions] == [False, False, True]
    assert versions[2].valid_to == dt.datetime(9999, 12, 31, 23, 59, 59)
    orders = [
        ("O1", "CUST-0001", "PROD-001", 1, 10.0, 10.0, "COMPLETED", "2026-02-28T23:59:59", d),
        ("O2", "CUST-0001", "PROD-001", 1, 10.0, 10.0, "COMPLETED", "2026-03-09T23:59:59", d),
        ("O3", "CUST-0001", "PROD-001", 1, 10.0, 10.0, "COMPLETED", "2026-03-10T00:00:00", d),
        ("O4", "CUST-0001", "PROD-001", 1, 10.0, 10.0, "COMPLETED", "2026-04-01T00:00:00", d),
        ("O5", "CUST-0001", "PROD-001", 1, 10.0, 10.0, "COMPLETED", None, d),
        ("O6", "CUST-9999", "PROD-001", 1, 10.0, 10.0, "COMPLETED", "2026-04-01T00:00:00", d),
    ]
    stg = staging.stg_orders(silver.silver_orders(_raw_orders(spark, orders), _catalog(spark), "2026-05-01 00:00:00"))
    fact = {r.order_id: r for r in marts.fact_orders(stg, dim).collect()}
    unknown = "696b031073e74bf2cb98e5ef201d4aa3"
    assert fact["O1"].customer_sk == unknown
    assert fact["O2"].customer_sk == "79eaccc1b4c48353ccbd5abbb2672c7f"
    assert fact["O3"].customer_sk == "3dc15c4de83b667b5e5473d473d40842"
    assert fact["O4"].customer_sk == "28b45108f4288967d2af1dfe5fe462cf"
    assert fact["O5"].customer_sk == unknown and fact["O6"].customer_sk == unknown
    assert fact["O1"].product_sk == hashlib.md5(b"PROD-001").hexdigest()


def test_daily_metrics_with_gaps(spark):
    days = [(1, 100.00, "COMPLETED"), (1, 50.01, "CANCELLED"), (2, 200.00, "COMPLETED"),
            (4, 100.00, "PENDING"), (5, 10.00, "REFUNDED"), (6, 10.00, "COMPLETED"),
            (7, 20.00, "COMPLETED"), (8, 30.00, "COMPLETED"), (20, 40.00, "COMPLETED")]
    rows = [(f"O{i}", "CUST-1", "PROD-001", 1, a, a, s, f"2026-03-{d:02d}T10:00:00", dt.date(2026, 3, d))
            for i, (d, a, s) in enumerate(days)]
    stg = staging.stg_orders(silver.silver_orders(_raw_orders(spark, rows), _catalog(spark), "2026-05-01 00:00:00"))
    out = {r.order_date.day: r for r in marts.fct_daily_metrics(stg).collect()}
    D = Decimal
    assert out[1].daily_gmv == D("150.01") and out[1].average_order_value == D("75.01")
    assert out[1].prev_day_gmv is None and out[1].dod_growth_rate_pct is None
    assert out[2].dod_growth_rate_pct == D("33.32") and out[2].rolling_7d_gmv == D("350.01")
    assert out[4].completed_revenue == D("0.00") and out[4].dod_growth_rate_pct == D("-50.00")
    assert out[5].high_value_orders_count == 0 and out[5].dod_growth_rate_pct == D("-90.00")
    assert out[20].rolling_7d_gmv == D("410.00") and out[20].cumulative_gmv == D("560.01")
    assert out[20].dod_growth_rate_pct == D("33.33")
    assert [r.order_date.day for r in marts.fct_daily_metrics(stg).collect()] == [20, 8, 7, 6, 5, 4, 2, 1]
