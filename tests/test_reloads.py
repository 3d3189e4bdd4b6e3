"""Corrected redeliveries, exact export, time formats, flat top lists and the split of hot keys."""

import datetime as dt

from pyspark.sql import functions as F

from shopwright.config import fresh_folder
from shopwright.functions.columns import parse_timestamp
from shopwright.operators.joins import point_in_time_join
from shopwright.operators.sketches import heavy_hitters
from shopwright.plans import batch
from shopwright.sources import schemas

DAY, OTHER = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def _drops(spark, orders):
    """Made-up order drops, without customers and clicks."""
    rows = [(i, "CUST-1", "PROD-1", 1, amount, amount, "COMPLETED", placed, day) for i, amount, placed, day in orders]
    empty = {n: spark.createDataFrame([], schemas.DATASETS[n][1]) for n in ("customers", "clickstream", "products")}
    empty = {n: d.withColumn("batch_date", F.lit(DAY)) if n != "products" else d for n, d in empty.items()}
    return batch.Drops(orders=spark.createDataFrame(rows, schemas.RAW_ORDERS), **empty)


def test_a_corrected_drop_replaces_all_of_its_rows(spark):
    root = fresh_folder(spark, "test-reload")
    first = [("A", 5.0, "2026-01-02T10:00:00", DAY), ("B", 6.0, "2026-01-05T10:00:00", DAY),
             ("C", -1.0, "2026-01-05T10:00:00", DAY), ("D", 7.0, None, DAY), ("E", 8.0, "2026-01-02T10:00:00", OTHER)]
    batch.load_drops(_drops(spark, first), root)
    stored = lambda: sorted(r.order_id for r in batch.read_silver(spark, root, "orders").collect())
    rejected = lambda: batch.read_rejected(spark, root).count()
    assert stored() == ["A", "B", "D", "E"] and rejected() == 1
    batch.load_drops(_drops(spark, [("B", 9.0, "2026-01-05T10:00:00", DAY)]), root)
    assert stored() == ["B", "E"] and rejected() == 0
    batch.load_drops(_drops(spark, []), root, days=[DAY])
    assert stored() == ["E"]


def test_time_formats(spark):
    wanted = {
        "2025-11-03T14:05Z": "2025-11-03 14:05:00", "2025-11-03Z": "2025-11-03 00:00:00",
        "2025-11-03+02:00": "2025-11-02 22:00:00", "2025-11-03 14:05:09.5+02:00": "2025-11-03 12:05:09.5",
        "2025-11-03": "2025-11-03 00:00:00", "2025-11-03T14:05": "2025-11-03 14:05:00",
        "2025-11-03T14:05:09\n": None, "2025-02-30": None, "junk": None,
    }
    rows = spark.createDataFrame(list(wanted), "string").select("value", parse_timestamp("value").cast("string"))
    assert {r[0]: r[1] for r in rows.collect()} == wanted


def test_equally_frequent_items_fill_the_list(spark):
    rows = spark.range(6000).select(F.lit("m").alias("month"), F.concat(F.lit("/p"), F.col("id") % 3000).alias("url"))
    assert heavy_hitters(rows, ["month"], "url", 20, 0.001).count() == 20


def test_facts_of_one_key_are_split(spark, scratch):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",  # as if the tables were large
    }
    hot = "if(id % 3 = 0, 'hot', concat('k', id % 997)) as k"
    spark.range(0, 60_000, 1, 8).selectExpr(hot, "timestamp_ntz'2026-01-01' + make_interval(0,0,0,0,0,0,id) as at").write.parquet(scratch + "/facts")
    spark.range(3000).selectExpr(hot).distinct().selectExpr(
        "k", "timestamp_ntz'2025-01-01' as valid_from", "timestamp_ntz'2027-01-01' as valid_to", "1 as v").write.parquet(scratch + "/versions")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = point_in_time_join(spark.read.parquet(scratch + "/facts"), spark.read.parquet(scratch + "/versions"), "k", "at")
        assert sum(r.v for r in joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
