"""Streams replayed over landed drops agree with the batch jobs, across restarts."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shopwright.plans import clicks
from shopwright.plans.lake import RetailLake
from shopwright.sources import files
from shopwright.streaming import sinks


def _same(a, b, cols):
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


@pytest.fixture(scope="module")
def batch_events(spark, small_dir):
    silver = RetailLake.from_folder(spark, small_dir).silver_clickstream.filter(F.col("event_id").isNotNull())
    w = Window.partitionBy("event_id")
    return silver.withColumn("__first", F.min("batch_date").over(w)).filter(
        F.col("batch_date") == F.col("__first")).drop("__first")


def _files_by_folder(path):
    return [len(list(folder.glob("*.parquet"))) for folder in pathlib.Path(path).glob("*=*")]


@pytest.fixture()
def without_adaptive_execution(spark):
    """Streams that keep state run their micro-batches this way."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_keyed_updates_are_computed_once_and_stored_in_one_file_a_bucket(spark, scratch, without_adaptive_execution):
    computed = spark.sparkContext.accumulator(0)

    def count(rows):
        for part in rows:
            computed.add(len(part))
            yield part

    for first in (0, 500):
        updates = spark.range(first, first + 1000, numPartitions=4).selectExpr("id", f"{first} as seen")
        sinks.replace_keys(updates.mapInPandas(count, "id long, seen int"), f"{scratch}/keyed", ["id"], buckets=8)
    assert computed.value == 2000
    assert _files_by_folder(f"{scratch}/keyed") == [1] * 8
    stored = sinks.read_keyed(spark, f"{scratch}/keyed", "id long, seen int, key_bucket int")
    assert sorted(map(tuple, stored.collect())) == [(i, 0 if i < 500 else 500) for i in range(1500)]


def test_landed_clicks_take_less_room_than_their_text(spark, scratch):
    # Made-up clicks.
    clicks = spark.range(2000).selectExpr(
        "concat('e', id) as event_id", "'s' as session_id", "cast(null as string) as customer_id", "'/cart' as url",
        "'web' as device", "'ad' as referral_source", "'2025-01-01T10:00:00' as event_timestamp", "date'2025-01-01' as batch_date")
    files.land_dataset(clicks, scratch, "clickstream")
    text = spark.read.text(files.raw_path(scratch, "clickstream"))
    assert '"customer_id":null' in text.first()[0]
    landed = sum(f.stat().st_size for f in pathlib.Path(scratch).rglob("part-*"))
    assert landed < text.selectExpr("sum(length(value))").first()[0] / 4
    _same(files.read_landed(spark, scratch, "clickstream"), clicks, clicks.columns)
