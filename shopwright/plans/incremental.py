"""Incremental maintenance of keyed tables: Type 2 history merge and latest-state upsert.

Both stored tables are partitioned by a hash bucket of their key. A merge reads
only the buckets holding keys of the incoming rows, recomputes those keys, and
replaces just those buckets (dynamic partition overwrite), so buckets without
incoming keys are not rewritten. Merges are idempotent: merging the same drop
again reproduces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.config import checkpoint_root
from shopwright.functions.columns import normalize_upper
from shopwright.operators.history import scd2_versions, with_version_key
from shopwright.plans import silver, staging
from shopwright.plans.marts import CUSTOMER_ATTRIBUTES, DIM_CUSTOMER_COLUMNS
from shopwright.sources import files

BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64

DIM_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_sk", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("customer_tier", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField(BUCKET, T.IntegerType()),
])

LATEST_ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
    "status", "order_timestamp", "order_date", "first_batch_date", "last_batch_date",
]

LATEST_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("order_timestamp", T.TimestampNTZType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("first_batch_date", T.DateType()),
    T.StructField("last_batch_date", T.DateType()),
    T.StructField(BUCKET, T.IntegerType()),
])


def key_bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if files.table_exists(spark, path):
        return files.read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def _replace_buckets(merged: DataFrame, path: str) -> None:
    """Replace the buckets present in ``merged``.

    The merge reads the table it rewrites, so the merged rows are first
    checkpointed to the shared checkpoint folder; the write then no longer
    depends on the files it replaces.
    """
    checkpoint_root(merged.sparkSession)
    files.write_partitioned(merged.checkpoint(eager=True), path, [BUCKET])


def _touched(stored: DataFrame, incoming_buckets: DataFrame) -> DataFrame:
    # Bucket numbers are bounded by the bucket count, so the broadcast is small.
    return stored.join(F.broadcast(incoming_buckets), BUCKET, "left_semi")


def merge_customer_drops(
    raw_customers: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge customer drops into the stored Type 2 dimension at ``path``.

    The drops are cleansed as the silver and staging jobs do. For every customer
    in them, the stored versions and the new snapshots are combined and the
    customer's history is recomputed: new versions are opened, superseded ones get
    their valid_to and is_current updated, and a late snapshot is inserted between
    existing versions. Returns the stored dimension after the merge.
    """
    spark = raw_customers.sparkSession
    incoming = staging.stg_customers(silver.silver_customers(raw_customers)).withColumn(
        BUCKET, key_bucket("customer_id", buckets)
    )
    stored = _stored(spark, path, DIM_CUSTOMER_SCHEMA)
    hit = incoming.select(BUCKET).distinct()
    stored_hit = _touched(stored, hit)
    previous = stored_hit.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, F.col("valid_from").alias("updated_at"), BUCKET
    )
    affected_keys = incoming.select("customer_id").distinct()
    untouched_in_bucket = stored_hit.join(affected_keys, "customer_id", "left_anti")
    candidates = previous.join(affected_keys, "customer_id", "left_semi").unionByName(incoming)
    versions = scd2_versions(candidates, "customer_id", "updated_at", CUSTOMER_ATTRIBUTES)
    recomputed = with_version_key(versions, "customer_id").withColumnRenamed("__sk", "customer_sk")
    merged = untouched_in_bucket.select(*DIM_CUSTOMER_SCHEMA.fieldNames()).unionByName(
        recomputed.select(*DIM_CUSTOMER_SCHEMA.fieldNames())
    )
    _replace_buckets(merged, path)
    return files.read_table(spark, path, DIM_CUSTOMER_SCHEMA).select(*DIM_CUSTOMER_COLUMNS)


def cleanse_order_drops(raw_orders: DataFrame) -> DataFrame:
    """Orders cleansed per drop as silver does (no catalog join), status normalized."""
    return silver.cleanse_orders(raw_orders).withColumn("status", normalize_upper("status"))


def latest_per_order(cleansed: DataFrame) -> DataFrame:
    """One row per order_id: values of its latest drop, with first and last drop dates."""
    w = Window.partitionBy("order_id")
    values = [c for c in LATEST_ORDER_COLUMNS if c not in ("first_batch_date", "last_batch_date")]
    ranked = cleansed.withColumn("first_batch_date", F.min("batch_date").over(w)).withColumn(
        "last_batch_date", F.max("batch_date").over(w)
    )
    return ranked.filter(F.col("batch_date") == F.col("last_batch_date")).select(*values, "first_batch_date", "last_batch_date")


def upsert_order_drops(raw_orders: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upsert order drops into the stored latest-state table at ``path``.

    A later drop's row replaces the stored one; the first drop date is kept.
    Reloading a drop leaves the table unchanged.
    """
    spark = raw_orders.sparkSession
    incoming = latest_per_order(cleanse_order_drops(raw_orders)).withColumn(
        BUCKET, key_bucket("order_id", buckets)
    )
    stored = _stored(spark, path, LATEST_ORDER_SCHEMA)
    stored_hit = _touched(stored, incoming.select(BUCKET).distinct())
    both = stored_hit.withColumn("__src", F.lit(0)).unionByName(incoming.withColumn("__src", F.lit(1)))
    w = Window.partitionBy("order_id")
    merged = (
        both.withColumn("__first", F.min("first_batch_date").over(w))
        .withColumn("__last", F.max("last_batch_date").over(w))
        .withColumn(
            "__rank",
            F.row_number().over(
                w.orderBy(F.col("last_batch_date").desc(), F.col("__src").desc())
            ),
        )
        .filter(F.col("__rank") == 1)
        .withColumn("first_batch_date", F.col("__first"))
        .withColumn("last_batch_date", F.col("__last"))
        .select(*LATEST_ORDER_SCHEMA.fieldNames())
    )
    _replace_buckets(merged, path)
    return files.read_table(spark, path, LATEST_ORDER_SCHEMA).select(*LATEST_ORDER_COLUMNS)
