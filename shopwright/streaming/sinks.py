"""Idempotent keyed upserts for micro-batch sinks.

A stored table keyed by some columns is partitioned by a hash bucket of the key.
An upsert reads only the buckets that incoming keys fall in, replaces the rows
of incoming keys, and rewrites just those buckets with dynamic partition
overwrite. Replaying the same micro-batch after a restart writes the same rows
again, so a sink built on it is exactly-once together with the stream checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.sources import files

BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def stored_or_empty(spark, path: str, schema: T.StructType) -> DataFrame:
    if files.table_exists(spark, path):
        return files.read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def replace_keys(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Store ``updates`` at ``path``, replacing stored rows with the same key.

    ``updates`` holds at most one row per key; NULL key parts compare equal. They are computed
    once and kept until stored: computing them may mean updating and saving a stream's whole state.
    """
    spark = updates.sparkSession
    incoming = updates.withColumn(BUCKET, bucket_of(keys, buckets)).persist()
    try:
        stored = stored_or_empty(spark, path, incoming.schema)
        hit = incoming.select(BUCKET).distinct()
        # At most ``buckets`` bucket numbers: a bounded broadcast.
        stored_hit = stored.join(F.broadcast(hit), BUCKET, "left_semi")
        cond = None
        for k in keys:
            c = stored_hit[k].eqNullSafe(incoming[k])
            cond = c if cond is None else (cond & c)
        kept = stored_hit.join(incoming.select(*keys), cond, "left_anti")
        # New files replace the old ones only after all tasks have read and written.
        files.write_partitioned(kept.unionByName(incoming), path, [BUCKET])
    finally:
        incoming.unpersist()


def with_bucket(schema: T.StructType) -> T.StructType:
    """The stored schema of a keyed table: its columns plus the bucket column."""
    return T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())])


def read_keyed(spark, path: str, schema: T.StructType) -> DataFrame:
    return stored_or_empty(spark, path, schema).drop(BUCKET)
