"""Sessionization by inactivity that stays balanced when one key is very active.

Events are split by (key, time bucket). Gaps are measured inside a bucket with a
window over that bucket, and across buckets with a window over the per-bucket
summary (one row per non-empty bucket), so no task ever holds all events of a
key: a key's events spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int = 30 * 60,
    bucket: str = "hour",
    tiebreak: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``visit_number`` (1, 2, ...) per key: a visit starts at the key's first
    event and wherever the gap from the previous event exceeds ``gap_seconds``
    (a gap of exactly ``gap_seconds`` continues the visit).
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    e = events.withColumn("__bucket", F.date_trunc(bucket, F.col(ts)))
    w_in = Window.partitionBy(key, "__bucket").orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    e = e.withColumn("__prev", F.lag(ts).over(w_in))
    e = e.withColumn(
        "__inner_start", (F.col("__prev").isNotNull() & (F.col(ts) - F.col("__prev") > gap)).cast("int")
    )
    buckets = e.groupBy(key, "__bucket").agg(
        F.min(ts).alias("__bmin"),
        F.max(ts).alias("__bmax"),
        F.sum("__inner_start").alias("__inner_starts"),
    )
    w_b = Window.partitionBy(key).orderBy("__bucket")
    prev_max = F.lag("__bmax").over(w_b)
    buckets = buckets.withColumn(
        "__first_start",
        (prev_max.isNull() | (F.col("__bmin") - prev_max > gap)).cast("int"),
    )
    buckets = buckets.withColumn(
        "__visits_before",
        F.coalesce(
            F.sum(F.col("__inner_starts") + F.col("__first_start")).over(
                w_b.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(key, "__bucket", "__first_start", "__visits_before")
    joined = e.join(buckets, [key, "__bucket"])
    start = F.when(F.col("__prev").isNull(), F.col("__first_start")).otherwise(F.col("__inner_start"))
    joined = joined.withColumn("__start", start)
    numbered = joined.withColumn(
        "visit_number",
        (F.col("__visits_before") + F.sum("__start").over(w_in.rowsBetween(Window.unboundedPreceding, 0))).cast("int"),
    )
    return numbered.drop(
        "__bucket", "__prev", "__inner_start", "__first_start", "__visits_before", "__start"
    )


def with_next(events: DataFrame, key: str, ts: str, tiebreak: str, value: str, bucket: str = "hour") -> DataFrame:
    """Add ``next_<value>``: ``value`` of the key's following event, NULL for its last one.

    Events of a key are ordered by ``ts``, then ``tiebreak``, which must tell them apart. The last event
    of a bucket takes the first one of the key's next bucket.
    """
    e = events.withColumn("__bucket", F.date_trunc(bucket, F.col(ts)))
    within = Window.partitionBy(key, "__bucket").orderBy(ts, tiebreak)
    e = e.withColumn("__next", F.lead(F.struct(value)).over(within))
    buckets = e.groupBy(key, "__bucket").agg(F.min(F.struct(ts, tiebreak, value)).alias("__first"))
    following = F.lead("__first").over(Window.partitionBy(key).orderBy("__bucket"))
    joined = e.join(buckets.select(key, "__bucket", following.alias("__later")), [key, "__bucket"])
    found = F.when(F.col("__next").isNotNull(), F.col("__next")[value]).otherwise(F.col("__later")[value])
    return joined.withColumn(f"next_{value}", found).drop("__bucket", "__next", "__later")
