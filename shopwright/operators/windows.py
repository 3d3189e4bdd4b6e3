"""Exact distinct counts over trailing calendar windows, without fanning rows out.

A key active on day d is counted on days d .. d + W - 1. Consecutive active days
of a key whose coverage touches merge into one interval, which adds +1 on its
first day and -1 on the day after its last. A running sum of these changes over
the calendar gives, on every day, the number of distinct keys active in the W
days ending there. The per-key window holds one row per active day of the key,
and the running sum runs over one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _coverage_changes(active: DataFrame, key: str, day: str, width: int, name: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(day)
    prev = F.lag(day).over(w)
    nxt = F.lead(day).over(w)
    marked = active.select(
        key,
        day,
        (prev.isNull() | (F.datediff(F.col(day), prev) > width)).alias("__opens"),
        (nxt.isNull() | (F.datediff(nxt, F.col(day)) > width)).alias("__closes"),
    )
    opens = marked.filter("__opens").select(F.col(day).alias("__d"), F.lit(1).alias(name))
    closes = marked.filter("__closes").select(
        F.date_add(F.col(day), width).alias("__d"), F.lit(-1).alias(name)
    )
    return opens.unionByName(closes)


def trailing_distinct_counts(
    active: DataFrame, key: str, day: str, widths: dict[str, int]
) -> DataFrame:
    """Per day with activity: distinct keys active over each trailing window.

    ``active`` holds (key, day) rows (repeats allowed, NULLs dropped); ``widths``
    maps an output column to a window length in days (1 = that day only).
    """
    pairs = active.select(key, day).filter(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    names: Sequence[str] = list(widths)
    changes = None
    for name, width in widths.items():
        part = _coverage_changes(pairs, key, day, width, name)
        for other in names:
            if other != name:
                part = part.withColumn(other, F.lit(0))
        part = part.select("__d", *names)
        changes = part if changes is None else changes.unionByName(part)
    per_day = changes.groupBy("__d").agg(*[F.sum(n).alias(n) for n in names])
    days = pairs.select(F.col(day).alias("__d")).distinct().withColumn("__active", F.lit(True))
    calendar = per_day.join(days, "__d", "full")
    running = Window.orderBy("__d").rowsBetween(Window.unboundedPreceding, 0)
    totals = calendar.select(
        "__d", "__active", *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).alias(n) for n in names]
    )
    return totals.filter(F.col("__active")).select(
        F.col("__d").alias(day), *[F.col(n).cast("long").alias(n) for n in names]
    )
