"""Approximate aggregates with stated error bounds.

- Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
  small groups are counted from an exact list of hashed coupons, large ones with
  2^lgK registers (relative standard error about 1.04 / sqrt(2^lgK)). Sketches
  are mergeable, so per-day sketches can be combined into longer periods.
- Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``), whose
  rank error is at most n / accuracy.
- Heavy hitters use mergeable Misra-Gries summaries: each partition keeps at most
  ``k`` counters per group after subtracting the (k+1)-th largest local count, and
  the summaries are added up in a shuffle of at most ``k`` rows per partition and
  group. Every estimate lies in [count - N / (k + 1), count], so k = ceil(1 / eps)
  bounds the error by eps * N; the shuffle no longer grows with the number of
  distinct items.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(c: Column | str, lg_k: int = 14) -> Column:
    """Approximate distinct count of non-NULL values; 0 when there are none.

    With the default lg_k = 14 the relative standard error is about 0.8%.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_quantiles(c: Column | str, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles; each is a value of the column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, list(quantiles), accuracy)


def _misra_gries_partition(keys: list[str], item: str, k: int):
    """Count a partition batch by batch, never holding more than ``k`` counters per group between."""

    def trim(group: pd.DataFrame) -> pd.DataFrame:
        if len(group) <= k:
            return group
        largest = group.nlargest(k + 1, "n")
        # Items at 0 stay: they are still the best known where all are about as frequent.
        return largest.iloc[:k].assign(n=largest["n"].iloc[:k] - largest["n"].iloc[k])

    def reduce(batches):
        counters = None
        for batch in batches:
            rows = pd.concat([counters, batch.assign(n=1)], ignore_index=True)
            counts = rows.groupby(keys + [item], dropna=False, sort=False)["n"].sum().reset_index()
            groups = [trim(g) for _, g in counts.groupby(keys, dropna=False, sort=False)]
            counters = pd.concat(groups, ignore_index=True) if groups else None
        if counters is not None:
            yield counters

    return reduce


def heavy_hitters(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    top: int,
    epsilon: float,
) -> DataFrame:
    """Top ``top`` items per group by Misra-Gries estimate, with ``estimate`` counts.

    Estimates undercount by at most ``epsilon`` times the group's row count.
    """
    k = max(top, math.ceil(1.0 / epsilon))
    keys = list(keys)
    schema = T.StructType(
        [df.schema[c] for c in keys] + [df.schema[item], T.StructField("n", T.LongType())]
    )
    partial = df.select(*keys, item).mapInPandas(_misra_gries_partition(keys, item, k), schema)
    merged = partial.groupBy(*keys, item).agg(F.sum("n").alias("estimate"))
    w = Window.partitionBy(*keys).orderBy(F.col("estimate").desc(), F.col(item).asc())
    return (
        merged.withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") <= top)
        .drop("__rank")
    )
