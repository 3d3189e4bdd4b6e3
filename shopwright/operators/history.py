"""Type 2 history: versions with validity intervals, and change-only runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import open_end, surrogate_key, versioned_key_text
from shopwright.operators.dedup import total_order


def scd2_versions(
    snapshots: DataFrame,
    key: str,
    ts: str,
    tie_order: Sequence[str],
) -> DataFrame:
    """Versions of each key from its snapshots.

    One version per (key, ts) — NULL ts is one group — chosen by ``tie_order``
    ascending with NULLs first. Versions are ordered by ts ascending with NULL
    last; each is valid from its ts until the next version's ts, or until the
    open end when there is no next version or its ts is NULL. ``is_current`` is
    true exactly when the open end was used.

    The snapshots are hash-partitioned by key once; both windows (the per-time
    dedup and the per-key ordering) then run in that partitioning with no further
    shuffle. A key's history grows with its snapshot count, not with data volume.
    """
    by_key = snapshots.repartition(key)
    order = [(c, "asc_nulls_first") for c in tie_order]
    w_pick = Window.partitionBy(key, ts).orderBy(*total_order(by_key, [key, ts], order))
    picked = (
        by_key.withColumn("__rn", F.row_number().over(w_pick))
        .filter(F.col("__rn") == 1)
        .drop("__rn")
    )
    w_next = Window.partitionBy(key).orderBy(F.col(ts).asc_nulls_last())
    nxt = F.lead(F.col(ts)).over(w_next)
    return (
        picked.withColumn("__next", nxt)
        .withColumn("valid_from", F.col(ts))
        .withColumn("valid_to", F.coalesce(F.col("__next"), open_end()))
        .withColumn("is_current", F.col("__next").isNull())
        .drop("__next")
    )


def with_version_key(df: DataFrame, key: str, valid_from: str = "valid_from") -> DataFrame:
    """Add the surrogate key MD5('<key>_<valid_from text>')."""
    return df.withColumn(
        "__sk", surrogate_key(versioned_key_text(F.col(key), F.col(valid_from)))
    )


def change_runs(
    versions: DataFrame,
    key: str,
    attributes: Sequence[str],
    valid_from: str = "valid_from",
) -> DataFrame:
    """Collapse consecutive versions with equal attributes into runs.

    Works on versions with non-NULL ``valid_from``. A version opens a new run when
    any attribute differs from the previous version's (NULL equals NULL). Returns
    one row per run with the run's attributes, the first version's valid_from,
    valid_to (next run's start or the open end), is_current and ``snapshots``.
    """
    dated = versions.filter(F.col(valid_from).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col(valid_from).asc())
    changed = None
    for a in attributes:
        diff = ~F.col(a).eqNullSafe(F.lag(F.col(a)).over(w))
        changed = diff if changed is None else (changed | diff)
    first = F.lag(F.col(valid_from)).over(w).isNull()
    marked = dated.withColumn("__start", (first | changed).cast("int"))
    numbered = marked.withColumn(
        "__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = numbered.groupBy(key, "__run").agg(
        F.min(valid_from).alias(valid_from),
        F.count(F.lit(1)).alias("snapshots"),
        *[F.min_by(F.col(a), F.col(valid_from)).alias(a) for a in attributes],
    )
    w_run = Window.partitionBy(key).orderBy(F.col("__run"))
    nxt = F.lead(F.col(valid_from)).over(w_run)
    return (
        runs.withColumn("__next", nxt)
        .withColumn("valid_to", F.coalesce(F.col("__next"), open_end()))
        .withColumn("is_current", F.col("__next").isNull())
        .drop("__next", "__run")
    )
