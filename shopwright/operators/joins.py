"""Join operators: a lookup join and the point-in-time join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join facts to a lookup table, which Spark broadcasts only while it is small.

    The planner broadcasts a side whose estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans with measured
    sizes, so a lookup that outgrows it falls back to a shuffle join with skew splitting.
    """
    return facts.join(lookup, on=on, how=how)


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    ts: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    how: str = "left",
) -> DataFrame:
    """Attach to each fact the version of its key in force at ``ts``.

    A version matches when ``valid_from <= ts < valid_to``; a fact on a boundary
    takes the newer version, and NULL times match nothing. Versions must not
    overlap, so no fact is duplicated. Planned as an equi-join on ``key`` with a
    range condition, never a nested loop.

    Adaptive execution measures the facts of each key and splits those of a hot one over several tasks,
    each with a copy of the key's versions; no other version is copied. It can do so where the
    versions come from a stored table, as in the daily batch.
    """
    v = versions.withColumnRenamed(key, "__pit_key")
    cond: Column = (
        (F.col(key) == F.col("__pit_key")) & (F.col(valid_from) <= F.col(ts)) & (F.col(ts) < F.col(valid_to))
    )
    return facts.join(v, cond, how).drop("__pit_key")
