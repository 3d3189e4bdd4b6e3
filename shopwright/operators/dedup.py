"""Keep one row per key, chosen by a total order, so reruns pick the same survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DIRECTIONS = {
    "asc": lambda c: c.asc_nulls_first(),
    "asc_nulls_first": lambda c: c.asc_nulls_first(),
    "asc_nulls_last": lambda c: c.asc_nulls_last(),
    "desc": lambda c: c.desc_nulls_last(),
    "desc_nulls_last": lambda c: c.desc_nulls_last(),
    "desc_nulls_first": lambda c: c.desc_nulls_first(),
}


def total_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]] = (),
) -> list[Column]:
    """Sort expressions of ``order`` followed by every other column ascending, NULLs first."""
    named = [name for name, _ in order]
    rest = [c for c in df.columns if c not in set(keys) | set(named)]
    return [_DIRECTIONS[d](F.col(n)) for n, d in order] + [F.col(c).asc_nulls_first() for c in rest]


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """One row per ``keys`` (NULL keys form one group): the first by ``order``.

    ``order`` lists (column, direction) pairs; remaining ties are broken by every
    other column ascending with NULLs first, so the survivor is deterministic.

    ``row_number() ... = 1`` is planned with a group limit on both sides of the
    shuffle, so each map task ships at most one row per key: a key holding a
    large share of all rows does not become one large task.
    """
    w = Window.partitionBy(*keys).orderBy(*total_order(df, keys, order))
    rn = "__keep_first_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]] = (),
    name: str = "rn",
) -> DataFrame:
    """Add ``name`` = position of each row within its key by the total order."""
    w = Window.partitionBy(*keys).orderBy(*total_order(df, keys, order))
    return df.withColumn(name, F.row_number().over(w))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULLs compare equal."""
    return df.select(*columns).distinct()
