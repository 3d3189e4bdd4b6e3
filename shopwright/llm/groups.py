"""Joining rows to facts about their groups, when a few groups may hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_group_facts(rows: DataFrame, facts: DataFrame, key: str, size: str) -> DataFrame:
    """Add to each row the facts of its group; rows without facts go.

    ``facts`` has one row for each ``key``, of which ``size`` tells how many rows it has. The
    sizes add up to the number of rows, so fewer than a thousand groups can hold more than a
    thousandth of them. Those go to every task; all others are joined by a shuffle, in which
    no key is large any more. Both tables are read more than once and should be stored ones.
    """
    total = facts.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * 1000 > total
    hot = facts.filter(large)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(facts.filter(~large), key))
