"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Every source is cut into blocks of about equal text. Its k-th block may not start before
slot floor(k / weight) and must be done by slot ceil((k + 1) / weight); the block with the
earliest deadline goes first. At every slot each source is then less than one block away
from its exact share.

Windows are computed in whole numbers from the exact weights, so nothing adds up however
long the corpus is. The driver walks through the schedule once and notes where each part of
it begins; workers lay out the parts, and Spark numbers the blocks and looks up their slots.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from math import lcm

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000


def whole_weights(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the same proportions."""
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    return [int(w * scale) for w in exact]


def schedule(
    weights: list[int], sizes: list[int], done: list[int], slot: int = 0
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (source, block, slot, release, deadline), earliest deadline first, from ``slot`` on.

    Source i has ``sizes[i]`` blocks, of which ``done[i]`` have had their slots; ``done`` is
    kept up to date. As there is one slot for each block, this order keeps every deadline.
    """
    total = sum(weights)
    waiting = [(done[i] * total // w, i) for i, w in enumerate(weights) if done[i] < sizes[i]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, source = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(done[source] + 1) * total // weights[source]), release, source))
        deadline, release, source = heapq.heappop(ready)
        block = done[source]
        done[source] += 1
        if done[source] < sizes[source]:
            heapq.heappush(waiting, (done[source] * total // weights[source], source))
        yield source, block, slot, release, deadline
        slot += 1


def part_starts(weights: list[int], sizes: list[int], length: int) -> list[tuple[int, list[int]]]:
    """The first slot of every ``length`` blocks of the schedule, and the blocks done before it."""
    done = [0] * len(weights)
    starts = [(0, done.copy())]
    for number, (_, _, slot, _, _) in enumerate(schedule(weights, sizes, done), 1):
        if number % length == 0:
            starts.append((slot + 1, done.copy()))
    return starts


def _running_start(size: str, group: list[str], order: list[str]) -> Column:
    """The sum of ``size`` over the group's rows before this one."""
    rows = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size).over(rows), F.lit(0))


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    smoothing: float = 0.7,
    parts: int = 1000,
    block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, source, block, slot, release, deadline, place) for every row.

    Read in the order of (slot, place), the corpus has its sources in the proportion of
    ``weights``; by default each source weighs its share of all characters to the power
    ``smoothing``, so small sources come earlier than they would by chance. A source
    missing from ``weights`` has the least weight there is. No row is dropped or repeated:
    a source that has run out leaves its slots empty, and the others keep their
    proportions. Blocks hold whole documents, in an order drawn from their ids.

    A null source is a source of its own. Null and empty texts count as one character. The
    driver holds one number for each source and each part of at least ``parts`` blocks.
    Other columns are not read.
    """
    chars = F.greatest(F.coalesce(F.char_length(text_col), F.lit(0)), F.lit(1)).cast("long")
    rows = documents.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        chars.alias("chars"),
        F.xxhash64(F.col(id_col)).alias("order"),
    )
    sizes = {r.source: r.chars for r in rows.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    # A source is summed up in buckets of its shuffled order, a few megabytes of text each,
    # so that no task has to walk through a whole source.
    buckets = 1 + sum(sizes.values()) // (64 * block_chars)
    rows = rows.withColumn("bucket", F.pmod(F.shiftrightunsigned("order", 1), F.lit(buckets)))
    totals = rows.groupBy("source", "bucket").agg(F.sum("chars").alias("total"))
    starts = totals.select(
        F.col("source").alias("of"), F.col("bucket").alias("at"),
        _running_start("total", ["source"], ["bucket"]).alias("before"),
    )
    within = _running_start("chars", ["source", "bucket"], ["order", "id"])
    placed = (
        rows.withColumn("within", within)
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
        .withColumn("start", F.col("within") + F.col("before"))
        .withColumn("block", F.expr(f"start div {block_chars}"))
    )
    wanted = weights or {s: n**smoothing for s, n in sizes.items()}
    least = min([w for w in wanted.values() if w > 0], default=1.0)
    names = ["" if s is None else f"={s}" for s in sizes]
    whole = whole_weights([max(wanted.get(s, least), least) for s in sizes])
    blocks = [-(-n // block_chars) for n in sizes.values()]
    length = max(parts, 4 * len(sizes))

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for slot, done in zip(batch["slot"], batch["done"], strict=True):
                part = islice(schedule(whole, blocks, [int(n) for n in done], int(slot)), length)
                rows = [(names[source], *row) for source, *row in part]
                yield pd.DataFrame(rows, columns=["name", "turn", "slot", "release", "deadline"])

    starts = documents.sparkSession.createDataFrame(
        part_starts(whole, blocks, length), "slot long, done array<long>"
    )
    plan = starts.mapInPandas(lay_out, "name string, turn long, slot long, release long, deadline long")
    name = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    return (
        placed.withColumns({"name": name, "turn": F.col("block")})
        .join(plan, ["name", "turn"])
        .select(
            F.col("id").alias(id_col), F.col("source").alias(source_col), "block",
            "slot", "release", "deadline", (F.col("start") % block_chars).alias("place"),
        )
    )
