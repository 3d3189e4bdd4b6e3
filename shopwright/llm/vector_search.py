"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots, in order of nearness. Every pivot has an
inverted file of the vectors that list it. For a query, the files of its own pivots are
read, and vectors are ranked by how far the places of the shared pivots lie apart
(Spearman's footrule); the best of each index block are ranked again by their true cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
PREFIX = 64
INDEX_ROWS, QUERY_ROWS = 8192, 2048
RERANKED = 0.2


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The numbers of each vector's ``prefix`` nearest pivots, nearest first."""
    nearness = _unit(vectors) @ pivots.T
    return np.argsort(-nearness, axis=1, kind="stable")[:, :prefix]


class PermutationIndex:
    """Inverted files of the nearest pivots of a block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.pivots, self.size = pivots, len(vectors)
        self.prefix = min(prefix, len(pivots))
        listed = nearest_pivots(vectors, pivots, self.prefix).ravel()
        order = np.argsort(listed, kind="stable")
        self._rows, self._places = order // self.prefix, order % self.prefix
        self._starts = np.searchsorted(listed[order], np.arange(len(pivots) + 1))

    def candidates(self, queries: np.ndarray, count: int) -> list[np.ndarray]:
        """For each query, the ``count`` rows of least footrule distance."""
        found = []
        for pivots in nearest_pivots(queries, self.pivots, self.prefix):
            files = [slice(self._starts[p], self._starts[p + 1]) for p in pivots]
            rows = np.concatenate([self._rows[f] for f in files])
            # A pivot that both list is this much nearer than one that only one lists.
            gains = [self.prefix - np.abs(self._places[f] - place) for place, f in enumerate(files)]
            gain = np.bincount(rows, np.concatenate(gains), self.size)
            found.append(np.argpartition(-gain, min(count, self.size) - 1)[:count])
        return found


def _nearest(pivots: np.ndarray, k: int, prefix: int, reranked: float):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        queries, rows = group[group["query"]], group[~group["query"]]
        # Of equal vectors only the first few can be among the nearest: ties go by id.
        rows = rows[rows.groupby(rows["vector"].map(bytes)).cumcount() <= k]
        out = []
        if len(queries) and len(rows):
            ids = rows["id"].to_numpy()
            vectors = np.stack(rows["vector"].map(np.asarray)).astype(np.float64)
            asked = np.stack(queries["vector"].map(np.asarray)).astype(np.float64)
            norms = np.sqrt((vectors * vectors).sum(1))
            index = PermutationIndex(vectors, pivots, prefix)
            count = max(20 * k, int(reranked * len(rows)))
            for own, vector, near in zip(queries["id"], asked, index.candidates(asked, count), strict=True):
                near = near[ids[near] != own]
                scores = (vectors[near] * vector).sum(1) / (norms[near] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[near], -scores))[:k]
                out += [(own, i, s) for i, s in zip(ids[near][best], scores[best], strict=True)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS, prefix: int = PREFIX,
    reranked: float = RERANKED, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` nearest other rows of every query.

    ``score`` is the cosine in double precision; equal scores go by the smaller id. Queries
    are rows of the table itself. ``pivots`` rows, drawn by a hash of their ids, are the only
    ones that go to the driver. Vectors that are null, zero, or hold null or non-finite
    numbers take no part, nor do those whose length differs from that of most pivots. A
    query with fewer than ``k`` candidates gets them all. Other columns are not read.

    Blocks of the index meet blocks of queries, both of bounded size; ``reranked`` is the
    share of an index block whose cosine is computed.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), is_query.alias("query")).filter(
        sound & F.exists("vector", lambda x: x != 0)
    )
    drawn = rows.select("vector", F.xxhash64("id").alias("draw"), "id").orderBy("draw", "id").limit(pivots)
    sample = [r.vector for r in drawn.collect()]
    sizes = [len(v) for v in sample]
    size = max(set(sizes), key=lambda n: (sizes.count(n), n), default=0)
    centres = _unit(np.array([v for v in sample if len(v) == size], np.float64).reshape(-1, max(size, 1)))
    rows = rows.filter(F.size("vector") == size)
    counts = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    index_blocks, query_blocks = 1 + counts[0] // INDEX_ROWS, 1 + counts[1] // QUERY_ROWS

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    columns = ["id", "vector"]
    indexed = rows.select(*columns, F.lit(False).alias("query"), block(index_blocks).alias("i"), every(query_blocks).alias("q"))
    asked = rows.filter("query").select(*columns, "query", every(index_blocks).alias("i"), block(query_blocks).alias("q"))
    kind = rows.schema["id"].dataType.simpleString()
    found = indexed.union(asked).groupBy("i", "q").applyInPandas(
        _nearest(centres, k, prefix, reranked), f"query_id {kind}, vec_id {kind}, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
