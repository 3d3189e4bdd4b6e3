"""Exact k-means over whole numbers, with heap-ordered bounds.

Each vector has a gap: how much farther its second-nearest centroid is than its own. While the
centroids have moved less than that since the vector was last looked at, it cannot change its
cluster. Every cluster keeps its vectors in a heap by gap. Gaps are not updated when centroids
move; instead the movement is added up for the whole cluster, and a gap has expired once the
sum has reached it. Each round pops only the expired vectors and measures them exactly.

Vectors stay in blocks of bounded size where Spark first put them. A round sends the centroids
out and a sum for each centroid back, and no vector is ever moved between machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.config import fresh_folder

SCALE = 1024
LARGEST = 1 << 27  # components are cut off here, so that every distance fits in 64 bits
_SLACK = 1e-6  # of the distances compared, far above the error of a square root

BLOCK_SCHEMA = "ids array<long>, vectors binary, members array<int>, gaps array<double>, ends array<int>, sums array<long>"
_BLOCK_ARROW = pa.schema([
    ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("members", pa.list_(pa.int32())),
    ("gaps", pa.list_(pa.float64())), ("ends", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64())),
])


def whole_vectors(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int32)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors from all centroids."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    number = np.float64 if 4 * vectors.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    a, b = vectors.astype(number), centroids.astype(number)
    if number is np.int64:  # the terms below could overflow, the differences cannot
        return np.stack([((a - c) ** 2).sum(1) for c in b], 1)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


class Heaps:
    """The vectors of one block, in one heap of gaps for each cluster.

    A heap is kept as a sorted list, whose expired entries are its beginning.
    """

    def __init__(self, vectors: np.ndarray, clusters: int):
        self.vectors = vectors
        self.members = [np.zeros(0, np.int32) for _ in range(clusters)]
        self.gaps = [np.zeros(0) for _ in range(clusters)]
        self.sums = np.zeros((clusters, vectors.shape[1] + 1), np.int64)  # the last column counts

    def place(self, rows: np.ndarray, centroids: np.ndarray, drifts: np.ndarray) -> None:
        """Put vectors into the heaps of their nearest centroids; of equals the smaller number."""
        distances = squared_distances(self.vectors[rows], centroids)
        nearest = distances.argmin(1)
        if len(centroids) > 1:
            low = np.sqrt(np.partition(distances, 1, axis=1)[:, :2].astype(np.float64))
            gap = low[:, 1] - low[:, 0] - _SLACK * (1 + low[:, 1])
        else:
            gap = np.full(len(rows), np.inf)
        for cluster in np.unique(nearest).tolist():
            own = nearest == cluster
            new = rows[own]
            gaps = np.concatenate([self.gaps[cluster], gap[own] + drifts[cluster]])
            order = np.argsort(gaps, kind="stable")
            self.gaps[cluster] = gaps[order]
            self.members[cluster] = np.concatenate([self.members[cluster], new])[order]
            self.sums[cluster, :-1] += self.vectors[new].sum(0, dtype=np.int64)
            self.sums[cluster, -1] += len(new)

    def pop_expired(self, drifts: np.ndarray) -> np.ndarray:
        """Take out all vectors whose gaps the centroids' drifts have used up."""
        popped = []
        for cluster, (members, gaps) in enumerate(zip(self.members, self.gaps, strict=True)):
            count = np.searchsorted(gaps, drifts[cluster], side="right")
            gone = members[:count]
            self.members[cluster], self.gaps[cluster] = members[count:], gaps[count:]
            self.sums[cluster, :-1] -= self.vectors[gone].sum(0, dtype=np.int64)
            self.sums[cluster, -1] -= count
            popped.append(gone)
        return np.concatenate(popped)


def _pack(ids: pa.Array, heaps: Heaps) -> pa.RecordBatch:
    lists = [
        ids, None, np.concatenate(heaps.members), np.concatenate(heaps.gaps),
        np.cumsum([len(m) for m in heaps.members]).astype(np.int32), heaps.sums.ravel(),
    ]
    columns = [
        pa.array([heaps.vectors.tobytes()]) if values is None else pa.ListArray.from_arrays([0, len(values)], pa.array(values))
        for values in lists
    ]
    return pa.RecordBatch.from_arrays(columns, schema=_BLOCK_ARROW)


def _unpack(batch: pa.RecordBatch, row: int, clusters: int, size: int) -> Heaps:
    heaps = Heaps(np.frombuffer(batch["vectors"][row].as_py(), np.int32).reshape(-1, size), clusters)
    ends = batch["ends"][row].values.to_numpy()[:-1]
    heaps.members = np.split(batch["members"][row].values.to_numpy(), ends)
    heaps.gaps = np.split(batch["gaps"][row].values.to_numpy(), ends)
    heaps.sums = batch["sums"][row].values.to_numpy().reshape(clusters, size + 1).copy()
    return heaps


def _total_sums(blocks: DataFrame, clusters: int, size: int) -> list[list[int]]:
    """The sum and count of every cluster over all blocks: one number for each of its columns."""
    parts = blocks.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total"))
    totals = dict(map(tuple, parts.collect()))
    return [[totals.get(c * (size + 1) + i, 0) for i in range(size + 1)] for c in range(clusters)]


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, size: int = 64,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Return (id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every vector.

    Components become whole numbers, floor(1024 * x); every step after that is exact, so the result
    does not depend on how the rows are spread. The first centroids are the vectors whose id has
    the smallest SHA-256 of ``<seed>:<id>``. Each round assigns every vector to its nearest
    centroid (of equals the smaller number) and moves each centroid that has vectors to the floor of their
    mean. ``distance`` is squared, and the inertias sum it over a cluster and over all vectors.

    Vectors that are null, of another ``size``, or hold null or non-finite components take no part.
    Repeated rows each count. With fewer vectors than ``clusters`` there are as many clusters as
    vectors; an empty table gives no rows. Components beyond 131072 count as that, and inertias stop at the largest long. Other columns are not read.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.filter((F.size(vector_col) == size) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = kept.orderBy(F.sha2(name, 256), "vector").limit(clusters).select("vector").collect()
    count = len(first)
    centroids = whole_vectors(np.array([r.vector for r in first]).reshape(count, size)).astype(np.int64)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                heaps = Heaps(whole_vectors(part["vector"].flatten().to_numpy().reshape(-1, size)), count)
                heaps.place(np.arange(part.num_rows, dtype=np.int32), centroids, np.zeros(count))
                yield _pack(part["id"], heaps)

    def step(centroids: np.ndarray, drifts: np.ndarray):
        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    heaps = _unpack(batch, row, count, size)
                    heaps.place(heaps.pop_expired(drifts), centroids, drifts)
                    yield _pack(batch["ids"][row].values, heaps)

        return move

    # Blocks are cached and not written: a lost one is worked out again from its own vectors.
    blocks = kept.mapInArrow(begin, BLOCK_SCHEMA).persist()
    drifts = np.zeros(count)
    for _ in range(rounds if count else 0):
        sums = _total_sums(blocks, count, size)
        moved = np.array([[x // s[-1] for x in s[:-1]] if s[-1] else c for s, c in zip(sums, centroids.tolist(), strict=True)])
        way = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(1)) * (1 + _SLACK)
        # A gap shrinks by the way of its own centroid and that of the farthest-moved other one.
        others = [np.delete(way, c).max(initial=0) for c in range(count)]
        drifts, centroids = drifts + way + others, moved
        before, blocks = blocks, blocks.mapInArrow(step(centroids, drifts), BLOCK_SCHEMA).persist()
        blocks.count()
        before.unpersist()

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                heaps = _unpack(batch, row, count, size)
                members = np.concatenate(heaps.members)
                cluster = np.repeat(np.arange(count, dtype=np.int32), [len(m) for m in heaps.members])
                apart = heaps.vectors[members] - centroids[cluster]
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][row].values.take(pa.array(members)), pa.array(cluster), pa.array((apart**2).sum(1))],
                    ["id", "cluster", "distance"],
                )

    path = fresh_folder(spark, "clusters")
    blocks.mapInArrow(assigned, "id long, cluster int, distance long").write.parquet(path)
    blocks.unpersist()
    found = spark.read.parquet(path)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    total = F.sum(F.col("distance").cast("decimal(38, 0)"))
    inertias = {c: int(n) for c, n in found.groupBy("cluster").agg(total).collect()}  # one for each cluster
    largest = 2**63 - 1
    facts = spark.createDataFrame(
        [(c, min(n, largest), min(sum(inertias.values()), largest), names[c]) for c, n in inertias.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
