"""Conversation trees, clusters and web archives, each against a plain version in Python."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwright.llm import clustering, prefix_tree


def plain_tree(sequences):
    """All nodes of a tree of openings, each from its own members."""
    openings = {}
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            openings.setdefault(tuple(turns[:depth]), []).append(conv)

    def own_savings(node):
        return (len(openings[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    found = set()
    for node, members in openings.items():
        below = [n for n in openings if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(members) if len(sequences[c]) == len(node))
        found.add((
            min(members), len(node), min(openings[node[:-1]]) if node else None, len(members),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum(map(own_savings, below)), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 10**6])
def test_tree_of_openings_equals_plain_version(spark, shard_turns):
    random.seed(shard_turns)
    # Made-up turns, few enough for many shared openings, copies and openings of openings.
    said = [("user", "hi there"), ("user", ""), ("assistant", "hi there"), ("", " one\ttwo\x0bthree "), ("user", "é\xa0ü z")]
    sequences = {c: [random.choice(said[: 1 + c % 5]) for _ in range(c % 7)] for c in range(-3, 90)}
    sequences |= {c: said * 2 for c in range(200, 260)}
    rows = [(c, i, *turn, "extra") for c, turns in sequences.items() for i, turn in enumerate(turns)]
    rows = [(c, i or None, r or None, t or None, x) for c, i, r, t, x in rows] + [(None, 1, "user", "lost", "extra")]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, code string")
    listed = spark.createDataFrame([(c,) for c in [*sequences, 0]], "conv_id long")
    found = prefix_tree.prefix_tree(turns, listed, shard_turns).collect()
    wanted = plain_tree(sequences)
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_trees_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree.prefix_tree(turns).count() == 0
    (root,) = prefix_tree.prefix_tree(turns, spark.range(5, 7).withColumnRenamed("id", "conv_id")).collect()
    assert tuple(root) == (5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,6").hexdigest())


def plain_clusters(vectors, clusters, rounds, seed):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    whole = {i: [int(x) for x in np.floor(np.array(v, float) * 1024)] for i, v in vectors.items()}
    centroids = [whole[i] for i in order]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centroids)):
            own = [whole[i] for i, (_, at) in nearest.items() if at == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return {i: (n, d, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in assign().items()}


@pytest.mark.parametrize("spread", [0.0, 0.3, 5000.0])
def test_clusters_equal_plain_version(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = {i: (centres[i % 6] + spread * rng.normal(size=8)).astype(np.float32).tolist() for i in range(700)}
    vectors |= {i: vectors[3] for i in range(700, 900)}  # many copies of one vector
    odd = [(1000, None), (1001, [1.0]), (1002, [None] * 8), (1003, [float("nan")] * 8), (1004, [float("-inf")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    found = clustering.cluster_vectors(table.repartition(5), 7, 6, seed=3, size=8).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == plain_clusters(vectors, 7, 6, 3)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster) for r in found[:5])


def test_clusters_of_few_or_huge_vectors(spark):
    table = spark.createDataFrame([(1, [1e30, 0.5]), (2, [-1e30, 0.5]), (2, [-1e30, 0.5])], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.distance) for r in clustering.cluster_vectors(table, size=2).collect()} == {(1, 0), (2, 0)}
    assert clustering.cluster_vectors(table.limit(0), size=2).count() == 0
