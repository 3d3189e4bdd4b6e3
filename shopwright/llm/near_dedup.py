"""Near-duplicate texts by ProbMinHash.

A text is the weighted set of its five-word shingles. Every shingle is a Poisson process
whose rate is its weight; its arrivals fall into random registers, and each register keeps
the shingle that came first. Shingles stop as soon as their next arrival is too late for
every register. Two texts agree in a register with the probability Jaccard similarity of
their weighted sets.

Bands of registers bring similar texts into shared buckets. Within a bucket, texts are first
compared with its most central members, on their true shingles, and the links that hold are
joined to classes. Most buckets then hold one class and are done. In the others, every two
members of different classes are compared by their registers, and those that agree often
enough by their shingles, so no link between members of a bucket is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.config import fresh_folder
from shopwright.llm.groups import with_group_facts
from shopwright.llm.words import HashedWords, mix, shingles, spaced
from shopwright.llm.worker_memory import claim
from shopwright.operators.graph import bipartite_components

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 5
CENTRES = 3
MEMBERS_PER_GROUP = 500
MEMBERS_PER_BLOCK = 512
TEXTS_AT_A_TIME = 256  # bounds the memory of a worker that draws signatures

_WORDS = HashedWords()  # in each worker


def signatures(sets: list[np.ndarray], registers: int = BANDS * ROWS) -> np.ndarray:
    """For each set of shingles, repeats being weights, the first shingle of every register."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    every = np.concatenate([np.zeros(0, np.uint64), *sets])
    order = np.lexsort((every, owner))
    owner, every = owner[order], every[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (every[1:] != every[:-1])][: len(every)])
    weight = np.diff(np.r_[new, len(every)])
    owner, every = owner[new], every[new]
    first = np.full(len(sets) * registers, np.inf)
    winner = np.zeros(len(sets) * registers, np.uint64)
    latest = np.full(len(sets), np.inf)
    time, element, arrival = np.zeros(len(every)), every, 0
    while len(element):
        arrival += 1
        draw = mix(element + np.uint64(arrival * 0xD1B54A32D192ED03 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) / (1 << 53)) / weight
        at = owner * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        early = time < first[at]
        np.minimum.at(first, at[early], time[early])
        early &= time == first[at]
        winner[at[early]] = element[early]
        texts = owner[np.r_[True, owner[1:] != owner[:-1]]]
        latest[texts] = first.reshape(-1, registers)[texts].max(1)
        go = time < latest[owner]
        time, element, owner, weight = time[go], element[go], owner[go], weight[go]
    return winner.reshape(-1, registers)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two arrays of shingles, repeats being weights."""
    (a, x), (b, y) = (np.unique(s, return_counts=True) for s in (a, b))
    if not len(a) or not len(b):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    x_in, y_in = x[at_a].astype(float), y[at_b].astype(float)
    # Sums over shingles whose ratio of weights is at most, or more than, that of each one.
    ratio = y_in / x_in
    order = np.argsort(ratio)
    upto = np.searchsorted(ratio[order], ratio, side="right")
    x_sum = x.sum() - x_in.sum() + np.r_[0, np.cumsum(x_in[order])][upto]
    y_sum = y.sum() - np.r_[0, np.cumsum(y_in[order])][upto]
    return float((1 / (x_sum / x_in + y_sum / y_in)).sum())


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    claim(_WORDS)
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_A_TIME):
            part = batch.slice(start, TEXTS_AT_A_TIME)
            words = [_WORDS.of(spaced(t)) for t in part.column(1).to_pylist()]
            sets = [shingles(w, SHINGLE_WORDS) for w in words]
            found = signatures(sets).reshape(len(sets), BANDS, ROWS)
            keys = np.repeat(salts[None], len(sets), 0)
            for row in range(ROWS):
                keys = mix(keys + found[:, :, row])
            digests = [xxhash.xxh3_128_digest(w[w != 0].tobytes()) if len(s) else None for w, s in zip(words, sets, strict=True)]
            marks = [registers.tobytes() for registers in found.reshape(len(sets), -1).astype(np.uint8)]
            ends = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(digests, pa.binary()), bands, pa.array(marks, pa.binary())],
                ["id", "digest", "bands", "marks"],
            )


def _verify(threshold: float):
    """Compare each text with its centre, which comes before it in the same partition."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim(_WORDS)
        centre, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            alike = []
            names = ("centre", "id", "text")
            for to, member, text in zip(*(batch.column(n).to_pylist() for n in names), strict=True):
                found = shingles(_WORDS.of(spaced(text)), SHINGLE_WORDS)
                if member == to:
                    centre, own = to, found
                elif to == centre and probability_jaccard(own, found) >= threshold:
                    alike.append((member, to))
            columns = list(zip(*alike, strict=True)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "centre"])

    return verify


def _linked(candidates: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The (id, centre) pairs whose texts are similar, and each centre with itself."""
    # A centre of many is copied to several groups, each with a share of its members.
    sizes = candidates.groupBy("centre").agg(F.count(F.lit(1)).alias("members"))
    groups = F.expr(f"pmod(xxhash64(id), 1 + members div {MEMBERS_PER_GROUP})")
    members = candidates.join(sizes, "centre").select("centre", groups.alias("part"), "id")
    both = members.union(members.select("centre", "part", F.col("centre").alias("id")).distinct())
    links = (
        both.join(texts.hint("merge"), "id")  # texts go one way, however few the links are
        .repartition("centre", "part")
        .sortWithinPartitions("centre", "part", F.col("id") != F.col("centre"))
        .select("centre", "id", "text")
        .mapInArrow(_verify(threshold), "id long, centre long")
    )
    return links.union(candidates.select("centre", "centre").distinct())


def _joining(threshold: float):
    """Links between classes among the rows of a block, none between classes already joined there."""
    # Three standard deviations below the share that texts at the threshold agree in.
    least = BANDS * ROWS * threshold - 3 * sqrt(BANDS * ROWS * threshold * (1 - threshold))

    def compare(group: pa.Table) -> pa.Table:
        classes, asks, listed = (group[n].to_numpy() for n in ("class_id", "asks", "listed"))
        marks = np.frombuffer(b"".join(group["marks"].to_pylist()), np.uint8).reshape(len(classes), -1)
        texts, sets = group["text"], {}
        joined, links = classes.copy(), []

        def shingles_of(row: int) -> np.ndarray:
            if row not in sets:
                sets[row] = shingles(_WORDS.of(spaced(texts[row].as_py())), SHINGLE_WORDS)
            return sets[row]

        for own in np.flatnonzero(asks).tolist():
            agree = (marks == marks[own]).sum(1)
            near = (agree >= least) & (listed == 1) & (joined != joined[own])
            if listed[own]:  # rows before this one that both ask and are listed have met it
                near[:own] &= asks[:own] == 0
            near = np.flatnonzero(near)
            for other in near[np.argsort(-agree[near], kind="stable")].tolist():
                if joined[other] != joined[own] and (
                    probability_jaccard(shingles_of(own), shingles_of(other)) >= threshold
                ):
                    links.append((classes[own], classes[other]))
                    joined[joined == joined[other]] = joined[own]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"class_id": found[:, 0], "other": found[:, 1]})

    return compare


def _across_classes(
    buckets: DataFrame, classes: DataFrame, marks: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Pairs (class_id, other) of classes with similar texts in a shared bucket."""
    members = buckets.join(classes, "id")
    # All but the largest class of a bucket ask all its members, in blocks of bounded size.
    largest = (
        members.groupBy("key", "n", "class_id").agg(F.count(F.lit(1)).alias("m"))
        .groupBy("key", "n").agg(F.max(F.struct("m", "class_id")).alias("largest"))
        .filter("largest.m < n")
        .select(
            "key", F.col("largest.class_id").alias("main"),
            F.expr(f"(n - largest.m) div {MEMBERS_PER_BLOCK}").alias("last_i"),
            F.expr(f"n div {MEMBERS_PER_BLOCK}").alias("last_j"),
        )
    )
    blocks = F.expr("""explode(concat(
        transform(sequence(0L, last_i), x ->
            struct(x as i, own_j as j, int(class_id != main and x = own_i) as asks, 1 as listed)),
        transform(filter(sequence(0L, last_j), x -> class_id != main and x != own_j), x ->
            struct(own_i as i, x as j, 1 as asks, 0 as listed))))""")
    return (
        members.drop("n").join(largest, "key")
        .withColumn("own_i", F.expr("pmod(xxhash64(id), last_i + 1)"))
        .withColumn("own_j", F.expr("pmod(xxhash64(id), last_j + 1)"))
        .join(marks, "id").join(texts, "id")
        .select("key", "class_id", "marks", "text", blocks.alias("block"))
        .select("key", "block.*", "class_id", "marks", "text")
        .groupBy("key", "i", "j").applyInArrow(_joining(threshold), "class_id long, other long")
        .distinct()
    )


def _classes(sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(digest, group, copies): the class of all texts with the same words, named by one of its rows."""
    spark = sketches.sparkSession
    # Texts of the same words have one speaker, so large groups of copies cost one row.
    speakers = sketches.filter("digest is not null").groupBy("digest").agg(
        F.min("id").alias("speaker"), F.min_by("bands", "id").alias("bands"),
        F.min_by("marks", "id").alias("marks"), F.count(F.lit(1)).alias("copies"),
    )
    keys = speakers.select(F.col("speaker").alias("id"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    path = fresh_folder(spark, "shared-buckets")
    keys.join(shared, "key").write.parquet(path)
    buckets = spark.read.parquet(path)
    # The text that shares most buckets with most others is likely the origin of the rest.
    weights = buckets.groupBy("id").agg(F.sum("n").alias("weight"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "id"))
    centres = (
        buckets.join(weights, "id").withColumn("rank", rank).filter(F.col("rank") <= CENTRES)
        .select("key", F.col("id").alias("centre"), F.col("weight").alias("centre_weight"))
    )
    path = fresh_folder(spark, "candidate-links")
    (
        buckets.join(centres, "key").join(weights, "id")
        .filter("centre_weight > weight or centre_weight = weight and centre < id")
        .select("id", "centre").distinct().write.parquet(path)
    )
    candidates = spark.read.parquet(path)
    own_class = F.coalesce("component_id", "id").alias("class_id")
    first = bipartite_components(_linked(candidates, texts, threshold), "id", "centre")
    classes = speakers.select(F.col("speaker").alias("id")).join(first, "id", "left").select("id", own_class)
    marks = speakers.select(F.col("speaker").alias("id"), "marks")
    path = fresh_folder(spark, "links-across-classes")
    _across_classes(buckets, classes, marks, texts, threshold).write.parquet(path)
    joined = spark.read.parquet(path)
    joined = joined.union(joined.select("other", "other"))
    joined = bipartite_components(joined, "class_id", "other")
    classes = classes.join(joined, "class_id", "left").select(
        F.col("id").alias("speaker"), F.coalesce("component_id", "class_id").alias("component_id")
    )
    return speakers.select("digest", "speaker", "copies").join(classes, "speaker", "left").select(
        "digest", F.coalesce("component_id", "speaker").alias("group"), "copies"
    )


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_duplicates(
    documents: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return (id, class_id, class_size, kept) for every row.

    Texts are linked when the probability Jaccard similarity of their five-word shingles is
    at least ``threshold``; case and punctuation do not count. A class is everything that
    links connect, named by its smallest id; one row with that id is kept. Texts without
    words are never linked. Ids are integers. Rows that repeat an id, or have none, each count as
    rows of their own; a class in which no row has an id has a null name. Other columns are not read.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    names = None
    if not texts.groupBy("id").count().filter("count > 1 or id is null").isEmpty():
        numbered = _stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
        names = numbered.select(F.col("row").alias("id"), F.col("id").alias("name"))
        texts = numbered.select(F.col("row").alias("id"), "text")
    sketches = _stored(
        texts.mapInArrow(_sketch, "id long, digest binary, bands array<long>, marks binary"), "text-signatures"
    )
    classes = _stored(_classes(sketches, texts, threshold), "text-classes")
    spoken = with_group_facts(
        sketches.filter("digest is not null").select("id", "digest"), classes, "digest", "copies"
    ).select("id", "group")
    members = spoken.unionByName(sketches.filter("digest is null").select("id", F.col("id").alias("group")))
    members = members.join(names, "id") if names else members.withColumn("name", F.col("id"))
    members = _stored(members, "class-members")
    first = F.min(F.struct(F.col("name").isNull(), "name", "id"))
    groups = _stored(
        members.groupBy("group").agg(first.alias("first"), F.count(F.lit(1)).alias("class_size")), "class-sizes"
    )
    return with_group_facts(members, groups, "group", "class_size").select(
        F.col("name").alias(id_col), F.col("first.name").alias("class_id"), "class_size",
        (F.col("id") == F.col("first.id")).alias("kept"),
    )
