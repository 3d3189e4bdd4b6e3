"""The tree of shared conversation openings, and what each one saves.

A node is a sequence of first turns that at least one conversation begins with. Distinct turns
get whole numbers from a dictionary, so a conversation is a short list of numbers. Distinct
lists are sorted and dealt to shards by ranges; each shard builds a ternary search tree, its
median list first, which keeps the tree balanced however alike the lists are.

Neighbouring shards can share only the nodes along the border between them. A shard knows how
many turns its first and last list have in common with the neighbours, counts a shared node as
new only where it first appears, and marks it by a digest of its path. All figures then simply
add up when the marked nodes are merged.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.config import fresh_folder
from shopwright.llm.groups import with_group_facts

TURNS_PER_SHARD = 500_000
_NO_ID = 2**63 - 1

_NODES = """depth int, path binary, parent_path binary, conv_id long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, ends_sha256 string"""
_ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
_NODES_ARROW = pa.schema([(f.split()[0], _ARROW_TYPES[f.split()[1]]) for f in _NODES.split(",")])


class TernaryTree:
    """Sequences of numbers as nodes with a lower, an equal and a higher child.

    Going to the equal child means one more element; node 0 is the empty sequence.
    """

    def __init__(self):
        self.code, self.lower, self.higher, self.equal = (array("q", [0]) for _ in range(4))
        self.parent, self.depth = array("q", [-1]), array("q", [0])

    def insert(self, sequence: list[int]) -> list[int]:
        """Add a sequence; return its nodes, from the empty sequence to the whole one."""
        nodes, at = [0], 0
        for code in sequence:
            links, owner, child = self.equal, at, self.equal[at]
            while child and self.code[child] != code:
                links, owner = (self.lower, child) if code < self.code[child] else (self.higher, child)
                child = links[owner]
            if not child:
                child = links[owner] = len(self.code)
                for column, value in (
                    (self.code, code), (self.lower, 0), (self.higher, 0), (self.equal, 0),
                    (self.parent, at), (self.depth, self.depth[at] + 1),
                ):
                    column.append(value)
            nodes.append(child)
            at = child
        return nodes


def median_order(count: int) -> Iterator[int]:
    """The numbers below ``count``, every range's middle before its halves."""
    ranges = [(0, count)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def _paths(codes: list[int], depth: int) -> list[bytes]:
    """A digest for each of the first ``depth`` + 1 beginnings of a sequence."""
    running = hashlib.sha256()
    found = [running.digest()]
    for code in codes[:depth]:
        running.update(code.to_bytes(8, "little"))
        found.append(running.copy().digest())
    return found


def shard_nodes(rows: list[dict], shared_before: int, shared_after: int) -> dict[str, list]:
    """The nodes of one shard of distinct sequences, and their figures as far as the shard knows them.

    ``shared_before`` and ``shared_after`` tell how many elements the first and last sequence have in
    common with the neighbouring shards; -1 stands for no neighbour.
    """
    rows = sorted(rows, key=lambda row: row["codes"])
    tree, ends = TernaryTree(), {}
    words, members, first = array("q", [0]), array("q", [0]), array("q", [_NO_ID])
    borders = [[0], [0]]
    for number in median_order(len(rows)):
        row = rows[number]
        nodes = tree.insert(row["codes"])
        for node in range(len(words), len(tree.code)):
            words.append(row["words"][tree.depth[node] - 1])
            members.append(0)
            first.append(_NO_ID)
        members[nodes[-1]], first[nodes[-1]], ends[nodes[-1]] = row["members"], row["first"], row["ends"]
        if number == 0:
            borders[0] = nodes
        if number == len(rows) - 1:
            borders[1] = nodes
    # Nodes that were there in the shard before this one, and digests for all shared ones.
    known = set(borders[0][: shared_before + 1])
    marks = dict(zip(borders[0], _paths(rows[0]["codes"], shared_before), strict=False)) if shared_before >= 0 else {}
    if shared_after >= 0:
        marks |= dict(zip(borders[1], _paths(rows[-1]["codes"], shared_after), strict=False))
    size = len(words)
    children, leaves, saved = (array("q", bytes(8 * size)) for _ in range(3))
    goes_on = shared_after == len(rows[-1]["codes"])  # the next shard has its longer versions
    for node in range(size - 1, -1, -1):  # nodes come after their parents
        if not tree.equal[node] and not (goes_on and node == borders[1][-1]):
            leaves[node] = 1
        new = node not in known
        saved[node] += (members[node] - new) * words[node]
        up = tree.parent[node]
        if up >= 0:
            members[up] += members[node]
            first[up] = min(first[up], first[node])
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    parents = [tree.parent[node] for node in range(size)]
    return dict(zip(_NODES_ARROW.names, [
        list(tree.depth), [marks.get(n) for n in range(size)], [marks.get(p) for p in parents], list(first),
        [None if p < 0 or p in marks else first[p] for p in parents],
        list(members), list(children), list(leaves), list(saved), [ends.get(n) for n in range(size)],
    ], strict=True))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each group, sorted and joined by commas; groups may span batches."""
    key, running = None, hashlib.sha256()
    for batch in batches:
        found = []
        runs = pc.run_end_encode(batch["key"])
        start, ids = 0, batch["conv_id"].to_pylist()
        for end, value in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True):
            text = ",".join(map(str, ids[start:end])).encode()
            if value == key:
                running.update(b"," + text)
            else:
                if key is not None:
                    found.append((key, running.hexdigest()))
                key, running = value, hashlib.sha256(text)
            start = end
        yield _ends_batch(found)
    if key is not None:
        yield _ends_batch([(key, running.hexdigest())])


def _ends_batch(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())], ["key", "ends"]
    )


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, codes, words) of every conversation: its turns' numbers and their word counts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    rows = _stored(turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.sha2(content, 256)).alias("content"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    ), "turns")
    dictionary = _stored(
        rows.groupBy("content").agg(F.count(F.lit(1)).alias("uses")).withColumn("code", F.monotonically_increasing_id()),
        "turn-dictionary",
    )
    numbered = with_group_facts(rows, dictionary, "content", "uses")
    row = F.struct("turn", "content", "code", "words")
    found = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("t"))
    found = found.select("conv_id", F.col("t.code").alias("codes"), F.col("t.words").alias("words"))
    if conversations is not None:
        listed = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = listed.join(rows, "conv_id", "left_anti")
        found = found.unionByName(silent.select(
            "conv_id", F.expr("cast(array() as array<long>) as codes"), F.expr("cast(array() as array<int>) as words")
        ))
    return _stored(found.withColumn("key", F.unhex(F.sha2(F.col("codes").cast("string"), 256))), "turn-sequences")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = TURNS_PER_SHARD) -> DataFrame:
    """Return the nodes of the tree of conversation openings, one row for each.

    ``turns`` holds (conv_id, turn, role, text). Conversations go by ``turn``, null first, repeated
    numbers in an order drawn from their contents; null roles and texts count as empty. Ids that only
    ``conversations`` lists have no turns and belong to the root alone. Rows without a conversation
    id take no part, and other columns are not read. An empty table has no nodes.

    A node's members are the conversations that begin with its turns. Columns: ``conv_id``, the
    smallest member; ``depth``, the number of turns; ``parent_conv_id``, null for the root;
    ``n_convs``, ``n_children`` and ``n_leaves`` (childless nodes below it or itself); ``saved_tokens``, the
    words that need not be processed again when every opening in its subtree is processed once; ``ends_sha256``,
    a digest of the sorted ids of the conversations that end here.

    A conversation's turns are held together as numbers, 20 bytes for each.
    """
    sequences = _sequences(turns, conversations)
    ends = (
        sequences.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
        .mapInArrow(_digest_ends, "key binary, ends string")
    )
    distinct = sequences.groupBy("key").agg(
        F.any_value("codes").alias("codes"), F.any_value("words").alias("words"),
        F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first"),
    )
    total = distinct.agg(F.sum(F.size("codes"))).first()[0] or 0
    shards = _stored(
        distinct.join(ends, "key").drop("key").repartitionByRange(1 + total // shard_turns, "codes")
        .withColumn("shard", F.spark_partition_id()), "sequence-shards",
    )
    # One row for each shard: how many turns it has in common with its neighbours.
    order = Window.orderBy("shard")
    shared = "array_position(zip_with({}, {}, (a, b) -> a <=> b), false) - 1"
    borders = (
        shards.groupBy("shard").agg(F.min("codes").alias("low"), F.max("codes").alias("high"))
        .withColumns({"before": F.lag("high").over(order), "after": F.lead("low").over(order)})
        .select("shard", *(
            F.coalesce(F.expr(shared.format(*pair)), F.lit(-1)).cast("int").alias(name)
            for name, pair in {"shared_before": ("before", "low"), "shared_after": ("high", "after")}.items()
        ))
    )

    def build(shard: pa.Table) -> pa.Table:
        before, after = (shard[n][0].as_py() for n in ("shared_before", "shared_after"))
        rows = shard.select(["codes", "words", "members", "first", "ends"]).to_pylist()
        return pa.table(shard_nodes(rows, before, after), schema=_NODES_ARROW)

    nodes = _stored(
        shards.join(F.broadcast(borders), "shard").groupBy("shard").applyInArrow(build, _NODES), "shard-nodes"
    )
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = _stored(nodes.filter("path is not null").groupBy("path").agg(
        F.any_value("depth").alias("depth"), F.any_value("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in figures),
        F.max("ends_sha256").alias("ends_sha256"),
    ), "border-nodes")
    whole = _stored(nodes.filter("path is null").unionByName(merged), "whole-nodes")
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent"), F.col("n_children").alias("n"))
    below = with_group_facts(whole.filter("parent_path is not null"), parents, "parent_path", "n")
    found = below.withColumn("parent_conv_id", F.col("parent")).select(whole.columns)
    return found.unionByName(whole.filter("parent_path is null")).select(
        "conv_id", "depth", "parent_conv_id", *figures,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
