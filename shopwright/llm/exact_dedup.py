"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed size. A block gets a name, a whole number of
fixed length; two neighbouring names get a name for the pair, and so on, until one name
stands for the whole text. Names are drawn from the contents, so no table of names has
to be joined back to the texts. A separate pass brings all distinct (name, content)
pairs together and proves that no two contents share a name; if any did, all get names
of twice the length. Equal identities therefore mean equal texts, with certainty, and a
few passes are enough: names of 16 bytes do not meet in a corpus of any size, and they
can double only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.config import fresh_folder
from shopwright.llm.groups import with_group_facts

BLOCK_BYTES = 4096
LONGEST_NAME = 32

_PAIRS = "array<struct<name: binary, first: binary, second: binary>>"


def _name_texts(rows: DataFrame, length: int) -> DataFrame:
    """Add ``blocks``, their ``names``, and ``tree``: the text's identity and every pair named."""
    size = BLOCK_BYTES
    name = f"substring(unhex(sha2({{}}, 256)), 1, {length})"
    pair = name.format("concat(X'00', acc.names[2 * i], acc.names[2 * i + 1])")
    fold = f"""aggregate(
        slice(sequence(0, levels), 2, levels),
        named_struct('names', names, 'pairs', cast(array() as {_PAIRS})),
        (acc, level) -> named_struct(
            'names', transform(sequence(0, (size(acc.names) - 1) div 2), i ->
                if(2 * i + 1 < size(acc.names), {pair}, acc.names[2 * i])),
            'pairs', concat(acc.pairs, cast(transform(
                slice(sequence(0, size(acc.names) div 2), 1, size(acc.names) div 2), i ->
                named_struct('name', {pair}, 'first', acc.names[2 * i],
                    'second', acc.names[2 * i + 1])) as {_PAIRS}))),
        acc -> named_struct('identity', acc.names[0], 'pairs', acc.pairs))"""
    return (
        rows.withColumn("count", F.expr(f"greatest(1, ceil(octet_length(body) / {size}D))"))
        .withColumn("levels", F.expr("cast(ceil(log2(count)) as int)"))
        .withColumn(
            "blocks",
            F.expr(f"""transform(sequence(0, cast(count as int) - 1),
                i -> substring(body, i * {size} + 1, {size}))"""),
        )
        .withColumn("names", F.expr(f"transform(blocks, b -> {name.format('b')})"))
        .withColumn("tree", F.expr(fold))
    )


def _names_are_unique(named: DataFrame) -> bool:
    """Whether no two different blocks or pairs, of all texts, have the same name."""
    blocks = named.select(F.explode(F.arrays_zip("names", "blocks")).alias("b")).select(
        F.col("b.names").alias("name"), F.lit(0).alias("kind"), F.col("b.blocks").alias("content")
    )
    pairs = named.filter("levels > 0").select(F.explode("tree.pairs").alias("p")).select(
        "p.name", F.lit(1).alias("kind"),
        F.concat("p.first", "p.second").alias("content"),
    )
    contents = blocks.union(pairs).distinct()
    return contents.groupBy("name").count().filter("count > 1").isEmpty()


def exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", name_bytes: int = 16
) -> DataFrame:
    """Return (id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal when they are identical, unchanged; null counts as the empty text. Of
    equal texts the row with the largest id is kept. Ids should be unique: of repeated
    rows, all that carry the largest id are kept; rows without an id come last. Other columns are not read.
    ``name_bytes`` is the length that names begin with.
    """
    spark = documents.sparkSession
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), body.cast("binary").alias("body"))
    length = name_bytes
    while not _names_are_unique(_name_texts(rows, length)):
        if length == LONGEST_NAME:
            raise RuntimeError("two texts have the same SHA-256")
        length = min(2 * length, LONGEST_NAME)
    path = fresh_folder(spark, "text-identities")
    _name_texts(rows, length).select(
        "id", "tree.identity", F.unhex(F.sha2("body", 256)).alias("sha256")
    ).write.parquet(path)
    identities = spark.read.parquet(path)
    path = fresh_folder(spark, "text-groups")
    identities.groupBy("identity").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ).write.parquet(path)
    return with_group_facts(identities, spark.read.parquet(path), "identity", "group_size").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
