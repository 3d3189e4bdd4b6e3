"""From raw documents to token ids: the stages of a language-model training corpus.

Every stage takes ``(spark, documents, folder)`` and works on all documents that the one
before it kept. All but the last return the columns of the documents table. Rows that
repeat a ``doc_id`` with another text, or have none, are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.config import fresh_folder, join_path
from shopwright.llm import bpe, exact_dedup, jobs, language, mixing, near_dedup

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _kept(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose verdict says ``kept``."""
    kept = verdicts.filter("kept").select(F.col("doc_id").alias("kept_id"))
    return documents.select(COLUMNS).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def identify_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Set every document's language; documents without any letters go."""
    model = jobs.fit_on_two_thirds(documents)
    # A language belongs to a text, and ids may be repeated or missing.
    keyed = documents.withColumn("key", F.concat_ws(":", F.col("doc_id").cast("string"), F.sha2("text", 256)))
    found = language.identify_languages(keyed, model, "key").filter(F.col("lang_pred") != language.UNKNOWN)
    found = found.select("key", F.col("lang_pred").alias("found")).dropDuplicates(["key"])
    return keyed.join(found, "key").withColumn("lang", F.col("found")).select(COLUMNS)


def drop_exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text; one delivered twice under its ``doc_id`` stays once."""
    return _kept(documents, exact_dedup.exact_duplicates(documents)).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return _kept(documents, near_dedup.near_duplicates(documents))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that has every source in its target proportion."""
    order = ["slot", "place", "doc_id"]
    places = mixing.mix_sources(documents).groupBy(F.col("doc_id").alias("of"))
    first = places.agg(F.min(F.struct("slot", "place")).alias("first")).select("of", "first.*")
    placed = documents.select(COLUMNS).join(first, F.col("doc_id").eqNullSafe(F.col("of")))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select(COLUMNS)


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to.

    ``documents`` are read from files, which hold them in the order of the mix. Spark reads large
    tables in another order, so each document comes with its ``part``, the number of its file, and
    its ``row`` there: sorted by these, the corpus is mixed.
    """
    file = F.regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1)
    at = F.struct("doc_id", file.try_cast("int").alias("part"), F.col("_metadata.row_index").alias("row"))
    coded = bpe.encode_and_decode(documents.select(at.alias("at"), "text"), jobs.read_vocabulary(), "at")
    return coded.select(
        "at.*", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written before the next one reads."""
    documents = jobs.read_table(spark, folder, "documents")
    root = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        path = join_path(root, name)
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
