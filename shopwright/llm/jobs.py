"""One ``(spark, folder)`` function for each corpus job, over the folder's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.config import fresh_folder, join_path
from shopwright.llm import archive, bpe, chat, clustering, exact_dedup, language, licenses, mixing
from shopwright.llm import near_dedup, token_files, url_filter, vector_search

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
ARCHIVE_DATE = "2026-01-05T00:00:00Z"
URL_RULES = {
    "net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def fit_on_two_thirds(documents: DataFrame) -> language.LanguageModel:
    """Learn languages from the documents that are not held out."""
    return language.fit_languages(documents, ~held_out())


def held_out() -> Column:
    """Whether a document is kept apart for testing, a third of them by a hash of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and its spans of other languages."""
    documents = read_table(spark, folder, "documents")
    found = language.identify_languages(documents, fit_on_two_thirds(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands when all sources are mixed to their target weights."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another one, and which copy stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return digest_round_trip(read_table(spark, folder, "documents"))


def digest_round_trip(documents: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document."""
    return bpe.encode_and_decode(documents, read_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back where each one stands."""
    path = fresh_folder(spark, "token-files")
    documents = read_table(spark, folder, "documents")
    token_files.write_token_files(documents, read_vocabulary(), path, END_OF_DOCUMENT)
    return token_files.read_token_digests(spark, path)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every license text or notice in the documents, with its place and completeness."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and which one stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may enter a text corpus, and the rule that decided."""
    model = url_filter.fit_url_classifier(url_filter.labelled_sites(spark))
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES, model)


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what the formatted texts give back."""
    formatted = chat.format_conversations(turns)
    read = chat.read_turns(F.col("formatted"))
    loss = F.array_join(chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")), "")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.withColumns({"turns": read, "loss": loss}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for every embedding, after ten rounds of exact k-means."""
    return clustering.cluster_vectors(read_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and read back what every record holds."""
    path = fresh_folder(spark, "web-archive")
    archive.write_archive(read_table(spark, folder, "pages"), path, ARCHIVE_DATE)
    return archive.read_payload_facts(spark, path).withColumnRenamed("id", "page_id")
