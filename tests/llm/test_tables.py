"""Operators on vectors, pages and conversations."""

import os

import numpy as np
from pyspark.sql import functions as F

from shopwright.llm import chat, jobs, url_filter, vector_search


def test_nearest_vectors_against_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(600, 16)).astype(np.float32)
    vectors[100:140] = vectors[7]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [1.0]), (604, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0, k=5).toPandas()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        nearness = (unit @ unit[query]).round(6)
        nearness[query] = -2
        wanted = np.lexsort((np.arange(600), -nearness))[:5]
        own = found[found.query_id == query].sort_values("rank")
        assert len(own) == 5
        hits += len(set(wanted) & set(own.vec_id))
    assert hits >= 0.9 * 60
    few = vector_search.nearest_vectors(table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_url_rules_and_classifier(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.NET/en/x?q#f", "http://notexample.net", "http://u.org/fr/", "https://x.test/a?b",
            "http://www.casino-bets.example.com/en/1.html", "http://garden-museum.example.com/en/1.html"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.fit_url_classifier(url_filter.labelled_sites(spark))
    found = [tuple(r)[1:5] for r in url_filter.judge_urls(pages, jobs.URL_RULES, model).orderBy("page_id").collect()]
    assert [f[:2] for f in found[:3]] == [("", "")] * 3
    assert found[3] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[4][:3] == ("notexample.net", "", None)
    assert found[5] == ("u.org", "/fr/", "org/fr/", "allow")
    assert [f[3] for f in found[7:]] == ["block", "allow"]


def test_conversations_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [
        (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"),
        (2, 0, "a: b", "#### ##\n### User: \\\\"), (2, 1, None, None), (2, 2, "User", "\n"),
        (2, 3, "assistant", "a</turn"), (2, 4, "assistant", "> ####\\h\\"), (2, 5, "assistant", ""), (2, 5, "assistant", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("t", F.lit(1))
    formatted = chat.format_conversations(table)
    read = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for row in read.collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.loss == [t for r, t in own if r == "assistant"]
    two = formatted.filter("conv_id = 2").first().formatted
    assert two.count("### Assistant: ") == 1  # neighbouring turns of one role share a header
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_held_out_languages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = jobs.document_languages(spark, folder).join(jobs.read_table(spark, folder, "documents"), "doc_id")
    assert found.filter("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98
