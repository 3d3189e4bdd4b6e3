"""URL filtering: fixed host and path rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs. Rules and scores are plain Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAMS = (3, 4, 5)
FEATURES = 1 << 18

#: Words of invented site names; a labelled site is named by two words of its kind, or by one.
BLOCKED_WORDS = """
casino bets pills poker slots viagra loans porn spam ads lottery replica torrents meds
cheap free win buy fast best track farm click banner
""".split()
ALLOWED_WORDS = """
library museum garden weather history science school travel theatre river mountain music recipes
books botany transport parliament hospital essay then tion there other nation
""".split()
#: Common English letter groups; three of them name a site about which nothing is known.
SYLLABLES = "th er in on re an he ed es st tion ing nt at or ble ha nd sh thth".split()
#: Paths of such pages, most of which say nothing about their site.
BLOCKED_PATHS = "/en/3413.html /de/27/ /fr/812 / /slots/bonus".split()
ALLOWED_PATHS = "/en/1291.html /de/64/ /fr/507 / /articles/rivers".split()
SITE_FORMS = "{}.example www.{}.example.com m.{}.example.org blog.{}.example.com {}.example.org".split()


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _grams(host: Column, path: Column) -> Column:
    """All character n-grams of host and path, each marked with where it stands."""

    def of(text: Column, mark: str) -> list[Column]:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        return [
            F.transform(
                F.filter(F.sequence(F.lit(1), F.char_length(framed)), lambda i, n=n: i + n - 1 <= F.char_length(framed)),
                lambda i, n=n: F.concat(F.lit(mark), F.substr(framed, i, F.lit(n))),
            )
            for n in NGRAMS
        ]

    return F.concat(*of(host, "h"), *of(path, "p"))


def fit_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit on (host, path, blocked double); meant for a small table."""
    rows = labelled.select(_grams(F.col("host"), F.col("path")).alias("grams"), "blocked")
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(labelCol="blocked", regParam=0.001, maxIter=50)
    return Pipeline(stages=[hashing, model]).fit(rows)


def labelled_sites(spark: SparkSession) -> DataFrame:
    """The built-in labelled table of under two thousand pages, as (host, path, blocked)."""
    rows = []
    for words, paths, blocked in ((BLOCKED_WORDS, BLOCKED_PATHS, 1.0), (ALLOWED_WORDS, ALLOWED_PATHS, 0.0)):
        names = [a if a == b else f"{a}-{b}" for a in words for b in words]
        names += words * 4  # single words, in each form
        if not blocked:
            names += [a + b + c for a in SYLLABLES[::2] for b in SYLLABLES[::3] for c in SYLLABLES]
        for i, name in enumerate(names):
            rows.append((SITE_FORMS[i % 5].format(name), paths[i // 5 % 5], blocked))
    return spark.createDataFrame(rows, "host string, path string, blocked double").coalesce(1)


def judge_urls(
    pages: DataFrame, rules: dict[str, str], model: PipelineModel,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """Return (id, host, path, rule, verdict, score) for every row.

    ``rules`` maps a host and the start of a path, such as ``example.org/en/``, to
    ``allow`` or ``block``. A rule holds for its host and all subdomains; the longest that
    fits decides, and where none does, the classifier. ``score`` is the classifier's
    probability of a block. Repeated rows are judged alike; other columns are not read.
    """
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))

    def fits(rule: str) -> Column:
        site, start = rule.split("/", 1)
        return F.concat(F.lit("."), F.col("host")).endswith(f".{site}") & F.col("path").startswith(f"/{start}")

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    rule = F.coalesce(*[F.when(fits(r), r) for r in ordered], F.lit(None).cast("string"))
    verdict = F.coalesce(
        *[F.when(F.col("rule") == r, rules[r]) for r in ordered],
        F.when(F.col("prediction") == 1, "block").otherwise("allow"),
    )
    scored = model.transform(rows.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    return scored.withColumn("rule", rule).select(
        id_col, "host", "path", "rule", verdict.alias("verdict"),
        vector_to_array("probability")[1].alias("score"),
    )
