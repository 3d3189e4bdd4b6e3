"""Reports that follow a visitor from one event of a session to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import url_path
from shopwright.operators.dedup import keep_first
from shopwright.operators.sessions import with_next

SEARCH_PREFIX = "/search?q="
PRODUCT_PREFIX = "/product/"


def sign_in_stitching(stg_clickstream: DataFrame) -> DataFrame:
    """Every click with the customer it belongs to, also where it came before the sign-in.

    A click without a customer goes to the first one who signs in at or after it in its session, else
    to the last one seen before it; of several at the same time, to the smallest id.

    Signed-in moments are looked up within the hour, then among the session's later hours, so
    a session that never ends is spread over its hours.
    """
    moments = (
        stg_clickstream.filter("session_id is not null and event_timestamp is not null")
        .groupBy("session_id", "event_timestamp")
        .agg(F.min("customer_id").alias("customer"), F.max(F.col("customer_id").isNull()).alias("anonymous"))
        .withColumn("hour", F.date_trunc("hour", "event_timestamp"))
    )
    signed_in = F.when(F.col("customer").isNotNull(), F.struct("event_timestamp", "customer"))
    hours = moments.groupBy("session_id", "hour").agg(F.min(signed_in).alias("first"), F.max(signed_in).alias("last"))
    later_hours = Window.partitionBy("session_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    known = hours.select(
        "session_id", "hour",
        F.min("first").over(later_hours).alias("later"),
        F.max("last").over(Window.partitionBy("session_id")).alias("last"),
    ).filter("last is not null")
    from_here = Window.partitionBy("session_id", "hour").orderBy(F.desc("event_timestamp"))
    owners = (
        moments.withColumn("next", F.min(signed_in).over(from_here))
        .filter("anonymous")
        .join(known, ["session_id", "hour"])
        .select("session_id", "event_timestamp", F.coalesce("next", "later", "last")["customer"].alias("owner"))
    )
    return stg_clickstream.join(owners, ["session_id", "event_timestamp"], "left").select(
        "event_id", "session_id", "customer_id",
        F.coalesce("customer_id", "owner").alias("resolved_customer_id"),
        "page_type", "event_timestamp",
    )


def search_click_through(silver_clickstream: DataFrame) -> DataFrame:
    """Per search phrase, the products that visitors opened as their next step, and how often.

    Searches that led to no product form the phrase's row without one, so the clicks of a phrase add
    up to its searches. Phrases are decoded, trimmed and lower-cased.
    """
    events = keep_first(silver_clickstream.filter("event_id is not null"), ["event_id"], [("batch_date", "asc")])
    visits = events.filter("session_id is not null and event_timestamp is not null").select(
        "session_id", "event_timestamp", "event_id", "url"
    )
    text = F.substring_index(F.substring("url", len(SEARCH_PREFIX) + 1, 1 << 30), "&", 1)
    term = F.lower(F.trim(F.try_url_decode(F.regexp_replace(text, r"\+", "%20"))))
    opened = url_path("next_url")
    product = F.when(
        opened.startswith(PRODUCT_PREFIX) & (F.length(opened) > len(PRODUCT_PREFIX)),
        F.substring(opened, len(PRODUCT_PREFIX) + 1, 1 << 30),
    )
    searches = (
        with_next(visits, "session_id", "event_timestamp", "event_id", "url")
        .filter(F.col("url").startswith(SEARCH_PREFIX))
        .select(term.alias("term"), product.alias("product_id"))
        .filter("term <> ''")
    )
    clicks = searches.groupBy("term", "product_id").agg(F.count(F.lit(1)).alias("clicks"))
    return clicks.withColumn("searches", F.sum("clicks").over(Window.partitionBy("term")))
