"""Clickstream reports over the staged events: funnels, paths, visits, audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import (
    bounded_string,
    cast_money,
    money_sum,
    month_start,
    url_path,
    url_query_param,
)
from shopwright.operators.dedup import keep_first
from shopwright.operators.graph import bipartite_components
from shopwright.operators.sessions import sessionize
from shopwright.operators.windows import trailing_distinct_counts

PRODUCT_PREFIX = "/product/"
CART_ADD_PATH = "/cart/add"
SEARCH_PATH = "/search"


def _is(page_type: str):
    return F.col("page_type") == F.lit(page_type)


def session_funnel(stg_clickstream: DataFrame) -> DataFrame:
    """Per session: events per funnel stage, first and last event, furthest stage."""
    sessions = stg_clickstream.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("browse")).alias("browse_events"),
        F.count_if(_is("product_view")).alias("product_views"),
        F.count_if(_is("cart")).alias("cart_events"),
        F.count_if(_is("conversion")).alias("conversion_events"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    furthest = (
        F.when(F.col("conversion_events") > 0, "conversion")
        .when(F.col("cart_events") > 0, "cart")
        .when(F.col("product_views") > 0, "product_view")
        .otherwise("browse")
    )
    return sessions.withColumn("furthest_step", furthest)


def daily_funnel(session_funnel: DataFrame) -> DataFrame:
    """Sessions per start date that viewed, carted, converted or bounced, with step rates."""
    daily = session_funnel.filter(F.col("first_event").isNotNull()).groupBy(
        F.to_date("first_event").alias("session_date")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("product_views") > 0).alias("viewed"),
        F.count_if(F.col("cart_events") > 0).alias("carted"),
        F.count_if(F.col("conversion_events") > 0).alias("converted"),
        F.count_if(F.col("events") == 1).alias("bounces"),
    )
    return daily.withColumn(
        "view_to_cart",
        F.when(F.col("viewed") > 0, F.col("carted").cast("double") / F.col("viewed")),
    ).withColumn(
        "cart_to_conversion",
        F.when(F.col("carted") > 0, F.col("converted").cast("double") / F.col("carted")),
    )


def first_events(stg_clickstream: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows of each session by ``order``, with their position ``rn``.

    ``row_number() <= n`` is planned with a group limit before the shuffle, so a
    session with a huge number of events ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy("session_id").orderBy(*order)
    return (
        stg_clickstream.filter(F.col("session_id").isNotNull())
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= n)
    )


def _converted_sessions(stg_clickstream: DataFrame) -> DataFrame:
    return stg_clickstream.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.max(_is("conversion").cast("int")).cast("boolean").alias("converted")
    )


def top_page_paths(stg_clickstream: DataFrame, steps: int = 3) -> DataFrame:
    """Opening paths (first ``steps`` page types) with sessions, conversions and share."""
    order = [
        F.col("event_timestamp").asc_nulls_last(),
        F.col("event_id").asc_nulls_first(),
        F.col("page_url").asc_nulls_first(),
        F.col("page_type").asc_nulls_first(),
    ]
    heads = first_events(stg_clickstream, steps, order)
    paths = heads.groupBy("session_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rn", "page_type"))), lambda s: s["page_type"]
            ),
            " > ",
        ).alias("path")
    )
    per_session = paths.join(_converted_sessions(stg_clickstream), "session_id")
    counts = per_session.groupBy("path").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("converted")).alias("converted"),
    )
    w_all = Window.partitionBy()
    return counts.withColumn(
        "share", F.col("sessions").cast("double") / F.sum("sessions").over(w_all)
    )


def device_referral_conversion(stg_clickstream: DataFrame) -> DataFrame:
    """Session conversion rate by the device and referrer of the session's first event."""
    order = [
        F.col("event_timestamp").asc_nulls_last(),
        F.col("event_id").asc_nulls_first(),
        F.col("page_url").asc_nulls_first(),
        F.col("device_type").asc_nulls_first(),
        F.col("referral_source").asc_nulls_first(),
    ]
    firsts = first_events(stg_clickstream, 1, order).select(
        "session_id", "device_type", "referral_source"
    )
    per_session = firsts.join(_converted_sessions(stg_clickstream), "session_id")
    agg = per_session.groupBy("device_type", "referral_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("converted")).alias("converted"),
    )
    return agg.withColumn("conversion_rate", F.col("converted").cast("double") / F.col("sessions"))


def page_type_daily_counts(stg_clickstream: DataFrame) -> DataFrame:
    """Events, sessions, customers and anonymous events per day and page type."""
    return stg_clickstream.groupBy("event_date", "page_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_events"),
    )


def daily_active_visitors(stg_clickstream: DataFrame) -> DataFrame:
    """Exact daily active customers and sessions, events and anonymous share."""
    agg = stg_clickstream.filter(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("customer_id").isNull()).alias("__anon"),
    )
    return agg.withColumn(
        "anonymous_share", F.col("__anon").cast("double") / F.col("events")
    ).drop("__anon")


def rolling_active_customers(stg_clickstream: DataFrame) -> DataFrame:
    """Exact daily, 7-day and 30-day distinct signed-in customers on each active day.

    Counted from per-customer coverage intervals (see
    ``operators.windows.trailing_distinct_counts``): no row is copied per window
    day and no task holds more than one customer's active days.
    """
    active = stg_clickstream.select("customer_id", "event_date")
    return trailing_distinct_counts(
        active, "customer_id", "event_date", {"dau": 1, "wau": 7, "mau": 30}
    )


def crawler_sessions(
    stg_clickstream: DataFrame, max_active_days: int = 7, max_daily_events: int = 500
) -> DataFrame:
    """Sessions active on too many days or with too many events on one day."""
    per_day = (
        stg_clickstream.filter(F.col("session_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("session_id", "event_date")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_session = per_day.groupBy("session_id").agg(
        F.sum("__n").cast("long").alias("events"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("__n").cast("long").alias("max_events_per_day"),
    )
    return per_session.filter(
        (F.col("active_days") > max_active_days) | (F.col("max_events_per_day") > max_daily_events)
    )


def sessionize_by_inactivity(stg_clickstream: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of signed-in customers, split after more than ``gap_minutes`` idle."""
    signed_in = stg_clickstream.filter(
        F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    events = keep_first(
        signed_in, ["event_id"], [("event_timestamp", "asc_nulls_first"), ("page_url", "asc_nulls_first")]
    )
    visits = sessionize(
        events, "customer_id", "event_timestamp", gap_seconds=gap_minutes * 60, tiebreak=("event_id",)
    )
    return visits.groupBy("customer_id", "visit_number").agg(
        F.min("event_timestamp").alias("visit_start"),
        F.max("event_timestamp").alias("visit_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("distinct_sessions"),
    )


def identity_graph_components(stg_clickstream: DataFrame) -> DataFrame:
    """Customer ids linked through shared sessions: connected components."""
    edges = stg_clickstream.filter(
        F.col("customer_id").isNotNull() & F.col("session_id").isNotNull()
    ).select("customer_id", "session_id")
    labels = bipartite_components(edges, "customer_id", "session_id")
    sessions = edges.distinct().join(labels, "customer_id").select("component_id", "session_id")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_customers"))
    session_counts = sessions.groupBy("component_id").agg(
        F.count_distinct("session_id").alias("component_sessions")
    )
    return labels.join(sizes, "component_id").join(session_counts, "component_id").select(
        "customer_id", "component_id", "component_customers", "component_sessions"
    )


def product_interactions(stg_clickstream: DataFrame) -> DataFrame:
    """(product_id, session_id, kind) for product-page views and cart adds."""
    path = url_path("page_url")
    views = stg_clickstream.filter(path.startswith(PRODUCT_PREFIX)).select(
        F.substring(path, len(PRODUCT_PREFIX) + 1, 1 << 30).alias("product_id"),
        "session_id",
        "customer_id",
        F.lit("view").alias("kind"),
    )
    query = F.when(
        F.instr("page_url", "?") > 0,
        F.substring("page_url", F.instr("page_url", "?") + 1, 1 << 30),
    )
    adds = (
        stg_clickstream.filter(path == F.lit(CART_ADD_PATH))
        .select(
            F.explode(
                F.regexp_extract_all(F.concat(F.lit("&"), query), F.lit("&item=([^&]*)"), 1)
            ).alias("product_id"),
            "session_id",
            "customer_id",
            F.lit("add").alias("kind"),
        )
    )
    return views.unionByName(adds)


def product_view_to_purchase(stg_clickstream: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per product: sessions that viewed it, sessions that added it, completed orders."""
    touches = product_interactions(stg_clickstream).select(
        "product_id", "session_id", "kind", F.lit(0).alias("__orders")
    )
    orders = fact_orders.filter(
        F.col("product_id").isNotNull() & (F.col("status") == "COMPLETED")
    ).select(
        "product_id",
        F.lit(None).cast("string").alias("session_id"),
        F.lit("order").alias("kind"),
        F.lit(1).alias("__orders"),
    )
    both = touches.unionByName(orders)
    return both.groupBy("product_id").agg(
        F.count_distinct(F.when(F.col("kind") == "view", F.col("session_id"))).alias("view_sessions"),
        F.count_distinct(F.when(F.col("kind") == "add", F.col("session_id"))).alias("add_sessions"),
        F.sum("__orders").cast("long").alias("completed_orders"),
    )


def last_touch_attribution(
    fact_orders: DataFrame, stg_clickstream: DataFrame, hours: int = 24
) -> DataFrame:
    """Credit each order to the customer's latest click in the ``hours`` before it.

    Orders and clicks are merged into one time-ordered stream per (customer, day);
    each click is also copied into the following day's bucket so an order sees
    clicks up to one day back. The latest click at or before each order is carried
    forward with ``last(..., ignorenulls)``; this is an as-of join with no
    order x click pairs, and a very active customer is split across days.
    """
    if hours > 24:
        raise ValueError("the look-back must fit in one day bucket")
    orders = fact_orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()
    ).select(
        "customer_id",
        F.col("order_timestamp").alias("__t"),
        F.lit(1).alias("__kind"),
        "order_id",
        F.lit(None).cast("string").alias("__eid"),
        F.lit(None).cast("string").alias("__url"),
        F.lit(None).cast("string").alias("__ref"),
        F.to_date("order_timestamp").alias("__bucket"),
    )
    clicks = stg_clickstream.filter(
        F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    click_rows = clicks.select(
        "customer_id",
        F.col("event_timestamp").alias("__t"),
        F.lit(0).alias("__kind"),
        F.lit(None).cast("string").alias("order_id"),
        F.col("event_id").alias("__eid"),
        F.col("page_url").alias("__url"),
        F.col("referral_source").alias("__ref"),
        F.explode(
            F.array(F.to_date("event_timestamp"), F.date_add(F.to_date("event_timestamp"), 1))
        ).alias("__bucket"),
    )
    stream = orders.unionByName(click_rows)
    w = Window.partitionBy("customer_id", "__bucket").orderBy(
        "__t", "__kind", F.col("__eid").asc_nulls_first(), F.col("__url").asc_nulls_first(),
        F.col("__ref").asc_nulls_first(),
    ).rowsBetween(Window.unboundedPreceding, 0)
    click = F.when(
        F.col("__kind") == 0, F.struct(F.col("__t").alias("t"), "__eid", "__ref")
    )
    carried = stream.withColumn("__touch", F.last(click, ignorenulls=True).over(w)).filter(
        F.col("__kind") == 1
    )
    window_start = F.col("__t") - F.make_dt_interval(F.lit(0), F.lit(hours))
    in_range = F.col("__touch.t") >= window_start
    return carried.select(
        "order_id",
        "customer_id",
        F.col("__t").alias("order_timestamp"),
        F.when(in_range, F.col("__touch.__eid")).alias("touch_event_id"),
        F.when(in_range, F.col("__touch.t")).alias("touch_time"),
        F.when(in_range, F.col("__touch.__ref")).alias("referral_source"),
        F.coalesce(in_range, F.lit(False)).alias("attributed"),
    )


def session_duration_profile(stg_clickstream: DataFrame) -> DataFrame:
    """Session length and depth by start day and first device, crawlers excluded.

    Sessions as in the funnel, dated by their first event; a session's device is
    that of its first row. Sessions flagged by ``crawler_sessions`` are left out.
    """
    funnel = session_funnel(stg_clickstream).filter(F.col("first_event").isNotNull())
    order = [F.col("event_timestamp").asc_nulls_last(), F.col("event_id").asc_nulls_first(),
             F.col("page_url").asc_nulls_first(), F.col("device_type").asc_nulls_first()]
    device = first_events(stg_clickstream, 1, order).select("session_id", "device_type")
    human = funnel.join(crawler_sessions(stg_clickstream).select("session_id"), "session_id", "left_anti")
    sessions = human.join(device, "session_id").withColumn(
        "__seconds",
        (F.unix_micros(F.col("last_event").cast("timestamp"))
         - F.unix_micros(F.col("first_event").cast("timestamp"))) / F.lit(1_000_000.0),
    )
    return sessions.groupBy(F.to_date("first_event").alias("session_date"), "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("__seconds").cast("double")).alias("mean_seconds"),
        F.max("__seconds").alias("max_seconds"),
        F.avg(F.col("events").cast("double")).alias("mean_events"),
    )


def search_terms_daily(stg_clickstream: DataFrame) -> DataFrame:
    """Per day and search term: searches, searching sessions, and how many of those
    sessions reached checkout at any point.

    A search is a row whose URL path is '/search' with a non-empty ``q`` parameter;
    the term is the decoded parameter ('+' read as a space), trimmed and lower-cased.
    Malformed escapes give no term.
    """
    raw = url_query_param("page_url", "q")
    term = F.lower(F.trim(F.try_url_decode(F.regexp_replace(raw, r"\+", "%20"))))
    searches = stg_clickstream.filter(
        F.col("event_date").isNotNull() & (url_path("page_url") == F.lit(SEARCH_PATH))
    ).select("event_date", "session_id", term.alias("term")).filter(
        F.col("term").isNotNull() & (F.col("term") != "")
    )
    converted = _converted_sessions(stg_clickstream).filter("converted").select("session_id")
    flagged = searches.join(converted.withColumn("__conv", F.lit(True)), "session_id", "left")
    return flagged.groupBy("event_date", "term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("__conv"), F.col("session_id"))).alias("converted_sessions"),
    )


def cart_abandonment_daily(stg_clickstream: DataFrame) -> DataFrame:
    """Per session start day and first device: sessions that reached the cart, those
    that left without a conversion, the abandonment rate, and the distinct products
    added to the cart in abandoned sessions."""
    funnel = session_funnel(stg_clickstream).filter(
        F.col("first_event").isNotNull() & (F.col("cart_events") > 0)
    )
    order = [F.col("event_timestamp").asc_nulls_last(), F.col("event_id").asc_nulls_first(),
             F.col("page_url").asc_nulls_first(), F.col("device_type").asc_nulls_first()]
    device = first_events(stg_clickstream, 1, order).select("session_id", "device_type")
    carted = funnel.join(device, "session_id").select(
        "session_id", "device_type", F.to_date("first_event").alias("session_date"),
        (F.col("conversion_events") == 0).alias("__abandoned"),
    )
    adds = product_interactions(stg_clickstream).filter(F.col("kind") == "add").select("session_id", "product_id")
    abandoned_adds = carted.filter("__abandoned").join(adds, "session_id").groupBy(
        "session_date", "device_type").agg(F.count_distinct("product_id").alias("added_products"))
    counts = carted.groupBy("session_date", "device_type").agg(
        F.count(F.lit(1)).alias("carted_sessions"),
        F.count_if("__abandoned").alias("abandoned_sessions"),
    )
    keys = ["session_date", "device_type"]
    cond = [counts[k].eqNullSafe(abandoned_adds[k]) for k in keys]
    joined = counts.join(abandoned_adds, cond[0] & cond[1], "left").select(
        *[counts[k] for k in keys], "carted_sessions", "abandoned_sessions",
        F.coalesce(abandoned_adds["added_products"], F.lit(0)).alias("added_products"),
    )
    return joined.withColumn(
        "abandonment_rate", F.col("abandoned_sessions").cast("double") / F.col("carted_sessions")
    )


def referral_revenue_attribution(order_states: DataFrame, stg_clickstream: DataFrame) -> DataFrame:
    """Completed orders and revenue per month and referral source of the last touch.

    Every completed order counts once; those without a touch in the day before them
    form rows of their own.
    """
    orders = order_states.filter(F.col("status") == "COMPLETED").select(
        "order_id", bounded_string("customer_id", 64).alias("customer_id"), "order_timestamp",
        "order_date", cast_money("total_amount").alias("amount"),
    )
    touches = last_touch_attribution(orders, stg_clickstream).select(
        "order_id", "attributed", "referral_source"
    )
    return orders.join(touches, "order_id", "left").groupBy(
        month_start("order_date").alias("order_month"),
        F.coalesce("attributed", F.lit(False)).alias("attributed"),
        "referral_source",
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(money_sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
