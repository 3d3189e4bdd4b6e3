"""Sales reports over the staged orders, the order fact and the daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import completed_sum, money_sum, month_start
from shopwright.operators.joins import lookup_join


def _completed():
    return F.col("status") == F.lit("COMPLETED")


def _one_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("__one", F.lit(1))


def category_daily_revenue_rank(stg_orders: DataFrame) -> DataFrame:
    """Categories ranked by completed revenue within each day (dense rank)."""
    daily = stg_orders.filter(F.col("order_date").isNotNull()).groupBy(
        "order_date", "product_category"
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        completed_sum("total_amount").alias("revenue"),
    )
    w = Window.partitionBy("order_date").orderBy(F.col("revenue").desc_nulls_last())
    return daily.withColumn("revenue_rank", F.dense_rank().over(w).cast("int"))


def product_daily_sales(stg_orders: DataFrame) -> DataFrame:
    """Orders of any status, completed units and completed revenue per product and day."""
    return stg_orders.filter(
        F.col("order_date").isNotNull() & F.col("product_id").isNotNull()
    ).groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(_completed(), F.col("quantity"))), F.lit(0))
        .cast("long").alias("completed_units"),
        completed_sum("total_amount").alias("completed_revenue"),
    )


def top_products_by_category(stg_orders: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products of each category by completed revenue, ties by product id."""
    per_product = stg_orders.filter(_completed() & F.col("product_id").isNotNull()).groupBy(
        "product_category", "product_id"
    ).agg(
        money_sum("total_amount").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )
    w = Window.partitionBy("product_category").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        per_product.withColumn("product_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("product_rank") <= top)
        .select("product_category", "product_rank", "product_id", "revenue", "units")
    )


def top_customers_by_spend(fact_orders: DataFrame, top: int = 100) -> DataFrame:
    """Customers with completed-spend rank <= ``top``; ties at the cut all kept.

    The cut value is found with a distributed top-k (each partition keeps its best
    ``top`` rows), then only customers at or above it are ranked, so no single task
    ever sorts all customers.
    """
    per_customer = fact_orders.filter(_completed() & F.col("customer_id").isNotNull()).groupBy(
        "customer_id"
    ).agg(
        money_sum("total_amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    ranked = per_customer.filter(F.col("revenue").isNotNull())
    cut = ranked.orderBy(F.col("revenue").desc()).limit(top).agg(F.min("revenue").alias("__cut"))
    kept = _one_row_key(ranked).join(F.broadcast(_one_row_key(cut)), "__one").filter(
        F.col("revenue") >= F.col("__cut")
    )
    w = Window.orderBy(F.col("revenue").desc())
    return kept.withColumn("spend_rank", F.rank().over(w).cast("int")).select(
        "customer_id", "revenue", "orders", "spend_rank"
    )


def status_mix_daily(stg_orders: DataFrame) -> DataFrame:
    """Orders and amount per day and staged status (NULLs are groups)."""
    return stg_orders.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("amount")
    )


def monthly_category_rollup(stg_orders: DataFrame) -> DataFrame:
    """Month x category GMV with month subtotals and a grand total (ROLLUP)."""
    dated = stg_orders.filter(F.col("order_date").isNotNull()).withColumn(
        "order_month", month_start("order_date")
    )
    rolled = dated.rollup("order_month", "product_category").agg(
        F.grouping_id().alias("__level"),
        F.count_distinct("order_id").alias("orders"),
        money_sum("total_amount").alias("gmv"),
        completed_sum("total_amount").alias("completed_revenue"),
    )
    level = (
        F.when(F.col("__level") == 0, "month_category")
        .when(F.col("__level") == 1, "month")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "order_month", "product_category", "orders", "gmv",
        "completed_revenue",
    )


def calendar_rolling_gmv(daily_metrics: DataFrame) -> DataFrame:
    """GMV over the trailing 7 and 28 calendar days of each order date."""
    days = daily_metrics.filter(F.col("order_date").isNotNull()).select(
        "order_date", "daily_gmv", F.unix_date("order_date").alias("__day")
    )
    w = Window.orderBy("__day")
    return days.select(
        "order_date",
        "daily_gmv",
        F.sum("daily_gmv").over(w.rangeBetween(-6, 0)).cast("decimal(20,2)").alias("gmv_7d"),
        F.sum("daily_gmv").over(w.rangeBetween(-27, 0)).cast("decimal(20,2)").alias("gmv_28d"),
    )


def hourly_order_profile(fact_orders: DataFrame) -> DataFrame:
    """Orders, GMV and distinct days by weekday (1 = Monday) and hour."""
    timed = fact_orders.filter(F.col("order_timestamp").isNotNull())
    return timed.groupBy(
        (F.weekday("order_timestamp") + 1).cast("int").alias("weekday"),
        F.hour("order_timestamp").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("total_amount").alias("gmv"),
        F.count_distinct("order_date").alias("days"),
    )


def refund_cancel_rates(stg_orders: DataFrame) -> DataFrame:
    """Share of cancelled and refunded orders per month and category."""
    dated = stg_orders.filter(F.col("order_date").isNotNull())
    agg = dated.groupBy(
        month_start("order_date").alias("order_month"), "product_category"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        F.count_if(F.col("status") == "REFUNDED").alias("refunded"),
    )
    return agg.withColumn(
        "cancel_rate", F.col("cancelled").cast("double") / F.col("orders")
    ).withColumn("refund_rate", F.col("refunded").cast("double") / F.col("orders"))


def copurchase_pairs(fact_orders: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Pairs of products bought by one customer on one day, in >= ``min_baskets`` baskets.

    A pair can reach the threshold only if each product alone is in that many
    baskets, so products below it are pruned before pairing (exact). Basket items
    are deduplicated first; pairs are counted with map-side partial aggregation.
    """
    items = (
        fact_orders.filter(
            _completed()
            & F.col("customer_id").isNotNull()
            & F.col("order_date").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .select("customer_id", "order_date", "product_id")
        .distinct()
    )
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__baskets"))
    frequent = support.filter(F.col("__baskets") >= min_baskets).select("product_id")
    kept = items.join(frequent, "product_id", "left_semi")
    a = kept.select("customer_id", "order_date", F.col("product_id").alias("product_a"))
    b = kept.select("customer_id", "order_date", F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["customer_id", "order_date"]).filter(
        F.col("product_a") < F.col("product_b")
    )
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def customer_cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Monthly retention of cohorts defined by the month of a customer's first order.

    Orders collapse to distinct (customer, month) first, so the per-customer
    window holds at most one row per month, however many orders a customer has.
    """
    months = (
        fact_orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("order_month"))
        .distinct()
    )
    w = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_month", F.min("order_month").over(w)).withColumn(
        "month_offset", F.months_between("order_month", "cohort_month").cast("int")
    )
    active = with_cohort.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = active.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers").cast("double") / F.col("cohort_size")).alias("retention"),
    )


def repeat_buyer_daily(fact_orders: DataFrame) -> DataFrame:
    """Per day: buyers, first-time buyers, repeat buyers and the repeat share."""
    days = (
        fact_orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    w = Window.partitionBy("customer_id")
    flagged = days.withColumn("__first", F.min("order_date").over(w))
    agg = flagged.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("__first") == F.col("order_date")).alias("new_buyers"),
    )
    return agg.select(
        "order_date",
        "buyers",
        "new_buyers",
        (F.col("buyers") - F.col("new_buyers")).alias("repeat_buyers"),
        ((F.col("buyers") - F.col("new_buyers")).cast("double") / F.col("buyers")).alias(
            "repeat_share"
        ),
    )


def customer_rfm(fact_orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of buyers, as of the last order date."""
    done = fact_orders.filter(
        _completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    per_customer = done.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum("total_amount").alias("monetary"),
    )
    as_of = per_customer.agg(F.max("last_order_date").alias("__as_of"))
    joined = _one_row_key(per_customer).join(F.broadcast(_one_row_key(as_of)), "__one")
    return joined.select(
        "customer_id",
        "last_order_date",
        F.datediff("__as_of", "last_order_date").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def product_price_history(stg_orders: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Prices each product sold at and when, beside its single catalog price."""
    sold = stg_orders.filter(
        F.col("product_id").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("order_timestamp").isNotNull()
    ).groupBy("product_id", "unit_price").agg(
        F.min("order_timestamp").alias("first_sold"),
        F.max("order_timestamp").alias("last_sold"),
        F.count(F.lit(1)).alias("orders"),
    )
    catalog = product_catalog.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("__rows"), F.first("base_price").alias("__price")
    ).select(
        "product_id",
        F.when(F.col("__rows") == 1, F.col("__price")).alias("catalog_price"),
    )
    return lookup_join(sold, catalog, "product_id").select(
        "product_id", "unit_price", "first_sold", "last_sold", "orders", "catalog_price"
    )


def daily_gmv_anomalies(daily_metrics: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose GMV is >= ``threshold`` standard deviations from the previous ``lookback`` order days."""
    days = daily_metrics.filter(
        F.col("order_date").isNotNull() & F.col("daily_gmv").isNotNull()
    ).select("order_date", F.col("daily_gmv").cast("double").alias("daily_gmv"))
    w = Window.orderBy("order_date").rowsBetween(-lookback, -1)
    stats = days.select(
        "order_date",
        "daily_gmv",
        F.count("daily_gmv").over(w).alias("__n"),
        F.avg("daily_gmv").over(w).alias("mean_28"),
        F.stddev_pop("daily_gmv").over(w).alias("std_28"),
    )
    scored = stats.filter((F.col("__n") == lookback) & (F.col("std_28") > 0)).withColumn(
        "z", (F.col("daily_gmv") - F.col("mean_28")) / F.col("std_28")
    )
    return scored.filter(F.abs("z") >= threshold).select(
        "order_date", "daily_gmv", "mean_28", "std_28", "z"
    )


def revenue_at_order_time(enriched_fact: DataFrame, attribute: str) -> DataFrame:
    """Monthly revenue by the customer attribute in force when each order was placed."""
    dated = enriched_fact.filter(F.col("order_date").isNotNull())
    return dated.groupBy(month_start("order_date").alias("order_month"), attribute).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum("total_amount").alias("gmv"),
        completed_sum("total_amount").alias("completed_revenue"),
    )


def basket_size_daily(latest_orders: DataFrame) -> DataFrame:
    """Per order day: completed baskets (one customer's orders of the day), their
    mean and largest item count and their mean amount."""
    baskets = latest_orders.filter(
        _completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).groupBy("order_date", "customer_id").agg(
        F.count(F.lit(1)).alias("__items"),
        F.sum("total_amount").alias("__amount"),
    )
    return baskets.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.avg(F.col("__items").cast("double")).alias("mean_items"),
        F.max("__items").alias("max_items"),
        F.avg(F.col("__amount").cast("double")).alias("mean_amount"),
    )


def customer_lifetime_value(latest_orders: DataFrame) -> DataFrame:
    """Per customer: first order day and month, active months, completed revenue to
    date and completed revenue per active month."""
    dated = latest_orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_customer = dated.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct(month_start("order_date")).alias("active_months"),
        completed_sum("total_amount").alias("completed_revenue"),
    )
    return per_customer.select(
        "customer_id",
        month_start("first_order_date").alias("cohort_month"),
        "first_order_date",
        "last_order_date",
        "active_months",
        "completed_revenue",
        (F.col("completed_revenue").cast("double") / F.col("active_months")).alias("revenue_per_active_month"),
    )


def catalog_price_drift(
    stg_orders: DataFrame, product_catalog: DataFrame, recent_days: int = 30, tolerance: float = 0.1
) -> DataFrame:
    """Products sold in the last ``recent_days`` of order days whose mean sold unit
    price differs from the single catalog price by more than ``tolerance``.

    Products listed more than once, or without a price, have no catalog price and
    are not flagged.
    """
    sold = stg_orders.filter(
        F.col("product_id").isNotNull() & F.col("order_date").isNotNull() & F.col("unit_price").isNotNull()
    )
    last_day = sold.agg(F.max("order_date").alias("__last"))
    recent = _one_row_key(sold).join(F.broadcast(_one_row_key(last_day)), "__one").filter(
        F.col("order_date") > F.date_sub("__last", recent_days)
    )
    per_product = recent.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("recent_orders"),
        F.avg(F.col("unit_price").cast("double")).alias("recent_mean_price"),
    )
    catalog = product_catalog.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("__rows"), F.first("base_price").alias("__price")
    ).select("product_id", F.when(F.col("__rows") == 1, F.col("__price")).alias("catalog_price"))
    joined = lookup_join(per_product, catalog, "product_id")
    drift = F.col("recent_mean_price") - F.col("catalog_price")
    ratio = F.when(F.col("catalog_price") != 0, drift / F.col("catalog_price"))
    return joined.select(
        "product_id", "recent_orders", "recent_mean_price", "catalog_price",
        drift.alias("drift"), ratio.alias("drift_ratio"),
        F.coalesce(F.abs(ratio) > F.lit(tolerance), F.lit(False)).alias("stale_price"),
    )


def repeat_purchase_interval(order_states: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Days between a customer's consecutive purchases in a category, as a distribution.

    A purchase is a day with completed orders in the category. A product listed under
    several categories counts in each; one that is not listed counts under NULL.
    """
    orders = order_states.filter(
        _completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("customer_id", "product_id", "order_date")
    categories = product_catalog.filter(F.col("product_id").isNotNull()).select(
        "product_id", F.col("category").alias("product_category")
    ).distinct()
    purchases = lookup_join(orders, categories, "product_id").select(
        "product_category", "customer_id", "order_date"
    ).distinct()
    following = F.lead("order_date").over(
        Window.partitionBy("product_category", "customer_id").orderBy("order_date")
    )
    counts = (
        purchases.withColumn("days_between", F.date_diff(following, "order_date"))
        .filter(F.col("days_between").isNotNull())
        .groupBy("product_category", "days_between")
        .agg(F.count(F.lit(1)).alias("intervals"), F.count_distinct("customer_id").alias("customers"))
    )
    category = Window.partitionBy("product_category")
    upto = F.sum("intervals").over(category.orderBy("days_between"))
    return counts.withColumn(
        "cumulative_share", upto.cast("double") / F.sum("intervals").over(category)
    )
