"""Jobs that return the quality, monitoring, sales, customer and clickstream reports.

Each takes a Spark session and the folder of the raw tables, builds the models it
needs lazily, and returns the report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.config import fresh_folder
from shopwright.plans import backlog, catalog, checks, clicks, customers, incremental, journeys, monitoring, restatements, sales
from shopwright.plans.lake import RetailLake
from shopwright.sources.files import read_table, write_table


def _lake(spark: SparkSession, folder: str) -> RetailLake:
    return RetailLake.from_folder(spark, folder)


# data quality
def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 26 declared checks with failures and verdicts."""
    return checks.quality_report(checks.checked_models(_lake(spark, folder).with_stored_staging()))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_key_report(checks.checked_models(_lake(spark, folder).with_stored_staging()))


def metric_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures that a later drop changed after they had been published."""
    return restatements.metric_restatements(_lake(spark, folder).silver_orders)


def invalid_status_values(spark: SparkSession, folder: str) -> DataFrame:
    return checks.invalid_status_values(_lake(spark, folder).stg_orders)


def nonpositive_amount_orders(spark: SparkSession, folder: str) -> DataFrame:
    return checks.nonpositive_amount_orders(_lake(spark, folder).order_rows)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return checks.orphan_references(lake.fact_orders, lake.dim_customers, lake.source.product_catalog)


def catalog_duplicate_products(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return checks.catalog_duplicate_products(lake.source.product_catalog, lake.cleansed_orders)


# monitoring of the drops
def timestamp_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.timestamp_parse_failures(_lake(spark, folder).raw_tables())


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.late_arrival_report(_lake(spark, folder).raw_tables())


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.duplicate_delivery_report(_lake(spark, folder).raw_tables())


def amount_mismatch_orders(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.amount_mismatch_orders(_lake(spark, folder).source.raw_orders)


def unknown_member_orders(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return monitoring.unknown_member_orders(lake.fact_orders, lake.dim_customers)


# sales
def category_daily_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_daily_revenue_rank(_lake(spark, folder).stg_orders)


def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_daily_sales(_lake(spark, folder).stg_orders)


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products_by_category(_lake(spark, folder).stg_orders)


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_customers_by_spend(_lake(spark, folder).order_rows)


def status_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sales.status_mix_daily(_lake(spark, folder).stg_orders)


def monthly_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_category_rollup(_lake(spark, folder).stg_orders)


def calendar_rolling_gmv(spark: SparkSession, folder: str) -> DataFrame:
    return sales.calendar_rolling_gmv(_lake(spark, folder).fct_daily_metrics)


def hourly_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sales.hourly_order_profile(_lake(spark, folder).order_rows)


def refund_cancel_rates(spark: SparkSession, folder: str) -> DataFrame:
    return sales.refund_cancel_rates(_lake(spark, folder).stg_orders)


def copurchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sales.copurchase_pairs(_lake(spark, folder).order_rows)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_cohort_retention(_lake(spark, folder).order_rows)


def repeat_buyer_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sales.repeat_buyer_daily(_lake(spark, folder).order_rows)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return sales.customer_rfm(_lake(spark, folder).order_rows)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return sales.product_price_history(lake.stg_orders, lake.source.product_catalog)


def daily_gmv_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_gmv_anomalies(_lake(spark, folder).fct_daily_metrics)


def revenue_by_tier_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_at_order_time(_lake(spark, folder).fact_orders_at_order_time, "customer_tier")


def revenue_by_city_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_at_order_time(_lake(spark, folder).fact_orders_at_order_time, "city")


# customer history
def customers_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_as_of(_lake(spark, folder).dim_customers)


def change_only_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.change_only_customer_history(_lake(spark, folder).dim_customers)


def tier_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return customers.tier_transition_matrix(_lake(spark, folder).dim_customers)


# clickstream
def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.session_funnel(_lake(spark, folder).stg_clickstream)


def daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.daily_funnel(clicks.session_funnel(_lake(spark, folder).stg_clickstream))


def top_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.top_page_paths(_lake(spark, folder).stg_clickstream)


def device_referral_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.device_referral_conversion(_lake(spark, folder).stg_clickstream)


def page_type_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.page_type_daily_counts(_lake(spark, folder).stg_clickstream)


def daily_active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.daily_active_visitors(_lake(spark, folder).stg_clickstream)


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.rolling_active_customers(_lake(spark, folder).stg_clickstream)


def crawler_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.crawler_sessions(_lake(spark, folder).stg_clickstream)


def sessionize_by_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.sessionize_by_inactivity(_lake(spark, folder).stg_clickstream)


def identity_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return clicks.identity_graph_components(_lake(spark, folder).stg_clickstream)


def product_view_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return clicks.product_view_to_purchase(lake.stg_clickstream, lake.order_rows)


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    lake = _lake(spark, folder)
    return clicks.last_touch_attribution(lake.order_rows, lake.stg_clickstream)


def basket_size_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Completed basket counts and sizes per order day."""
    return sales.basket_size_daily(_lake(spark, folder).latest_orders)


def session_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Session length and depth by start day and first device, crawlers excluded."""
    return clicks.session_duration_profile(_lake(spark, folder).stg_clickstream)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue to date and per active month of every ordering customer."""
    return sales.customer_lifetime_value(_lake(spark, folder).latest_orders)


def catalog_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Recent sold prices against the catalog price, flagging stale catalog prices."""
    lake = _lake(spark, folder)
    return sales.catalog_price_drift(lake.stg_orders, lake.source.product_catalog)


def search_terms_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Searches, searching sessions and converting sessions per day and search term."""
    return clicks.search_terms_daily(_lake(spark, folder).clicks_with_whole_urls)


def cart_abandonment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Carted and abandoned sessions per start day and first device."""
    return clicks.cart_abandonment_daily(_lake(spark, folder).clicks_with_whole_urls)


def referral_revenue_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed revenue by the referral source of each order's last touch."""
    lake = _lake(spark, folder)
    return clicks.referral_revenue_attribution(lake.order_states, lake.stg_clickstream)


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """How many days customers let pass between purchases in a category."""
    lake = _lake(spark, folder)
    return sales.repeat_purchase_interval(lake.order_states, lake.source.product_catalog)


def _product_versions(lake: RetailLake) -> DataFrame:
    """The catalog's history, stored as a table of its own before orders are tied to it."""
    path = fresh_folder(lake.spark, "product-versions")
    write_table(catalog.product_versions(lake.source.catalog_changes), path)
    return read_table(lake.spark, path)


def order_catalog_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the category and list price in force when they were placed."""
    lake = _lake(spark, folder)
    return catalog.order_catalog_versions(lake.order_states, _product_versions(lake))


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Sales in the four weeks before and after each list price change."""
    lake = _lake(spark, folder)
    return catalog.price_change_impact(lake.order_states, _product_versions(lake))


def pending_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Pending orders after each landing day, with those that came, went or went stale."""
    raw_orders = _lake(spark, folder).source.raw_orders
    return backlog.pending_order_backlog(incremental.cleanse_order_drops(raw_orders), raw_orders)


def sign_in_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks credited to the customer who signs in later in the same session."""
    return journeys.sign_in_stitching(_lake(spark, folder).stg_clickstream)


def search_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Products opened straight from the results of each search phrase."""
    return journeys.search_click_through(_lake(spark, folder).silver_clickstream)
