"""Jobs that run one building block of the pipeline over the whole raw tables.

Each shows a single operator at work — a scan or sink, a filter, a join, an
aggregate, a window, a column function or a check — on the rows it handles in
the full pipeline, so it can be run, timed and inspected on its own. File-based
blocks write into a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.config import fresh_folder, join_path, prepare_session
from shopwright.functions import columns as C
from shopwright.operators import dedup, quality
from shopwright.operators.dedup import keep_first
from shopwright.operators.history import scd2_versions
from shopwright.plans import batch, marts, silver
from shopwright.plans.checks import DECLARED_CHECKS, checked_models
from shopwright.plans.lake import RetailLake
from shopwright.sources import files, warehouse
from shopwright.sources.tables import RawSource

DEFAULT_DAY = batch.DEFAULT_LANDING_DATE


def _lake(spark: SparkSession, folder: str) -> RetailLake:
    return RetailLake.from_folder(spark, folder)


def _landed(spark: SparkSession, folder: str, dataset: str, name: str) -> str:
    prepare_session(spark)
    root = fresh_folder(spark, name)
    source = RawSource(spark, folder)
    table = {"orders": source.raw_orders, "customers": source.customer_snapshots,
             "clickstream": source.click_events, "products": source.product_catalog}[dataset]
    files.land_dataset(table, root, dataset)
    return root


# scans and sinks
def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Order drops landed as headered CSV, read back with the fixed order schema."""
    root = _landed(spark, folder, "orders", "csv-typed")
    return files.read_landed(spark, root, "orders")


def csv_scan_untyped(spark: SparkSession, folder: str) -> DataFrame:
    """Customer drops landed as headered CSV, read back as all text."""
    root = _landed(spark, folder, "customers", "csv-text")
    return files.read_landed(spark, root, "customers")


def jsonl_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Click drops landed as JSON Lines, read back with the fixed click schema."""
    root = _landed(spark, folder, "clickstream", "jsonl-typed")
    return files.read_landed(spark, root, "clickstream")


def landing_day_scan(spark: SparkSession, folder: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """One landing day of the order drops; the day filter prunes to its folder."""
    root = _landed(spark, folder, "orders", "day-scan")
    return files.read_landing_day(spark, root, "orders", day)


def storage_root_io(spark: SparkSession, folder: str) -> DataFrame:
    """Land and read back under a storage root given as a file-system URI."""
    prepare_session(spark)
    root = fresh_folder(spark, "root-io")
    uri = root if "://" in root else "file://" + root
    files.land_dataset(RawSource(spark, folder).raw_orders, uri, "orders")
    return files.read_landed(spark, uri, "orders")


def landing_write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per landing day after writing order drops as CSV day folders."""
    root = _landed(spark, folder, "orders", "land-csv")
    return files.read_landed(spark, root, "orders").groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows_read"))


def landing_write_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per landing day after writing click drops as JSON Lines with explicit nulls."""
    root = _landed(spark, folder, "clickstream", "land-jsonl")
    return files.read_landed(spark, root, "clickstream").groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows_read"))


def parquet_partitioned_append(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders appended to Parquet partitioned by their own order date."""
    prepare_session(spark)
    path = join_path(fresh_folder(spark, "append"), "silver_orders")
    _lake(spark, folder).silver_orders.write.mode("append").partitionBy("order_date").parquet(path)
    return files.read_table(spark, path)


def parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Customer snapshots written twice with overwrite: the table holds one copy."""
    prepare_session(spark)
    path = join_path(fresh_folder(spark, "overwrite"), "silver_customers")
    df = _lake(spark, folder).silver_customers
    files.write_table(df, path)
    files.write_table(df, path)
    return files.read_table(spark, path)


def jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders appended over JDBC to the warehouse landing schema, read back."""
    prepare_session(spark)
    df = _lake(spark, folder).silver_orders
    table = f"stg_raw_orders_{uuid.uuid4().hex[:12]}"
    warehouse.append_table(df, table)
    return warehouse.read_table(spark, table)


def named_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders read by name from the session catalog."""
    RawSource(spark, folder).raw_orders.createOrReplaceTempView("raw_orders")
    return spark.table("raw_orders")


def materialize_view(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders published as a view and read through it."""
    _lake(spark, folder).stg_orders.createOrReplaceTempView("stg_orders")
    return spark.table("stg_orders")


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """The daily metrics mart written by full overwrite and read back."""
    prepare_session(spark)
    path = files.mart_path(fresh_folder(spark, "mart"), "fct_daily_metrics")
    files.write_table(_lake(spark, folder).fct_daily_metrics, path)
    return files.read_table(spark, path)


# filters and projections
def filter_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with an id and a positive amount, after the within-drop dedup."""
    return silver.valid_order_filter(silver.dedup_orders(RawSource(spark, folder).raw_orders))


def filter_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Silver click events without a NULL event id."""
    return _lake(spark, folder).silver_clickstream.dropna(subset=["event_id"])


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog and click columns under their model names."""
    clicks = RawSource(spark, folder).click_events
    return clicks.withColumnsRenamed({"url": "page_url", "device": "device_type"})


def flag_high_value(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders with the high-value flag (amount of at least 100)."""
    return RawSource(spark, folder).raw_orders.select(
        "order_id", "total_amount", C.flag_high_value("total_amount").alias("is_high_value_order"))


def classify_page_type(spark: SparkSession, folder: str) -> DataFrame:
    """Raw click URLs with their funnel page type."""
    return RawSource(spark, folder).click_events.select(
        "event_id", "url", C.classify_page_type("url").alias("page_type"))


def stamp_ingested_at(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed events stamped with one load instant for the whole run."""
    return _lake(spark, folder).silver_clickstream.select("event_id", "batch_date", "ingested_at")


# joins
def broadcast_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed orders left-joined to the catalog on product id."""
    return _lake(spark, folder).silver_orders


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders with the customer version in force at order time."""
    return _lake(spark, folder).fact_orders


def unknown_member_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fact orders that fell to the unknown-customer key."""
    return _lake(spark, folder).fact_orders.filter(F.col("customer_sk") == C.unknown_member_key())


# aggregations
def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One raw event per drop and event id, chosen by a total order."""
    return keep_first(RawSource(spark, folder).click_events, ["batch_date", "event_id"],
                      [("url", "asc_nulls_first")])


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product, name, category and price combinations of staged orders."""
    return dedup.distinct_rows(_lake(spark, folder).stg_orders,
                    ["product_id", "product_name", "product_category", "unit_price"])


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_rollup(_lake(spark, folder).order_rows)


def daily_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """GMV per order date over every status."""
    return _daily(spark, folder).select("order_date", "daily_gmv")


def daily_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct orders and customers per order date."""
    return _daily(spark, folder).select("order_date", "total_orders", "active_customers")


def daily_average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Average amount per order date, rounded exactly to cents."""
    return _daily(spark, folder).select("order_date", "average_order_value")


def daily_high_value_count(spark: SparkSession, folder: str) -> DataFrame:
    """High-value orders per order date."""
    return _daily(spark, folder).select("order_date", "high_value_orders_count")


def daily_completed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per order date, 0.00 when none."""
    return _daily(spark, folder).select("order_date", "completed_revenue")


# windows
def snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One staged snapshot per customer and snapshot time."""
    stg = _lake(spark, folder).stg_customers
    return keep_first(stg, ["customer_id", "updated_at"],
                      [(c, "asc_nulls_first") for c in marts.CUSTOMER_ATTRIBUTES])


def scd2_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of customer versions."""
    stg = _lake(spark, folder).stg_customers
    return scd2_versions(stg, "customer_id", "updated_at", marts.CUSTOMER_ATTRIBUTES).select(
        "customer_id", "valid_from", "valid_to", "is_current")


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _lake(spark, folder).fct_daily_metrics


def rolling_7d_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """GMV of each order date and the six order dates before it."""
    return _metrics(spark, folder).select("order_date", "daily_gmv", "rolling_7d_gmv")


def cumulative_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Running GMV from the first order date."""
    return _metrics(spark, folder).select("order_date", "daily_gmv", "cumulative_gmv")


def prev_day_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """GMV of the previous order date."""
    return _metrics(spark, folder).select("order_date", "daily_gmv", "prev_day_gmv")


def dod_growth_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change of GMV from the previous order date."""
    return _metrics(spark, folder).select("order_date", "daily_gmv", "prev_day_gmv", "dod_growth_rate_pct")


def sort_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics, newest date first (NULL date first)."""
    return _metrics(spark, folder).orderBy(F.col("order_date").desc_nulls_first())


# column functions
def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order times and their parsed UTC timestamps."""
    return RawSource(spark, folder).raw_orders.select(
        "order_id", "order_timestamp", C.parse_timestamp("order_timestamp").alias("parsed"))


def derive_date(spark: SparkSession, folder: str) -> DataFrame:
    """Event times and their calendar dates."""
    return _lake(spark, folder).silver_clickstream.select("event_id", "event_timestamp", "event_date")


def date_partition_path(spark: SparkSession, folder: str) -> DataFrame:
    """Landing folder path of each drop date."""
    days = RawSource(spark, folder).raw_orders.select("batch_date").distinct()
    return days.withColumn("path", C.date_partition_path("batch_date"))


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names and places with spaces (not tabs) trimmed."""
    raw = RawSource(spark, folder).customer_snapshots
    return raw.select("customer_id", *[C.trim_spaces(c).alias(c) for c in ("first_name", "last_name", "city", "tier")])


def normalize_case(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased order status and lower-cased customer email."""
    src = RawSource(spark, folder)
    status = src.raw_orders.select(F.lit("status").alias("field"), "status").withColumn(
        "normalized", C.normalize_upper("status")).withColumnRenamed("status", "value")
    email = src.customer_snapshots.select(F.lit("email").alias("field"), "email").withColumn(
        "normalized", C.normalize_lower("email")).withColumnRenamed("email", "value")
    return status.unionByName(email)


def substring_match(spark: SparkSession, folder: str) -> DataFrame:
    """Which case-sensitive page markers each click URL contains."""
    return RawSource(spark, folder).click_events.select(
        "event_id", "url", *[F.col("url").contains(k).alias(f"has_{k}") for k, _ in C.PAGE_TYPE_RULES])


def cast_bounded_string(spark: SparkSession, folder: str) -> DataFrame:
    """Click ids and URLs cut to their bounded lengths."""
    return RawSource(spark, folder).click_events.select(
        C.bounded_string("event_id", 64).alias("event_id"), C.bounded_string("url", 255).alias("page_url"))


def cast_money(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed order amounts as decimal(10,2); NaN becomes NULL."""
    return silver.cleanse_orders(RawSource(spark, folder).raw_orders).select(
        "order_id", "total_amount", C.cast_money("total_amount").alias("money"))


def cast_scalars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging columns: integer, boolean, timestamp and date."""
    return _lake(spark, folder).stg_orders.select(
        "quantity", "is_high_value_order", "order_timestamp", "order_date")


def versioned_key_text(spark: SparkSession, folder: str) -> DataFrame:
    """Customer id and version start joined as key text."""
    dim = _lake(spark, folder).dim_customers
    return dim.select("customer_id", "valid_from",
                      C.versioned_key_text("customer_id", "valid_from").alias("key_text"))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed keys of customer versions and products."""
    return _lake(spark, folder).dim_customers.select("customer_id", "valid_from", "customer_sk")


def coalesce_default(spark: SparkSession, folder: str) -> DataFrame:
    """Version ends with the open end where there is no next version."""
    return _lake(spark, folder).dim_customers.select("customer_id", "valid_from", "valid_to", "is_current")


def safe_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Growth ratios with a zero or missing divisor turned into NULL."""
    return dod_growth_rate(spark, folder)


def round_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Average order values rounded half away from zero to cents."""
    return daily_average_order_value(spark, folder)


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """Searched CASE: completed amounts and current-version flags."""
    stg = _lake(spark, folder).stg_orders
    return stg.select("order_id", "status", F.when(F.col("status") == "COMPLETED", F.col("total_amount"))
                      .otherwise(F.lit(0)).alias("completed_amount"))


# checks
def _violations(spark: SparkSession, folder: str, check_name: str) -> DataFrame:
    models = checked_models(_lake(spark, folder))
    parts = []
    for checks in DECLARED_CHECKS:
        df = models[checks.model]
        for column, name in checks.declared():
            if name != check_name:
                continue
            if name == "unique":
                v = quality.unique_violations(df, column).select(
                    F.col(column).cast("string").alias("value"), "n_records")
            elif name == "accepted_values":
                v = quality.accepted_values_violations(df, column, checks.accepted_values[column]).select(
                    F.col(column).cast("string").alias("value"), "n_records")
            else:
                v = quality.positive_violations(df, column).select(
                    F.col("order_id").alias("value"), F.lit(1).cast("long").alias("n_records"))
            parts.append(v.select(F.lit(checks.model).alias("model"), F.lit(column).alias("column_name"),
                                  "value", F.col("n_records").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Values seen more than once under the six declared unique keys."""
    return _violations(spark, folder, "unique")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the eighteen declared not-null columns, one pass for each model."""
    models = checked_models(_lake(spark, folder))
    parts = []
    for checks in DECLARED_CHECKS:
        counts = F.array(*[
            F.struct(
                F.lit(checks.model).alias("model"), F.lit(column).alias("column_name"),
                F.lit(None).cast("string").alias("value"),
                F.count_if(F.col(column).isNull()).alias("n_records"),
            )
            for column in checks.not_null
        ])
        parts.append(models[checks.model].agg(counts.alias("counts")).select(F.inline("counts")))
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged statuses outside the accepted set."""
    return _violations(spark, folder, "accepted_values")


def check_positive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact orders whose amount is missing or not positive."""
    return _violations(spark, folder, "positive_amount")
