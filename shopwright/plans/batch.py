"""The daily batch: load drops into silver, rebuild staging and marts, run the checks.

A run for landing date D replaces the silver rows of drop D only, in all tables at the same
moment, publishes staging as temporary views over all loaded
drops, rebuilds each mart by full overwrite and evaluates all 26 checks on the
written marts. Rerunning any drop, or a run stopped part-way and restarted, leaves
the same silver and marts as one clean load.

Command line::

    python -m shopwright.plans.batch --date 2025-11-28 --root s3a://bucket/lake \
        [--raw-tables /path/to/raw/tables]

Without ``--raw-tables`` the drop is read from the landing zone under the root.
The process exits non-zero when a check fails, after all checks ran and the marts
were written.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.config import prepare_session, run_instant, storage_root
from shopwright.operators.quality import QualityGateFailed, failed_checks
from shopwright.plans import checks, marts, silver, staging
from shopwright.sources import files, loads, schemas, warehouse
from shopwright.sources.erased import without_erased
from shopwright.sources.tables import RawSource

DEFAULT_LANDING_DATE = dt.date(2025, 11, 28)

SILVER_SCHEMAS = {
    "orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_timestamp", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("is_high_value_order", T.BooleanType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("order_date", T.DateType()),
    ]),
    "clickstream": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("referral_source", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("page_type", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("event_date", T.DateType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("batch_date", T.DateType()),
    ]),
}

#: The column whose values are folders of a silver table.
SILVER_DATES = {"orders": "order_date", "clickstream": "event_date", "customers": None}

REJECTED = "rejected_orders"
REJECTED_SCHEMA = schemas.with_batch_date(schemas.ORDER_FIELDS).add("reason", T.StringType())

SILVER_COLUMNS = {
    "orders": silver.SILVER_ORDER_COLUMNS,
    "clickstream": silver.SILVER_CLICK_COLUMNS,
    "customers": silver.SILVER_CUSTOMER_COLUMNS,
}

@dataclass
class Drops:
    """Raw rows of the drops to load, one DataFrame per dataset, plus the catalog."""

    orders: DataFrame
    customers: DataFrame
    clickstream: DataFrame
    products: DataFrame

    @classmethod
    def from_raw_tables(cls, source: RawSource) -> Drops:
        return cls(
            source.raw_orders, source.customer_snapshots, source.click_events,
            source.product_catalog,
        )

    @classmethod
    def from_landing(cls, spark: SparkSession, root: str, days: list[dt.date] | None = None) -> Drops:
        def pick(name):
            df = files.read_landed(spark, root, name)
            if days is not None:
                df = df.filter(F.col("batch_date").isin(days))
            return df

        return cls(pick("orders"), pick("customers"), pick("clickstream"),
                   files.read_landed(spark, root, "products"))

    def where(self, keep: F.Column) -> Drops:
        return Drops(self.orders.filter(keep), self.customers.filter(keep),
                     self.clickstream.filter(keep), self.products)

    def only(self, days: list[dt.date]) -> Drops:
        return self.where(F.col("batch_date").isin(days))

    def before(self, day: dt.date) -> Drops:
        return self.where(F.col("batch_date") < F.lit(day))

    def since(self, day: dt.date) -> Drops:
        return self.where(F.col("batch_date") >= F.lit(day))

    def landing_days(self) -> list[dt.date]:
        """Distinct landing days of the drops (a small, date-sized list)."""
        days = (
            self.orders.select("batch_date").union(self.customers.select("batch_date"))
            .union(self.clickstream.select("batch_date")).distinct().orderBy("batch_date")
        )
        return [r[0] for r in days.collect()]


def cleanse_drops(drops: Drops, ingested_at: str) -> dict[str, DataFrame]:
    return {
        "orders": silver.silver_orders(drops.orders, drops.products, ingested_at),
        "clickstream": silver.silver_clickstream(drops.clickstream, ingested_at),
        "customers": silver.silver_customers(drops.customers),
    }


def _rows_to_store(drops: Drops, root: str, ingested_at: str | None) -> dict[str, DataFrame]:
    """Cleansed rows of each silver table and the rejected ones, without customers erased before."""
    rows = {
        name: without_erased(df, root, remove=name == "customers")
        for name, df in cleanse_drops(drops, ingested_at or run_instant()).items()
    }
    return {**rows, REJECTED: without_erased(silver.rejected_orders(drops.orders), root)}


def _table_path(root: str, name: str) -> str:
    return files.quarantine_path(root, name) if name == REJECTED else files.silver_path(root, name)


def load_drops(
    drops: Drops, root: str, ingested_at: str | None = None, days: list[dt.date] | None = None
) -> dict[str, DataFrame]:
    """Cleanse the given drops and replace their rows in every silver table.

    ``days`` are the landing days being loaded, by default those with any row; name them
    to have a day emptied whose corrected drop has no rows at all.

    Also writes the rejected raw order rows to the quarantine. Readers see all drops of all
    tables change at once. Customers erased before stay erased. Returns the silver rows
    written, read back from storage.
    """
    spark = drops.orders.sparkSession
    days, load = days or drops.landing_days(), loads.new_load()
    rows = _rows_to_store(drops, root, ingested_at)
    for name, df in rows.items():
        loads.write_load(df, _table_path(root, name), load, SILVER_DATES.get(name))
    loads.enter_load(spark, root, load, rows, days)
    return {
        name: loads.read_loads(spark, root, name, files.silver_path(root, name), SILVER_SCHEMAS[name], [load])
        .select(*SILVER_COLUMNS[name])
        for name in SILVER_SCHEMAS
    }


def load_drop_groups(
    drops: Drops, root: str, groups: list[list[dt.date]], ingested_at: str | None = None
) -> None:
    """Load groups of landing days, each as a load with files of its own.

    The tables hold what ``load_drops`` leaves when it is called for one group after the other, but
    raw rows are read and cleansed once, however many groups there are. No day may be in two groups.
    """
    spark = drops.orders.sparkSession
    days_of = {loads.new_load(): days for days in groups}
    if not days_of:
        return
    plan = spark.createDataFrame(  # one row a landing day
        [(day, load) for load, days in days_of.items() for day in days], "__day date, load string"
    )
    rows = _rows_to_store(drops, root, ingested_at)
    for name, df in rows.items():
        named = df.join(F.broadcast(plan), F.col("batch_date").eqNullSafe(F.col("__day"))).drop("__day")
        loads.write_loads(named, _table_path(root, name), days_of, SILVER_DATES.get(name))
    loads.enter_loads(spark, root, days_of, rows)


def read_silver(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All loaded drops of a silver table, in the table's column order."""
    path = files.silver_path(root, name)
    return loads.read_loads(spark, root, name, path, SILVER_SCHEMAS[name]).select(*SILVER_COLUMNS[name])


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined order rows of all loaded drops, with reasons."""
    path = files.quarantine_path(root, REJECTED)
    return loads.read_loads(spark, root, REJECTED, path, REJECTED_SCHEMA).drop("load")


def publish_staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Staging models over every loaded drop, published as temporary views."""
    views = {
        "stg_orders": staging.stg_orders(read_silver(spark, root, "orders")),
        "stg_customers": staging.stg_customers(read_silver(spark, root, "customers")),
        "stg_clickstream": staging.stg_clickstream(read_silver(spark, root, "clickstream")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def rebuild_marts(spark: SparkSession, root: str, views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rebuild each mart by full overwrite, in dependency order; return them read back."""
    built: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        path = files.mart_path(root, name)
        files.write_table(df, path)
        built[name] = files.read_table(spark, path)
        return built[name]

    dim_c = publish("dim_customers", marts.dim_customers(views["stg_customers"]))
    publish("dim_products", marts.dim_products(views["stg_orders"]))
    fact = publish("fact_orders", marts.fact_orders(views["stg_orders"], dim_c))
    publish("fct_daily_metrics", marts.fct_daily_metrics(fact))
    built["fct_daily_metrics"] = built["fct_daily_metrics"].orderBy(
        F.col("order_date").desc_nulls_first()
    )
    return built


def run_checks(views: dict[str, DataFrame], built: dict[str, DataFrame]) -> DataFrame:
    return checks.quality_report({**views, **built})


def run_daily_batch(
    spark: SparkSession,
    drops: Drops,
    root: str,
    landing_date: dt.date,
    raise_on_failure: bool = True,
    ingested_at: str | None = None,
    export: bool = True,
    warehouse_url: str | None = None,
) -> DataFrame:
    """Load drop ``landing_date``, export it, rebuild staging and marts, run the checks.

    The drop's silver rows, as written, are appended to the warehouse landing
    tables (``export``); an export error raises ``ExportFailed`` and ends the run.
    Returns the evaluated check report (one row per check). With
    ``raise_on_failure`` a failing check raises ``QualityGateFailed`` after all
    checks ran and the marts were written.
    """
    prepare_session(spark)
    written = load_drops(drops.only([landing_date]), root, ingested_at, [landing_date])
    if export:
        warehouse.export_silver(written, warehouse_url)
    views = publish_staging(spark, root)
    built = rebuild_marts(spark, root, views)
    # The report is small and read twice (verdict, then the caller); the marts it
    # reads are already written, so a lost cached block recomputes cheaply.
    report = run_checks(views, built).cache()
    failures = failed_checks(report)
    if raise_on_failure and failures:
        raise QualityGateFailed(failures)
    return report


def backfill(
    spark: SparkSession, drops: Drops, root: str, first_day: dt.date, last_day: dt.date,
    ingested_at: str | None = None,
) -> dict[str, DataFrame]:
    """Load a range of landing days again from corrected drops, then rebuild the marts.

    Every day of the range is replaced in the silver tables and the quarantine, also one whose
    corrected drop is empty; other days stay as they are. Until all are written, readers see
    the old drops. Returns the marts, read back.
    """
    prepare_session(spark)
    days = [first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)]
    load_drops(drops.only(days), root, ingested_at, days)
    return rebuild_marts(spark, root, publish_staging(spark, root))


def resume_from(
    spark: SparkSession, drops: Drops, root: str, first_day: dt.date, ingested_at: str | None = None
) -> dict[str, DataFrame]:
    """Restart after a stop: reload every drop from ``first_day`` on, then rebuild marts.

    What the stopped run has written was never entered and stays unread; drops loaded
    before the stop stay as they were. Returns the marts, read back.
    """
    prepare_session(spark)
    load_drops(drops.since(first_day), root, ingested_at)
    views = publish_staging(spark, root)
    return rebuild_marts(spark, root, views)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--date", required=True, type=dt.date.fromisoformat)
    parser.add_argument("--root", help="storage root: local path or s3a:// URI "
                        "(default: the session's shopwright.storage.root)")
    parser.add_argument("--raw-tables", help="folder of raw Parquet tables instead of landed files")
    parser.add_argument("--no-export", action="store_true", help="skip the warehouse export")
    args = parser.parse_args(argv)
    spark = prepare_session(SparkSession.builder.appName("shopwright-daily").getOrCreate())
    args.root = args.root or storage_root(spark)
    if args.raw_tables:
        drops = Drops.from_raw_tables(RawSource(spark, args.raw_tables))
    else:
        drops = Drops.from_landing(spark, args.root, [args.date])
    try:
        report = run_daily_batch(spark, drops, args.root, args.date, export=not args.no_export)
    except (QualityGateFailed, warehouse.ExportFailed) as failed:
        print(str(failed), file=sys.stderr)
        return 1
    report.show(30, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
