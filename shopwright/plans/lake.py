"""The chain of models over one set of raw drops, built lazily and shared.

``RetailLake`` composes the cleansing, staging and mart functions into one lineage:
raw drops -> silver -> staging -> dimensions and fact -> daily metrics. Each model
is a lazy DataFrame built once per lake, so reports that share a model share its
plan; nothing runs until an action.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopwright.config import fresh_folder, join_path, run_instant
from shopwright.plans import incremental, marts, silver, staging
from shopwright.sources.files import read_table, write_table
from shopwright.sources.tables import RawSource


class RetailLake:
    def __init__(
        self,
        source: RawSource,
        ingested_at: str | None = None,
    ):
        self.source = source
        self.spark: SparkSession = source.spark
        self.ingested_at = ingested_at or run_instant()

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        until: dt.date | None = None,
        ingested_at: str | None = None,
    ) -> RetailLake:
        return cls(RawSource(spark, folder, until=until), ingested_at=ingested_at)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Raw drops by dataset name: orders, customers, clickstream."""
        return {
            "orders": self.source.raw_orders,
            "customers": self.source.customer_snapshots,
            "clickstream": self.source.click_events,
        }

    # silver
    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(
            self.source.raw_orders, self.source.product_catalog, self.ingested_at
        )

    @cached_property
    def cleansed_orders(self) -> DataFrame:
        """Silver orders before the catalog join (no enrichment)."""
        return silver.cleanse_orders(self.source.raw_orders)

    @cached_property
    def silver_clickstream(self) -> DataFrame:
        return silver.silver_clickstream(self.source.click_events, self.ingested_at)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.source.customer_snapshots)

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.silver_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.silver_customers)

    @cached_property
    def stg_clickstream(self) -> DataFrame:
        return staging.stg_clickstream(self.silver_clickstream)

    @cached_property
    def latest_orders(self) -> DataFrame:
        """One staged row for each order, however often it was delivered."""
        return staging.latest_orders(self.silver_orders)

    @cached_property
    def order_states(self) -> DataFrame:
        """Each order's latest state, without the catalog's columns."""
        return incremental.latest_per_order(incremental.cleanse_order_drops(self.source.raw_orders))

    @cached_property
    def clicks_with_whole_urls(self) -> DataFrame:
        return staging.stg_clickstream(self.silver_clickstream, whole_urls=True)

    def with_stored_staging(self) -> RetailLake:
        """Write the staging models once, for jobs that read them many times."""
        root = fresh_folder(self.spark, "staging")
        for name in ("stg_orders", "stg_customers", "stg_clickstream"):
            write_table(getattr(self, name), join_path(root, name))
            self.__dict__[name] = read_table(self.spark, join_path(root, name))
        return self

    # marts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return marts.fact_orders(self.stg_orders, self.dim_customers)

    @cached_property
    def fact_orders_at_order_time(self) -> DataFrame:
        """The order fact plus the customer's tier and city in force at order time."""
        return marts.fact_orders(
            self.stg_orders, self.dim_customers, carry=("customer_tier", "city")
        )

    @cached_property
    def order_rows(self) -> DataFrame:
        """The order fact's rows without its surrogate keys.

        The fact holds exactly one row per staged order (customer versions never
        overlap, so the point-in-time join neither adds nor drops rows) and copies
        every other column from staging. Reports that read none of the keys use
        the staged orders directly and skip building the customer history.
        """
        return self.stg_orders

    @cached_property
    def fct_daily_metrics(self) -> DataFrame:
        return marts.fct_daily_metrics(self.order_rows)
