"""Readers of the stored raw tables: one Parquet table per dataset, with batch_date.

A ``RawSource`` hands out the raw tables of a folder. Each read names its
schema, so Spark reads only the columns a plan uses and pushes filters (such as a
``batch_date`` range) into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.config import join_path, prepare_session
from shopwright.sources import schemas

RAW_TABLES = {
    "raw_orders": schemas.RAW_ORDERS,
    "product_catalog": schemas.PRODUCT_CATALOG,
    "customer_snapshots": schemas.RAW_CUSTOMERS,
    "click_events": schemas.RAW_CLICKS,
    "catalog_changes": schemas.CATALOG_CHANGES,
}


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(join_path(folder, f"{name}.parquet"))


@dataclass
class RawSource:
    """The raw drops of one folder, optionally restricted to a landing-day range.

    ``until`` keeps drops with ``batch_date <= until``; ``only`` keeps one drop.
    The catalog is undated and always read whole.
    """

    spark: SparkSession
    folder: str
    until: dt.date | None = None
    only: dt.date | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        prepare_session(self.spark)

    def _dated(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_raw_table(self.spark, self.folder, name)
            if self.only is not None:
                df = df.filter(F.col("batch_date") == F.lit(self.only))
            elif self.until is not None:
                df = df.filter(F.col("batch_date") <= F.lit(self.until))
            self._cache[name] = df
        return self._cache[name]

    @property
    def raw_orders(self) -> DataFrame:
        return self._dated("raw_orders")

    @property
    def customer_snapshots(self) -> DataFrame:
        return self._dated("customer_snapshots")

    @property
    def click_events(self) -> DataFrame:
        return self._dated("click_events")

    @property
    def catalog_changes(self) -> DataFrame:
        return self._dated("catalog_changes")

    @property
    def product_catalog(self) -> DataFrame:
        if "product_catalog" not in self._cache:
            self._cache["product_catalog"] = read_raw_table(
                self.spark, self.folder, "product_catalog"
            )
        return self._cache["product_catalog"]

    def batch_dates(self, name: str = "raw_orders") -> list[dt.date]:
        """Distinct landing days of a raw table (a small, date-sized list)."""
        rows = self._dated(name).select("batch_date").distinct().orderBy("batch_date").collect()
        return [r[0] for r in rows]
