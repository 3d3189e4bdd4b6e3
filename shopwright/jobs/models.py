"""Jobs that return the silver, staging and mart models over all drops of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.plans import silver
from shopwright.plans.lake import RetailLake
from shopwright.sources.tables import RawSource


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed, catalog-enriched and flagged orders of every drop."""
    return RetailLake.from_folder(spark, folder).silver_orders


def silver_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed and classified click events of every drop."""
    return RetailLake.from_folder(spark, folder).silver_clickstream


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One parsed snapshot per customer and drop, every drop kept."""
    return RetailLake.from_folder(spark, folder).silver_customers


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows that cleansing drops, with the reason."""
    return silver.rejected_orders(RawSource(spark, folder).raw_orders)


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return RetailLake.from_folder(spark, folder).stg_orders


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return RetailLake.from_folder(spark, folder).stg_customers


def stg_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    return RetailLake.from_folder(spark, folder).stg_clickstream


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return RetailLake.from_folder(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return RetailLake.from_folder(spark, folder).dim_products


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return RetailLake.from_folder(spark, folder).fact_orders


def fct_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship mart: daily order KPIs, newest date first."""
    return RetailLake.from_folder(spark, folder).fct_daily_metrics
