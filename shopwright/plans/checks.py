"""The declared data checks of the staging and mart models, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import ACCEPTED_STATUSES
from shopwright.operators import quality
from shopwright.operators.joins import lookup_join
from shopwright.operators.quality import ModelChecks

# The 26 checks: 6 unique, 18 not-null, 1 accepted-values, 1 positive-amount.
DECLARED_CHECKS = [
    ModelChecks(
        "stg_orders",
        unique=["order_id"],
        not_null=["order_id", "customer_id", "total_amount"],
        accepted_values={"status": ACCEPTED_STATUSES},
    ),
    ModelChecks("stg_customers", not_null=["customer_id", "email"]),
    ModelChecks("stg_clickstream", unique=["event_id"], not_null=["event_id", "session_id"]),
    ModelChecks(
        "dim_customers",
        unique=["customer_sk"],
        not_null=["customer_sk", "customer_id", "is_current"],
    ),
    ModelChecks("dim_products", unique=["product_id"], not_null=["product_id", "product_category"]),
    ModelChecks(
        "fact_orders",
        unique=["order_id"],
        not_null=["order_id", "customer_id", "total_amount"],
        positive=["total_amount"],
    ),
    ModelChecks(
        "fct_daily_metrics",
        unique=["order_date"],
        not_null=["order_date", "daily_gmv", "rolling_7d_gmv"],
    ),
]


def checked_models(lake) -> dict[str, DataFrame]:
    return {c.model: getattr(lake, c.model) for c in DECLARED_CHECKS}


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check with its failure count and verdict."""
    return quality.quality_report(models, DECLARED_CHECKS)


def duplicate_key_report(models: dict[str, DataFrame]) -> DataFrame:
    """Every value breaking a declared unique key, with its row count."""
    parts = []
    for checks in DECLARED_CHECKS:
        for column in checks.unique:
            v = quality.unique_violations(models[checks.model], column)
            parts.append(v.select(
                F.lit(checks.model).alias("model"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
                F.col("n_records").cast("long").alias("n_records"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_status_values(stg_orders: DataFrame) -> DataFrame:
    """Staged status values outside the accepted set, with row counts."""
    return quality.accepted_values_violations(stg_orders, "status", ACCEPTED_STATUSES).select(
        "status", F.col("n_records").cast("long").alias("n_records")
    )


def nonpositive_amount_orders(fact_orders: DataFrame) -> DataFrame:
    """Fact orders whose staged amount is NULL or not above zero."""
    return quality.positive_violations(fact_orders, "total_amount").select(
        "order_id", "total_amount"
    )


def orphan_references(
    fact_orders: DataFrame, dim_customers: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Fact orders whose customer has no history or whose product is not in the catalog."""
    known_customers = (
        dim_customers.select("customer_id").distinct().withColumn("__has_customer", F.lit(True))
    )
    known_products = (
        product_catalog.filter(F.col("product_id").isNotNull())
        .select("product_id").distinct().withColumn("__has_product", F.lit(True))
    )
    flagged = lookup_join(
        fact_orders.join(known_customers, "customer_id", "left"), known_products, "product_id"
    )
    return (
        flagged.select(
            "order_id",
            "customer_id",
            "product_id",
            F.col("__has_customer").isNull().alias("missing_customer"),
            F.col("__has_product").isNull().alias("missing_product"),
        )
        .filter(F.col("missing_customer") | F.col("missing_product"))
    )


def catalog_duplicate_products(product_catalog: DataFrame, cleansed_orders: DataFrame) -> DataFrame:
    """Catalog products listed more than once and the silver rows the repeats add.

    An order of a product listed k times becomes k silver rows, so the repeats add
    (k - 1) rows per cleansed order of that product.
    """
    full_row = F.struct(*[F.col(c) for c in product_catalog.columns])
    dups = (
        product_catalog.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("catalog_rows"),
            F.count_distinct(full_row).alias("distinct_rows"),
            F.count_distinct("base_price").alias("distinct_prices"),
        )
        .filter(F.col("catalog_rows") > 1)
    )
    ordered = cleansed_orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("__orders"))
    return dups.join(ordered, "product_id", "left").select(
        "product_id",
        F.col("catalog_rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        F.col("distinct_prices").cast("long"),
        (F.coalesce(F.col("__orders"), F.lit(0)) * (F.col("catalog_rows") - 1))
        .cast("long").alias("extra_silver_rows"),
    )
