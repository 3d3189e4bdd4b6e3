"""The landing zone and the lake's stored tables.

Layout under a storage root (a local path or any Hadoop file system URI, such as
``s3a://bucket/lake`` with the ``spark.hadoop.fs.s3a.*`` settings of the session):

- ``raw/<dataset>/year=YYYY/month=MM/day=DD/``: one landing day of a dataset, gzipped CSV
  with a header (orders, customers) or gzipped JSON Lines (clickstream);
- ``raw/products/``: the undated catalog, gzipped CSV with a header;
- ``silver/<table>/load=L/<date column>=X/``: silver rows of one load, by row date;
- ``quarantine/rejected_orders/load=L/``;
- ``loads/``: which load each drop is read from (see ``shopwright.sources.loads``);
- ``marts/<model>/``: marts rebuilt by full overwrite.

Landing files use dynamic partition overwrite: landing a day again replaces the files of
that day only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.config import join_path
from shopwright.sources import schemas

# CSV options that keep text exactly: no whitespace trimming, quotes doubled. Files are stored compressed.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "compression": "gzip",
}

# Nulls are written out. Clicks repeat most of their text, so their files are stored compressed.
JSON_OPTIONS = {"ignoreNullFields": "false", "compression": "gzip"}

# Overwriting replaces only the partitions that the written rows belong to.
REPLACE_PARTITIONS = {"partitionOverwriteMode": "dynamic"}

LANDING_FORMATS = {"orders": "csv", "customers": "csv", "clickstream": "json", "products": "csv"}

DAY_PARTS = ["year", "month", "day"]
DAY_PART_FIELDS = [T.StructField(p, T.StringType()) for p in DAY_PARTS]


def raw_path(root: str, dataset: str) -> str:
    return join_path(root, "raw", dataset)


def silver_path(root: str, table: str) -> str:
    return join_path(root, "silver", table)


def quarantine_path(root: str, table: str) -> str:
    return join_path(root, "quarantine", table)


def mart_path(root: str, model: str) -> str:
    return join_path(root, "marts", model)


def with_day_parts(df: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """Add zero-padded year, month and day text columns of a date."""
    d = F.col(date_col)
    return (
        df.withColumn("year", F.date_format(d, "yyyy"))
        .withColumn("month", F.date_format(d, "MM"))
        .withColumn("day", F.date_format(d, "dd"))
    )


def day_parts_to_date() -> F.Column:
    return F.make_date(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")
    )


def land_dataset(df: DataFrame, root: str, dataset: str) -> None:
    """Write raw rows as landing files, one folder per landing day.

    Landing a day again replaces its folder. ``batch_date`` becomes the folder
    path and is not written into the files. Rows are balanced per day: a small
    day becomes one file, a very large day is split over several tasks.
    """
    path = raw_path(root, dataset)
    if dataset == "products":
        df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        return
    _write_days(with_day_parts(df).drop("batch_date").hint("rebalance", *DAY_PARTS), path, dataset)


def _write_days(dated: DataFrame, path: str, dataset: str) -> None:
    writer = dated.write.mode("overwrite").options(**REPLACE_PARTITIONS).partitionBy(*DAY_PARTS)
    if LANDING_FORMATS[dataset] == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.options(**JSON_OPTIONS).json(path)


def read_landed(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read a landed dataset with its schema; dated datasets get ``batch_date`` back."""
    fields = schemas.DATASETS[dataset][1]
    path = raw_path(root, dataset)
    if dataset == "products":
        return spark.read.schema(fields).options(**CSV_OPTIONS).csv(path)
    schema = T.StructType(list(fields.fields) + DAY_PART_FIELDS)
    reader = spark.read.schema(schema)
    if LANDING_FORMATS[dataset] == "csv":
        df = reader.options(**CSV_OPTIONS).csv(path)
    else:
        df = reader.json(path)
    return df.withColumn("batch_date", day_parts_to_date()).drop(*DAY_PARTS)


def read_landed_if_any(spark: SparkSession, root: str, dataset: str) -> DataFrame | None:
    """A landed dataset, or None where nothing of it has landed."""
    try:
        return read_landed(spark, root, dataset)
    except AnalysisException:
        return None


def land_again(df: DataFrame, root: str, dataset: str, days: Iterable[dt.date]) -> None:
    """Land whole days of a dated dataset anew, also those of which ``df`` has no row left.

    ``df`` comes from the landed files of these days. Its rows are written from where they were read,
    without a shuffle, so a day gets no more files than it had.
    """
    filled = {r[0] for r in df.select("batch_date").distinct().collect()}
    _write_days(with_day_parts(df).drop("batch_date"), raw_path(root, dataset), dataset)
    nothing = df.drop("batch_date").limit(0)
    for day in sorted(set(days) - filled):
        folder = join_path(raw_path(root, dataset), f"year={day:%Y}", f"month={day:%m}", f"day={day:%d}")
        writer = nothing.write.mode("overwrite")
        writer.options(**CSV_OPTIONS).csv(folder) if LANDING_FORMATS[dataset] == "csv" else writer.options(**JSON_OPTIONS).json(folder)


def read_landing_day(spark: SparkSession, root: str, dataset: str, day) -> DataFrame:
    """One landing day of a dataset; the day filter prunes to that folder."""
    return read_landed(spark, root, dataset).filter(F.col("batch_date") == F.lit(day))


def balanced(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Bring rows of a partition value together, so that its folder gets a few well-sized files.

    Adaptive execution also splits large values. It is off inside streams that keep state, where
    Spark ignores the hint; there the plain repartitioning remains.
    """
    return df.repartition(*cols).hint("rebalance", *cols)


def write_partitioned(df: DataFrame, path: str, partition_cols: Iterable[str]) -> None:
    """Replace the partitions present in ``df`` (dynamic partition overwrite)."""
    cols = list(partition_cols)
    writer = balanced(df, cols).write.mode("overwrite").options(**REPLACE_PARTITIONS)
    writer.partitionBy(*cols).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole table (full refresh)."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
