"""Merging the small files of the silver tables without changing a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.config import prepare_session
from shopwright.plans import batch
from shopwright.sources import files, loads

TARGET_BYTES = 128 * 1024 * 1024
REPORT = "dataset string, row_date date, rows long, files_before long, files_after long"


class CompactionFailed(RuntimeError):
    """The merged files do not hold the same rows; the old ones stay in use."""


def _by_date(rows: DataFrame, date_col: str) -> dict:
    """For each date its rows, files, their size and a sum over all values: one entry a date."""
    columns = [c for c in rows.columns if c != "load"]
    each = rows.select(
        F.col(date_col).alias("date"), F.xxhash64(*sorted(columns)).cast("decimal(38, 0)").alias("print"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
    )
    of_file = each.groupBy("date", "file", "size").agg(F.count(F.lit(1)).alias("rows"), F.sum("print").alias("print"))
    found = of_file.groupBy("date").agg(F.sum("rows"), F.count("file"), F.sum("size"), F.sum("print")).collect()
    return {date: tuple(facts) for date, *facts in found}


def compact_table(spark: SparkSession, root: str, name: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of one silver table and report its files by row date.

    A date gets a file for each ``target_bytes`` that it takes up, at least one and never more than
    before. The merged files are a load of their own: they are compared with the old rows, value by value
    through a hash, and only then entered for all drops at once. A run that stops before has changed
    nothing, and a drop that is loaded again later is replaced as ever. Old files are left to
    readers that have begun with them.
    """
    prepare_session(spark)
    path, schema, date_col = files.silver_path(root, name), batch.SILVER_SCHEMAS[name], batch.SILVER_DATES[name]
    drops = loads.registered(spark, root, name).of_drop
    if not drops:
        return spark.createDataFrame([], REPORT)
    stored = loads.read_loads(spark, root, name, path, schema)
    before = after = _by_date(stored, date_col)
    wanted = {date: max(1, min(count, size // target_bytes)) for date, (_, count, size, _) in before.items()}
    if any(wanted[date] < count for date, (_, count, _, _) in before.items()):
        plan = spark.createDataFrame(list(wanted.items()), "__date date, __files long")  # one row a date
        values = [c for c in stored.columns if c != "load"]
        merged = (
            stored.join(F.broadcast(plan), F.col(date_col).eqNullSafe(F.col("__date")))
            .withColumn("__file", F.pmod(F.xxhash64(*values), F.col("__files")))
            .repartition(date_col, "__file").select(values)
        )
        load = loads.new_load()
        loads.write_parts(merged, path, load, date_col)
        after = _by_date(loads.read_load(spark, path, schema, load), date_col)
        same = lambda facts: {date: (rows, total) for date, (rows, _, _, total) in facts.items()}
        if same(before) != same(after):
            raise CompactionFailed(f"{name}: merged files differ from the stored rows and are not used")
        loads.enter_load(spark, root, load, [name], drops)
    report = [(name, date, rows, count, after[date][1]) for date, (rows, count, _, _) in before.items()]
    return spark.createDataFrame(report, REPORT)


def compact_silver(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact silver orders and clickstream; one row for each table and row date."""
    return compact_table(spark, root, "orders", target_bytes).unionByName(
        compact_table(spark, root, "clickstream", target_bytes)
    )
