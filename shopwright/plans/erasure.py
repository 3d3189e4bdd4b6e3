"""Erasing customers from every stored layer, for good.

Erased ids are kept in a list beside the tables. Orders and clicks lose the id and stay, so totals
do not change; customer snapshots go. Every later load applies the list to its rows, so a
drop that is loaded again brings nobody back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.config import prepare_session
from shopwright.plans import batch
from shopwright.sources import files, loads
from shopwright.sources.erased import add_erased, erased_customers, without_erased

#: Landed datasets that name customers, and whether their rows go with the customer.
DATASETS = {"orders": False, "clickstream": False, "customers": True}


def _holding_erased(rows: DataFrame, root: str, column: str) -> list:
    """The distinct values of ``column`` (landing days or loads) among rows of erased customers."""
    erased = erased_customers(rows.sparkSession, root)
    if erased is None:
        return []
    return [r[0] for r in rows.join(erased, "customer_id", "left_semi").select(column).distinct().collect()]


def _erase_landed(spark: SparkSession, root: str) -> None:
    for dataset, remove in DATASETS.items():
        landed = files.read_landed_if_any(spark, root, dataset)
        days = _holding_erased(landed, root, "batch_date") if landed is not None else []
        if days:
            kept = without_erased(landed.filter(F.col("batch_date").isin(days)), root, remove, in_place=True)
            files.land_again(kept, root, dataset, days)


def erase_customers(spark: SparkSession, root: str, customer_ids: DataFrame) -> DataFrame:
    """Erase the customers in ``customer_ids`` (column customer_id) from the lake under ``root``.

    Ids match exactly; null ids are ignored. Landed days and loads that hold such a customer are
    written anew and their old files overwritten, then the marts are rebuilt. Erasing again, or
    after a stop, finishes what is left and changes nothing else.

    Returns one row for each silver table: rows before and after, snapshots deleted, and rows
    that lost their customer.
    """
    prepare_session(spark)
    tables = {
        name: (files.silver_path(root, name), batch.SILVER_SCHEMAS[name], batch.SILVER_DATES[name], remove)
        for name, remove in DATASETS.items()
    }
    tables[batch.REJECTED] = (files.quarantine_path(root, batch.REJECTED), batch.REJECTED_SCHEMA, None, False)
    add_erased(customer_ids, root)
    _erase_landed(spark, root)
    report = []
    for name, (path, schema, date_col, remove) in tables.items():
        current = lambda only=None: loads.read_loads(spark, root, name, path, schema, only)
        counts = (F.count(F.lit(1)), F.count("customer_id"))
        before = current().agg(*counts).first()
        holding = _holding_erased(loads.read_everything(spark, root, name, path, schema), root, "load")
        if holding:
            of_drop = loads.registered(spark, root, name).of_drop
            load = loads.new_load()
            kept = without_erased(current(holding).drop("load"), root, remove, in_place=True)
            loads.write_parts(kept, path, load, date_col)  # rows of a date already share its files
            loads.enter_load(spark, root, load, [name], [drop for drop, source in of_drop.items() if source in holding])
            loads.overwrite_with_nothing(spark, path, schema, holding, date_col)
        after = current().agg(*counts).first()
        if name in DATASETS:
            deleted = before[0] - after[0]
            report.append((f"silver_{name}", before[0], after[0], deleted, 0 if remove else before[1] - after[1]))
    batch.rebuild_marts(spark, root, batch.publish_staging(spark, root))
    columns = "table_name string, rows_before long, rows_after long, rows_deleted long, rows_unlinked long"
    return spark.createDataFrame(report, columns)
