"""Changed headers, compaction, erasure, restated figures, reconciliation and backfills."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopwright.config import fresh_folder
from shopwright.jobs import models, reports
from shopwright.plans import batch, compaction, erasure, reconciliation
from shopwright.sources import files, headers, schemas

D = [dt.date(2026, 1, day) for day in range(1, 7)]


def made_up_drops(spark, days=D, late=True):
    """Invented drops: each day has orders of that day and of the day before, snapshots and clicks."""
    orders, customers, clicks = [], [], []
    for n, day in enumerate(days):
        for i in range(6):
            placed = day - dt.timedelta(days=i % 2 if late else 0)
            amount = -1.0 if i == 5 else 10.0 + n + i
            orders.append((f"O{day}-{i}", f"C{i % 3}", "P1", 1, amount, amount, "COMPLETED", f"{placed}T10:00:00", day))
            clicks.append((f"E{day}-{i}", "S1", f"C{i % 3}", "/cart", "Mobile", None, f"{placed}T10:00:00", day))
        orders.append(orders[-2])
        customers += [(f"C{i}", "Ann", "Lee", "a@b.example", "Gold", "Bonn", f"{day}T00:00:00", day) for i in range(3)]
    products = [("P1", "Lamp", "Home", 9.0), ("P1", "Lamp", "Home", 8.0)]
    return batch.Drops(
        spark.createDataFrame(orders, schemas.RAW_ORDERS), spark.createDataFrame(customers, schemas.RAW_CUSTOMERS),
        spark.createDataFrame(clicks, schemas.RAW_CLICKS), spark.createDataFrame(products, schemas.PRODUCT_CATALOG),
    )


def stored(spark, root):
    """All current rows of the silver tables and the quarantine, as text."""
    tables = {name: batch.read_silver(spark, root, name) for name in batch.SILVER_SCHEMAS}
    tables["rejected"] = batch.read_rejected(spark, root)
    return {name: sorted(map(str, rows.collect())) for name, rows in tables.items()}


def load_day_by_day(spark, root, days=D):
    for day in days:
        batch.load_drops(made_up_drops(spark).only([day]), root, "2026-02-01 00:00:00", [day])


def test_columns_are_bound_by_name(spark):
    root, rows = fresh_folder(spark, "test-headers"), []
    texts = [' padded\t', 'quote " and , comma', "line\nbreak", "é中", None, "plain"]
    for day, text in zip(D, texts, strict=True):
        rows.append(("O1", text, "P", 3, 1.5, 4.5, "PENDING", "2026-01-01", day))
    orders = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    usual = schemas.ORDER_FIELDS.names
    layouts = [usual, usual[::-1], [F.lit("web").alias("year"), *usual], [c for c in usual if c != "status"],
               [c for c in usual if c != "order_id"], [*usual, F.lit("x").alias("extra")]]
    for day, layout in zip(D, layouts, strict=True):
        folder = files.raw_path(root, "orders") + f"/year=2026/month=01/day={day:%d}"
        orders.filter(F.col("batch_date") == day).select(*layout).coalesce(1).write.options(**files.CSV_OPTIONS).csv(folder)
    loaded, report = headers.load_by_header(spark, root, "orders", ["order_id", "customer_id"])
    wanted = [r for r in rows if r[-1] != D[4]]
    wanted[3] = (*wanted[3][:6], None, *wanted[3][7:])
    assert sorted(map(tuple, loaded.collect()), key=lambda r: r[-1]) == wanted
    found = {r.file.split("day=")[1][:2]: r for r in report.collect()}
    assert found["01"][1:] == (True, None, [], [], [])
    assert set(found["02"].moved_columns) == set(usual) and found["03"].unknown_columns == ["year"]
    assert found["04"].missing_columns == ["status"] and found["04"].loaded
    assert (found["05"].loaded, found["05"].reason) == (False, "required columns missing: order_id")
    kept = spark.read.parquet(files.quarantine_path(root, "rejected_orders_files")).collect()
    assert len(kept) == 2 and {r.reason for r in kept} == {found["05"].reason}


def test_files_without_a_usable_header():
    header = lambda *columns: headers.FileHeader("f", columns, ("a", "b"), frozenset("a")).reason
    assert header() == "no header" and header("a", "b", "a") == "repeated columns: a" and header("a", "c", "c") is None


def test_restated_figures_lead_to_todays(spark, odd_dir):
    chains = {}
    for r in reports.metric_restatements(spark, odd_dir).orderBy("batch_date").collect():
        old, new = (r.old_total_orders, r.old_daily_gmv, r.old_completed_revenue), (r.new_total_orders, r.new_daily_gmv, r.new_completed_revenue)
        assert old != new and chains.get(r.order_date, old) == old
        chains[r.order_date] = new
    today = {r.order_date: (r.total_orders, r.daily_gmv, r.completed_revenue) for r in models.fct_daily_metrics(spark, odd_dir).collect()}
    assert chains and all(today[date] == figures for date, figures in chains.items())


def test_every_landed_row_is_accounted_for(spark):
    root = fresh_folder(spark, "test-reconciliation")
    drops = made_up_drops(spark).where(F.col("batch_date") != D[3])
    batch.load_drops(drops, root)
    found = {(r.dataset, r.batch_date): r for r in reconciliation.reconcile_loads(spark, drops, root).collect()}
    assert len(found) == 18
    assert found["orders", D[0]][2:] == (7, 2, 5, 10, 10, False)
    assert found["customers", D[0]][2:] == (3, 0, 0, 3, 3, False)
    assert found["clickstream", D[3]][2:] == (0, 0, 0, 0, 0, True)
    assert reconciliation.reconcile_loads(spark, drops.only([]), fresh_folder(spark, "test-nothing")).count() == 0
    with pytest.raises(reconciliation.ReconciliationFailed, match="2026-01-04: 7 landed, 0 stored"):
        reconciliation.reconcile_loads(spark, made_up_drops(spark), root)


def test_backfill_leaves_only_corrected_rows(spark):
    root, clean = fresh_folder(spark, "test-backfill"), fresh_folder(spark, "test-clean")
    at = "2026-02-01 00:00:00"
    batch.load_drops(made_up_drops(spark), root, at)
    corrected = made_up_drops(spark, late=False).only(D[1:3])  # the last day of the range has no rows at all
    marts = batch.backfill(spark, corrected, root, D[1], D[3], at)
    once = stored(spark, root)
    batch.load_drops(made_up_drops(spark).only([D[0], *D[4:]]), clean, at)
    batch.load_drops(corrected, clean, at)
    assert once == stored(spark, clean)
    figures = sorted(map(str, marts["fct_daily_metrics"].collect()))
    again = batch.backfill(spark, corrected, root, D[1], D[3], at)
    assert stored(spark, root) == once and sorted(map(str, again["fct_daily_metrics"].collect())) == figures


def test_groups_of_drops_load_like_one_after_the_other(spark):
    together, apart = fresh_folder(spark, "test-groups"), fresh_folder(spark, "test-groups")
    at, groups = "2026-02-01 00:00:00", [D[:2], [D[2]], D[3:]]
    drops = made_up_drops(spark).where(F.col("batch_date") != D[2])  # the second group has no rows at all
    for days in groups:
        batch.load_drops(drops.only(days), apart, at, days)
    batch.load_drop_groups(drops, together, groups, at)
    assert stored(spark, together) == stored(spark, apart)
    per_date = lambda root: {r[1]: r.files_before for r in compaction.compact_table(spark, root, "orders").collect()}
    assert per_date(together) == per_date(apart)
    for root in (together, apart):
        batch.load_drops(made_up_drops(spark).only([D[2]]), root, at, [D[2]])
    assert stored(spark, together) == stored(spark, apart)
