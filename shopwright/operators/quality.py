"""Declarative data-quality checks whose result rows are violations.

The checks of one model are evaluated together: the model is grouped once by its
unique key, and the same grouping carries the not-null and positive-amount
violation counts, so adding a row-level check does not add a pass over the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "column_name", "check_name", "failures", "passed"]


@dataclass
class ModelChecks:
    """Checks declared on one model, in report order."""

    model: str
    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted_values: dict[str, Sequence[str]] = field(default_factory=dict)
    positive: Sequence[str] = ()

    def declared(self) -> list[tuple[str, str]]:
        out = [(c, "unique") for c in self.unique]
        out += [(c, "not_null") for c in self.not_null]
        out += [(c, "accepted_values") for c in self.accepted_values]
        out += [(c, "positive_amount") for c in self.positive]
        return out


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value seen in more than one row, with ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def accepted_values_violations(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside ``values``, with ``n_records``; NULL passes."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def positive_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL or not above zero."""
    return df.filter(F.col(column).isNull() | (F.col(column) <= 0))


def _row_checks(checks: ModelChecks) -> list[tuple[str, str, Column]]:
    """(column, check, per-row violation flag) of the row-level checks."""
    out = [(c, "not_null", F.col(c).isNull()) for c in checks.not_null]
    out += [(c, "positive_amount", F.col(c).isNull() | (F.col(c) <= 0)) for c in checks.positive]
    return out


def evaluate(df: DataFrame, checks: ModelChecks) -> DataFrame:
    """One row per declared check: (model, column_name, check_name, failures).

    With a unique key, the model is grouped by that key once; the same grouping
    carries the per-row violation counts, which are then summed, so the unique
    and row-level checks share one pass over the model. Accepted-values checks
    count distinct offending values in a second aggregate.
    """
    row_checks = _row_checks(checks)
    results: dict[tuple[str, str], Column] = {}
    parts: list[DataFrame] = []
    if checks.unique:
        key = checks.unique[0]
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.count_if(flag).alias(f"__r{i}") for i, (_, _, flag) in enumerate(row_checks)],
        )
        totals = per_key.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("__n") > 1)).alias("__unique"),
            *[F.sum(f"__r{i}").alias(f"__r{i}") for i in range(len(row_checks))],
        )
        results[(key, "unique")] = F.col("__unique")
        for extra in checks.unique[1:]:
            n = unique_violations(df, extra).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(n.select(F.lit(extra).alias("column_name"), F.lit("unique").alias("check_name"), "failures"))
    else:
        totals = df.agg(
            *[F.count_if(flag).alias(f"__r{i}") for i, (_, _, flag) in enumerate(row_checks)],
        )
    for i, (c, name, _) in enumerate(row_checks):
        results[(c, name)] = F.col(f"__r{i}")
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(name).alias("check_name"),
            F.coalesce(expr, F.lit(0)).cast("long").alias("failures"),
        )
        for (c, name), expr in results.items()
    ])
    parts.insert(0, totals.select(F.inline(rows)))
    for c, values in checks.accepted_values.items():
        outside = F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.col(c))
        n = df.agg(F.count_distinct(outside).cast("long").alias("failures"))
        parts.append(n.select(F.lit(c).alias("column_name"), F.lit("accepted_values").alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(checks.model).alias("model"), "column_name", "check_name", "failures")


def quality_report(models: dict[str, DataFrame], checks: Sequence[ModelChecks]) -> DataFrame:
    """All checks of all models: failures and passed (failures = 0)."""
    parts = [evaluate(models[c.model], c) for c in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def failed_checks(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """The failing checks of an evaluated report (a small, check-sized list)."""
    return [
        (r["model"], r["column_name"], r["check_name"], r["failures"])
        for r in report.filter(~F.col("passed")).collect()
    ]


class QualityGateFailed(RuntimeError):
    """Raised after all checks ran when at least one failed."""

    def __init__(self, failures):
        self.failures = failures
        lines = ", ".join(f"{m}.{c} {k}: {n}" for m, c, k, n in failures)
        super().__init__(f"{len(failures)} data checks failed: {lines}")
