"""Landed CSV files whose header has changed: values are bound by name, never by place.

The header of every file is read before any of its rows. Files with the same header are then
read together in their own column order, so each value comes with the name that its file gave it.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.config import prepare_session
from shopwright.sources import files, schemas

REPORT = """file string, loaded boolean, reason string, missing_columns array<string>,
    unknown_columns array<string>, moved_columns array<string>"""


@dataclass(frozen=True)
class FileHeader:
    """The columns of one file, against those that were expected."""

    file: str
    columns: tuple[str, ...]
    expected: tuple[str, ...]
    required: frozenset[str]

    @property
    def missing(self) -> list[str]:
        return [c for c in self.expected if c not in self.columns]

    @property
    def unknown(self) -> list[str]:
        return [c for c in self.columns if c not in self.expected]

    @property
    def moved(self) -> list[str]:
        """Known columns that stand in another order among each other."""
        known = [c for c in self.columns if c in self.expected]
        usual = [c for c in self.expected if c in self.columns]
        return [c for c, other in zip(known, usual, strict=False) if c != other]

    @property
    def reason(self) -> str | None:
        """Why the whole file is rejected; None if it can be loaded."""
        if not self.columns:
            return "no header"
        repeated = sorted({c for c in self.expected if self.columns.count(c) > 1})
        if repeated:
            return f"repeated columns: {', '.join(repeated)}"
        lacking = [c for c in self.missing if c in self.required]
        return f"required columns missing: {', '.join(lacking)}" if lacking else None


def read_headers(
    spark: SparkSession, path: str, expected: Iterable[str], required: Iterable[str]
) -> list[FileHeader]:
    """The header of every CSV file under ``path``; only the beginning of each file is read."""
    names, needed = tuple(expected), frozenset(required)
    try:
        found = sorted(spark.read.text(path).inputFiles())
    except AnalysisException:
        return []

    def read(file: str) -> FileHeader:
        first = spark.read.text(file).select("value", "_metadata.file_path").head()
        line = first.value.removeprefix("\ufeff") if first else ""
        return FileHeader(first.file_path if first else file, tuple(next(csv.reader([line]), ())), names, needed)

    with ThreadPoolExecutor(8) as readers:
        return list(readers.map(read, found))


def read_by_header(spark: SparkSession, root: str, dataset: str, headers: list[FileHeader]) -> DataFrame:
    """The rows of all accepted files in the dataset's own schema, with their ``batch_date``.

    Unknown columns are ignored, and missing ones are null.
    """
    fields = schemas.DATASETS[dataset][1]
    types = {f.name: f.dataType for f in fields}
    layouts: dict[tuple[str, ...], list[str]] = {}
    for header in headers:
        if header.reason is None:
            layouts.setdefault(header.columns, []).append(header.file)
    rows = spark.createDataFrame([], schemas.with_batch_date(fields))
    for columns, own in layouts.items():
        # Unknown columns get names of their own, as a file may repeat them or name a day part.
        names = [c if c in types else f"__unknown_{i}" for i, c in enumerate(columns)]
        layout = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names] + files.DAY_PART_FIELDS)
        reader = spark.read.schema(layout).options(**files.CSV_OPTIONS).option("basePath", files.raw_path(root, dataset))
        read = reader.csv(own).withColumn("batch_date", files.day_parts_to_date())
        values = [F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
        rows = rows.unionByName(read.select(*values, "batch_date"))
    return rows


def load_by_header(
    spark: SparkSession, root: str, dataset: str, required: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Read a landed CSV dataset by column name; return its rows and a report with one row for each file.

    A file that lacks a required column, or names a known one twice, is rejected whole: its lines are kept
    with the reason in the quarantine table ``rejected_<dataset>_files``, and the other files still load. Loading
    again writes the same quarantine again.
    """
    prepare_session(spark)
    fields = schemas.DATASETS[dataset][1]
    headers = read_headers(spark, files.raw_path(root, dataset), fields.names, required)
    report = spark.createDataFrame(
        [(h.file, h.reason is None, h.reason, h.missing, h.unknown, h.moved) for h in headers], REPORT
    )
    rejected = [h.file for h in headers if h.reason is not None]
    lines = spark.createDataFrame([], "file string, line string")
    if rejected:
        text = spark.read.option("basePath", files.raw_path(root, dataset)).text(rejected)
        lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    reasons = report.filter("not loaded").select("file", "reason")  # one row a file
    files.write_table(lines.join(reasons, "file"), files.quarantine_path(root, f"rejected_{dataset}_files"))
    return read_by_header(spark, root, dataset, headers), report
