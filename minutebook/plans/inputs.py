"""Reading one folder of tables and choosing the inputs a job runs with.

Jobs that take an export, a date or a date range pick them from the data
itself, so every job scales with the tables it reads.  Each choice runs on a
small summary (one row per export, or one aggregate row); only that summary
reaches the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.timeparse import period_of_file_name
from minutebook.operators.normalize import validate_batch
from minutebook.schemas import KIND_CATALOG, KIND_WORK_LOG
from minutebook.sources.folder import read_table


@dataclass
class Tables:
    """The project tables of one folder, read lazily."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def export_summary(files: DataFrame, work_rows: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """One row per export: ``export_id, kind, period, exported_at, landed_at,
    n_files, n_rows, n_offences`` (offences only for work logs).

    Row counts and offences are partial aggregates over the decoded rows
    joined to the (small) file listing, so the largest table is scanned
    once per summary and never gathered.
    """
    counts = (work_rows.select("file_id").unionByName(catalog_rows.select("file_id"))
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("n")))
    per_export = (files.join(counts, "file_id", "left")
                  .groupBy("export_id", "kind")
                  .agg(F.max("exported_at").alias("exported_at"),
                       F.max("landed_at").alias("landed_at"),
                       F.min("file_name").alias("file_name"),
                       F.count(F.lit(1)).alias("n_files"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows")))
    offences = (validate_batch(files, work_rows, keep_export_id=True)
                .groupBy("export_id").agg(F.count(F.lit(1)).alias("n_offences")))
    return (per_export.join(offences, "export_id", "left")
            .select("export_id", "kind",
                    F.when(F.col("kind") == KIND_WORK_LOG,
                           period_of_file_name("file_name")).alias("period"),
                    "exported_at", "landed_at", "n_files", "n_rows",
                    F.coalesce("n_offences", F.lit(0)).cast("bigint").alias("n_offences")))


def period_first_day(period: str) -> dt.date:
    """``MM-YYYY`` -> the first day of that month."""
    month, year = period.split("-")
    return dt.date(int(year), int(month), 1)


def sample_work_log_export(t: Tables) -> tuple[int, dt.date]:
    """The first loadable, non-empty work-log export in export order, with
    ``as_of`` = the first day of the month its file name names.

    Candidates come from the listing and a per-file row count (only
    ``file_id`` is read); they are validated one at a time, in order, so
    usually only the first export's rows are checked.
    """
    counts = t.work_log_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    listing = t.export_files.where(F.col("kind") == KIND_WORK_LOG)
    candidates = (listing.join(counts, "file_id", "left")
                  .groupBy("export_id")
                  .agg(F.max("exported_at").alias("exported_at"),
                       F.min(period_of_file_name("file_name")).alias("period"),
                       F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))
                  .where((F.col("n_rows") > 0) & F.col("period").isNotNull())
                  .orderBy("exported_at", "export_id").collect())
    for row in candidates:
        export_id = int(row["export_id"])
        files = listing.where(F.col("export_id") == export_id)
        ids = [r[0] for r in files.select("file_id").collect()]
        if validate_batch(files, t.work_log_rows.where(F.col("file_id").isin(ids))).isEmpty():
            return export_id, period_first_day(row["period"])
    raise ValueError("no loadable work-log export")


def sample_catalog_export(t: Tables) -> int:
    """The latest catalog export in export order."""
    row = (t.export_files.where(F.col("kind") == KIND_CATALOG)
           .groupBy("export_id").agg(F.max("exported_at").alias("x"))
           .orderBy(F.desc("x"), F.desc("export_id")).select("export_id").first())
    if row is None:
        raise ValueError("no catalog export")
    return int(row[0])


def ledger_as_of(ledger: DataFrame) -> dt.date:
    """The date of the ledger's latest work: the report page's "today"."""
    last = ledger.agg(F.max("worked_at")).first()[0]
    if last is None:
        raise ValueError("empty ledger")
    return last.date()


def ledger_recent_range(ledger: DataFrame, months_back: int = 3) -> tuple[str, str]:
    """Form-style bounds (``yyyy-M-d``): from the first day of the month
    ``months_back`` months before the latest work, to the latest work day."""
    last = ledger_as_of(ledger)
    y, m = last.year, last.month - months_back
    while m < 1:
        y, m = y - 1, m + 12
    return f"{y}-{m}-1", f"{last.year}-{last.month}-{last.day}"


def ledger_recent_months(ledger: DataFrame, months_back: int = 2) -> tuple[str, str]:
    """``yyyy-MM`` of ``months_back`` months before the latest work, and of it."""
    start, _ = ledger_recent_range(ledger, months_back)
    last = ledger_as_of(ledger)
    y, m, _ = start.split("-")
    return f"{int(y):04d}-{int(m):02d}", last.strftime("%Y-%m")


def sample_period_day(t: Tables) -> dt.date:
    """First day of the period of the first work-log export in export order."""
    s = (t.export_files.where(F.col("kind") == KIND_WORK_LOG)
         .select(period_of_file_name("file_name").alias("p"), "exported_at", "export_id")
         .where(F.col("p").isNotNull())
         .orderBy("exported_at", "export_id").first())
    if s is None:
        raise ValueError("no work-log export")
    return period_first_day(s[0])


def sample_refresh_time(t: Tables) -> dt.datetime:
    """Landing time of the latest work-log export that landed within the
    month its file name names (a refresh at that moment loads it)."""
    s = (t.export_files.where(F.col("kind") == KIND_WORK_LOG)
         .select(period_of_file_name("file_name").alias("p"), "landed_at", "exported_at",
                 "export_id")
         .where(F.col("p") == F.date_format("landed_at", "MM-yyyy"))
         .orderBy(F.desc("exported_at"), F.desc("export_id")).first())
    if s is None:
        raise ValueError("no work-log export landed within its month")
    return s["landed_at"]
