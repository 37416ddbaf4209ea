"""Export listings and the decoded rows of the files they name.

``export_files`` lists every landed file (one row per file); several files
with one ``export_id`` together form one full snapshot.  Decoded rows carry
``file_id`` and the 1-based ``src_row`` of the row within its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.timeparse import date_literal, period_of_file_name
from minutebook.schemas import KIND_CATALOG, KIND_WORK_LOG


def scan_work_log(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Decoded work-log rows with their file's identity, path and snapshot.

    Rows of files missing from the listing, or listed as another kind, are
    not returned; empty files contribute no rows.
    """
    wl = (files.where(F.col("kind") == KIND_WORK_LOG)
          .select("file_id", "export_id", F.col("path").alias("src_file")))
    return (rows.join(wl, "file_id", "inner")
            .select("export_id", "file_id", "src_file", "src_row", "date_and_time",
                    "technician", "ticket_no", "service_labor", "quantity", "amount_uah"))


def scan_catalog(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Decoded catalog rows with their file's identity and snapshot."""
    cat = (files.where(F.col("kind") == KIND_CATALOG)
           .select("file_id", "export_id", F.col("path").alias("src_file")))
    return (rows.join(cat, "file_id", "inner")
            .select("export_id", "file_id", "src_file", "src_row",
                    "category", "name", "duration_minutes"))


def scan_period_snapshot(files: DataFrame, day) -> DataFrame:
    """Work-log export files of the month of ``day`` (a date or 'yyyy-MM-dd').

    The period is read from the file name (``Report-MM-YYYY.xls`` or
    ``Report-MM-YYYY (n).xls``); other names never match.
    """
    want = F.date_format(date_literal(day), "MM-yyyy")
    return (files
            .where(F.col("kind") == KIND_WORK_LOG)
            .withColumn("period", period_of_file_name("file_name"))
            .where(F.col("period") == want)
            .select("file_id", "export_id", "period", "file_name", "exported_at", "landed_at"))


def latest_snapshot(files: DataFrame, work_rows: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """For each work-log month and for the catalog, the latest export.

    A later export of a period wholly replaces the earlier ones, so the
    winner is the largest (exported_at, export_id) per group even when its
    files hold no rows.  ``n_rows`` counts its data rows over all its files.
    The choice runs on the listing (one row per file); the row counts are a
    partial aggregate over the decoded rows, then a join on file_id.
    """
    listed = (files
              .withColumn("period", F.when(F.col("kind") == KIND_WORK_LOG,
                                           period_of_file_name("file_name")))
              .where((F.col("kind") == KIND_CATALOG) | F.col("period").isNotNull()))
    winners = (listed
               .groupBy("kind", "period")
               .agg(F.max(F.struct("exported_at", "export_id")).alias("w"))
               .select("kind", "period", "w.export_id", "w.exported_at"))
    counts = (work_rows.select("file_id").unionByName(catalog_rows.select("file_id"))
              .groupBy("file_id").count())
    per_export = (listed.join(winners.select("export_id"), "export_id", "left_semi")
                  .join(counts, "file_id", "left")
                  .groupBy("export_id")
                  .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_rows")))
    return (winners.join(per_export, "export_id", "left")
            .select("kind", "period", "export_id", "exported_at",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
