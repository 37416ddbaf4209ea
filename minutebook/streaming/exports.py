"""Export listings read as a stream, and the loads driven by them.

The CRM lands export files in a folder; their listing (``export_files``) is
read with Spark's file stream source, so every listing file is read once and
the progress survives a stop in the checkpoint folder.  Three streams:

* :func:`arrivals_query` groups landed files into snapshots (a stateful
  de-duplication on ``file_id`` followed by a grouped aggregate);
* :func:`sync_query` applies arriving work-log snapshots to the stored
  ledger, each in its place in export order, and writes the month's report
  after each;
* :func:`catalog_query` upserts arriving catalog exports.

The loads run in ``foreachBatch``, as ordinary batch jobs over the months that
the new exports touch.  Listing and rows are read afresh for each micro-batch,
so they may land at any time.  The store's load log records every applied or
skipped export with its number of files: a micro-batch run again after a stop
(Spark replays the last uncommitted batch) skips what was already applied, and
an export of which more files have landed is applied again in its place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minutebook.functions.timeparse import period_of_file_name
from minutebook.operators.reports import report_current_month
from minutebook.plans.inputs import export_summary
from minutebook.plans.replay import apply_work_log_exports, catalog_exports, fold_catalog_exports
from minutebook.plans.sync import apply_catalog_export
from minutebook.schemas import DEFAULT_CATEGORY, EXPORT_FILES, KIND_CATALOG, KIND_WORK_LOG
from minutebook.sources.tables import Store


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is; a single
    file as a one-file glob (the source lists folders and globs only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_listing_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The export listing at ``path`` as a streaming DataFrame."""
    reader = spark.readStream.schema(EXPORT_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


# ------------------------------------------------------------ arrivals


def snapshot_arrivals(listing: DataFrame) -> DataFrame:
    """Landed files grouped into snapshots: one row per export.

    A file listed twice (a re-landed listing, a replayed source) counts
    once: ``dropDuplicates`` on ``file_id`` keeps one state entry per file,
    a listing-sized state.  The aggregate is order-independent, so files
    may arrive in any order and any number of micro-batches.
    """
    return (listing.dropDuplicates(["file_id"])
            .groupBy("export_id")
            .agg(F.max("kind").alias("kind"),
                 F.min(F.when(F.col("kind") == KIND_WORK_LOG,
                              period_of_file_name("file_name"))).alias("period"),
                 F.max("exported_at").alias("exported_at"),
                 F.count(F.lit(1)).alias("n_files"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at")))


def arrivals_query(listing: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Start the arrivals stream; each micro-batch rewrites ``out_path``
    with the complete table of snapshots (one row per export)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    w = (snapshot_arrivals(listing).writeStream.outputMode("complete")
         .foreachBatch(write).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ------------------------------------------------------------ loads


#: A table, or a function that reads it as it is now.
Table = DataFrame | Callable[[], DataFrame]


def _now(table: Table) -> DataFrame:
    return table() if callable(table) else table


def _listing(files: Table) -> DataFrame:
    """The listing as it is now; a file that is listed twice counts once."""
    return _now(files).dropDuplicates(["file_id"])


def _new_exports(batch: DataFrame, files: DataFrame, store: Store, kind: str) -> DataFrame:
    """``export_id`` of the exports in the micro-batch that the store has not
    logged yet, or with fewer files than have landed."""
    log = store.load_log().where(F.col("kind") == kind).select("export_id", F.col("n_files").alias("logged"))
    landed = files.where(F.col("kind") == kind).groupBy("export_id").agg(F.count(F.lit(1)).alias("landed"))
    return (batch.where(F.col("kind") == kind).select("export_id").distinct()
            .join(landed, "export_id").join(log, "export_id", "left")
            .where("logged IS NULL OR landed > logged").select("export_id"))


def write_report(store: Store, reports_path: str, export_id: int, as_of) -> None:
    """The current-month report of ``as_of`` after an export, kept per export."""
    (report_current_month(store.ledger(), store.catalog(), as_of)
     .withColumn("as_of", F.lit(as_of).cast("date"))
     .write.mode("overwrite").parquet(f"{reports_path}/export_id={export_id}"))


def apply_work_log_batch(store: Store, batch: DataFrame, files: Table, work_rows: Table,
                         catalog_rows: DataFrame, reports_path: str | None = None,
                         null_keys: str = "distinct") -> list[tuple[int, str]]:
    """Apply the new work-log exports of one micro-batch, each in its place in
    export order.

    Invalid exports, and exports whose file name names no month, are
    skipped and logged; every applied export is followed by the current
    month's report for its period.
    """
    files, work_rows = _listing(files), _now(work_rows)
    listing = files.join(_new_exports(batch, files, store, KIND_WORK_LOG), "export_id", "left_semi")
    rows = work_rows.join(listing.select("file_id"), "file_id", "left_semi")
    pending = export_summary(listing, rows, catalog_rows.limit(0)).collect()  # one row per export
    return apply_work_log_exports(store, files, work_rows, pending, null_keys, reports_path)


def apply_catalog_batch(store: Store, batch: DataFrame, files: Table,
                        catalog_rows: Table, reports_path: str | None = None,
                        as_of=None, category: str = DEFAULT_CATEGORY) -> list[tuple[int, str]]:
    """Upsert the new catalog exports of one micro-batch.

    Upserts replace by name and never delete, so it is enough to upsert
    everything from the first new export on, in export order: a late export
    takes its place, and later ones win again.  That is one fold and one
    publish.  With ``reports_path``, each export is published on its own and the
    current-month report of ``as_of`` (default: the date the export was made)
    is written after it.
    """
    files, catalog_rows = _listing(files), _now(catalog_rows)
    new = {int(r[0]) for r in _new_exports(batch, files, store, KIND_CATALOG).collect()}
    if not new:
        return []
    known = new | store.logged_exports(KIND_CATALOG)
    order = [r for r in catalog_exports(files).orderBy("exported_at", "export_id").collect()
             if int(r["export_id"]) in known]
    ids = [int(r["export_id"]) for r in order]
    first = min(ids.index(i) for i in new)
    lost = {} if reports_path else fold_catalog_exports(store, files, catalog_rows, ids[first:], category)
    for export_id, r in zip(ids[first:], order[first:]):
        if reports_path:
            lost[export_id] = apply_catalog_export(store, files, catalog_rows, export_id, category)
            write_report(store, reports_path, export_id, as_of if as_of is not None else r["exported_at"].date())
        store.log_load(export_id, KIND_CATALOG, "applied", n_lost=lost.get(export_id, 0), n_files=r["n_files"])
    return [(i, "applied") for i in ids if i in new]


def _start(listing: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = listing.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def sync_query(store: Store, listing: DataFrame, files: Table, work_rows: Table,
               catalog_rows: DataFrame, checkpoint: str, reports_path: str | None = None,
               null_keys: str = "distinct", available_now: bool = True) -> StreamingQuery:
    """Start the work-log sync stream over the listing stream ``listing``.

    ``files`` is the same listing as a table, ``work_rows`` the decoded rows;
    where either grows while the stream runs, pass a function that reads it.
    No watermark: a late export is applied whenever it lands, and the ledger is
    the same for any order of arrival.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_work_log_batch(store, batch, files, work_rows, catalog_rows,
                             reports_path, null_keys)

    return _start(listing.where(F.col("kind") == KIND_WORK_LOG), handle, checkpoint,
                  available_now)


def catalog_query(store: Store, listing: DataFrame, files: Table, catalog_rows: Table,
                  checkpoint: str, reports_path: str | None = None,
                  category: str = DEFAULT_CATEGORY,
                  available_now: bool = True) -> StreamingQuery:
    """Start the catalog upsert stream over the listing stream ``listing``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_catalog_batch(store, batch, files, catalog_rows, reports_path,
                            category=category)

    return _start(listing.where(F.col("kind") == KIND_CATALOG), handle, checkpoint,
                  available_now)
