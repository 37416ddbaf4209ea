"""Streaming jobs over one folder of tables: each takes ``(spark, folder)``.

The listing ``export_files`` of the folder is the stream source.  Each job
runs its stream until everything landed so far is processed (an
``availableNow`` trigger) and returns the resulting table; run again with the
same checkpoint, a stream picks up only files landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook.plans.inputs import Tables
from minutebook.schemas import LEDGER_COLUMNS
from minutebook.session import new_run_dir
from minutebook.sources.tables import Store
from minutebook.streaming import exports as sx


def _listing_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/export_files.parquet"


def stream_export_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots formed by the landed export files: one row per export."""
    run = new_run_dir(spark, "arrivals")
    listing = sx.read_listing_stream(spark, _listing_path(folder))
    sx.arrivals_query(listing, f"{run}/snapshots", f"{run}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/snapshots")


def _store(t: Tables, label: str) -> Store:
    store = Store.fresh(t.spark, label)
    store.load_ledger(t.work_ledger)
    store.load_catalog(t.service_catalog)
    return store


def stream_sync_work_log(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after the work-log stream applied every landed export."""
    t = Tables(spark, folder)
    store = _store(t, "stream-ledger")
    listing = sx.read_listing_stream(spark, _listing_path(folder))
    sx.sync_query(store, listing, lambda: t.export_files, lambda: t.work_log_rows, t.catalog_rows,
                  f"{store.location}/_checkpoint/work_log",
                  reports_path=f"{store.location}/_reports").awaitTermination()
    return store.ledger().select(*LEDGER_COLUMNS)


def stream_upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after the catalog stream upserted every landed export."""
    t = Tables(spark, folder)
    store = _store(t, "stream-catalog")
    listing = sx.read_listing_stream(spark, _listing_path(folder))
    sx.catalog_query(store, listing, lambda: t.export_files, lambda: t.catalog_rows,
                     f"{store.location}/_checkpoint/catalog",
                     reports_path=f"{store.location}/_reports").awaitTermination()
    return store.catalog()
