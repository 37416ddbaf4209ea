"""Stored tables: publishing months, refusing exports, replays and streams
that stop and resume.  Replays here run over the first work-log exports of
the small tables, so that each test stays short."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from minutebook.plans import sync as sy
from minutebook.plans.inputs import Tables, export_summary, period_first_day
from minutebook.schemas import LEDGER_COLUMNS
from minutebook.streaming import exports as sx

N_EXPORTS = 5


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def first_exports(t: Tables, n: int = N_EXPORTS):
    """The listing of the first ``n`` work-log exports, and their summary rows."""
    summary = (export_summary(t.export_files, t.work_log_rows, t.catalog_rows)
               .where(F.col("kind") == "work_log").orderBy("exported_at", "export_id")
               .limit(n).collect())
    ids = [int(r["export_id"]) for r in summary]
    return t.export_files.where(F.col("export_id").isin(ids)), summary


def model_replay(t: Tables, summary):
    """The ledger after syncing each valid export in order, all in memory."""
    ledger = t.work_ledger.select(*LEDGER_COLUMNS)
    for r in summary:
        if r["n_offences"] or r["period"] is None:
            continue
        ledger = sy.sync_export(ledger, t.export_files, t.work_log_rows, int(r["export_id"]),
                                period_first_day(r["period"]))
        ledger = t.spark.createDataFrame(ledger.collect(), ledger.schema)
    return as_bag(ledger.collect())


class Stop(Exception):
    pass


@pytest.fixture(params=["static", "dynamic"])
def overwrite_mode(spark, request):
    """Both modes in which a session may overwrite partitions."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


def test_arrivals_count_each_file_once(spark, tables, tmp_path_factory):
    landing = str(tmp_path_factory.mktemp("arrivals"))
    out = str(tmp_path_factory.mktemp("snapshots"))
    ck = str(tmp_path_factory.mktemp("ck"))
    listing = tables.export_files
    listing.coalesce(1).write.mode("append").parquet(landing)
    sx.arrivals_query(sx.read_listing_stream(spark, landing), out, ck).awaitTermination()
    listing.coalesce(1).write.mode("append").parquet(landing)  # the same files land again
    sx.arrivals_query(sx.read_listing_stream(spark, landing), out, ck).awaitTermination()
    got = {r["export_id"]: r["n_files"] for r in spark.read.parquet(out).collect()}
    want = {r[0]: r[1] for r in listing.groupBy("export_id").count().collect()}
    assert got == want
