"""Runnable jobs over one folder of tables: each takes ``(spark, folder)``.

``folder`` holds the project tables as Parquet (``export_files``,
``work_log_rows``, ``catalog_rows``, ``work_ledger``, ``service_catalog``,
``page_requests``).  Where a job needs an export, a date or a range, it
takes them from the data (see :mod:`minutebook.plans.inputs`); the library
functions they call take those inputs as arguments.

Jobs that change stored tables create a fresh store under the cluster's
shared folder (``spark.checkpoint.dir``), load ``work_ledger`` and
``service_catalog`` into it, run the change and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook import functions as fn
from minutebook.operators import normalize as nz
from minutebook.operators import reconcile as rc
from minutebook.operators import reports as rp
from minutebook.operators.names import match_uncatalogued_works as match_works
from minutebook.plans import replay as rpl
from minutebook.plans import request_log
from minutebook.plans import sync as sy
from minutebook.plans import timeline as tl
from minutebook.plans.audit import load_history as load_history_of
from minutebook.plans.audit import quarantine
from minutebook.plans.inputs import (
    Tables,
    export_summary,
    ledger_as_of,
    ledger_recent_months,
    ledger_recent_range,
    sample_catalog_export,
    sample_period_day,
    sample_refresh_time,
    sample_work_log_export,
)
from minutebook.schemas import DEFAULT_CATEGORY, KIND_CATALOG, KIND_WORK_LOG, LEDGER_COLUMNS
from minutebook.sources import exports as ex
from minutebook.sources.tables import Store

LEDGER_WITH_ID = ["row_id", *LEDGER_COLUMNS]


def _ledger(t: Tables) -> DataFrame:
    return t.work_ledger.select(*LEDGER_WITH_ID)


def _catalog(t: Tables) -> DataFrame:
    return t.service_catalog.select("work", "minutes")


def _store_with(t: Tables, label: str) -> Store:
    """A fresh store holding ``work_ledger`` and ``service_catalog``."""
    store = Store.fresh(t.spark, label)
    store.load_ledger(t.work_ledger)
    store.load_catalog(t.service_catalog)
    return store


def _staged_sample(t: Tables):
    export_id, as_of = sample_work_log_export(t)
    listing, rows = sy.export_rows(t.export_files, t.work_log_rows, export_id)
    return nz.stage_snapshot(listing, rows), export_id, as_of


# ------------------------------------------------------------ column functions


def parse_iso_date(spark: SparkSession, folder: str) -> DataFrame:
    """Report-form start and end fields read as dates, with whether each was read."""
    r = Tables(spark, folder).page_requests
    s, e = fn.parse_iso_date("start_date"), fn.parse_iso_date("end_date")
    return r.select("request_id", s.alias("start_day"), e.alias("end_day"),
                    s.isNotNull().alias("start_ok"), e.isNotNull().alias("end_ok"))


def end_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Form bounds as timestamps: the start at 00:00:00, the end at 23:59:59."""
    r = Tables(spark, folder).page_requests
    return r.select("request_id",
                    fn.day_start(fn.parse_iso_date("start_date")).alias("start_at"),
                    fn.day_end(fn.parse_iso_date("end_date")).alias("end_at"))


def period_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """The work-log export file each request's month would load."""
    r = Tables(spark, folder).page_requests
    return r.select("request_id", fn.period_file_name("requested_at").alias("file_name"))


def line_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """quantity x standard minutes of every catalogued ledger row."""
    t = Tables(spark, folder)
    return (rp.join_standard_time(_ledger(t), _catalog(t))
            .select("row_id", fn.line_minutes().alias("line_minutes")))


def round_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per engineer: exact sum of line minutes and its rounded total."""
    t = Tables(spark, folder)
    return rp.round_minutes(rp.join_standard_time(_ledger(t), _catalog(t)))


def coerce_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticket, amount, engineer and service cells of every work-log row."""
    return nz.coerce_cells(Tables(spark, folder).work_log_rows)


def refresh_action(spark: SparkSession, folder: str) -> DataFrame:
    """What each logged refresh request asks to load."""
    r = Tables(spark, folder).page_requests.where(F.col("route") == "/update_reports")
    a = fn.refresh_action("json_body")
    return r.select("request_id", a.alias("action"), fn.refresh_load(a).alias("load"))


def format_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Export date-time text as whole-second timestamps and canonical text."""
    w = Tables(spark, folder).work_log_rows
    ts = fn.parse_work_timestamp("date_and_time")
    return w.select("file_id", "src_row", ts.alias("worked_at"),
                    fn.timestamp_text(ts).alias("text"))


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities read with the decimal-comma rule, and whether each is loadable."""
    w = Tables(spark, folder).work_log_rows
    q = fn.parse_decimal_comma("quantity")
    return w.select("file_id", "src_row", q.alias("quantity_value"),
                    (F.col("quantity").isNull() | q.isNotNull()).alias("valid"))


def month_key(spark: SparkSession, folder: str) -> DataFrame:
    """Year-month of every ledger row."""
    return (Tables(spark, folder).work_ledger
            .select("row_id", fn.month_key("worked_at").alias("month")))


# ------------------------------------------------------------ scans and checks


def scan_work_log(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ex.scan_work_log(t.export_files, t.work_log_rows)


def scan_catalog(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ex.scan_catalog(t.export_files, t.catalog_rows)


def scan_period_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The work-log files of the month of the first work-log export."""
    t = Tables(spark, folder)
    return ex.scan_period_snapshot(t.export_files, sample_period_day(t))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ex.latest_snapshot(t.export_files, t.work_log_rows, t.catalog_rows)


def stage_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The sample work-log export normalised into typed ledger columns."""
    staged, _, _ = _staged_sample(Tables(spark, folder))
    return staged


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Offences of the first work-log export that has any (empty if none has)."""
    t = Tables(spark, folder)
    s = export_summary(t.export_files, t.work_log_rows, t.catalog_rows)
    row = (s.where((F.col("kind") == KIND_WORK_LOG) & (F.col("n_offences") > 0))
           .orderBy("exported_at", "export_id").select("export_id").first())
    export_id = row[0] if row is not None else sample_work_log_export(t)[0]
    listing, rows = sy.export_rows(t.export_files, t.work_log_rows, export_id)
    return nz.validate_batch(listing, rows)


def quarantine_rejected_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Refused work-log exports: offending rows per export and reason.

    The refused rows themselves are written to a quarantine folder under the
    shared folder (see :func:`minutebook.plans.audit.quarantine`)."""
    t = Tables(spark, folder)
    return quarantine(t.export_files, t.work_log_rows)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create a store, load the given ledger and catalog, and list its tables:
    ``table, n_rows, n_partitions``."""
    t = Tables(spark, folder)
    store = _store_with(t, "create")
    store.create_tables()  # a second call keeps the tables and their rows
    led, cat = store.ledger(), store.catalog()
    parts = spark.sql(f"SHOW PARTITIONS {store.ledger_table}").count()
    return (led.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit("ledger").alias("table"), "n_rows",
                    F.lit(parts).cast("bigint").alias("n_partitions"))
            .unionByName(cat.agg(F.count(F.lit(1)).alias("n_rows"))
                         .select(F.lit("catalog").alias("table"), "n_rows",
                                 F.lit(0).cast("bigint").alias("n_partitions"))))


def commit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the sample export into a stored ledger and read the table back."""
    t = Tables(spark, folder)
    export_id, as_of = sample_work_log_export(t)
    store = _store_with(t, "commit")
    sy.apply_export(store, t.export_files, t.work_log_rows, export_id, as_of)
    return store.ledger()


def scan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows of its last three months, with their month key."""
    t = Tables(spark, folder)
    first, last = ledger_recent_months(t.work_ledger)
    return rp.filter_months(_ledger(t), first, last).withColumn("month", fn.month_key("worked_at"))


def report_json(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.report_json(rp.report_current_month(_ledger(t), _catalog(t),
                                                  ledger_as_of(t.work_ledger)))


# ------------------------------------------------------------ loads


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    staged, _, as_of = _staged_sample(t)
    return rc.load_summary(t.work_ledger, staged, as_of)


def _sync_job(spark: SparkSession, folder: str, null_keys: str) -> DataFrame:
    t = Tables(spark, folder)
    export_id, as_of = sample_work_log_export(t)
    store = _store_with(t, "sync")
    sy.apply_export(store, t.export_files, t.work_log_rows, export_id, as_of, null_keys)
    return store.ledger().select(*LEDGER_COLUMNS)


def sync_work_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger after syncing the sample export (NULL tickets distinct)."""
    return _sync_job(spark, folder, "distinct")


def sync_work_log_null_equal(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger after syncing the sample export (NULL tickets equal)."""
    return _sync_job(spark, folder, "equal")


def upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog after upserting the latest catalog export."""
    t = Tables(spark, folder)
    store = _store_with(t, "upsert")
    sy.apply_catalog_export(store, t.export_files, t.catalog_rows, sample_catalog_export(t))
    return store.catalog()


def upsert_catalog_fail_on_blank(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`upsert_catalog`, refusing an export with a blank duration."""
    t = Tables(spark, folder)
    store = _store_with(t, "upsert-strict")
    try:
        sy.apply_catalog_export(store, t.export_files, t.catalog_rows,
                                sample_catalog_export(t), on_blank="fail")
    except sy.RefusedExport:
        pass
    return store.catalog()


def replay_work_log_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after applying every work-log export in export order."""
    t = Tables(spark, folder)
    store = _store_with(t, "replay-ledger")
    rpl.replay_work_log(store, t.export_files, t.work_log_rows, t.catalog_rows)
    return store.ledger().select(*LEDGER_COLUMNS)


def replay_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per work-log export: whether a replay applies or skips it, and the
    months its sync would rewrite."""
    t = Tables(spark, folder)
    return rpl.replay_plan(t.export_files, t.work_log_rows, t.catalog_rows)


def replay_catalog_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after upserting every catalog export in export order."""
    t = Tables(spark, folder)
    store = _store_with(t, "replay-catalog")
    rpl.replay_catalog(store, t.export_files, t.work_log_rows, t.catalog_rows)
    return store.catalog()


def refresh_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """A work-log refresh at the landing time of the latest in-month export."""
    t = Tables(spark, folder)
    store = _store_with(t, "refresh")
    return rpl.refresh_and_report(store, t.export_files, t.work_log_rows, t.catalog_rows,
                                  "report", sample_refresh_time(t))


def truncate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Empty a stored ledger; the stored catalog keeps its rows."""
    t = Tables(spark, folder)
    store = _store_with(t, "truncate")
    store.truncate_ledger()
    return store.ledger().select(*LEDGER_COLUMNS)


# ------------------------------------------------------------ reports


def report_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes per engineer over the ledger's last months (whole days)."""
    t = Tables(spark, folder)
    start, end = ledger_recent_range(t.work_ledger)
    return rp.report_date_range(_ledger(t), _catalog(t), start, end)


def report_current_month(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes per engineer for the month of the ledger's latest work."""
    t = Tables(spark, folder)
    return rp.report_current_month(_ledger(t), _catalog(t), ledger_as_of(t.work_ledger))


def report_period(spark: SparkSession, folder: str) -> DataFrame:
    """The form's 'custom' choice over the ledger's last months."""
    t = Tables(spark, folder)
    start, end = ledger_recent_range(t.work_ledger)
    return rp.report_period(_ledger(t), _catalog(t), "custom", start, end,
                            ledger_as_of(t.work_ledger))


def report_with_freshness(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    start, end = ledger_recent_range(t.work_ledger)
    report = rp.report_period(_ledger(t), _catalog(t), "custom", start, end,
                              ledger_as_of(t.work_ledger))
    return rp.report_with_freshness(report, t.work_ledger)


def answer_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.answer_page_requests(t.page_requests, _ledger(t), _catalog(t))


def minutes_by_engineer(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.minutes_by_engineer(rp.join_standard_time(_ledger(t), _catalog(t)))


def last_work_date(spark: SparkSession, folder: str) -> DataFrame:
    return rp.last_work_date(Tables(spark, folder).work_ledger)


def monthly_minutes_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.monthly_minutes_history(_ledger(t), _catalog(t))


def engineer_service_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Services behind each engineer's minutes over the ledger's last months."""
    t = Tables(spark, folder)
    start, end = ledger_recent_range(t.work_ledger)
    joined = rp.join_standard_time(rp.filter_date_range(_ledger(t), start, end), _catalog(t))
    return rp.engineer_service_mix(joined)


def ticket_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Standard minutes and billed amount of every ticket in the ledger."""
    t = Tables(spark, folder)
    return rp.ticket_minutes(_ledger(t), _catalog(t))


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog export, the services it adds and the minutes it changes."""
    t = Tables(spark, folder)
    rows = nz.catalog_seq(t.export_files.where(F.col("kind") == KIND_CATALOG), t.catalog_rows)
    history = rc.catalog_history(rc.catalog_updates_by_export(rows, DEFAULT_CATEGORY),
                                 rpl.catalog_exports(t.export_files), t.service_catalog)
    return rc.catalog_changes(history)


def match_uncatalogued_works(spark: SparkSession, folder: str) -> DataFrame:
    """The service meant by ledger works in another spelling or with a comment."""
    t = Tables(spark, folder)
    return match_works(_ledger(t), _catalog(t), t.catalog_rows.select("name"))


# ------------------------------------------------------------ what exports did over time


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of an engineer's monthly total, with the export behind it."""
    return tl.report_revisions(tl.build_timeline(Tables(spark, folder)))


def minutes_at_past_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly minutes with the durations of that time, and with today's."""
    return tl.minutes_at_past_durations(tl.build_timeline(Tables(spark, folder)))


def audit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Lines stored more or less often than the latest exports hold them."""
    return tl.audit_ledger(tl.build_timeline(Tables(spark, folder)))


def restate_past_months(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly minutes as reported, and as each month's latest export gives them."""
    return tl.restate_past_months(tl.build_timeline(Tables(spark, folder)))


def work_log_history(spark: SparkSession, folder: str) -> DataFrame:
    """Since when and until when exports held each work-log line."""
    return tl.work_log_history(tl.build_timeline(Tables(spark, folder)))


def replay_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """What every logged page request showed at its time."""
    return request_log.replay_request_log(Tables(spark, folder))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every load of a store after a replay of all exports."""
    t = Tables(spark, folder)
    store = _store_with(t, "load-history")
    rpl.replay_work_log(store, t.export_files, t.work_log_rows, t.catalog_rows)
    rpl.replay_catalog(store, t.export_files, t.work_log_rows, t.catalog_rows)
    return load_history_of(store, t.export_files)


# ------------------------------------------------------------ operators


def delete_vanished(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    staged, _, as_of = _staged_sample(t)
    return rc.delete_vanished(_ledger(t), staged, as_of)


def insert_or_ignore(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    staged, _, _ = _staged_sample(t)
    return rc.insert_or_ignore(_ledger(t), staged)


def anti_join_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    staged, _, _ = _staged_sample(t)
    return rc.anti_join_snapshot(_ledger(t), staged)


def anti_join_existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    staged, _, _ = _staged_sample(t)
    return rc.anti_join_existing_keys(staged, _ledger(t))


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    staged, _, _ = _staged_sample(Tables(spark, folder))
    return rc.dedup_first_wins(nz.filter_required(staged))


def filter_required(spark: SparkSession, folder: str) -> DataFrame:
    staged, _, _ = _staged_sample(Tables(spark, folder))
    return nz.filter_required(staged)


def _catalog_sample(t: Tables) -> DataFrame:
    return sy.export_catalog_rows(t.export_files, t.catalog_rows, sample_catalog_export(t))


def dedup_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The last row per exact name of the latest catalog export."""
    rows = _catalog_sample(Tables(spark, folder))
    return (rc.dedup_last_wins(rows.select("name", "seq", "src_row", "category",
                                           "duration_minutes"))
            .select("name", "src_row", "category", "duration_minutes"))


def valid_prefix(spark: SparkSession, folder: str) -> DataFrame:
    rows = _catalog_sample(Tables(spark, folder))
    return rc.valid_prefix(rows, DEFAULT_CATEGORY).select("src_row", "name", "minutes")


def filter_category(spark: SparkSession, folder: str) -> DataFrame:
    rows = _catalog_sample(Tables(spark, folder))
    return (nz.filter_category(rows, DEFAULT_CATEGORY)
            .select("src_row", "category", "name", "duration_minutes"))


def project_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return nz.project_catalog(Tables(spark, folder).catalog_rows)


def project_work_log(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return nz.project_work_log(t.export_files, t.work_log_rows)


def join_standard_time(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.join_standard_time(_ledger(t), _catalog(t))


def orphan_works(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.orphan_works(_ledger(t), _catalog(t))


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    start, end = ledger_recent_range(t.work_ledger)
    return rp.filter_date_range(_ledger(t), start, end)


def filter_current_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.filter_current_month(_ledger(t), ledger_as_of(t.work_ledger))
