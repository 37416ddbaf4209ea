"""Every job with a reference SQL statement, run on the small tables and on
the odd tables (nulls, repeated rows and keys), compared as multisets."""

from __future__ import annotations

import pytest

from conftest import as_bag, duck
from minutebook.plans import jobs
from minutebook.plans import sql

CASES = [
    (jobs.parse_iso_date, sql.FORM_DATES_SQL),
    (jobs.end_of_day, sql.DAY_BOUNDS_SQL),
    (jobs.period_file_name, sql.PERIOD_FILE_NAME_SQL),
    (jobs.line_minutes, sql.LINE_MINUTES_SQL),
    (jobs.round_minutes, sql.ROUNDED_TOTALS_SQL),
    (jobs.coerce_cells, sql.TYPED_CELLS_SQL),
    (jobs.refresh_action, sql.REFRESH_ACTION_SQL),
    (jobs.scan_work_log, sql.WORK_LOG_SCAN_SQL),
    (jobs.scan_catalog, sql.CATALOG_SCAN_SQL),
    (jobs.scan_period_snapshot, sql.PERIOD_FILES_SQL),
    (jobs.latest_snapshot, sql.LATEST_EXPORTS_SQL),
    (jobs.quarantine_rejected_exports, sql.REFUSED_EXPORTS_SQL),
    (jobs.scan_tables, sql.RECENT_MONTHS_SQL),
    (jobs.report_date_range, sql.RECENT_RANGE_TOTALS_SQL),
    (jobs.report_current_month, sql.LATEST_MONTH_TOTALS_SQL),
    (jobs.report_period, sql.RECENT_RANGE_TOTALS_SQL),
    (jobs.report_with_freshness, sql.RECENT_RANGE_TOTALS_FRESHNESS_SQL),
    (jobs.answer_page_requests, sql.REQUEST_TOTALS_SQL),
    (jobs.join_standard_time, sql.STANDARD_TIME_SQL),
    (jobs.orphan_works, sql.ORPHAN_ROWS_SQL),
    (jobs.minutes_by_engineer, sql.ALL_TIME_TOTALS_SQL),
    (jobs.filter_date_range, sql.RECENT_RANGE_ROWS_SQL),
    (jobs.filter_current_month, sql.LATEST_MONTH_ROWS_SQL),
    (jobs.project_catalog, sql.CATALOG_MINUTES_SQL),
    (jobs.project_work_log, sql.WORK_LOG_CELLS_SQL),
    (jobs.last_work_date, sql.LATEST_WORK_SQL),
    (jobs.monthly_minutes_history, sql.MONTHLY_TOTALS_SQL),
    (jobs.format_timestamp, sql.WHOLE_SECONDS_SQL),
    (jobs.parse_decimal_comma, sql.QUANTITY_VALUES_SQL),
    (jobs.month_key, sql.MONTH_OF_WORK_SQL),
    (jobs.stage_snapshot, sql.STAGED_SNAPSHOT_SQL),
    (jobs.filter_required, sql.REQUIRED_ROWS_SQL),
    (jobs.dedup_first_wins, sql.FIRST_PER_KEY_SQL),
    (jobs.anti_join_existing_keys, sql.UNSTORED_KEYS_SQL),
    (jobs.anti_join_snapshot, sql.UNMATCHED_STORED_SQL),
    (jobs.delete_vanished, sql.KEPT_AFTER_DELETE_SQL),
    (jobs.insert_or_ignore, sql.INSERTED_WITHOUT_DELETE_SQL),
    (jobs.sync_work_log, sql.SYNCED_LEDGER_SQL),
    (jobs.sync_work_log_null_equal, sql.SYNCED_LEDGER_NULL_EQUAL_SQL),
    (jobs.commit_changes, sql.COMMITTED_LEDGER_SQL),
    (jobs.load_summary, sql.LOAD_OUTCOMES_SQL),
    (jobs.validate_batch, sql.FIRST_OFFENDING_EXPORT_SQL),
    (jobs.truncate_ledger, sql.EMPTIED_LEDGER_SQL),
    (jobs.filter_category, sql.CHOSEN_CATEGORY_ROWS_SQL),
    (jobs.valid_prefix, sql.READABLE_PREFIX_SQL),
    (jobs.dedup_last_wins, sql.LAST_PER_NAME_SQL),
    (jobs.upsert_catalog, sql.UPSERTED_CATALOG_SQL),
    (jobs.upsert_catalog_fail_on_blank, sql.STRICT_UPSERTED_CATALOG_SQL),
    (jobs.engineer_service_mix, sql.SERVICE_MIX_SQL),
    (jobs.ticket_minutes, sql.TICKET_TOTALS_SQL),
    (jobs.catalog_changes, sql.CATALOG_CHANGES_SQL),
    (jobs.replay_plan, sql.REPLAY_PLAN_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, odd_dir, which, job, statement):
    folder = small_dir if which == "small" else odd_dir
    df = job(spark, folder)
    res = duck(folder).sql(statement)
    assert [c.lower() for c in df.columns] == [c.lower() for c in res.columns]
    assert as_bag(df.collect()) == as_bag(res.fetchall())


@pytest.mark.parametrize("job,statement", [
    (jobs.report_date_range, sql.RECENT_RANGE_TOTALS_SQL),
    (jobs.filter_current_month, sql.LATEST_MONTH_ROWS_SQL),
    (jobs.answer_page_requests, sql.REQUEST_TOTALS_SQL),
    (jobs.format_timestamp, sql.WHOLE_SECONDS_SQL),
    (jobs.sync_work_log, sql.SYNCED_LEDGER_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, job, statement):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = as_bag(job(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == as_bag(duck(small_dir).sql(statement).fetchall())
