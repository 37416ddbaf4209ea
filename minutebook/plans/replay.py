"""Applying many exports in order, and serving one refresh.

Work-log snapshots depend on each other, as a sync reads the ledger that the
previous one left.  They are still applied together: what each one stores and
removes is worked out in one pass (:mod:`minutebook.operators.history`), over
the months that they touch.  Validity of all exports is decided up front in one
pass over the decoded rows.  Catalog exports only replace minutes by name, so a
catalog replay folds all of them in one pass.

Every applied or skipped export is logged in the store, in the same step that
publishes its result; a replay started again takes up the exports that are not
logged.  An export that lands late, or of which more files land, takes its own
place in the order: its months are restored and worked out again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.timeparse import month_key, period_of_file_name
from minutebook.operators.history import frequent_names, held_after, line_history
from minutebook.operators.normalize import catalog_seq, filter_required, stage_exports, stage_snapshot
from minutebook.operators.reconcile import (
    catalog_updates_by_export,
    fold_catalog,
    lost_after_blank,
)
from minutebook.operators.reports import join_standard_time, minutes_by_engineer, report_current_month
from minutebook.plans.inputs import export_summary, period_first_day
from minutebook.plans.sync import (
    RefusedExport,
    apply_catalog_export,
    apply_export,
    pick_export,
)
from minutebook.schemas import DEFAULT_CATEGORY, KIND_CATALOG, KIND_WORK_LOG, LEDGER_COLUMNS
from minutebook.sources.tables import Store


def pending_exports(store: Store, summary: DataFrame, kind: str) -> list:
    """Exports of ``kind`` not yet logged in ``store``, in export order.

    The list has one entry per export (a listing-sized result)."""
    done = store.logged_exports(kind)
    rows = (summary.where(F.col("kind") == kind)
            .orderBy("exported_at", "export_id")
            .select("export_id", "period", "n_files", "n_offences").collect())
    return [r for r in rows if int(r["export_id"]) not in done]


def replay_plan(files: DataFrame, work_rows: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """What a work-log replay would do, export by export, without doing it.

    One row per work-log export: ``export_id, exported_at, period, action,
    n_offences, n_loadable, months``.  ``action`` is ``apply`` for an export
    with no offence whose file name names a month, else ``skip``.  For an
    applied export, ``n_loadable`` counts its rows with every required value
    and ``months`` lists, sorted, the months its sync would rewrite: its
    period's month and every month a loadable row falls in.  A skipped
    export loads nothing (0 and an empty list).  All exports are staged in
    one pass; per export only a set of months (bounded by the calendar)
    is gathered, never its rows.
    """
    summary = (export_summary(files, work_rows, catalog_rows)
               .where(F.col("kind") == KIND_WORK_LOG))
    listing = files.where(F.col("kind") == KIND_WORK_LOG)
    per = (filter_required(stage_snapshot(listing, work_rows, keep_export_id=True))
           .groupBy("export_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.collect_set(month_key("worked_at")).alias("_m")))
    applies = (F.col("n_offences") == 0) & F.col("period").isNotNull()
    scope = F.concat(F.substring("period", 4, 4), F.lit("-"), F.substring("period", 1, 2))
    months = F.array_sort(F.array_distinct(F.concat(F.coalesce("_m", F.array().cast("array<string>")),
                                                    F.array(scope))))
    return (summary.join(per, "export_id", "left")
            .select("export_id", "exported_at", "period",
                    F.when(applies, F.lit("apply")).otherwise(F.lit("skip")).alias("action"),
                    "n_offences",
                    F.when(applies, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("n_loadable"),
                    F.when(applies, months).otherwise(F.array().cast("array<string>"))
                    .alias("months")))


def apply_work_log_exports(store: Store, files: DataFrame, work_rows: DataFrame, pending: list,
                           null_keys: str = "distinct", reports_path: str | None = None) -> list[tuple[int, str]]:
    """Apply the listed exports (rows of :func:`export_summary`) to the stored
    ledger as one load, each in its place in export order; invalid ones are
    skipped.  Returns ``(export_id, status)`` in that order.

    Exports that follow all applied ones are worked out from the ledger as it
    is.  Where an applied export comes later in the order, or more files of one
    have landed, the months that change are worked out anew from what they held
    before any export.  With ``reports_path``, the current-month report after
    each export is written to ``export_id=...`` there.
    """
    new = {int(r["export_id"]): r for r in pending}
    if not new:
        return []
    spark, known = store.spark, store.exports_in_ledger(KIND_WORK_LOG)
    listed = (files.where(F.col("kind") == KIND_WORK_LOG).groupBy("export_id")
              .agg(F.max("exported_at").alias("exported_at"), F.min(period_of_file_name("file_name")).alias("period"))
              .orderBy("exported_at", "export_id").collect())  # one row per export
    listed = [r for r in listed if int(r["export_id"]) in new or int(r["export_id"]) in known]
    ids = [int(r["export_id"]) for r in listed]
    before = [known.get(i, ("", 0))[0] == "applied" for i in ids]
    late = any(before[next(k for k, i in enumerate(ids) if i in new):])

    def valid(i: int, period) -> bool:
        return period is not None and (not new[i]["n_offences"] if i in new else known[i][0] == "applied")

    steps = [(i, k, f"{r['period'][3:]}-{r['period'][:2]}" if r["period"] else None, valid(i, r["period"]), i in new)
             for k, (i, r) in enumerate(zip(ids, listed), 1)
             if (i in new or late) and (valid(i, r["period"]) or i in known)]
    series = spark.createDataFrame(steps, "export_id bigint, step int, month string, valid boolean, new boolean")
    done = [(i, "applied" if valid(i, r["period"]) else "skipped") for i, r in zip(ids, listed) if i in new]
    log = [{"export_id": i, "kind": KIND_WORK_LOG, "status": status, "n_files": new[i]["n_files"],
            "detail": f"{new[i]['n_offences']} offences" if status == "skipped" else ""} for i, status in done]
    staged = stage_exports(files, work_rows, series)
    fresh = series.where("new")
    # Calendar months, however many rows there are.
    months = sorted({r[0] for r in filter_required(staged.join(F.broadcast(fresh.select("step")), "step", "left_semi"))
                     .select(month_key("worked_at")).distinct().collect()} | {s[2] for s in steps if s[4] and s[2]})
    store.complete_publishing()
    store.keep_before_exports(months)
    stored = store.before_exports(months) if late else store.ledger_months(months).select(*LEDGER_COLUMNS)
    loads = series.where("valid")
    own = staged.join(F.broadcast(loads.select("step")), "step", "left_semi").where(month_key("worked_at").isin(months))
    history = line_history(stored, own, loads.select("step", "month"), null_keys,
                           frequent_names(staged.select("engineer", "work")))
    if reports_path:
        path = store.staging_dir(f"history-{uuid.uuid4().hex[:12]}")
        history.write.parquet(path)
        history = spark.read.parquet(path)
    label = f"exports-{ids[0]}-{ids[-1]}-{len(steps)}"
    load = store.open_load(label) or store.stage_load(label, held_after(history), months, log)
    store.publish_load(load)
    if reports_path:
        reports = reports_after_loads(history, store.catalog(), loads.where(F.col("month").isin(months)))
        (reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("export_id").parquet(reports_path))
    store.finish_load(load)
    return done


def reports_after_loads(history: DataFrame, catalog: DataFrame, loads: DataFrame) -> DataFrame:
    """The current-month report after each load (``export_id``, ``step``,
    ``month``): ``export_id, as_of, engineer, total_minutes``."""
    lines = join_standard_time(history.withColumn("month", month_key("worked_at")), catalog)
    held = (lines.join(F.broadcast(loads), "month").where("since <= step AND (until IS NULL OR until > step)")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))))
    return (minutes_by_engineer(held, "export_id", "month")
            .select("export_id", F.to_date(F.concat("month", F.lit("-01"))).alias("as_of"), "engineer", "total_minutes"))


def replay_work_log(store: Store, files: DataFrame, work_rows: DataFrame,
                    catalog_rows: DataFrame, null_keys: str = "distinct",
                    after_each=None, exports_per_load: int = 512) -> list[tuple[int, str]]:
    """Apply every not yet applied work-log export to the stored ledger.

    ``as_of`` of each export is the first day of the month its file name
    names.  An export with offences, or whose name names no month, is
    skipped and logged as such.  ``exports_per_load`` exports are published
    together, and a replay that stops resumes after the last such load.  With
    ``after_each(export_id, as_of)``, which runs after each applied export, each
    export is a load of its own.  Returns ``(export_id, status)`` per export.
    """
    summary = export_summary(files, work_rows, catalog_rows)
    pending = pending_exports(store, summary, KIND_WORK_LOG)
    size = 1 if after_each is not None else exports_per_load
    done = []
    for first in range(0, len(pending), size):
        own = pending[first:first + size]
        done += apply_work_log_exports(store, files, work_rows, own, null_keys)
        if after_each is not None and done[-1][1] == "applied":
            after_each(done[-1][0], period_first_day(own[0]["period"]))
    return done


def catalog_exports(files: DataFrame) -> DataFrame:
    """One row per catalog export, ``export_id, exported_at, n_files`` (listing
    only)."""
    return (files.where(F.col("kind") == KIND_CATALOG).groupBy("export_id")
            .agg(F.max("exported_at").alias("exported_at"), F.count(F.lit(1)).alias("n_files")))


def fold_catalog_exports(store: Store, files: DataFrame, catalog_rows: DataFrame,
                         export_ids: list[int], category: str = DEFAULT_CATEGORY,
                         exports: DataFrame | None = None) -> dict[int, int]:
    """Upsert the listed catalog exports into the stored catalog as one fold
    (see :func:`replay_catalog`) and publish it once.  Returns, per export,
    the category rows lost at and after a blank duration.  Nothing is logged.
    ``exports`` may carry :func:`catalog_exports` of ``files``.
    """
    if not export_ids:
        return {}
    exports = catalog_exports(files) if exports is None else exports
    listing = files.where((F.col("kind") == KIND_CATALOG) & F.col("export_id").isin(export_ids))
    rows = catalog_seq(listing, catalog_rows).persist()
    try:
        updates = catalog_updates_by_export(rows, category)
        store.publish_catalog(fold_catalog(store.catalog(), updates, exports),
                              f"catalog-{export_ids[0]}-to-{export_ids[-1]}-{len(export_ids)}")
        return {int(r["export_id"]): int(r["n_lost"])
                for r in lost_after_blank(rows, category).collect()}
    finally:
        rows.unpersist()


def replay_catalog(store: Store, files: DataFrame, work_rows: DataFrame,
                   catalog_rows: DataFrame, category: str = DEFAULT_CATEGORY,
                   after_each=None) -> list[tuple[int, str]]:
    """Upsert every not yet applied catalog export into the stored catalog,
    in export order.  The order comes from the file listing alone.

    Upserts replace by name and never delete, so the result of applying the
    pending exports one after another is a fold: per name, the minutes of
    the last export listing it.  All pending exports are read in one pass
    and the catalog is published once; then each export is logged.  The
    fold is idempotent, so a replay stopped before its log lines were
    written gives the same catalog when run again.
    """
    done_before = store.logged_exports(KIND_CATALOG)
    exports = catalog_exports(files)
    order = exports.orderBy("exported_at", "export_id").collect()
    files_of = {int(r["export_id"]): r["n_files"] for r in order}
    pending = [e for e in files_of if e not in done_before]
    if not pending:
        return []
    lost = fold_catalog_exports(store, files, catalog_rows, pending, category, exports)
    done = []
    for export_id in pending:
        store.log_load(export_id, KIND_CATALOG, "applied", n_lost=lost.get(export_id, 0), n_files=files_of[export_id])
        done.append((export_id, "applied"))
        if after_each is not None:
            after_each(export_id, None)
    return done


def refresh(store: Store, files: DataFrame, work_rows: DataFrame, catalog_rows: DataFrame,
            action, at: dt.datetime, category: str = DEFAULT_CATEGORY) -> str:
    """Serve one refresh request at time ``at``; returns what was loaded.

    ``report`` applies the latest work-log export landed by ``at`` whose
    file name names ``at``'s month; ``work-list`` upserts the latest catalog
    export landed by ``at``.  Other actions load nothing.  A refused export
    changes nothing.
    """
    as_of = at.date()
    try:
        if action == "report":
            export_id = pick_export(files, KIND_WORK_LOG, "latest", landed_by=at, period_of=as_of)
            if export_id is None:
                return "none"
            apply_export(store, files, work_rows, export_id, as_of,
                         label=f"refresh-ledger-{export_id}-{as_of:%Y%m%d}")
            return "work_log"
        if action == "work-list":
            export_id = pick_export(files, KIND_CATALOG, "latest", landed_by=at)
            if export_id is None:
                return "none"
            apply_catalog_export(store, files, catalog_rows, export_id, category)
            return "catalog"
    except RefusedExport:
        return "refused"
    return "none"


def refresh_and_report(store: Store, files: DataFrame, work_rows: DataFrame,
                       catalog_rows: DataFrame, action, at: dt.datetime) -> DataFrame:
    """:func:`refresh`, then the current-month report of ``at``'s date."""
    refresh(store, files, work_rows, catalog_rows, action, at)
    return report_current_month(store.ledger(), store.catalog(), at.date())
