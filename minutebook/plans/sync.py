"""Loading one export into the stored tables.

A work-log sync is all-or-nothing: every row and header of the export is
validated first, and an export with any offence is refused before anything
is written.  A valid export is staged, reconciled against the stored months
it touches (the scope month plus the months its rows fall in) and published
as one result per month, so a delete is never published without its
inserts.  Only touched months are read and written, through partition
pruning on ``month``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.timeparse import month_key, ntz_literal, period_of_file_name
from minutebook.operators.normalize import (
    catalog_seq,
    filter_required,
    stage_snapshot,
    validate_batch,
)
from minutebook.operators.reconcile import (
    blank_durations,
    delete_vanished,
    insert_or_ignore,
    lost_after_blank,
    sync,
    upsert_catalog,
)
from minutebook.schemas import DEFAULT_CATEGORY, KIND_CATALOG, KIND_WORK_LOG, LEDGER_COLUMNS
from minutebook.sources.tables import Store


class RefusedExport(ValueError):
    """An export that cannot be loaded; nothing was written."""

    def __init__(self, export_id: int, n_offences: int, what: str = "offences"):
        super().__init__(f"export {export_id} refused: {n_offences} {what}")
        self.export_id = export_id
        self.n_offences = n_offences


# ------------------------------------------------------------ picking exports


def pick_export(files: DataFrame, kind: str, which: str = "first",
                landed_by: dt.datetime | None = None, period_of: dt.date | None = None):
    """The export_id of the first or latest export of ``kind`` (by exported_at,
    then export_id), optionally only among exports whose files all landed by
    ``landed_by`` and, for work logs, whose file name names ``period_of``'s
    month.  ``None`` when there is none.  Runs on the file listing only."""
    listed = files.where(F.col("kind") == kind)
    if period_of is not None:
        listed = listed.where(period_of_file_name("file_name")
                              == F.lit(period_of.strftime("%m-%Y")))
    per_export = listed.groupBy("export_id").agg(
        F.max("exported_at").alias("exported_at"), F.max("landed_at").alias("landed_at"))
    if landed_by is not None:
        per_export = per_export.where(F.col("landed_at") <= ntz_literal(landed_by))
    pick = F.min_by if which == "first" else F.max_by
    row = per_export.agg(pick("export_id", F.struct("exported_at", "export_id"))).first()
    return None if row is None else row[0]


def export_files_of(files: DataFrame, export_id: int) -> DataFrame:
    return files.where(F.col("export_id") == F.lit(export_id))


def export_rows(files: DataFrame, rows: DataFrame, export_id: int) -> tuple[DataFrame, DataFrame]:
    """The listing and the decoded rows of one export.

    The export's file ids (a handful) become an ``IN`` filter that reaches
    the Parquet scan, so row groups of other files are skipped by their
    statistics when the rows are stored sorted or partitioned by file.
    """
    listing = export_files_of(files, export_id)
    ids = [r[0] for r in listing.select("file_id").distinct().collect()]
    return listing, rows.where(F.col("file_id").isin(ids))


def export_as_of(files: DataFrame, export_id: int) -> dt.date:
    """First day of the month a work-log export's file name names."""
    row = (export_files_of(files, export_id)
           .select(F.min(period_of_file_name("file_name"))).first())
    if row is None or row[0] is None:
        raise ValueError(f"export {export_id} names no period")
    month, year = row[0].split("-")
    return dt.date(int(year), int(month), 1)


# ------------------------------------------------------------ work log


def check_export(listing: DataFrame, rows: DataFrame, export_id: int) -> None:
    """Raise :class:`RefusedExport` when the export has any offence."""
    offences = validate_batch(listing, rows)
    if not offences.isEmpty():
        raise RefusedExport(export_id, offences.count())


def touched_months(staged: DataFrame, as_of) -> list[str]:
    """The scope month plus every month a loadable staged row falls in.

    The list is bounded by the calendar months the export spans, not by its
    rows, so collecting it is safe.
    """
    scope = dt.date.fromisoformat(str(as_of)[:10]).strftime("%Y-%m")
    months = {r[0] for r in filter_required(staged).select(month_key("worked_at"))
              .distinct().collect()}
    return sorted(months | {scope})


def sync_export(stored: DataFrame, files: DataFrame, rows: DataFrame, export_id: int,
                as_of, null_keys: str = "distinct") -> DataFrame:
    """The ledger after syncing one export into ``stored`` (no writing).

    Validates first and raises :class:`RefusedExport` for an invalid export.
    """
    listing, erows = export_rows(files, rows, export_id)
    check_export(listing, erows, export_id)
    return sync(stored, stage_snapshot(listing, erows), as_of, null_keys)


def apply_export(store: Store, files: DataFrame, rows: DataFrame, export_id: int,
                 as_of, null_keys: str = "distinct", label: str | None = None,
                 validated: bool = False, staged: DataFrame | None = None,
                 months: list[str] | None = None, after=None,
                 log: list[dict] | None = None) -> list[str]:
    """Sync one work-log export into the stored ledger; returns the months
    rewritten.  An invalid export raises :class:`RefusedExport` before any
    write (``validated=True`` skips the check for an export already known
    to be valid).

    ``staged`` may carry the export's rows already staged (as by
    :func:`stage_snapshot`) and ``months`` the months they touch, when a
    caller staged many exports in one pass.

    Every call is a load of its own, computed from the ledger as it is then.
    Only where the last load of that ``label`` stopped before its end, and
    nothing has changed its months since, is that load completed instead, so
    that a snapshot is never applied twice.  ``after()`` runs once the result is
    published and belongs to the load.
    """
    label = label or f"ledger-{export_id}"
    load = store.open_load(label)
    if load is None:
        own = staged is None
        if own:
            listing, erows = export_rows(files, rows, export_id)
            if not validated:
                check_export(listing, erows, export_id)
            staged = stage_snapshot(listing, erows).persist()
        try:
            if months is None:
                months = touched_months(staged, as_of)
            stored = store.ledger_months(months).select(*LEDGER_COLUMNS)
            # The rows the delete keeps feed both the result and the insert's
            # key check; cached once instead of computed twice.
            kept = delete_vanished(stored, staged, as_of).persist()
            try:
                load = store.stage_load(label, insert_or_ignore(kept, staged, null_keys), months, log)
            finally:
                kept.unpersist()
        finally:
            if own:
                staged.unpersist()
    months = store.publish_load(load)
    if after is not None:
        after()
    store.finish_load(load)
    return months


# ------------------------------------------------------------ catalog


def export_catalog_rows(files: DataFrame, catalog_rows: DataFrame, export_id: int) -> DataFrame:
    """Decoded rows of one catalog export with export_id and file-order seq."""
    listing, erows = export_rows(files.where(F.col("kind") == KIND_CATALOG),
                                 catalog_rows, export_id)
    return catalog_seq(listing, erows)


def upsert_catalog_export(stored: DataFrame, files: DataFrame, catalog_rows: DataFrame,
                          export_id: int, category: str = DEFAULT_CATEGORY,
                          on_blank: str = "prefix", rows: DataFrame | None = None) -> DataFrame:
    """The catalog after upserting one export (no writing).

    ``on_blank="prefix"`` keeps the category rows before the first blank or
    unreadable duration; ``on_blank="fail"`` refuses the export instead.
    ``rows`` may carry the export's rows as :func:`export_catalog_rows` gives them.
    """
    if rows is None:
        rows = export_catalog_rows(files, catalog_rows, export_id)
    if on_blank == "fail":
        bad = blank_durations(rows, category)
        if not bad.isEmpty():
            raise RefusedExport(export_id, bad.count(), "blank or unreadable durations")
    elif on_blank != "prefix":
        raise ValueError("on_blank must be 'prefix' or 'fail'")
    return upsert_catalog(stored, rows, category)


def apply_catalog_export(store: Store, files: DataFrame, catalog_rows: DataFrame,
                         export_id: int, category: str = DEFAULT_CATEGORY,
                         on_blank: str = "prefix") -> int:
    """Upsert one catalog export into the stored catalog; returns the number
    of category rows lost at and after a blank duration.

    The export's rows (one catalog's worth, bounded by the number of
    services) are kept in memory for the upsert and the loss count.
    """
    rows = export_catalog_rows(files, catalog_rows, export_id).persist()
    try:
        new = upsert_catalog_export(store.catalog(), files, catalog_rows, export_id,
                                    category, on_blank, rows=rows)
        store.publish_catalog(new, f"catalog-{export_id}")
        row = lost_after_blank(rows, category).agg(F.sum("n_lost")).first()
    finally:
        rows.unpersist()
    return int(row[0] or 0)


__all__ = [
    "KIND_CATALOG", "KIND_WORK_LOG", "RefusedExport", "apply_catalog_export",
    "apply_export", "check_export", "export_as_of", "export_catalog_rows",
    "export_rows", "pick_export", "sync_export", "touched_months",
    "upsert_catalog_export",
]
