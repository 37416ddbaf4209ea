"""Reconciling snapshots into the ledger and the catalog.

Every function is a pure ``DataFrame -> DataFrame`` step; the plans module
validates, stages and publishes.  Rules:

* Deletes touch only the scope month (the month of ``as_of``); a stored row
  there is removed unless some staged row matches it on the match key
  (worked_at, engineer, order_id, work, quantity) under three-valued
  ``NOT IN`` logic: a NULL on either side matches anything.
* Inserts touch any month: valid staged rows whose identity key
  (worked_at, engineer, order_id, work) is not stored; the first row in
  file order wins per key.  With ``null_keys="distinct"`` a NULL ticket
  never equals anything, so such rows are inserted every time they are
  staged; ``null_keys="equal"`` makes a repeated sync change nothing.
* The amount never decides anything: a change of amount alone is ignored.
* Catalog upserts replace minutes by name and never delete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.numbers import parse_decimal
from minutebook.functions.timeparse import date_literal
from minutebook.operators.normalize import filter_category, filter_required
from minutebook.schemas import DEFAULT_CATEGORY, IDENTITY_KEY, LEDGER_COLUMNS, REQUIRED

NULL_KEYS = ("distinct", "equal")


def month_bounds(as_of) -> tuple[Column, Column]:
    """Half-open [first day, first day of next month) of ``as_of``'s month."""
    first = F.trunc(date_literal(as_of), "month")
    return first.cast("timestamp_ntz"), F.add_months(first, 1).cast("timestamp_ntz")


def in_month(as_of, col: str = "worked_at") -> Column:
    lo, hi = month_bounds(as_of)
    return (F.col(col) >= lo) & (F.col(col) < hi)


def _match_side(staged: DataFrame) -> DataFrame:
    # Only the match key matters; renaming keeps both sides' columns apart.
    return staged.select(*[F.col(c).alias(f"_s_{c}") for c in
                           ("worked_at", "engineer", "order_id", "work", "quantity")])


_WIDE = ("engineer", "work", "quantity")


def _match_on(stored: DataFrame, side: DataFrame, equi: tuple[str, ...] = ()) -> Column:
    """worked_at equal, and every other match cell equal or NULL on a side;
    the cells in ``equi`` are compared as plain equalities (join keys)."""
    cond = stored["worked_at"] == side["_s_worked_at"]
    for c in ("engineer", "order_id", "work", "quantity"):
        if c in equi:
            cond = cond & (stored[c] == side[f"_s_{c}"])
        else:
            cond = cond & F.coalesce(stored[c] == side[f"_s_{c}"], F.lit(True))
    return cond


def _split_side(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged match rows with engineer, work and quantity all present (the
    common case), and the rest, whose NULL cells match anything."""
    side = _match_side(staged)
    full = F.col("_s_engineer").isNotNull() & F.col("_s_work").isNotNull() \
        & F.col("_s_quantity").isNotNull()
    return side.where(full), side.where(~full)


def _unmatched(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored rows no staged row matches, in two anti joins.

    A staged row with engineer, work and quantity present can only match a
    stored row equal in those cells, so the first join is keyed on all four
    of worked_at, engineer, work and quantity (the NULL-tolerant ticket is
    a residual condition): a second with many lines spreads over many keys.
    Only staged rows with a NULL there need the join on worked_at alone.
    """
    full, partial = _split_side(staged)
    left = stored.join(full, _match_on(stored, full, _WIDE), "left_anti")
    return left.join(partial, _match_on(left, partial), "left_anti")


def anti_join_snapshot(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored rows that no staged row matches under three-valued comparison.

    Plans as sort-merge (or broadcast) anti joins on equality keys with the
    NULL-tolerant comparisons as residual conditions; a multi-column
    ``NOT IN`` would plan a nested-loop join instead.  Stored engineer,
    work and quantity are never NULL (the ledger requires them).
    """
    return _unmatched(stored, staged)


def delete_vanished(stored: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    """Stored rows kept after removing scope-month rows missing from the snapshot.

    Rows outside ``as_of``'s month are all kept.  Rows inside are kept when a
    staged row (any staged row, even one later skipped for a NULL) matches
    them; an empty snapshot keeps nothing of the month.  Duplicates kept:
    semi and anti joins keep each stored row once or drop it.
    """
    scope = in_month(as_of)
    outside = stored.where(~scope)
    inside = stored.where(scope)
    full, partial = _split_side(staged.where(in_month(as_of)))
    by_full = inside.join(full, _match_on(inside, full, _WIDE), "left_semi")
    rest = inside.join(full, _match_on(inside, full, _WIDE), "left_anti")
    by_partial = rest.join(partial, _match_on(rest, partial), "left_semi")
    return outside.unionByName(by_full).unionByName(by_partial)


def anti_join_existing_keys(staged: DataFrame, stored: DataFrame,
                            null_keys: str = "distinct") -> DataFrame:
    """Staged rows whose identity key is not stored.

    With ``null_keys="distinct"`` a NULL in any key cell equals nothing, so
    every such staged row is returned.  An equi-join on the four key columns.
    """
    if null_keys not in NULL_KEYS:
        raise ValueError(f"null_keys must be one of {NULL_KEYS}")
    right = stored.select(*IDENTITY_KEY).alias("_k")
    left = staged.alias("_s")
    conds = []
    for c in IDENTITY_KEY:
        lc, rc = F.col(f"_s.{c}"), F.col(f"_k.{c}")
        conds.append(lc.eqNullSafe(rc) if (c == "order_id" and null_keys == "equal") else lc == rc)
    cond = reduce(lambda a, b: a & b, conds)
    return left.join(right, cond, "left_anti").select(*staged.columns)


def dedup_first_wins(staged: DataFrame, null_keys: str = "distinct") -> DataFrame:
    """The first staged row (smallest ``seq``) per identity key.

    With ``null_keys="distinct"`` rows without a ticket are all kept.  Built
    as a grouped ``min`` over a struct led by ``seq`` instead of a ranking
    window: the aggregate combines map-side, so a key holding a large share
    of the rows never lands whole in one task.
    """
    if null_keys not in NULL_KEYS:
        raise ValueError(f"null_keys must be one of {NULL_KEYS}")
    others = [c for c in staged.columns if c not in IDENTITY_KEY and c != "seq"]
    keyed = staged if null_keys == "equal" else staged.where(F.col("order_id").isNotNull())
    first = (keyed.groupBy(*IDENTITY_KEY)
             .agg(F.min(F.struct("seq", *others)).alias("_f"))
             .select(*IDENTITY_KEY, "_f.*")
             .select(*staged.columns))
    if null_keys == "equal":
        return first
    return first.unionByName(staged.where(F.col("order_id").isNull()))


def insert_or_ignore(stored: DataFrame, staged: DataFrame,
                     null_keys: str = "distinct") -> DataFrame:
    """``stored`` plus the staged rows it must gain (ledger columns only).

    Candidates have every required value; the first per identity key wins
    and is skipped when ``stored`` holds that key.  Dates may fall in any
    month; quantities are never summed.
    """
    new = new_rows(stored, staged, null_keys)
    return stored.select(*LEDGER_COLUMNS).unionByName(new.select(*LEDGER_COLUMNS))


def new_rows(stored: DataFrame, staged: DataFrame, null_keys: str = "distinct") -> DataFrame:
    """The staged rows an insert adds (staged columns kept)."""
    first = dedup_first_wins(filter_required(staged), null_keys)
    return anti_join_existing_keys(first, stored, null_keys)


def sync(stored: DataFrame, staged: DataFrame, as_of, null_keys: str = "distinct") -> DataFrame:
    """The ledger after reconciling one (already validated) snapshot.

    Delete first, then insert against the rows the delete kept, so a row
    whose quantity changed is replaced.  Ledger columns only.
    """
    kept = delete_vanished(stored.select(*LEDGER_COLUMNS), staged, as_of)
    return insert_or_ignore(kept, staged, null_keys)


def load_summary(stored: DataFrame, staged: DataFrame, as_of, valid: bool = True,
                 null_keys: str = "distinct") -> DataFrame:
    """What one sync did, as ``outcome, n`` (only outcomes with n > 0).

    Staged rows are counted once each as ``inserted``, ``ignored_existing``,
    ``ignored_duplicate`` or ``skipped_null`` (all ``rejected`` when the
    snapshot is invalid); ``deleted`` counts stored rows removed.

    Every branch contributes weighted rows and one grouped sum adds them up,
    so the whole summary is a single job.  Duplicates are counted per key
    (rows per identity key minus one), so identical copies of a row are
    counted like any other repeat.
    """
    one = F.lit(1).cast("bigint")
    if not valid:
        return (staged.select(F.lit("rejected").alias("outcome"), one.alias("n"))
                .groupBy("outcome").agg(F.sum("n").alias("n")))
    stored = stored.select(*LEDGER_COLUMNS)
    kept = delete_vanished(stored, staged, as_of)
    removed = anti_join_snapshot(stored.where(in_month(as_of)), staged.where(in_month(as_of)))
    valid_rows = filter_required(staged)
    skipped = staged.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED]))
    first = dedup_first_wins(valid_rows, null_keys)
    inserted = anti_join_existing_keys(first, kept, null_keys)
    keyed = valid_rows if null_keys == "equal" else valid_rows.where(F.col("order_id").isNotNull())
    dup = (keyed.groupBy(*IDENTITY_KEY).agg((F.count(F.lit(1)) - 1).alias("n"))
           .select(F.lit("ignored_duplicate").alias("outcome"), "n"))
    weighted = reduce(DataFrame.unionByName, [
        inserted.select(F.lit("inserted").alias("outcome"), one.alias("n")),
        first.select(F.lit("ignored_existing").alias("outcome"), one.alias("n")),
        inserted.select(F.lit("ignored_existing").alias("outcome"), (-one).alias("n")),
        dup,
        skipped.select(F.lit("skipped_null").alias("outcome"), one.alias("n")),
        removed.select(F.lit("deleted").alias("outcome"), one.alias("n")),
    ])
    return (weighted.groupBy("outcome").agg(F.sum("n").alias("n"))
            .where(F.col("n") > 0))


# ---------------------------------------------------------------- catalog


def valid_prefix(catalog_rows: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Rows of ``category`` before the first blank or unreadable duration.

    Works per export (rows carry ``export_id`` and ``seq``).  The cut-off is
    a grouped ``min`` (one row per export) joined back, so no export is
    gathered whole into one task.  Adds ``minutes``; names unchanged.
    """
    k = (filter_category(catalog_rows, category)
         .withColumn("minutes", parse_decimal("duration_minutes")))
    cut = (k.where(F.col("minutes").isNull())
           .groupBy("export_id").agg(F.min("seq").alias("_cut")))
    return (k.join(cut, "export_id", "left")
            .where(F.col("_cut").isNull() | (F.col("seq") < F.col("_cut")))
            .drop("_cut"))


def lost_after_blank(catalog_rows: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Per export, the number of category rows lost at and after the first
    blank or unreadable duration: ``export_id, n_lost``."""
    k = (filter_category(catalog_rows, category)
         .withColumn("minutes", parse_decimal("duration_minutes")))
    cut = (k.where(F.col("minutes").isNull())
           .groupBy("export_id").agg(F.min("seq").alias("_cut")))
    return (k.join(cut, "export_id", "inner").where(F.col("seq") >= F.col("_cut"))
            .groupBy("export_id").agg(F.count(F.lit(1)).alias("n_lost")))


def dedup_last_wins(catalog_rows: DataFrame, order: str = "seq") -> DataFrame:
    """The last row (largest ``order``) per exact name; NULL names dropped.

    A grouped ``max`` over a struct led by the order column, combined
    map-side.  Other columns are returned unchanged.
    """
    others = [c for c in catalog_rows.columns if c not in ("name", order)]
    return (catalog_rows.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.max(F.struct(order, *others)).alias("_l"))
            .select("name", "_l.*")
            .select(*catalog_rows.columns))


def catalog_updates(catalog_rows: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """``work, minutes`` one export brings: valid prefix, names kept, last wins."""
    rows = valid_prefix(catalog_rows, category).where(F.col("name").isNotNull())
    return (dedup_last_wins(rows.select("name", "seq", "minutes"))
            .select(F.col("name").alias("work"), "minutes"))


def upsert_catalog(stored: DataFrame, catalog_rows: DataFrame,
                   category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The catalog after loading one export: new names with their minutes plus
    stored names the export does not carry.  Nothing is ever deleted."""
    new = catalog_updates(catalog_rows, category)
    return (stored.select("work", "minutes")
            .join(new.select("work"), "work", "left_anti")
            .unionByName(new))


def catalog_updates_by_export(catalog_rows: DataFrame,
                              category: str = DEFAULT_CATEGORY) -> DataFrame:
    """``export_id, work, minutes`` that each export brings, for many exports
    at once: :func:`catalog_updates` grouped per export as well as per name."""
    rows = valid_prefix(catalog_rows, category).where(F.col("name").isNotNull())
    return (rows.groupBy("export_id", "name")
            .agg(F.max(F.struct("seq", "minutes")).alias("_l"))
            .select("export_id", F.col("name").alias("work"), F.col("_l.minutes").alias("minutes")))


def catalog_history(updates: DataFrame, exports: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each export's updates with what the catalog held for the name just
    before that export: ``export_id, exported_at, work, old_minutes, minutes``.

    Upserts replace by name and never delete, so the minutes held before an
    export are those of the latest earlier export that listed the name.  A
    window per name over export order finds them, so every export's effect
    is known without applying the exports one after another.  A window
    partition holds one row per export listing that name.  ``stored`` is the
    catalog before the first export (``work, minutes``; empty if not given).
    """
    w = Window.partitionBy("work").orderBy("exported_at", "export_id")
    listed = (updates.join(exports.select("export_id", "exported_at"), "export_id", "inner")
              .select("export_id", "exported_at", "work",
                      F.lag("minutes").over(w).alias("old_minutes"), "minutes"))
    if stored is None:
        return listed
    held = stored.select("work", F.col("minutes").alias("held"))
    return (listed.join(held, "work", "left")
            .select("export_id", "exported_at", "work",
                    F.coalesce("old_minutes", "held").alias("old_minutes"), "minutes"))


def catalog_changes(history: DataFrame) -> DataFrame:
    """Per export, the names it adds and those whose minutes it changes:
    ``export_id, exported_at, work, change, old_minutes, new_minutes, delta``.
    Names an export repeats with the minutes already held are left out."""
    change = (F.when(F.col("old_minutes").isNull(), F.lit("added"))
              .when(F.col("old_minutes") != F.col("minutes"), F.lit("changed")))
    return (history.select("export_id", "exported_at", "work", change.alias("change"),
                           "old_minutes", F.col("minutes").alias("new_minutes"),
                           (F.col("minutes") - F.col("old_minutes")).alias("delta"))
            .where(F.col("change").isNotNull()))


def fold_catalog(stored: DataFrame, updates: DataFrame, exports: DataFrame) -> DataFrame:
    """The catalog after upserting many exports in export order, in one pass:
    per name the minutes of the last export that lists it, plus stored names
    that no export lists.  Equal to applying :func:`upsert_catalog` export
    by export, and idempotent: folding the same exports again changes
    nothing."""
    last = (updates.join(exports.select("export_id", "exported_at"), "export_id", "inner")
            .groupBy("work")
            .agg(F.max(F.struct("exported_at", "export_id", "minutes")).alias("_l"))
            .select("work", F.col("_l.minutes").alias("minutes")))
    return (stored.select("work", "minutes")
            .join(last.select("work"), "work", "left_anti")
            .unionByName(last))


def blank_durations(catalog_rows: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Category rows whose duration is blank or unreadable (refuse the load
    when any exist and the load is strict)."""
    return (filter_category(catalog_rows, category)
            .where(parse_decimal("duration_minutes").isNull()))
