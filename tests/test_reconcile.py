"""Reconciliation against a brute-force model of the same rules.

Small rows are built here with narrow value domains, so keys collide, NULLs
appear in every cell and copies repeat; the model is a direct row-by-row
reading of the rules.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from minutebook.operators import reconcile as rc
from minutebook.schemas import LEDGER_COLUMNS

LEDGER_DDL = ("worked_at timestamp_ntz, engineer string, order_id string, work string, "
              "quantity double, amount double")
STAGED_DDL = "src_file string, src_row bigint, seq bigint, " + LEDGER_DDL
AS_OF = dt.date(2025, 3, 10)


def _times():
    return [dt.datetime(2025, 2, 27, 9), dt.datetime(2025, 3, 1, 0, 0, 0),
            dt.datetime(2025, 3, 5, 12), dt.datetime(2025, 3, 31, 23, 59, 59),
            dt.datetime(2025, 4, 1, 0, 0, 0)]


def make_rows(seed: int, n_stored: int = 30, n_staged: int = 30):
    rnd = random.Random(seed)
    times = _times()

    def pick(values, p_null=0.0):
        return None if rnd.random() < p_null else rnd.choice(values)

    stored = []
    for _ in range(n_stored):
        row = (pick(times), pick(["Анна", "Анна ", "Борис"]), pick(["1", "2"], 0.3),
               pick(["Ремонт", "ремонт"]), pick([1.0, 0.5, 2.0]), pick([100.0, 10.5], 0.2))
        stored.append(row)
        if rnd.random() < 0.1:
            stored.append(row)  # an identical copy
    # The stored ledger is unique on its key among rows with a ticket.
    seen, unique = set(), []
    for r in stored:
        if r[2] is not None:
            if r[:4] in seen:
                continue
            seen.add(r[:4])
        unique.append(r)
    staged = []
    for i in range(n_staged):
        if rnd.random() < 0.4 and unique:
            base = list(rnd.choice(unique))
            if rnd.random() < 0.3:
                base[4] = pick([1.0, 0.5, 2.0, 3.0])
            if rnd.random() < 0.2:
                base[5] = pick([100.0, 77.0])
        else:
            base = [pick(times, 0.05), pick(["Анна", "Борис"], 0.1), pick(["1", "2", "3"], 0.3),
                    pick(["Ремонт", "ремонт"], 0.1), pick([1.0, 0.5, 2.0], 0.1),
                    pick([100.0, 10.5], 0.3)]
        if rnd.random() < 0.1:
            base[rnd.choice([1, 2, 3, 4])] = None
        staged.append(("f", i + 1, i + 1, *base))
    return unique, staged


def in_scope(t):
    return t is not None and (t.year, t.month) == (AS_OF.year, AS_OF.month)


def eq_or_null(a, b):
    return a is None or b is None or a == b


def matches(stored_row, staged_row):
    t, *rest = stored_row[:5]
    st, *srest = staged_row[3:8]
    return t == st and all(eq_or_null(a, b) for a, b in zip(rest, srest))


def model_sync(stored, staged, null_keys="distinct"):
    kept = [r for r in stored
            if not in_scope(r[0]) or any(matches(r, s) for s in staged if in_scope(s[3]))]
    valid = [s for s in staged if all(s[3 + i] is not None for i in (0, 1, 3, 4))]
    keys = {tuple(r[:4]) for r in kept if null_keys == "equal" or r[2] is not None}
    out = list(kept)
    taken = set()
    for s in sorted(valid, key=lambda s: s[2]):
        row = tuple(s[3:9])
        if s[5] is None and null_keys == "distinct":
            out.append(row)
            continue
        key = row[:4]
        if key in taken:
            continue
        taken.add(key)
        if key not in keys:
            out.append(row)
    return out


def bag(rows):
    out = {}
    for r in rows:
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("null_keys", ["distinct", "equal"])
def test_sync_matches_model(spark, seed, null_keys):
    stored, staged = make_rows(seed)
    s_df = spark.createDataFrame(stored, LEDGER_DDL)
    g_df = spark.createDataFrame(staged, STAGED_DDL)
    got = rc.sync(s_df, g_df, AS_OF, null_keys).select(*LEDGER_COLUMNS).collect()
    assert bag(got) == bag(model_sync(stored, staged, null_keys))


@pytest.mark.parametrize("seed", range(4))
def test_delete_and_anti_joins_match_model(spark, seed):
    stored, staged = make_rows(seed)
    s_df = spark.createDataFrame(stored, LEDGER_DDL)
    g_df = spark.createDataFrame(staged, STAGED_DDL)
    kept = rc.delete_vanished(s_df, g_df, AS_OF).collect()
    want = [r for r in stored
            if not in_scope(r[0]) or any(matches(r, s) for s in staged if in_scope(s[3]))]
    assert bag(kept) == bag(want)
    unmatched = rc.anti_join_snapshot(s_df, g_df).collect()
    assert bag(unmatched) == bag([r for r in stored if not any(matches(r, s) for s in staged)])
    new_keys = rc.anti_join_existing_keys(g_df, s_df).collect()
    stored_keys = {tuple(r[:4]) for r in stored}
    want_new = [s for s in staged
                if any(v is None for v in (s[3], s[4], s[5], s[6])) or tuple(s[3:7]) not in stored_keys]
    assert bag(new_keys) == bag(want_new)


def test_empty_snapshot_empties_scope_month(spark):
    stored, _ = make_rows(1)
    s_df = spark.createDataFrame(stored, LEDGER_DDL)
    g_df = spark.createDataFrame([], STAGED_DDL)
    kept = rc.delete_vanished(s_df, g_df, AS_OF).collect()
    assert bag(kept) == bag([r for r in stored if not in_scope(r[0])])


def test_repeating_a_sync_changes_nothing_with_null_equal(spark):
    stored, staged = make_rows(3)
    s_df = spark.createDataFrame(stored, LEDGER_DDL)
    g_df = spark.createDataFrame(staged, STAGED_DDL)
    once = rc.sync(s_df, g_df, AS_OF, "equal")
    twice = rc.sync(once, g_df, AS_OF, "equal")
    assert bag(once.collect()) == bag(twice.collect())


def test_dedup_first_wins_keeps_all_ticketless(spark):
    t = dt.datetime(2025, 3, 1, 10)
    rows = [("f", 1, 1, t, "A", "1", "W", 1.0, 5.0),
            ("f", 2, 2, t, "A", "1", "W", 2.0, 6.0),       # same key: later, dropped
            ("f", 3, 3, t, "A", "1", "W ", 2.0, 6.0),      # trailing space: other key
            ("f", 4, 4, t, "A", None, "W", 1.0, None),
            ("f", 5, 5, t, "A", None, "W", 1.0, None)]     # copies without ticket: kept
    df = spark.createDataFrame(rows, STAGED_DDL)
    got = sorted(r["src_row"] for r in rc.dedup_first_wins(df).collect())
    assert got == [1, 3, 4, 5]


def test_load_summary_counts_every_staged_row(spark):
    stored, staged = make_rows(2)
    s_df = spark.createDataFrame(stored, LEDGER_DDL)
    g_df = spark.createDataFrame(staged, STAGED_DDL)
    summary = dict(rc.load_summary(s_df, g_df, AS_OF).collect())
    staged_total = sum(v for k, v in summary.items() if k != "deleted")
    assert staged_total == len(staged)
    want = model_sync(stored, staged)
    kept = [r for r in stored
            if not in_scope(r[0]) or any(matches(r, s) for s in staged if in_scope(s[3]))]
    assert summary.get("deleted", 0) == len(stored) - len(kept)
    assert summary.get("inserted", 0) == len(want) - len(kept)
    rejected = dict(rc.load_summary(s_df, g_df, AS_OF, valid=False).collect())
    assert rejected == {"rejected": len(staged)}


# ------------------------------------------------------------------ catalog

CAT_DDL = "export_id bigint, seq bigint, src_row bigint, category string, name string, " \
          "duration_minutes string"


def test_catalog_upsert_prefix_last_wins_never_deletes(spark):
    rows = [(1, 1, 1, "Дрони", "A", "30"),
            (1, 2, 2, "Телефони", "B", "x"),        # other category: ignored
            (1, 3, 3, "Дрони", "C", "7.5"),
            (1, 4, 4, "дрони", "D", "10"),          # case differs: no match
            (1, 5, 5, "Дрони ", "E", "10"),         # trailing space: no match
            (1, 6, 6, None, "F", "10"),
            (1, 7, 7, "Дрони", None, "12"),         # NULL name: dropped
            (1, 8, 8, "Дрони", "A", "45"),          # last row per name wins
            (1, 9, 9, "Дрони", "G", "30 хв"),       # unreadable: cut here
            (1, 10, 10, "Дрони", "H", "5")]         # after the cut: lost
    cat_rows = spark.createDataFrame(rows, CAT_DDL)
    stored = spark.createDataFrame([("A", 1.0), ("Z", 9.0)], "work string, minutes double")
    got = dict(rc.upsert_catalog(stored, cat_rows).collect())
    assert got == {"A": 45.0, "C": 7.5, "Z": 9.0}
    prefix = sorted(r["src_row"] for r in rc.valid_prefix(cat_rows).collect())
    assert prefix == [1, 3, 7, 8]
    lost = rc.lost_after_blank(cat_rows).collect()
    assert [(r["export_id"], r["n_lost"]) for r in lost] == [(1, 2)]
    assert rc.blank_durations(cat_rows).count() == 1


def test_catalog_first_row_blank_loses_all(spark):
    rows = [(1, 1, 1, "Дрони", "A", None), (1, 2, 2, "Дрони", "B", "3")]
    cat_rows = spark.createDataFrame(rows, CAT_DDL)
    stored = spark.createDataFrame([("A", 1.0)], "work string, minutes double")
    assert dict(rc.upsert_catalog(stored, cat_rows).collect()) == {"A": 1.0}


def test_load_summary_counts_identical_copies(spark):
    t = dt.datetime(2025, 3, 2, 9)
    row = ("f", 1, 1, t, "Анна", "7", "Ремонт", 1.0, 5.0)
    staged = spark.createDataFrame([row, row, ("f", 2, 2, t, "Анна", None, "Ремонт", 1.0, None)],
                                   STAGED_DDL)
    stored = spark.createDataFrame([], LEDGER_DDL)
    summary = dict(rc.load_summary(stored, staged, AS_OF).collect())
    assert summary == {"inserted": 2, "ignored_duplicate": 1}
    equal = dict(rc.load_summary(stored, staged, AS_OF, null_keys="equal").collect())
    assert equal == {"inserted": 2, "ignored_duplicate": 1}


def _exports(spark, order):
    return spark.createDataFrame([(e, dt.datetime(2025, 1, 1) + dt.timedelta(days=d))
                                  for e, d in order], "export_id bigint, exported_at timestamp_ntz")


# Three exports listed out of id order: 30 lands first, then 10, then 20.
_MANY = [(10, 1, 1, "Дрони", "A", "45"),
         (10, 2, 2, "Дрони", "B", "5"),
         (10, 3, 3, "Дрони", "B", "6"),             # last row per name wins: B = 6
         (20, 1, 1, "Дрони", "A", "45"),            # same minutes: no change
         (20, 2, 2, "Дрони", "C", ""),              # blank: the rest is lost
         (20, 3, 3, "Дрони", "B", "99"),
         (30, 1, 1, "Дрони", "A", "30"),
         (30, 2, 2, "Телефони", "Z", "1")]
_ORDER = [(30, 0), (10, 1), (20, 2)]


def test_fold_equals_upserts_one_after_another(spark):
    rows = spark.createDataFrame(_MANY, CAT_DDL)
    stored = spark.createDataFrame([("A", 1.0), ("Y", 2.0)], "work string, minutes double")
    want = stored
    for export_id, _ in _ORDER:
        want = rc.upsert_catalog(want, rows.where(F.col("export_id") == export_id))
    updates = rc.catalog_updates_by_export(rows)
    got = rc.fold_catalog(stored, updates, _exports(spark, _ORDER))
    assert dict(got.collect()) == dict(want.collect()) == {"A": 45.0, "B": 6.0, "Y": 2.0}
    again = rc.fold_catalog(got, updates, _exports(spark, _ORDER))
    assert dict(again.collect()) == dict(got.collect())


def test_catalog_changes_per_export(spark):
    rows = spark.createDataFrame(_MANY, CAT_DDL)
    history = rc.catalog_history(rc.catalog_updates_by_export(rows), _exports(spark, _ORDER))
    got = {(r["export_id"], r["work"]): (r["change"], r["old_minutes"], r["new_minutes"])
           for r in rc.catalog_changes(history).collect()}
    assert got == {(30, "A"): ("added", None, 30.0),
                   (10, "A"): ("changed", 30.0, 45.0),
                   (10, "B"): ("added", None, 6.0)}
