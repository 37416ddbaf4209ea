"""Reports on hand-built ledgers: rounding, periods, freshness, many requests."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from minutebook.operators import reports as rp

LEDGER_DDL = ("row_id bigint, worked_at timestamp_ntz, engineer string, order_id string, "
              "work string, quantity double, amount double")
CATALOG_DDL = "work string, minutes double"


@pytest.fixture(scope="module")
def small(spark):
    rows = [
        (1, dt.datetime(2025, 3, 1, 0, 0, 0), "Анна", "1", "Ремонт", 1.0, None),
        (2, dt.datetime(2025, 3, 31, 23, 59, 59), "Анна", "2", "Ремонт", 0.5, 10.0),
        (3, dt.datetime(2025, 4, 1, 0, 0, 0), "Анна", "3", "Ремонт", 1.0, None),
        (4, dt.datetime(2025, 3, 15, 8), "Анна ", "4", "Ремонт", 1.0, None),   # other name
        (5, dt.datetime(2025, 3, 15, 8), "Борис", None, "Пайка", 0.0125, None),
        (6, dt.datetime(2025, 3, 15, 8), "Борис", None, "Пайка", 0.0125, None),  # a copy
        (7, dt.datetime(2025, 3, 16, 8), "Борис", "9", "пайка", 5.0, None),     # uncatalogued
        (8, dt.datetime(2025, 2, 28, 23, 59, 59), "Борис", "8", "Пайка", -1.0, None),
    ]
    ledger = spark.createDataFrame(rows, LEDGER_DDL)
    catalog = spark.createDataFrame([("Ремонт", 30.0), ("Пайка", 12.5)], CATALOG_DDL)
    return ledger, catalog


def totals(df):
    return {r["engineer"]: r["total_minutes"] for r in df.collect()}


def test_current_month_counts_whole_month_and_rounds_once(small):
    ledger, catalog = small
    got = totals(rp.report_current_month(ledger, catalog, dt.date(2025, 3, 2)))
    # 0.0125 x 12.5 = 0.15625 twice = 0.3125 -> 0.313 (halves away from zero)
    assert got == {"Анна": 45.0, "Анна ": 30.0, "Борис": 0.313}


def test_date_range_bounds_inclusive(small):
    ledger, catalog = small
    assert totals(rp.report_date_range(ledger, catalog, "2025-2-28", "2025-3-1")) == \
        {"Анна": 30.0, "Борис": -12.5}
    assert totals(rp.report_date_range(ledger, catalog, "2025-04-01", "2025-4-1")) == \
        {"Анна": 30.0}
    assert rp.report_date_range(ledger, catalog, "2025-3-2", "2025-3-1").count() == 0
    with pytest.raises(ValueError):
        rp.report_date_range(ledger, catalog, "2025-02-30", "2025-3-1")
    with pytest.raises(ValueError):
        rp.report_date_range(ledger, catalog, "01.03.2025", "2025-3-1")


def test_period_choice(small):
    ledger, catalog = small
    as_of = dt.date(2025, 4, 5)
    month = totals(rp.report_current_month(ledger, catalog, as_of))
    for choice, start, end in [("Custom", "2025-3-1", "2025-3-2"), ("custom", "", "2025-3-2"),
                               ("custom", None, None), (None, "2025-3-1", "2025-3-2"),
                               ("current", "2025-3-1", "2025-3-2")]:
        assert totals(rp.report_period(ledger, catalog, choice, start, end, as_of)) == month
    ranged = rp.report_period(ledger, catalog, "custom", "2025-3-1", "2025-3-1", as_of)
    assert totals(ranged) == {"Анна": 30.0}


def test_freshness_keeps_one_row_when_report_is_empty(spark, small):
    ledger, catalog = small
    empty = rp.report_current_month(ledger, catalog, dt.date(2020, 1, 1))
    rows = rp.report_with_freshness(empty, ledger).collect()
    assert [tuple(r) for r in rows] == [(None, None, dt.datetime(2025, 4, 1))]
    none = spark.createDataFrame([], LEDGER_DDL)
    rows = rp.report_with_freshness(rp.report_current_month(none, catalog, dt.date(2025, 1, 1)),
                                    none).collect()
    assert [tuple(r) for r in rows] == [(None, None, None)]
    assert rp.last_work_date(none).collect()[0][0] is None


def test_orphans_and_history(small):
    ledger, catalog = small
    assert sorted(r["row_id"] for r in rp.orphan_works(ledger, catalog).collect()) == [7]
    hist = {(r["month"], r["engineer"]): r["total_minutes"]
            for r in rp.monthly_minutes_history(ledger, catalog).collect()}
    assert hist == {("2025-02", "Борис"): -12.5, ("2025-03", "Анна"): 45.0,
                    ("2025-03", "Анна "): 30.0, ("2025-03", "Борис"): 0.313,
                    ("2025-04", "Анна"): 30.0}


def test_report_json_round_trips(small):
    import json
    ledger, catalog = small
    report = rp.report_current_month(ledger, catalog, dt.date(2025, 3, 1))
    pairs = [json.loads(r["json"]) for r in rp.report_json(report).collect()]
    assert {p[0]: p[1] for p in pairs} == totals(report)


REQ_DDL = ("request_id bigint, requested_at timestamp_ntz, route string, http_method string, "
           "date_choice string, start_date string, end_date string, json_body string")


def test_many_requests_match_one_report_each(spark):
    rnd = random.Random(7)
    works = ["Ремонт", "Пайка", "Інше"]
    rows = []
    for i in range(300):
        t = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 120 * 86400))
        rows.append((i, t, rnd.choice(["Анна", "Борис", "Віра"]), None, rnd.choice(works),
                     rnd.choice([1.0, 0.5, 0.0125, -1.0]), None))
    ledger = spark.createDataFrame(rows, LEDGER_DDL)
    catalog = spark.createDataFrame([("Ремонт", 30.0), ("Пайка", 12.5)], CATALOG_DDL)
    # Form submissions made up for the test, odd bounds included.
    forms = [("custom", "2025-1-5", "2025-2-10"), ("custom", "2025-02-30", "2025-3-1"),
             ("custom", "2025-3-1", "2025-2-1"), ("custom", "", "2025-3-1"),
             ("current", None, None), (None, None, None), ("custom", "2024-12-1", "2025-12-31"),
             ("custom", "2025-4-29", "2025-4-29"), ("custom", "01.03.2025", "2025-3-5"),
             ("custom", "2025-5-20", "2025-6-1")]
    reqs = []
    for i in range(60):
        choice, s, e = forms[i % len(forms)]
        at = dt.datetime(2025, 1, 1) + dt.timedelta(days=rnd.randrange(0, 150), hours=3)
        route = "/" if i % 7 else "/update_reports"
        reqs.append((i, at, route, "POST", choice, s, e, None))
    requests = spark.createDataFrame(reqs, REQ_DDL)
    got = {(r["request_id"], r["engineer"]): r["total_minutes"]
           for r in rp.answer_page_requests(requests, ledger, catalog).collect()}
    want = {}
    for rid, at, route, _, choice, s, e, _ in reqs:
        if route != "/":
            continue
        try:
            report = rp.report_period(ledger, catalog, choice, s, e, at.date())
        except ValueError:
            continue
        for eng, tot in totals(report).items():
            want[(rid, eng)] = tot
    assert got == want


def test_service_mix_shares_add_up(small):
    ledger, catalog = small
    mix = rp.engineer_service_mix(rp.join_standard_time(ledger, catalog))
    got = {(r["engineer"], r["work"]): (r["n_lines"], r["total_minutes"], r["share"])
           for r in mix.collect()}
    # Анна: 2.5 lines of Ремонт x 30; Борис: 0.025 - 1 of Пайка x 12.5
    assert got == {("Анна", "Ремонт"): (3, 75.0, 1.0),
                   ("Анна ", "Ремонт"): (1, 30.0, 1.0),
                   ("Борис", "Пайка"): (3, -12.188, 1.0)}


def test_service_mix_zero_total_has_no_share(spark):
    t = dt.datetime(2025, 3, 1)
    ledger = spark.createDataFrame([(1, t, "Анна", "1", "A", 1.0, None),
                                    (2, t, "Анна", "2", "B", -1.0, None)], LEDGER_DDL)
    catalog = spark.createDataFrame([("A", 10.0), ("B", 10.0)], CATALOG_DDL)
    mix = rp.engineer_service_mix(rp.join_standard_time(ledger, catalog))
    assert {r["work"]: r["share"] for r in mix.collect()} == {"A": None, "B": None}


def test_ticket_minutes_counts_uncatalogued_and_skips_ticketless(small):
    ledger, catalog = small
    got = {r["order_id"]: (r["n_lines"], r["n_uncatalogued"], r["amount"], r["total_minutes"])
           for r in rp.ticket_minutes(ledger, catalog).collect()}
    assert got == {"1": (1, 0, None, 30.0), "2": (1, 0, 10.0, 15.0), "3": (1, 0, None, 30.0),
                   "4": (1, 0, None, 30.0), "9": (1, 1, None, None), "8": (1, 0, None, -12.5)}


def test_one_huge_quantity_does_not_stop_a_report(spark):
    rows = [("a", 1e30, 2.0), ("a", 1.0, 2.0), ("b", 0.5, 0.625)]
    joined = spark.createDataFrame(rows, "engineer string, quantity double, minutes double")
    found = {r["engineer"]: r["total_minutes"] for r in rp.minutes_by_engineer(joined).collect()}
    assert found == {"a": 2e30, "b": 0.313}


def test_requests_for_the_same_days_are_answered_once(spark):
    day = dt.date(2025, 1, 5)
    prefix = spark.createDataFrame([("Ira", day, Decimal(90), 2)], "engineer string, day date, cum decimal(38,10), cnt bigint")
    prefix = prefix.withColumn("huge", F.expr("cast(array() AS array<struct<day: date, huge: double>>)"))
    bounds = spark.createDataFrame([(i, day, day) for i in (1, 2, 2)], "request_id bigint, lo date, hi date")
    found = rp.answer_requests(bounds, prefix)
    assert sorted(map(tuple, found.collect())) == [(1, "Ira", 90.0), (2, "Ira", 90.0), (2, "Ira", 90.0)]
    assert re.search(r"Aggregate \[before#\d+, hi_c#\d+\]", found._jdf.queryExecution().optimizedPlan().toString())
