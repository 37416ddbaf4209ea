"""Exports that land late, in parts or out of order, against a replay."""

from __future__ import annotations

import pytest

import model
from conftest import as_bag
from minutebook.operators import reports as rp
from minutebook.plans.inputs import Tables
from minutebook.schemas import LEDGER_COLUMNS


@pytest.fixture(scope="module")
def shop(small_dir):
    return model.Shop(small_dir)


def test_huge_quantities_in_page_requests(spark, small_dir, shop):
    """A mistyped quantity stays in the requests that cover its day."""
    t = Tables(spark, small_dir)
    work = next(iter(shop.catalog))
    at = shop.ledger[0][0]
    more = spark.createDataFrame([(at, "Huge", None, work, 1e30, None), (at, "Huge", None, work, 2.0, None)],
                                 t.work_ledger.select(*LEDGER_COLUMNS).schema)
    ledger = t.work_ledger.select(*LEDGER_COLUMNS).unionByName(more)
    day = f"{at:%Y-%m-%d}"
    requests = spark.createDataFrame(
        [(1, at, "/", "custom", day, day), (2, at, "/", "custom", "2000-01-01", "2001-01-01")],
        "request_id long, requested_at timestamp_ntz, route string, date_choice string, start_date string, end_date string")
    found = rp.answer_page_requests(requests, ledger, t.service_catalog)
    want = rp.report_date_range(ledger, t.service_catalog, day, day)
    assert as_bag(found.select("engineer", "total_minutes").collect()) == as_bag(want.collect())
