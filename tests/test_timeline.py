"""Reports over the exports' history against one export after another."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

import model
from minutebook.operators.names import match_uncatalogued_works
from minutebook.plans import jobs


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def shop(folder):
    return model.Shop(folder)


@pytest.fixture(scope="module")
def states(shop):
    return list(shop.after_each_export())


def rows(frame) -> Counter:
    return Counter(map(tuple, frame.collect()))


def test_load_history(spark, folder, shop):
    found = jobs.load_history(spark, folder).collect()
    want = Counter((e["export_id"], e["kind"], e["period"], e["exported_at"], "applied" if e["valid"] else "skipped",
                    model.upserts(e["rows"])[1] if e["kind"] == "catalog" else 0) for e in shop.exports)
    assert Counter(tuple(r)[:6] for r in found) == want
    assert all(r["loaded_at"] is not None for r in found)


def answered(shop):
    """``request_id, engineer, total_minutes, last_work_at``, one request after another."""
    ledger, catalog, loaded, seen = shop.ledger, shop.catalog, set(), {}
    for r in shop.requests:
        at, choice, start, end = r["requested_at"], r["date_choice"], r["start_date"], r["end_date"]
        if r["route"] == "/update_reports":
            choice = None
            try:
                action = json.loads(r["json_body"])["action"]
            except (TypeError, KeyError, ValueError):
                action = None
            kind = {"report": "work_log", "work-list": "catalog"}.get(action) if isinstance(action, str) else None
            offers = [e for e in shop.exports if e["kind"] == kind and e["landed_at"] <= at and e["month"] in (None, f"{at:%Y-%m}")
                      and (e["month"] or kind == "catalog")]
            if offers and offers[-1]["valid"] and offers[-1]["export_id"] not in loaded:
                loaded.add(offers[-1]["export_id"])
                if kind == "catalog":
                    catalog = {**catalog, **model.upserts(offers[-1]["rows"])[0]}
                else:
                    ledger = model.inserted(model.without_vanished(ledger, offers[-1]), offers[-1]["rows"])
        elif r["route"] != "/":
            continue
        days = []
        for text in (start, end) if choice == "custom" and start and end else ():
            try:
                days.append(dt.date(*map(int, text.split("-"))) if re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", text) else None)
            except ValueError:
                days.append(None)
        key = len(loaded), tuple(days) or f"{at:%Y-%m}"
        if key not in seen:  # the same question about the same tables
            sums = defaultdict(list)
            for s in ledger:
                asked = None not in days and days[0] <= s[0].date() <= days[1] if days else f"{s[0]:%Y-%m}" == key[1]
                if asked and s[3] in catalog:
                    sums[s[1]].append(s[4] * catalog[s[3]])
            last = max((s[0] for s in ledger), default=None)
            seen[key] = [(e, model.rounded(v), last) for e, v in sums.items()] or [(None, None, last)]
        yield from ((r["request_id"], *row) for row in seen[key])


def test_replay_request_log(spark, folder, shop):
    assert rows(jobs.replay_request_log(spark, folder)) == Counter(answered(shop))


def expected_matches(ledger, catalog: dict, names) -> Counter:
    services: dict = {}
    for work in sorted(catalog, key=lambda w: w.encode(), reverse=True):
        services[model.fold(work)] = work
    known = {model.fold(n) for n in [*catalog, *names] if n is not None} - {""}
    out = Counter()
    for work in {r[3] for r in ledger} - catalog.keys():
        fits = [n for n in known if model.starts(model.fold(work), n)]
        winner = services.get(max(fits, key=len)) if fits else None
        if winner is not None:
            own = [r[4] for r in ledger if r[3] == work]
            out[work, winner, catalog[winner], len(own), model.rounded(q * catalog[winner] for q in own)] += 1
    return out


def test_match_uncatalogued_works(spark, folder, shop):
    assert rows(jobs.match_uncatalogued_works(spark, folder)) == expected_matches(shop.ledger, shop.catalog, shop.names)


def test_names_of_all_kinds(spark):
    """Made-up names with comments, other spellings and longer rivals."""
    catalog = {"Заміна мотора": 30.0, "ЗАМІНА мотора": 40.0, "Ремонт": 10.0, "Чистка й огляд": 5.0, "Тест - повний": 7.5}
    names = ["Ремонт - телефон", None, "", " ", "заміна"]
    works = ["Заміна мотора (лівий)", "замiнa  МОТОРА", "Заміна мотора", "Заміна моторами", "Ремонт - телефон", "Ремонт - дрон",
             "Ремонт-дрон", "Ремонт  - дрон", "Ремонт 2", "Ремонт2 -", "Чистка й огляд", "Чистка й огляд, швидко", "- Ремонт", "",
             "заміна!", "Тест", "Тест - повний - два", "Ремонт́ -", "Ремонт" + " - x" * 5000]
    ledger = [(dt.datetime(2025, 1, 1), "Ira", None, w, q, None) for w in works for q in (1.0, 0.5)]
    found = match_uncatalogued_works(
        spark.createDataFrame([(r[3], r[4]) for r in ledger], "work string, quantity double"),
        spark.createDataFrame(list(catalog.items()), "work string, minutes double"),
        spark.createDataFrame([(n,) for n in names], "name string"))
    want = expected_matches(ledger, catalog, names)
    assert rows(found) == want and len(want) > 6
