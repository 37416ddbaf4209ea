"""The shop's data worked out row by row in plain Python, one export after
another: slow, simple, and without any code of the library."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

HEADERS = {"date_and_time": "Date and time", "technician": "Technician", "ticket_no": "Ticket #",
           "service_labor": "Service/Labor", "quantity": "Quantity", "amount_uah": "Amount, ₴"}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")
PERIOD = re.compile(r"Report-(0[1-9]|1[0-2])-([0-9]{4})( \([0-9]+\))?\.xls")


def number(text, comma: bool = False):
    if text is None:
        return None
    text = text.strip(" \t\n\x0b\f\r")
    text = text.replace(",", ".") if comma else text
    return float(text) if NUMBER.fullmatch(text) and abs(float(text)) != float("inf") else None


def time(text):
    if text is None or not TIME.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text[:19])
    except ValueError:
        return None


def rounded(values) -> float:
    total = sum(Decimal(v).quantize(Decimal("1e-10"), ROUND_HALF_UP) for v in values)
    return float(total.quantize(Decimal("0.001"), ROUND_HALF_UP))


def totals(ledger, catalog) -> dict:
    """Minutes by month and engineer."""
    found = defaultdict(list)
    for worked_at, engineer, _, work, quantity, _ in ledger:
        if work in catalog:
            found[f"{worked_at:%Y-%m}", engineer].append(quantity * catalog[work])
    return {k: rounded(v) for k, v in found.items()}


class Shop:
    """The tables of a folder, and its exports in the order they apply."""

    def __init__(self, folder: str):
        def rows(name: str) -> list[dict]:
            return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

        self.ledger = [tuple(r[c] for c in ("worked_at", "engineer", "order_id", "work", "quantity", "amount"))
                       for r in rows("work_ledger")]
        self.catalog = {r["work"]: r["minutes"] for r in rows("service_catalog")}
        cells = defaultdict(list)
        for name in ("work_log_rows", "catalog_rows"):
            for r in rows(name):
                cells[r["file_id"]].append(r)
        self.requests = sorted(rows("page_requests"), key=lambda r: (r["requested_at"], r["request_id"]))
        self.names = {r["name"] for r in rows("catalog_rows")}
        files = defaultdict(list)
        for f in rows("export_files"):
            files[f["export_id"]].append(f)
        self.exports = sorted((self._read(own, cells) for own in files.values()), key=lambda e: (e["exported_at"], e["export_id"]))

    def _read(self, files: list[dict], cells: dict) -> dict:
        files = sorted(files, key=lambda f: (f["landed_at"], f["file_id"]))
        periods = [m for f in files if (m := PERIOD.fullmatch(f["file_name"]))]
        export = {"export_id": files[0]["export_id"], "kind": files[0]["kind"], "rows": [],
                  "exported_at": max(f["exported_at"] for f in files), "landed_at": max(f["landed_at"] for f in files),
                  "period": f"{periods[0][1]}-{periods[0][2]}" if periods and files[0]["kind"] == "work_log" else None}
        export["month"] = export["period"] and f"{export['period'][3:]}-{export['period'][:2]}"
        valid = export["month"] is not None
        for f in files:
            own = sorted(cells[f["file_id"]], key=lambda r: r["src_row"])
            if export["kind"] == "catalog":
                export["rows"] += own
                continue
            valid &= set(HEADERS.values()) <= set(f["headers"])
            for r in own:
                r = {c: r[c] if h in f["headers"] else None for c, h in HEADERS.items()}
                at, quantity = time(r["date_and_time"]), number(r["quantity"], comma=True)
                valid &= at is not None and (r["quantity"] is None or quantity is not None)
                export["rows"].append((at, r["technician"], r["ticket_no"], r["service_labor"], quantity, number(r["amount_uah"])))
        export["valid"] = valid or export["kind"] == "catalog"
        return export

    def work_logs(self) -> list[dict]:
        return [e for e in self.exports if e["kind"] == "work_log" and e["valid"]]

    def latest(self) -> list[dict]:
        """The latest valid work log of each month, in export order."""
        last = {e["month"]: e for e in self.work_logs()}
        return [e for e in self.work_logs() if last[e["month"]] is e]

    def after_each_export(self):
        """``export, ledger, catalog`` after every export."""
        ledger, catalog = self.ledger, self.catalog
        for e in self.exports:
            if e["kind"] == "catalog":
                catalog = {**catalog, **upserts(e["rows"])[0]}
            elif e["valid"]:
                ledger = inserted(without_vanished(ledger, e), e["rows"])
            yield e, ledger, catalog


def upserts(rows: list[dict]) -> tuple[dict, int]:
    """What a catalog export brings, and how many of its rows are lost."""
    own = [r for r in rows if r["category"] == "Дрони"]
    end = next((i for i, r in enumerate(own) if number(r["duration_minutes"]) is None), len(own))
    return {r["name"]: number(r["duration_minutes"]) for r in own[:end] if r["name"] is not None}, len(own) - end


def without_vanished(ledger: list, export: dict) -> list:
    staged = defaultdict(list)
    for r in export["rows"]:
        staged[r[0]].append(r)
    return [s for s in ledger if f"{s[0]:%Y-%m}" != export["month"]
            or any(all(a is None or b is None or a == b for a, b in zip(s[1:5], r[1:5])) for r in staged[s[0]])]


def inserted(ledger: list, rows: list) -> list:
    out, keys = list(ledger), {s[:4] for s in ledger if s[2] is not None}
    for r in rows:
        if None in (r[0], r[1], r[3], r[4]) or r[:4] in keys:
            continue
        out.append(r)
        if r[2] is not None:
            keys.add(r[:4])
    return out


def fold(name: str) -> str:
    """Decomposed, lower case, Cyrillic look-alikes, single spaces."""
    text = unicodedata.normalize("NFD", name).lower()
    for latin, cyrillic in zip("aceiopxy", "асеіорху"):
        text = text.replace(latin, cyrillic)
    return re.sub(r"\s+", " ", text).strip()


def starts(work: str, name: str) -> bool:
    """Whether a folded name is the whole folded work, or is followed by a comment."""
    if work == name:
        return True
    rest = work[len(name):].removeprefix(" ") if work.startswith(name) else ""
    return bool(rest) and rest[0] != " " and unicodedata.category(rest[0])[0] not in "LM" and not rest[0].isdecimal()
