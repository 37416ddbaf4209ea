"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from corpora import documents, empty, odd_texts, read_rows, words

from minutebook.llm import decontaminate, queries


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, size: int) -> Counter:
    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            windows[tuple(own[i:i + size])].add(item)
    sizes = {len(w) for w in windows}
    out: Counter = Counter()
    for doc_id, text in rows:
        own, hit, seen = split(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if (key := tuple(own[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    seen |= windows[key]
        out[doc_id, len(own), len(hit), tuple(sorted(x for x in seen if x is not None))] += 1
    return out


def found(frame) -> Counter:
    return Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in frame.collect())


@pytest.mark.parametrize("item_bytes", [1 << 20, 400])
def test_every_window_is_found(spark, item_bytes):
    items = [(i, " ".join(words(8 + 3 * i, 50 + i))) for i in range(12)]
    items += [(90, None), (91, "..."), (92, "Only Four words here"), (None, "no id but text"), (93, items[5][1])]
    texts = odd_texts() + ["only FOUR, words; here", "no id but text", "four words here"]
    for k in range(12):
        passage = items[k][1].split()
        texts.append(" ".join(words(20, k) + passage[k % 3:12 + k] + words(5, 70 + k) + passage[-10:]).upper())
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = decontaminate.find_benchmark_text(documents(spark, texts), benchmark, 10, item_bytes)
    want = expected(list(enumerate(texts)), items, 10)
    assert found(result) == want
    kept = decontaminate.remove_benchmark_text(documents(spark, texts), benchmark, 10, item_bytes)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r[0] for r in want if not r[2])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = Counter()
    for (doc_id, n, hit, items), times in expected(read_rows(folder, "documents", "doc_id", "text"),
                                                   read_rows(folder, "benchmark", "item_id", "text"), 10).items():
        names = ",".join(sorted(map(str, items)))
        want[doc_id, n, hit, len(items), hashlib.sha256(names.encode()).hexdigest(), hit > 0] += times
    assert Counter(tuple(r) for r in queries.benchmark_overlap(spark, folder).collect()) == want


def test_rows_with_one_id_stay_apart(spark):
    items = [(i, " ".join(words(12, 50 + i))) for i in range(6)]
    rows = [(7, items[0][1]), (7, f"{items[1][1]} and {items[4][1]}"), (None, items[2][1]), (None, "nothing"), (7, None)]
    result = decontaminate.find_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string"), 10, 100)
    assert found(result) == expected(rows, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_benchmark_text(empty(spark), none).count() == 0
    assert decontaminate.remove_benchmark_text(documents(spark, ["a", None]), none).count() == 2
