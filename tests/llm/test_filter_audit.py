"""The filter audit against filtering the documents in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from corpora import read_rows, words

from minutebook.llm import filter_audit, queries

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(doc_id, text, least) -> str:
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(own) < 50, "B": 100 * len(set(own)) < 65 * len(own),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
             "E": doc_id is not None and doc_id > least[text]}
    return "".join(f for f, fails in tests.items() if fails)


def expected(rows, labels) -> list[tuple]:
    """``rows``: doc_id, text, source."""
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    least: dict = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    own = [(i, failures(i, text, least), source or "") for i, text, source in rows]
    counts: Counter = Counter()
    for order in map("".join, permutations("ABCDE")):
        for i, failed, part in own:
            gone = False
            for step, name in enumerate(order, 1):
                here, key = name in failed and not gone, (part, order, step)
                counts[key, "kept"] += not gone and not here
                counts[key, "removed"] += here
                counts[key, "redundant"] += name in failed and gone
                counts[key, "unique_fails"] += failed == name
                counts[key, "good_lost"] += here and i in good
                counts[key, "toxic_lost"] += here and i in toxic
                counts[part, name] += here
                gone |= here
    keys = sorted({k[0] for k in counts if isinstance(k[0], tuple)})
    return [(*key, *(counts[key, c] for c in COLUMNS[3:9]), counts[key[0], key[1][key[2] - 1]]) for key in keys]


def found(result) -> list[tuple]:
    return sorted(tuple(r[c] for c in COLUMNS) for r in result.collect())


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_smaller_ids_that_arrive_later(spark, tmp_path, files_per_batch):
    long = " ".join(words(60, 1))
    texts = [None, "", " \n", long, long, long + " $", "SHOUTED " * 60, "same " * 70, long.upper(), "One#", " ".join(words(30_000, 2))]
    rows = [(i, texts[i * 7 % len(texts)], [None, "", "web", "books"][i % 4]) for i in range(60)]
    rows += [(None, long, "web"), (None, long, "web"), (3, rows[3][1], "books"), (3, "another text", "web")]
    for part in range(6):  # the last ids first
        own = [r for r in rows if (-(r[0] or 0) // 10) % 6 == part]
        spark.createDataFrame(own, "doc_id long, text string, source string").coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2, i % 3 % 2) for i in range(50)] + [(1, 0, 1), (2, None, None)]
    result = filter_audit.audit_filters(spark, f"{tmp_path}/documents.parquet",
                                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), files_per_batch)
    assert found(result) == expected(rows, labels)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = expected(read_rows(folder, "documents", "doc_id", "text", "source"),
                    read_rows(folder, "labels", "doc_id", "quality", "toxic"))
    assert found(queries.filter_interactions(spark, folder)) == want


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark, f"{tmp_path}/documents.parquet", labels).collect() == []
