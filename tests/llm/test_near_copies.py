"""Near-copy components against all pairs of shingle sets."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import changed, documents, empty, odd_texts, read_rows, words

from minutebook.llm import members, near_copies, queries


def expected(rows: list[tuple[int, str | None]], size: int, percent: int) -> Counter:
    """``doc_id, n_shingles, component_id`` by counting every pair's overlap."""
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lower)
        grams = {tuple(found[i:i + size]) for i in range(len(found) - size + 1)}
        sets.append(grams or ({tuple(found)} if found else set()))
    holders = defaultdict(list)
    for i, own in enumerate(sets):
        for gram in own:
            holders[gram].append(i)
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        common = Counter(j for gram in own for j in holders[gram] if j > i)
        for j, n in common.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return Counter((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def found(frame) -> Counter:
    return Counter(tuple(r) for r in frame.select("doc_id", "n_shingles", "component_id").collect())


def copies_of_all_sizes() -> list[str | None]:
    texts = odd_texts()
    for k, n in enumerate([4, 8, 10, 14, 25, 40, 70, 120, 190, 240, 300, 420, 900]):
        base = words(n, 100 + k)
        texts += [" ".join(changed(base, m, s)) for s, m in enumerate([0, 0, 1, 1, 2, 3, 5, 8, 20]) if m <= n]
    return texts


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_all_links_are_found(spark, size, percent):
    texts = copies_of_all_sizes()
    result = near_copies.near_copy_components(documents(spark, texts), size, percent)
    assert found(result) == expected(list(enumerate(texts)), size, percent)


def test_families_over_several_trees(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TREE_DOCS", 16)
    monkeypatch.setattr(near_copies, "SHARED_DOCS", 2)
    base = words(200, 1)
    texts = [" ".join(changed(base, 1 + s % 9, s)) for s in range(120)]
    result = near_copies.near_copy_components(documents(spark, texts), 4, 85)
    assert found(result) == expected(list(enumerate(texts)), 4, 85)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert found(queries.near_copy_groups(spark, folder)) == expected(
        read_rows(folder, "documents", "doc_id", "text"), 4, 85)


def test_similar_sets_share_a_key():
    keys = near_copies.FamilyKeys(0.85)
    pick = np.random.default_rng(3)
    for n in [3, 7, 12, 13, 20, 33, 60, 100, 150, 213, 249, 251, 300, 500]:
        for _ in range(60):
            union = np.unique(pick.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
            differ = int(0.15 * len(union))
            cut = int(pick.integers(0, differ + 1))
            drop = pick.permutation(len(union))[:differ]
            one, other = np.delete(union, drop[:cut]), np.delete(union, drop[cut:])
            assert np.isin(keys.of(one), keys.of(other)).any()


def test_one_of_each_stays(spark):
    texts = ["a b c d e f g", None, "A b c d e f g", "", "x y z u v w", ""]
    kept = near_copies.keep_one_of_each(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4, 5]


@pytest.mark.parametrize("slots", [64, 1 << 26])
def test_rows_that_repeat_an_id(spark, monkeypatch, slots):
    """Texts of their own stay whatever their id; of equal rows one stays.
    Few slots let every row slip through the map of ids."""
    monkeypatch.setattr(members, "SLOTS", slots)
    one, two, three = (" ".join(words(30, k)) for k in range(3))
    rows = [(1, one), (1, two), (2, one), (2, three), (3, two.upper()), (4, "alone"), (4, "alone"), (5, None), (5, None), (5, ""),
            (None, one), (None, "no id here"), (None, "no id here"), (6, "alone too"), (7, "alone as well")]
    frame = spark.createDataFrame([(text, own, i) for i, (own, text) in enumerate(rows)], "text string, doc_id int, set_id int")
    kept = near_copies.keep_one_of_each(frame)
    assert kept.schema == frame.schema
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(1, one), (1, two), (2, three), (4, "alone"), (5, None), (5, None), (5, ""), (None, "no id here"), (6, "alone too"),
         (7, "alone as well")])


def test_empty_table(spark):
    assert near_copies.near_copy_components(empty(spark)).count() == 0
    assert near_copies.keep_one_of_each(empty(spark)).count() == 0


def test_a_common_phrase_joins_no_family(spark):
    """Made-up texts with one phrase in all of them, and a near copy of each third one."""
    phrase = "this very phrase stands in all of them".split()
    texts = [phrase + words(6, 700 + i) for i in range(300)]
    texts += [[*text, "more"] for text in texts[::3]]
    rows = documents(spark, [" ".join(text) for text in texts])
    sets = near_copies.describe_sets(rows, 4, 85)
    sizes = [r["count"] for r in near_copies.families(sets, 85).groupBy("family").count().collect()]
    assert len(sizes) >= 100 and max(sizes) <= 20
    assert found(near_copies.near_copy_components(rows, 4, 85)) == expected(
        [(i, " ".join(text)) for i, text in enumerate(texts)], 4, 85)


def test_keys_that_span_batches(spark):
    texts = copies_of_all_sizes()
    rows = documents(spark, texts)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        result = found(near_copies.near_copy_components(rows, 5, 80))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert result == expected(list(enumerate(texts)), 5, 80)
