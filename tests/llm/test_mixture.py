"""Budgets against a plain recursion; what each leaf takes against its budget."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from corpora import empty
from pyspark.sql import functions as F

from minutebook.llm import mixture

LEVELS = {"domain": "source", "lang": "lang"}


def share_out(budget: float, rooms: dict, weights: dict, path=()) -> dict:
    """Budget of each leaf below ``path``; shortages go to siblings first."""
    children = {leaf[:len(path) + 1] for leaf in rooms if leaf[:len(path)] == path}
    if children == {path}:
        return {path: min(budget, rooms[path])}
    room = {c: sum(r for leaf, r in rooms.items() if leaf[:len(c)] == c) for c in children}
    got, left = {}, {c for c in children if weights.get(c, 1.0) > 0}
    while left:
        rate = budget / sum(weights.get(c, 1.0) for c in left)
        full = {c for c in left if room[c] <= weights.get(c, 1.0) * rate}
        for c in full or left:
            got[c] = min(room[c], weights.get(c, 1.0) * rate)
        budget -= sum(got[c] for c in full)
        left = left - full if full else set()
    return {leaf: b for c, own in got.items() for leaf, b in (
        {c: own} if c in rooms else share_out(own, rooms, weights, c)).items()}


@pytest.mark.parametrize("share", [0.1, 0.5, 1.5, 9.0])
def test_leaves_take_their_budgets(spark, share):
    rows = []
    for source, lang, n in [("a", "en", 300), ("a", "de", 20), ("b", "en", 5), ("b", None, 40), (None, "en", 60), ("c", "fr", 30)]:
        rows += [(len(rows) + i, "x" * (4 * (1 + i % 7)), lang, source, i) for i in range(n)]
    rows += [(9000, None, "en", "a", 0), (9001, "", "en", "a", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, level_0 long")
    weights = {("a",): 2.0, ("c",): 0.0, ("b", "en"): 5.0}
    result = mixture.mix_sources(frame, LEVELS, weights, share, max_epochs=3)
    assert result.columns == frame.columns
    supply: dict = defaultdict(int)
    for _, text, lang, source, _ in rows:
        supply[source, lang] += len(text or "") // 4
    budgets = share_out(sum(supply.values()) * share, {k: 3 * v for k, v in supply.items()}, weights)
    taken, times = defaultdict(int), Counter()
    for r in result.collect():
        taken[r["source"], r["lang"]] += len(r["text"] or "") // 4
        times[r["source"], r["lang"], r["doc_id"]] += 1
    for leaf, size in supply.items():
        budget = budgets.get(leaf, 0.0)
        assert budget - 7 < taken[leaf] <= budget + 1e-6, leaf
        seen = [n for key, n in times.items() if key[:2] == leaf]
        assert all(budget // size <= n <= budget // size + 1 for n in seen if size)


def test_same_seed_same_documents(spark):
    frame = spark.range(200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("y"), 40).alias("text"),
                                    F.lit("en").alias("lang"), F.lit("a").alias("source"))
    picks = [frozenset(r["doc_id"] for r in mixture.mix_sources(frame.repartition(n), LEVELS, {}, 0.3, seed=s).collect())
             for n, s in ((1, 0), (5, 0), (5, 1))]
    assert picks[0] == picks[1] != picks[2] and len(picks[0]) == len(picks[2]) == 60


def test_empty_table(spark):
    assert mixture.mix_sources(empty(spark), LEVELS, {}).count() == 0
