"""Hard negatives against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from corpora import read_rows

from minutebook.llm import hard_negatives, queries

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
TABLE = "vec_id long, label int, vector array<double>"


def expected(rows, every: int, positives: int = 5, negatives: int = 3) -> list[tuple]:
    """Scores every pair of usable rows; of one id, the least row counts."""
    own: dict = {}
    for i, label, v in sorted((r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None
                               and all(x is not None and math.isfinite(x) for x in r[2])), key=lambda r: r[:3]):
        own.setdefault(i, (label, v))
    out = []
    for a, (label, v) in own.items():
        if a % every:
            continue
        scores = {i: sum(int(x) * int(y) for x, y in zip(v, w)) for i, (_, w) in own.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if own[i][0] == label][:positives]:
            fits = [n for n in order if own[n][0] != label and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1)]
    return sorted(out)


def found(result) -> list[tuple]:
    return sorted(tuple(r[c] for c in COLUMNS) for r in result.collect())


@pytest.mark.parametrize("n", [0, 1, 30, 600])
def test_all_pairs(spark, monkeypatch, n):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    pick = np.random.default_rng(n)
    rows = [(i, int(pick.integers(3)), [float(x) for x in pick.integers(-9, 10, 8)]) for i in range(n)]
    if n > 100:
        rows += [(1000 + i, i % 3, rows[10][2]) for i in range(40)]  # ties
        rows += [(2000, None, [1.0] * 8), (2010, 1, None), (2020, 1, [None] + [1.0] * 7), (2030, 2, [math.nan] * 8),
                 (2040, 0, [math.inf] * 8), (2050, 0, [0.0] * 8), (2060, 1, []), (2070, 2, [3.0, 2.0]),
                 (None, 1, [1.0] * 8), (20, 2, [5.0] * 8), (20, 2, [4.0] * 8), rows[50], (2080, 1, [2.0 ** 28] * 8)]
    frame = spark.createDataFrame(rows, TABLE)
    result = hard_negatives.hard_negatives(frame, frame.where("vec_id % 10 = 0"))
    assert found(result) == expected(rows, 10)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = [(i, label, None if v is None else [math.floor(256 * x) if x is not None and math.isfinite(x) else x for x in v])
            for i, label, v in read_rows(folder, "embeddings", "vec_id", "label", "embedding")]
    assert found(queries.mined_negatives(spark.read.parquet(f"{folder}/embeddings.parquet"))) == expected(rows, 50)
