"""The largest inner products against all pairs."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from corpora import read_rows

from minutebook.llm import inner_products, queries


def expected(rows, wanted, k: int) -> list[tuple[int, int, int, int]]:
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    own = [(i, np.array(v, np.int64)) for i, v in rows if usable(v)]
    out = set()
    for q in {i for i, _ in own if wanted(i)}:
        query = next(v for i, v in own if i == q)
        best = sorted((-int(query @ v), i) for i, v in own if i != q)[:k]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    return sorted(out)


@pytest.mark.parametrize("n", [0, 1, 4, 700])
def test_all_pairs(spark, monkeypatch, n):
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 30)
    monkeypatch.setattr(inner_products, "SEED_VECTORS", 16)
    pick = np.random.default_rng(n)
    rows = [(i, [float(x) for x in pick.integers(-9, 10, 12) * (1 + i % 5)]) for i in range(n)]
    if n > 100:
        rows += [(1000 + i, rows[3][1]) for i in range(20)]  # ties
        rows += [(2000, None), (2001, [1.0, None] + [0.0] * 10), (2002, [float("nan")] * 12),
                 (2003, [float("-inf")] * 12), (2004, [0.0] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    result = inner_products.largest_inner_products(frame, frame.where("vec_id % 10 = 0"), 5)
    assert sorted(map(tuple, result.collect())) == expected(rows, lambda i: i % 10 == 0, 5)


def test_whole_table(spark, small_dir):
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in read_rows(small_dir, "embeddings", "vec_id", "embedding")]
    result = queries.closest_vectors(spark, small_dir)
    assert sorted(map(tuple, result.collect())) == expected(rows, lambda i: i % 50 == 0, 5)


def test_vectors_that_are_not_finite_take_no_part(spark, tmp_path):
    odd = [float("nan"), float("inf"), float("-inf"), None]
    rows = [(i, [i / 64, 1 - i / 64, 0.5]) for i in range(60)] + [(100 + 25 * i, [x, 1.0, 1.0]) for i, x in enumerate(odd)]
    pq.write_table(pa.table({"vec_id": [i for i, _ in rows], "embedding": pa.array(
        [v for _, v in rows], pa.list_(pa.float32()))}), f"{tmp_path}/embeddings.parquet")
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i < 100]
    result = queries.closest_vectors(spark, str(tmp_path))
    assert sorted(map(tuple, result.collect())) == expected(whole, lambda i: i % 50 == 0, 5)


def test_odd_table_runs(spark, odd_dir):
    ranks = [r["rank"] for r in queries.closest_vectors(spark, odd_dir).collect()]
    assert ranks and set(ranks) <= {1, 2, 3, 4, 5}


def test_memory_where_no_pair_can_be_dropped_early():
    pick = np.random.default_rng(5)
    vectors = pick.integers(-99, 100, (3000, 64)).astype(float)
    ids, own = np.arange(2000), pa.array(list(vectors[2000:]), pa.list_(pa.float64()))
    block = inner_products.Queries(ids, vectors[:2000], np.eye(64), np.full(2000, -np.inf))
    run = inner_products.search(block, 5)
    tracemalloc.start()
    found = next(run([pa.RecordBatch.from_arrays([pa.array(np.arange(2000, 3000)), own], ["vec_id", "vector"])]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    want = -np.sort(-(vectors[:2000] @ vectors[2000:].T), axis=1)[:, :5]
    assert found.column("score").to_pylist() == want.ravel().tolist()
    assert most < 250e6
