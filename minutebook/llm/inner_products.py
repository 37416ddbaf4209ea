"""Exact search for the largest inner products.

Vectors are read from the longest to the shortest.  A rotation (from the
singular vectors of the longest ones) moves most of their length into the
first few dimensions.  The sum over those, and the Cauchy-Schwarz bound of
what is left, tell whether a pair can still reach the query's best scores; the
others are dropped before their remaining dimensions are looked at.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm import textops
from minutebook.llm.storage import keep

SEED_VECTORS = 2048
QUERY_BLOCK = 8192
CHUNK = 1024
#: Queries that meet a chunk of vectors at once: where few pairs can be dropped
#: early, all of these pairs have their components in memory.
ROWS = 64
SLACK = 1e-9


class Queries(NamedTuple):
    """A block of queries with what every worker needs to know to prune."""

    ids: np.ndarray
    vectors: np.ndarray
    rotation: np.ndarray
    least: np.ndarray


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    at = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False)[at[0]:at[-1]]
    sizes = np.diff(at)
    out = np.zeros((len(sizes), width))
    out.reshape(-1)[textops.spread(np.arange(len(sizes)) * width, sizes)] = values
    return out


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best pairs, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    own = query[order]
    rank = np.arange(len(own)) - np.searchsorted(own, own)
    return order[rank < k]


def tails(vectors: np.ndarray, cuts: list[int]) -> np.ndarray:
    """The length of each vector from each of ``cuts`` on."""
    return np.stack([np.sqrt((vectors[:, c:] ** 2).sum(1)) for c in cuts], 1)


def search(queries: Queries, k: int):
    """The function that finds a partition's best pairs for each query."""
    width = queries.vectors.shape[1]
    cuts = sorted({0, width // 8, width // 4, width // 2, width})
    turned = queries.vectors @ queries.rotation
    left = tails(turned, cuts)

    def pairs(row, own, exact, other, rest, slack, least):
        """The best pairs of some queries with a chunk: query, id, score."""
        sums = turned[row, :cuts[1]] @ other[:, :cuts[1]].T
        open_ = sums + left[row, 1][:, None] * rest[:, 1] + slack[row][:, None] >= least[row][:, None]
        a, b = np.nonzero(open_)
        sums, a = sums[a, b], row[a]
        for at in range(1, len(cuts) - 1):
            part = slice(cuts[at], cuts[at + 1])
            sums = sums + np.einsum("ij,ij->i", turned[a, part], other[b, part])
            fits = sums + left[a, at + 1] * rest[b, at + 1] + slack[a] >= least[a]
            sums, a, b = sums[fits], a[fits], b[fits]
        fits = queries.ids[a] != own[b]
        a, b = a[fits], b[fits]
        scores = np.einsum("ij,ij->i", queries.vectors[a].astype(np.int64), exact[b].astype(np.int64))
        top = best_of(a, own[b], scores, k)
        return a[top], own[b[top]], scores[top]

    def run(batches):
        least = queries.least.copy()
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1), width)
            for start in range(0, len(ids), CHUNK):
                own, exact = ids[start:start + CHUNK], vectors[start:start + CHUNK]
                other = exact @ queries.rotation
                rest = tails(other, cuts)
                slack = SLACK * left[:, 0] * rest[:, 0].max(initial=0) + SLACK
                row = np.flatnonzero(left[:, 0] * rest[:, 0].max(initial=0) + slack >= least)
                if not len(row):
                    continue
                fresh = [pairs(row[at:at + ROWS], own, exact, other, rest, slack, least) for at in range(0, len(row), ROWS)]
                found = [np.concatenate(x) for x in zip(best, *fresh)]
                top = best_of(*found, k)
                best = [x[top] for x in found]
                count = np.bincount(best[0], minlength=len(least))
                last = np.flatnonzero(np.append(best[0][1:] != best[0][:-1], True)) if len(top) else top
                full = last[count[best[0][last]] == k]
                least[best[0][full]] = np.maximum(least[best[0][full]], best[2][full])
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries.ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "vec_id", "score"])

    return run


def first_bounds(ids: np.ndarray, vectors: np.ndarray, seed_ids: np.ndarray, seeds: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k``-th best score among the longest vectors."""
    least = np.full(len(ids), -np.inf)
    for start in range(0, len(ids), CHUNK):
        scores = vectors[start:start + CHUNK] @ seeds.T
        scores[ids[start:start + CHUNK, None] == seed_ids] = -np.inf
        if scores.shape[1] >= k:
            least[start:start + CHUNK] = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    return least


def finite(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` holds a list of finite numbers only."""
    return vectors.where(F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and finite components only, and their length."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    typed = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    return (finite(typed, "vector").where(F.col("vec_id").isNotNull())
            .withColumn("length", F.sqrt(squares)))


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of
    each query with ``vectors`` of another id; ties go to the smaller id.

    Both tables hold ``vec_id`` and ``vector``, whose components are whole
    numbers; scores must fit 64 bits.  Vectors that are null or hold null or
    non-finite components take no part; shorter ones count as ending in zeros.
    Queries are taken in blocks of ``QUERY_BLOCK``, one pass each.
    """
    spark = vectors.sparkSession
    ordered = keep(usable(vectors).repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")),
                   "vectors-by-length")
    asked = keep(usable(queries).dropDuplicates(["vec_id"]), "queries")
    seeds = ordered.orderBy(F.desc("length"), "vec_id").limit(SEED_VECTORS).select("vec_id", "vector").toArrow()
    width = ordered.unionByName(asked).agg(F.max(F.size("vector"))).first()[0] or 1
    seed_ids = seeds.column(0).to_numpy()
    long_ones = matrix(seeds.column(1).combine_chunks(), width) if len(seed_ids) else np.zeros((1, width))
    rotation = np.linalg.svd(long_ones, full_matrices=True)[2].T
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "vector").toArrow()
        ids = own.column(0).to_numpy()
        values = matrix(own.column(1).combine_chunks(), width) if len(ids) else np.zeros((0, width))
        least = first_bounds(ids, values, seed_ids, long_ones, k) if len(seed_ids) else np.full(len(ids), -np.inf)
        sent = spark.sparkContext.broadcast(Queries(ids, values, rotation, least))
        part = ordered.select("vec_id", "vector").mapInArrow(
            lambda batches, sent=sent: search(sent.value, k)(batches), "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "pair")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "pair.vec_id", (-F.col("pair.below")).alias("score"))
