"""Hard negatives: rows of another label that score nearly as high as a positive.

Candidates are dealt into groups, and every anchor visits each group.  There,
each dimension has a list of the candidates sorted by its component.  An
anchor reads the lists from the end that its own component's sign favours, all
to the same depth, and scores every candidate that it meets.  Whatever it has
not met yet scores at most the sum over the components that it stands at: the
threshold.  The search ends once that falls strictly below the last score that
each window of wanted scores holds, so ties are never lost.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.llm.inner_products import finite, matrix
from minutebook.llm.storage import keep

#: Candidates that one task sorts: at most, and at least where tasks would idle.
GROUP_ROWS, LEAST_ROWS = 1 << 18, 1 << 13
FIRST_DEPTH = 32


class Windows(NamedTuple):
    """Ranges of wanted scores (both ends belong to them)."""

    low: np.ndarray
    high: np.ndarray


class SortedLists:
    """Candidates of one group with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.order = np.stack([np.argsort(column, kind="stable").astype(np.int32) for column in vectors.T])
        self.largest = np.abs(vectors).max(initial=0)
        self.vectors = {np.dtype(np.float64): vectors}

    def exact(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors and ``anchor`` as the smallest type whose sums of these
        whole numbers are exact."""
        most = self.largest * np.abs(anchor).max(initial=0) * len(anchor)
        kind = np.dtype(np.float32 if most < 2.0 ** 24 else np.float64 if most < 2.0 ** 53 else np.int64)
        if kind not in self.vectors:
            self.vectors[kind] = self.vectors[np.dtype(np.float64)].astype(kind)
        return self.vectors[kind], anchor.astype(kind)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: Windows, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, the ``wanted`` rows with the ``k`` highest scores
        in it, ties to smaller ids, and those scores."""
        vectors, anchor = self.exact(anchor)
        n, unseen, least = len(self.ids), wanted.copy(), min(windows.low, default=0)
        rising, falling = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows.low]
        all_scores, depth, step = None, 0, FIRST_DEPTH
        while unseen.any():
            last = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.order[rising, depth:last]] = True
            met[self.order[falling, n - last:n - depth]] = True
            if last == n:  # a zero component has no list to read
                met[:] = True
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            # Many rows are read faster in one go than one by one.
            if all_scores is None and 8 * len(new) > n:
                all_scores = vectors @ anchor
            scores = vectors[new] @ anchor if all_scores is None else all_scores[new]
            stand = (vectors[self.order[rising, last - 1], rising] @ anchor[rising]
                     + vectors[self.order[falling, n - last], falling] @ anchor[falling])
            near = scores >= least
            new, scores, open_ = new[near], scores[near].astype(np.int64), False
            for i, (low, high) in enumerate(zip(*windows)):
                fits = (scores >= low) & (scores <= high)
                if fits.any():
                    rows, own = np.append(top[i][0], new[fits]), np.append(top[i][1], scores[fits])
                    if len(own) > k:  # whatever is below the k-th score can't stay
                        may = own >= -np.partition(-own, k - 1)[k - 1]
                        rows, own = rows[may], own[may]
                    first = np.lexsort((self.ids[rows], -own))[:k]
                    top[i] = rows[first], own[first]
                open_ |= bool(low <= high and stand >= (top[i][1][-1] if len(top[i][1]) == k else low))
            if not open_:
                break
            depth, step = last, 2 * step
        return top


def _search(k: int, share: tuple[int, int] | None):
    """The function over a partition's rows: each group's candidates, then
    the anchors that visit it."""
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def answer(lists: SortedLists, anchor: int, label: int, vector: np.ndarray, positives: list[dict]):
        if share is None:
            wanted, windows = lists.labels == label, Windows(np.array([-np.inf]), np.array([np.inf]))
            positives = [{"id": None, "score": None}]
        else:
            scores = [p["score"] for p in positives]
            wanted, windows = lists.labels != label, Windows(
                np.array([-(-share[0] * s // 100) for s in scores]), np.array([share[1] * s // 100 for s in scores]))
        own = lists.best(vector, wanted & (lists.ids != anchor), windows, k)
        for positive, (rows, scores) in zip(positives, own):
            for row, score in zip(lists.ids[rows].tolist(), scores.tolist()):
                yield anchor, positive["id"], positive["score"], row, score

    def run(batches):
        group, parts, lists, before = None, [], None, None
        for batch in batches:
            groups, anchors, ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            edges = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]) | (anchors[1:] != anchors[:-1])))
            found = []
            for first, last in zip(edges.tolist(), [*edges[1:].tolist(), len(groups)]):
                if groups[first] != group:
                    group, parts, lists, before = groups[first], [], None, None
                vectors = batch.column(4).slice(first, last - first)
                if not anchors[first]:
                    parts.append((ids[first:last], labels[first:last], vectors))
                    continue
                if not parts:
                    continue
                if lists is None:
                    names_, marks = (np.concatenate([p[i] for p in parts]) for i in range(2))
                    width = max(int(np.diff(p[2].offsets.to_numpy()).max(initial=0)) for p in parts)
                    once = np.append(True, names_[1:] != names_[:-1])
                    lists = SortedLists(names_[once], marks[once], np.concatenate([matrix(p[2], width) for p in parts])[once])
                width = len(lists.order)
                own = matrix(vectors, max(width, int(np.diff(vectors.offsets.to_numpy()).max(initial=0))))[:, :width]
                positives = batch.column(5).slice(first, last - first).to_pylist()
                for i, row in enumerate(range(first, last)):
                    if ids[row] != before:  # of rows that repeat an id, the first one counts
                        found += answer(lists, int(ids[row]), labels[row], own[i], positives[i] or [])
                    before = ids[row]
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def _visit(candidates: DataFrame, anchors: DataFrame, groups: int, k: int, share: tuple[int, int] | None) -> DataFrame:
    """Every anchor's best candidates of each group."""
    columns = ["group", "anchor", "vec_id", "label", "vector", "positives"]
    none = F.lit(None).cast("array<struct<id: long, score: long>>")
    dealt = candidates.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"),
                              F.lit(False).alias("anchor"), "vec_id", "label", "vector", none.alias("positives"))
    visits = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("anchor"),
                            "vec_id", "label", "vector", "positives")
    rows = (dealt.unionByName(visits).repartitionById(groups, "group")
            .sortWithinPartitions("group", "anchor", "vec_id", "label", "vector"))
    return rows.select(columns).mapInArrow(
        _search(k, share), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   share: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for every anchor and each of its positives.

    ``vectors`` and ``anchors`` hold ``vec_id``, ``label`` and ``vector``,
    whose components are whole numbers; a score is an inner product and must
    fit 64 bits.  An anchor's positives are the ``positives`` other rows of its
    label with the highest scores; their negatives are the ``negatives``
    highest rows of other labels that score ``share`` per cent of the positive
    (both ends included).  Ties go to smaller ids, and fewer rows than asked
    for are all returned.  A positive with a score below zero has none.

    Rows without an id or label, and vectors that are null or hold null or
    non-finite components, take no part.  Shorter vectors count as ending in
    zeros.  Of rows that repeat an id, the one with the least label and vector
    counts.
    """
    def usable(rows: DataFrame) -> DataFrame:
        typed = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
        return finite(typed, "vector").where("vec_id is not null and label is not null")

    candidates, asked = keep(usable(vectors), "candidates"), keep(usable(anchors), "anchors")
    n = candidates.count()
    idle = min(2 * candidates.sparkSession.sparkContext.defaultParallelism, n // LEAST_ROWS)
    groups = max(1, -(-n // GROUP_ROWS), idle)
    none = F.lit(None).cast("array<struct<id: long, score: long>>")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = (_visit(candidates, asked.withColumn("positives", none), groups, positives, None)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives))
    own = keep(best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")),
               "positives")
    asked = asked.join(own, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (_visit(candidates, asked, groups, negatives, share)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
