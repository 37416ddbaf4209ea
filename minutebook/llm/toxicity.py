"""Scoring texts for toxicity by their nearest labelled examples.

Texts are TF-IDF vectors over all their words and the character n-grams inside
them, which stand for endings, for compounds and for scripts without spaces.
A term weighs more the larger its share of toxic examples is against that of
the others, so a few marked words count in a long text too.  The nearest
examples by exact cosine come from an inverted index; its most frequent terms
are dense columns, multiplied for many texts at once.  Near examples vote with
more weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm import textops
from minutebook.llm.rows import TextWork, describe_texts, filter_texts

WORD_BYTES = textops.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Characters in an n-gram; fewer where a character is a syllable or a word
#: (those of three bytes and more in UTF-8).
GRAM, WIDE_GRAM = 6, 2
#: Tell n-grams at the start of a word, other n-grams and whole words apart.
AT_START, INSIDE = np.uint64(0x9999), np.uint64(0x5555)
#: Labelled rows to learn from at most.
EXAMPLES = 20_000
#: Nearest examples that vote, and the most frequent terms in dense columns.
NEIGHBOURS, BLOCK = 15, 512
#: Texts that are compared at once, and examples whose dense columns are.
TEXTS, EXAMPLES_AT_ONCE = 128, 512
BUCKET_BITS, UNSEEN_BITS, BUCKETS_AT_ONCE = 22, 20, 1 << 16
RESULTS = "score double, evidence array<struct<doc_id: long, similarity: double, toxic: double>>"


def text_terms(part: textops.Slice, hasher: textops.SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and n-grams of a slice, and the row of each."""
    words, sums = textops.find_words(part, WORD_BYTES), hasher.sums(part.data)
    row = np.repeat(np.arange(len(part.starts) - 1), np.diff(words.rows))
    chars = np.flatnonzero(WORD_BYTES[part.data] & ((part.data & 0xC0) != 0x80))
    word = np.searchsorted(words.starts, chars, "right") - 1
    last = np.arange(len(chars)) + np.where(part.data[chars] >= 0xE0, WIDE_GRAM, GRAM) - 1
    whole = np.flatnonzero(np.append(word, -1)[np.minimum(last, len(chars))] == word)
    first, word, after = chars[whole], word[whole], last[whole] + 1
    ends = np.minimum(np.append(chars, len(part.data))[after], words.ends[word])
    grams = hasher.spans(sums, first, ends) ^ np.where(first == words.starts[word], AT_START, INSIDE)
    return np.append(hasher.spans(sums, words.starts, words.ends), grams), np.append(row, row[word])


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``keys``, sorted, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


class TermCounter:
    """Counts the terms of every text by their places in a sorted vocabulary.
    Terms outside it get places beyond its end."""

    def __init__(self, terms: np.ndarray):
        self.hasher, self.size = textops.SpanHasher(textops.LOWER_VALUES), len(terms)
        self.terms = np.append(terms, np.uint64(2**64 - 1))
        self.buckets, self.deepest = np.empty(1 << BUCKET_BITS, np.int32), 0
        for first in range(0, len(self.buckets), BUCKETS_AT_ONCE):  # all at once would take several times their memory
            starts = np.arange(first, first + BUCKETS_AT_ONCE, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
            found = np.searchsorted(terms, starts)
            self.buckets[first:first + BUCKETS_AT_ONCE] = found
            after = np.searchsorted(terms, starts[-1] | np.uint64((1 << (64 - BUCKET_BITS)) - 1), "right")
            self.deepest = max(self.deepest, int(np.diff(np.append(found, after)).max()))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        at = self.buckets[hashes >> np.uint64(64 - BUCKET_BITS)]
        for _ in range(self.deepest):
            at += self.terms[at] < hashes
        unseen = (hashes & np.uint64((1 << UNSEEN_BITS) - 1)).astype(np.int64) + self.size
        return np.where((self.terms[at] == hashes) & (at < self.size), at, unseen)

    def count(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """``(place, count)`` pairs for one text after another."""
        width = self.size + (1 << UNSEEN_BITS)
        for part in textops.text_slices(texts):
            hashes, row = text_terms(part, self.hasher)
            keys, counts = runs(row * width + self.places(hashes))
            pairs = np.stack([keys % width, counts], 1)
            yield from np.split(pairs, np.searchsorted(keys, np.arange(1, part.last - part.first) * width))


def small(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 on, in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def edges_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of some runs starts, and where the last one ends."""
    edges = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=edges[1:])
    return edges


class ExampleIndex:
    """The vectors of all examples by term: ``terms`` are the sorted hashes of
    the vocabulary, ``examples`` rows of id, mark and ``(place, count)`` pairs.

    Every worker holds a copy, so it is kept small.  The examples of a term are
    sorted by how often they have it; a run of equal counts shares one weight,
    and no weight is stored for a single example.
    """

    def __init__(self, terms: np.ndarray, examples: Sequence[tuple[int, int, Any]]):
        self.terms, self.ids = terms, np.array([e[0] for e in examples], np.int64)
        self.toxic = np.array([e[1] for e in examples], np.float64)
        vectors = [np.asarray(e[2], np.int32).reshape(-1, 2) for e in examples]
        # The last place is that of a term which no example has.
        having, toxic = np.zeros((2, len(terms) + 1), np.int64)
        for pairs, mark in zip(vectors, self.toxic):
            having[pairs[:, 0]] += 1
            toxic[pairs[:, 0]] += mark > 0
        self.having, self.having_toxic = small(having), small(toxic)
        self.levels = np.unique(np.concatenate([np.zeros(1, np.int32), *(np.unique(p[:, 1]) for p in vectors)]))
        column, kind = self.column, np.min_scalar_type(len(self.levels))
        edges = np.append(0, np.cumsum(np.where(column[:-1] < 0, having[:-1], 0)))
        self.dense = np.zeros((column.max(initial=-1) + 1, len(vectors)), kind)
        self.examples, levels = np.zeros(edges[-1], np.min_scalar_type(len(vectors))), np.zeros(edges[-1], kind)
        # Postings are filled in place: sorting them all would take several times their memory.
        free = edges.copy()
        for example, pairs in enumerate(vectors):
            own, level = column[pairs[:, 0]], np.searchsorted(self.levels, pairs[:, 1])
            self.dense[own[own >= 0], example] = level[own >= 0]
            term = pairs[own < 0, 0]
            self.examples[free[term]], levels[free[term]] = example, level[own < 0]
            free[term] += 1
        self._sort_by_count(edges, levels)
        self.lengths = np.array([self._length(pairs) for pairs in vectors])

    def _sort_by_count(self, edges: np.ndarray, levels: np.ndarray) -> None:
        """Sort each term's examples by their count, and note the runs of equal
        ones: how many a term has, their sizes and their levels."""
        found, step = [], 1 << 14
        for first in range(0, len(self.terms), step):  # some terms at a time, to bound the memory
            own = edges[first:first + step + 1]
            part = slice(own[0], own[-1])
            keys = np.repeat(np.arange(len(own) - 1), np.diff(own)) * len(self.levels) + levels[part]
            self.examples[part] = self.examples[part][np.argsort(keys, kind="stable")]
            keys, sizes = runs(keys)
            term, level = np.divmod(keys, len(self.levels))
            found.append((np.bincount(term, minlength=len(own) - 1), sizes, level))
        self.n_runs, self.run_sizes, self.run_levels = (
            small(np.concatenate([np.zeros(0, np.int64), *parts])) for parts in (zip(*found) if found else ((), (), ())))

    def __getstate__(self) -> dict[str, Any]:
        return {k: v for k, v in self.__dict__.items() if k not in ("weights", "column", "term_runs", "run_edges")}

    def __getattr__(self, name: str) -> np.ndarray:
        """What follows from the rest, worked out when first used."""
        if name == "weights":
            n, n_toxic = len(self.ids), self.toxic.sum()
            self.weights, step = np.empty(len(self.having)), 1 << 14
            for first in range(0, len(self.having), step):  # some terms at a time, to bound the memory
                part = slice(first, first + step)
                having, toxic = self.having[part].astype(np.int64), self.having_toxic[part].astype(np.int64)
                share, other = (toxic + 1) / (n_toxic + 2), (having - toxic + 1) / (n - n_toxic + 2)
                self.weights[part] = (np.log((n + 1) / (having + 1)) + 1) * share / other
        elif name == "column":  # the dense column of each term (-1: none)
            frequent = np.argsort(self.having.max() - self.having[:-1], kind="stable")[:BLOCK]
            self.column = np.full(len(self.having), -1, np.int32)
            self.column[frequent] = np.arange(len(frequent))
        elif name == "term_runs":  # where the runs of each term start
            self.term_runs = edges_of(self.n_runs)
        elif name == "run_edges":  # where the examples of each run start
            self.run_edges = edges_of(self.run_sizes)
        else:
            raise AttributeError(name)
        return self.__dict__[name]

    def _length(self, pairs: np.ndarray) -> float:
        weight = (1 + np.log(pairs[:, 1])) * self.weights[np.minimum(pairs[:, 0], len(self.terms))]
        return float(np.sqrt(weight @ weight)) or 1.0

    def weigh(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a text and its unit TF-IDF vector."""
        term = np.minimum(pairs[:, 0], len(self.terms))
        weight = (1 + np.log(pairs[:, 1])) * self.weights[term]
        return term, weight / self._length(pairs)

    def cosines(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """The cosine of every text with every example."""
        by_level = np.where(self.levels > 0, 1 + np.log(np.maximum(self.levels, 1)), 0)
        dense, out, rest = np.zeros((len(texts), len(self.dense))), np.empty((len(texts), len(self.ids))), []
        for row, pairs in enumerate(texts):
            term, weight = self.weigh(pairs)
            weight *= self.weights[term]
            column = self.column[term]
            dense[row, column[column >= 0]] = weight[column >= 0]
            own = (column < 0) & (term < len(self.terms))
            rest.append((term[own], weight[own]))
        for first in range(0, len(self.ids), EXAMPLES_AT_ONCE):
            part = slice(first, first + EXAMPLES_AT_ONCE)
            out[:, part] = dense @ by_level[self.dense[:, part]]
        for row, (term, weight) in enumerate(rest):
            if len(term):
                first, last = self.term_runs[term], self.term_runs[term + 1]
                run = textops.spread(first, last - first)
                weight = np.repeat(weight, last - first) * by_level[self.run_levels[run]]
                edges = zip(self.run_edges[first].tolist(), self.run_edges[last].tolist())
                having = np.concatenate([self.examples[a:b] for a, b in edges])
                out[row] += np.bincount(having, np.repeat(weight, self.run_sizes[run]), out.shape[1])
        out /= self.lengths
        return np.minimum(1, out.round(7, out=out), out=out)

    def score_all(self, texts: Sequence[np.ndarray]) -> Iterator[tuple[float, list[dict[str, Any]]]]:
        """For each text the weighted share of toxic ones among the nearest
        examples, all of equal similarity included, and three of them.
        Examples that share no term with it have no vote."""
        for start in range(0, len(texts), TEXTS):
            for cosines in self.cosines(texts[start:start + TEXTS]):
                least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0
                near = np.flatnonzero((cosines >= least) & (cosines > 0))
                near = near[np.lexsort((self.ids[near], -cosines[near]))]
                if not len(near):
                    yield 0.0, []
                    continue
                found = cosines[near]
                votes = 1 / (0.01 + np.sqrt(2 - 2 * found))
                yield float(votes @ self.toxic[near] / votes.sum()), [
                    {"doc_id": int(self.ids[p]), "similarity": float(c), "toxic": float(self.toxic[p])}
                    for p, c in zip(near[:3], found)]

    def score(self, counts: Any) -> tuple[float, list[dict[str, Any]]]:
        """The score of one text, given as ``(place, count)`` pairs."""
        return next(self.score_all([np.asarray(counts, np.int64).reshape(-1, 2)]))


def example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, toxic, terms, counts`` from ``doc_id, toxic, text``."""
    hasher = textops.SpanHasher(textops.LOWER_VALUES)
    for batch in batches:
        for part in textops.text_slices(batch.column(2)):
            hashes, row = text_terms(part, hasher)
            hashes = hashes[np.argsort(row, kind="stable")]
            edges = np.searchsorted(np.sort(row), np.arange(part.last - part.first + 1))
            found = [runs(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            own = slice(part.first, part.last)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[own], batch.column(1)[own],
                 pa.array([t.view(np.int64) for t, _ in found], pa.list_(pa.int64())),
                 pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))],
                ["doc_id", "toxic", "terms", "counts"])


def flat(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return pc.list_flatten(batch.column(column)).to_numpy()


def learn(documents: DataFrame, labels: DataFrame) -> ExampleIndex:
    """An index of at most ``EXAMPLES`` labelled documents, chosen by the hash
    of their ids.  ``labels``: ``doc_id`` and ``toxic`` (0 or 1; others and
    nulls are left out; a document that has both counts as toxic)."""
    own = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long")).where("toxic in (0, 1)")
           .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    examples = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                .join(F.broadcast(own), "doc_id").select("doc_id", "toxic", "text"))
    batches = examples.mapInArrow(
        example_terms, "doc_id long, toxic long, terms array<long>, counts array<int>").toArrow().to_batches()
    # One batch after another, as all terms at once would take several times the memory.
    terms = runs(np.concatenate([np.zeros(0, np.uint64), *(runs(flat(b, 2).view(np.uint64))[0] for b in batches)]))[0]
    found: list[tuple[int, int, np.ndarray]] = []
    while batches:
        batch = batches.pop()
        places = np.searchsorted(terms, flat(batch, 2).view(np.uint64)).astype(np.int32)
        ends = np.cumsum(pc.list_value_length(batch.column(2)).to_numpy())
        vectors = np.split(np.stack([places, flat(batch, 3)], 1), ends[:-1])
        found += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), vectors)
    return ExampleIndex(terms, sorted(found, key=lambda e: e[:2]))


def score_work(index: ExampleIndex) -> TextWork:
    counter = TermCounter(index.terms)

    def work(texts: pa.Array) -> list[pa.Array]:
        # A whole column's terms would take more memory than the index.
        found = [x for own in batched(counter.count(texts), TEXTS) for x in index.score_all(own)]
        near = pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.float64())])
        return [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(near))]

    return work


def score_toxicity(documents: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id, score`` (0 to 1) and ``evidence`` (the nearest examples) for
    every row.  A text that shares no word or n-gram with any example, null and
    empty ones included, has score 0 and no evidence."""
    sent = documents.sparkSession.sparkContext.broadcast(index)
    return describe_texts(documents, lambda: score_work(sent.value), RESULTS)


def remove_toxic(documents: DataFrame, index: ExampleIndex, threshold: float = 0.7) -> DataFrame:
    """``documents`` whose score is below ``threshold``."""
    sent = documents.sparkSession.sparkContext.broadcast(index)
    return filter_texts(documents, lambda: score_work(sent.value), RESULTS, f"score < {threshold}")
