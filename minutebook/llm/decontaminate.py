"""Finding benchmark passages in training documents with suffix arrays.

Every batch of documents is a shard.  Its suffix array holds the positions of
words from which a test item might continue (the next words occur in some
item), in the order of the words that follow.  Each suffix of each test item
is looked up in it by binary search, which gives all places where a window of
its words occurs; windows that follow one another in both texts make up one
verbatim match, as long as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm import textops
from minutebook.llm.rows import TextWork, add_results, filter_texts

#: Digits, letters and every character beyond ASCII.
WORD_BYTES = textops.byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
RESULTS = ("n_words long, n_hit long, items array<long>, "
           "matches array<struct<item_id: long, first_word: long, n_words: long>>")
FILTER_BITS = 22
ITEM_BYTES = 64 << 20


def word_hashes(texts: pa.Array, hasher: textops.SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a column, and where each row's words start."""
    hashes, rows, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for part in textops.text_slices(texts):
        words = textops.find_words(part, WORD_BYTES)
        hashes.append(hasher.spans(hasher.sums(part.data), words.starts, words.ends))
        rows.append(words.rows[1:] + total)
        total += len(words.starts)
    return np.concatenate(hashes), np.concatenate(rows)


def suffix_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The next ``size`` words of each start as one comparable string; places
    at or beyond ``ends`` are zero."""
    at = starts[:, None] + np.arange(size)
    words = np.where(at < ends[:, None], hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
    return np.ascontiguousarray(words.astype(">u8")).view(f"S{8 * size}").ravel()


class TestWindows:
    """All windows of a block of test items, sorted, each distinct one once."""

    def __init__(self, ids: list[int | None], texts: list[str | None], size: int):
        self.size = size
        self.ids = np.array([-1 if i is None else i for i in ids], np.int64)
        self.named = np.array([i is not None for i in ids], bool)
        hashes, rows = word_hashes(pa.array(texts, pa.string()), textops.SpanHasher(textops.LOWER_VALUES))
        lengths = np.diff(rows)
        counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
        item = np.repeat(np.arange(len(lengths)), counts)
        starts = textops.spread(rows[:-1], counts)
        self.starts: dict[int, np.ndarray] = {}
        if not len(starts):
            self.low = self.high = np.zeros(0, f"S{8 * size}")
            return
        ends = np.minimum(starts + size, rows[item + 1])
        keys = suffix_keys(hashes, starts, ends, size)
        self.low, first, which = np.unique(keys, return_index=True, return_inverse=True)
        self.lengths = (ends - starts)[first]
        high = np.frombuffer(self.low.tobytes(), np.uint8).reshape(-1, 8 * size).copy()
        high[np.arange(8 * size) >= 8 * self.lengths[:, None]] = 255
        self.high = high.view(f"S{8 * size}").ravel()
        order = np.argsort(which, kind="stable")
        self.item, self.place = item[order], (starts - rows[item])[order]
        self.first = np.searchsorted(which[order], np.arange(len(first) + 1))
        for k in np.unique(np.minimum(self.lengths, 4)).tolist():
            own = first[np.minimum(self.lengths, 4) == k]
            table = np.zeros(1 << FILTER_BITS, bool)
            grams = textops.word_ngrams(np.append(hashes, np.zeros(k, np.uint64)), k)
            table[grams[starts[own]] >> np.uint64(64 - FILTER_BITS)] = True
            self.starts[k] = table

    def locate(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (place in the shard, distinct window) that agree."""
        may = np.zeros(len(hashes), bool)
        for k, table in self.starts.items():
            grams = textops.word_ngrams(hashes, k)
            may[:len(grams)] |= table[grams >> np.uint64(64 - FILTER_BITS)]
        at = np.flatnonzero(may)
        if not len(at):
            return at, at
        keys = suffix_keys(hashes, at, rows[np.searchsorted(rows, at, "right")], self.size)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        low = np.searchsorted(keys, self.low, "left")
        counts = np.searchsorted(keys, self.high, "right") - low
        return at[order[textops.spread(low, counts)]], np.repeat(np.arange(len(low)), counts)

    def matches(self, at: np.ndarray, window: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """``row, item, first word, words`` of every maximal verbatim match."""
        counts = self.first[window + 1] - self.first[window]
        use = textops.spread(self.first[window], counts)
        at, window = np.repeat(at, counts), np.repeat(window, counts)
        row = np.searchsorted(rows, at, "right") - 1
        item, offset = self.item[use], at - self.place[use]
        order = np.lexsort((at, offset, item, row))
        at, window, row, item, offset = (x[order] for x in (at, window, row, item, offset))
        same = (at[1:] == at[:-1] + 1) & (row[1:] == row[:-1]) & (item[1:] == item[:-1]) & (offset[1:] == offset[:-1])
        first = np.flatnonzero(np.append(True, ~same))
        last = np.append(first[1:], len(at)) - 1
        return np.stack([row[first], item[first], at[first] - rows[row[first]],
                         at[last] - at[first] + self.lengths[window[last]]])


def search_work(tests: TestWindows) -> TextWork:
    """The function that looks all windows of ``tests`` up in a batch."""
    hasher = textops.SpanHasher(textops.LOWER_VALUES)

    def work(texts: pa.Array) -> list[pa.Array]:
        hashes, rows = word_hashes(texts, hasher)
        n = len(rows) - 1
        at, window = tests.locate(hashes, rows) if len(hashes) and len(tests.low) else (rows[:0], rows[:0])
        hit, items, spans = np.zeros(n, np.int64), [[] for _ in range(n)], [[] for _ in range(n)]
        if len(at):
            change = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + tests.lengths[window], -1)
            covered = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
            hit = covered[rows[1:]] - covered[rows[:-1]]
            for row, item, first, length in tests.matches(at, window, rows).T.tolist():
                name = int(tests.ids[item]) if tests.named[item] else None
                spans[row].append({"item_id": name, "first_word": first, "n_words": length})
                if name is not None:
                    items[row].append(name)
        match = pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
        return [pa.array(np.diff(rows)), pa.array(hit), pa.array([sorted(set(x)) for x in items], pa.list_(pa.int64())),
                pa.array(spans, pa.list_(match))]

    return work


def item_blocks(benchmark: DataFrame, size: int, item_bytes: int) -> Iterator[TestWindows]:
    """The benchmark in blocks of about ``item_bytes`` bytes of text, so that
    what one pass sends to every worker has a bound."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // item_bytes) or 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield TestWindows([x[0] for x in own], [x[1] for x in own], size)


def joined_results() -> list[Column]:
    """The results of a row's earlier passes (``c2`` to ``c5``) and its latest."""
    matches = F.concat("c5", "matches")
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["first_word"].alias("first"), (m["first_word"] + m["n_words"]).alias("last"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("last"))
    hit = F.aggregate(spans, start, lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(done["last"], s["first"]))).alias("n"),
        F.greatest(done["last"], s["last"]).alias("last")))
    return [F.col("n_words"), hit["n"].alias("n_hit"), F.array_sort(F.array_union("c4", "items")).alias("items"),
            matches.alias("matches")]


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, size: int = 10,
                        item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``doc_id, n_words, n_hit, items, matches`` for every document.

    Words are runs of digits, letters and non-ASCII characters, A-Z read as
    a-z.  A window is ``size`` consecutive words of an item, or all of a
    shorter one.  ``n_hit`` counts the document's words inside any occurring
    window; ``items`` lists the ids of items with such windows, and
    ``matches`` the longest verbatim matches and where they start.  A null or
    empty text has no words; an item without an id counts for ``n_hit`` and
    ``matches`` only.  Larger benchmarks take one pass for each block of
    ``item_bytes`` over the same rows, which adds its matches to theirs.
    """
    found = documents.select(F.col("doc_id").cast("long"), "text")
    for number, tests in enumerate(item_blocks(benchmark, size, item_bytes)):
        sent = documents.sparkSession.sparkContext.broadcast(tests)
        more = add_results(found, lambda sent=sent: search_work(sent.value), RESULTS)
        found = more if number == 0 else more.select("doc_id", "text", *joined_results())
    return found.drop("text")


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame, size: int = 10,
                          item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``documents`` without those that hold a window of a benchmark item."""
    for tests in item_blocks(benchmark, size, item_bytes):
        sent = documents.sparkSession.sparkContext.broadcast(tests)
        documents = filter_texts(documents, lambda sent=sent: search_work(sent.value), RESULTS, "n_hit = 0")
    return documents
