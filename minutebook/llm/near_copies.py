"""Joining documents whose sets of word shingles nearly agree.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold; a document's component is everything it reaches through links.

1. Every text becomes its set of shingle hashes.  Documents with one and the
   same set are one class from here on, however many copies there are.
2. Sets get keys such that similar ones share at least one: parts of small
   sets, bins of large ones (where two sets of similarity 0.85 share none
   about once in 10**12 pairs).  Classes that share a key and whose profiles
   (members counted by hash) are close enough for a link get into one family.
   A common phrase alone joins nothing, so families stay as small as the
   groups of similar texts, however many texts there are.
3. Each family is searched with a signature tree.  Its nodes hold the OR of
   the bitmaps below them and the range of set sizes; a traversal of pairs of
   nodes drops those whose largest possible overlap is too small, and counts
   the exact overlap of what is left.  Nodes already joined need no search.
4. A family beyond ``TREE_DOCS`` sets is dealt over several trees, which share
   some sets.  What those trees have not joined to the family's largest
   component is then searched against all of the family, tree by tree.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.llm import members, textops
from minutebook.llm.graph import components
from minutebook.llm.rows import add_results
from minutebook.llm.storage import discard, keep

WORD_BYTES = ~textops.byte_class((0x20, 0x20), (0x09, 0x0D))
BINS, BINS_PER_KEY = 152, 4
BIN_STARTS = (np.arange(BINS, dtype=np.float64) / BINS * 2.0 ** 64).astype(np.uint64)
#: Sets up to this size are cut into parts, in several ways if there are few.
SMALL_SET, LEAST_KEYS = 250, 20
LEAF_DOCS, TREE_DOCS, SHARED_DOCS = 32, 4096, 32
BITMAP_BITS = 2048
#: Counts in a set's profile, and sets under one key that are compared by it.
PROFILE, COMPARED_SETS = 64, 1 << 15


def shingle_sets(part: textops.Slice, hasher: textops.SpanHasher, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row of a slice."""
    words = textops.find_words(part, WORD_BYTES)
    hashes = hasher.spans(hasher.sums(part.data), words.starts, words.ends)
    grams = textops.word_ngrams(hashes, size)
    for first, last in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if last - first >= size:
            found = np.sort(grams[first:last - size + 1])
            fresh = np.empty(len(found), bool)
            fresh[0] = True
            np.not_equal(found[1:], found[:-1], out=fresh[1:])
            yield found[fresh]
        elif last > first:
            yield np.array([textops.sequence_hash(hashes[first:last])])
        else:
            yield hashes[:0]


class FamilyKeys:
    """Keys of sets: two sets that reach the similarity share at least one.

    Small sets are cut into more parts than they can have differences, so some
    part is the same in both; a key names a part's whole content.  The number
    of parts depends on the size class of the larger set of a pair, so each
    set has the keys of its own class and of the next one.  As an equal part
    may be empty, few parts are cut in several ways.  In large sets, the
    smallest hashes of ``BINS_PER_KEY`` bins form a key.
    """

    def __init__(self, similarity: float):
        self.tops = [1]
        while self.tops[-1] < SMALL_SET:
            self.tops.append(max(self.tops[-1] + 1, int(self.tops[-1] / similarity + 1e-9)))
        differ = 2 * (1 - similarity) / (1 + similarity)
        self.parts = [int(differ * top + 1e-9) + 1 for top in self.tops]
        self.cuts = [-(-LEAST_KEYS // n) if n > 1 else 1 for n in self.parts]
        self.least_large = similarity * self.tops[-1]

    def of(self, found: np.ndarray) -> np.ndarray:
        first = bisect.bisect_left(self.tops, len(found))
        keys = [self._of_parts(found, k) for k in range(first, min(first + 2, len(self.tops)))]
        if len(found) >= self.least_large:
            keys.append(self._of_bins(found))
        return np.concatenate(keys).view(np.int64)

    def _of_parts(self, found: np.ndarray, size_class: int) -> np.ndarray:
        parts, sums = self.parts[size_class], []
        edges = (np.arange(1, parts) / parts * 2.0 ** 64).astype(np.uint64)
        for cut in range(self.cuts[size_class]):
            turned = np.sort(found * textops.ORDER_VALUES[cut]) if cut else found
            before = np.append(np.uint64(0), np.cumsum(textops.mix(turned), dtype=np.uint64))
            sums.append(np.diff(before[np.concatenate([[0], turned.searchsorted(edges), [len(found)]])]))
        sums = np.concatenate(sums)
        number = np.arange(1, len(sums) + 1, dtype=np.uint64) + np.uint64((size_class + 1) << 32)
        return textops.mix(sums + number * textops.ORDER_VALUES[8])[sums > 0]

    def _of_bins(self, found: np.ndarray) -> np.ndarray:
        edges = np.append(found.searchsorted(BIN_STARTS), len(found))
        least = np.where(edges[:-1] < edges[1:], found[np.minimum(edges[:-1], len(found) - 1)], 0)
        groups = least.reshape(-1, BINS_PER_KEY)
        number = np.arange(1, len(groups) + 1, dtype=np.uint64)
        keys = textops.mix((groups * textops.ORDER_VALUES[:BINS_PER_KEY]).sum(1, dtype=np.uint64) + number)
        return keys[groups.any(1)]


def set_name(found: np.ndarray) -> int:
    """One 64-bit number for a set, the same for equal sets."""
    total = textops.mix(found ^ textops.ORDER_VALUES[7]).sum(dtype=np.uint64)
    return int(textops.mix(np.array([total + np.uint64(len(found))]))[0].view(np.int64))


def profile(found: np.ndarray) -> bytes:
    """How many members a set has of each kind (by hash), 255 at most."""
    kinds = (found & np.uint64(PROFILE - 1)).astype(np.int64)
    return np.minimum(np.bincount(kinds, minlength=PROFILE), 255).astype(np.uint8).tobytes()


def describe_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys, profile`` for every document (the
    last three are null for an empty set)."""
    def describe(batches):
        hasher, own = textops.SpanHasher(textops.LOWER_VALUES), FamilyKeys(percent / 100)
        for batch in batches:
            counts, names, keys, profiles = [], [], [], []
            for part in textops.text_slices(batch.column(1)):
                for found in shingle_sets(part, hasher, size):
                    counts.append(len(found))
                    names.append(set_name(found) if len(found) else None)
                    keys.append(own.of(found) if len(found) else None)
                    profiles.append(profile(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(profiles, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "keys", "profile"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, keys array<long>, profile binary")


def close_groups(sizes: np.ndarray, profiles: np.ndarray, percent: int) -> np.ndarray:
    """For sets in order of size, the first set of each one's group.  Sets that
    may link are in one group: two profiles differ by no more than their sets."""
    heads, left = np.arange(len(sizes)), np.arange(len(sizes))
    while len(left):
        head, front, left = left[0], [left[0]], left[1:]
        while front and len(left):
            a = front.pop()
            low, high = np.searchsorted(sizes[left], [percent * sizes[a] // 100, 100 * sizes[a] // percent + 1])
            near = left[low:high]
            differ = np.abs(profiles[near] - profiles[a]).sum(1, dtype=np.int64)
            near = near[differ * (100 + percent) <= (100 - percent) * (sizes[near] + sizes[a])]
            if len(near):
                heads[near] = head
                front += near.tolist()
                left = left[heads[left] != head]
    return heads


def close_sets(rows: DataFrame, percent: int) -> DataFrame:
    """``a, b`` rows that join the sets under each key that may link.  ``rows``:
    ``key, n_shingles, set_id, profile``, each set once for a key."""
    def search(batches):
        def edges(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            keys, sizes, names = (table.column(i).to_numpy() for i in range(3))
            profiles = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint8).reshape(-1, PROFILE).astype(np.int16)
            heads = np.arange(len(keys))
            starts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
            for low, high in zip(starts[:-1].tolist(), starts[1:].tolist()):
                # Sets beyond that number count as close; the search of their family tells them apart.
                heads[low:high] = low + (close_groups(sizes[low:high], profiles[low:high], percent)
                                         if high - low <= COMPARED_SETS else 0)
            joined = np.flatnonzero(heads != np.arange(len(keys)))
            return pa.RecordBatch.from_arrays([pa.array(names[joined]), pa.array(names[heads[joined]])], ["a", "b"])

        waiting: list[pa.RecordBatch] = []  # rows of a key that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(0).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (waiting and waiting[-1].column(0)[0].as_py() != keys[0]):
                yield edges([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield edges(waiting)

    return (rows.select("key", "n_shingles", "set_id", "profile").repartition("key")
            .sortWithinPartitions("key", "n_shingles").mapInArrow(search, "a long, b long"))


def families(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, family`` for every set that may link with another one."""
    known = sets.where("set_id is not null").groupBy("set_id").agg(
        F.first("keys").alias("keys"), F.first("n_shingles").alias("n_shingles"), F.first("profile").alias("profile"))
    entries = known.select("set_id", F.explode(F.array_distinct("keys")).alias("key"))
    shared = entries.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("top")).where("b <> top")
    rows = entries.join(shared.select("key"), "key").join(known.drop("keys"), "set_id")
    return components(close_sets(rows, percent), "families").select(F.col("node").alias("set_id"),
                                                                    F.col("component").alias("family"))


class SignatureTree:
    """Sets in an order that keeps similar ones together, under a binary tree
    of OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], joined: np.ndarray, similarity: float):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.append(0, np.cumsum(self.sizes))
        values = np.concatenate(sets)
        self.names, self.places = np.unique(values, return_inverse=True)
        self.marked = np.zeros(len(self.names), bool)
        self.joined, self.similarity = joined, similarity
        rows = np.repeat(np.arange(len(sets)), self.sizes)
        bits = np.zeros((len(sets), BITMAP_BITS), bool)
        bits[rows, (values % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
        self.repeats = self.sizes - bits.sum(1)
        self.nodes: dict[tuple[int, int], tuple] = {}
        self._build(bits, 0, len(sets))

    def _build(self, bits: np.ndarray, low: int, high: int) -> np.ndarray:
        if high - low <= LEAF_DOCS:
            bitmap = np.packbits(bits[low:high].any(0)).view(np.uint64)
        else:
            middle = (low + high) // 2
            bitmap = self._build(bits, low, middle) | self._build(bits, middle, high)
        sizes = self.sizes[low:high]
        self.nodes[low, high] = (bitmap, sizes.min(), sizes.max(), self.repeats[low:high].max())
        return bitmap

    def may_link(self, one: tuple[int, int], other: tuple[int, int]) -> bool:
        """Whether some pair below two nodes can reach the similarity: sets
        share at most one member for each common bit, and those members that
        share a bit with another member of their own set."""
        a, low_a, high_a, repeats_a = self.nodes[one]
        b, low_b, high_b, repeats_b = self.nodes[other]
        if high_a < self.similarity * low_b or high_b < self.similarity * low_a:
            return False
        most = int(np.bitwise_count(a & b).sum()) + min(repeats_a, repeats_b)
        return most * (1 + self.similarity) >= self.similarity * (low_a + low_b) - 1e-6

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.joined[a], self.joined[b]))
        self.joined[self.joined == high] = low

    def compare(self, one: tuple[int, int], other: tuple[int, int], percent: int) -> None:
        """Exact overlaps of the sets below two leaves."""
        low, high = other
        for a in range(*one):
            start = max(low, a + 1)
            if start >= high or (self.joined[start:high] == self.joined[a]).all():
                continue
            own = self.places[self.starts[a]:self.starts[a + 1]]
            self.marked[own] = True
            hits = self.marked[self.places[self.starts[start]:self.starts[high]]]
            shared = np.add.reduceat(hits, self.starts[start:high] - self.starts[start], dtype=np.int64)
            self.marked[own] = False
            union = self.sizes[a] + self.sizes[start:high] - shared
            for b in np.flatnonzero(100 * shared >= percent * union) + start:
                if self.joined[a] != self.joined[b]:
                    self.join(a, int(b))

    def search(self, percent: int) -> np.ndarray:
        """Join everything that links; returns the components' numbers."""
        root = (0, len(self.sizes))
        pairs = [(root, root)]
        while pairs:
            one, other = pairs.pop()
            own = self.joined[one[0]:one[1]]
            if (own == own[0]).all() and (self.joined[other[0]:other[1]] == own[0]).all():
                continue
            if one != other and not self.may_link(one, other):
                continue
            halves = [self._halves(x) for x in (one, other)]
            if len(halves[0]) == len(halves[1]) == 1:
                self.compare(one, other, percent)
            elif one == other:
                low, high = halves[0]
                pairs += [(low, high), (high, high), (low, low)]
            else:
                pairs += [(a, b) for a in halves[0] for b in halves[1]]
        return self.joined

    def _halves(self, node: tuple[int, int]) -> list[tuple[int, int]]:
        low, high = node
        if high - low <= LEAF_DOCS:
            return [node]
        middle = (low + high) // 2
        return [(low, middle), (middle, high)]


def linked(sets: DataFrame, percent: int) -> DataFrame:
    """Links found in each (``family``, ``tree``) of ``sets`` (``set_id,
    known, shingles``), as ``a, b`` rows that join each component.  Sets with
    the same ``known`` are joined already."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        order = np.lexsort(([len(s) for s in own], [s[0] for s in own]))
        names = rows["set_id"].to_numpy()[order]
        known = np.unique(rows["known"].to_numpy()[order], return_inverse=True)[1]
        found = SignatureTree([own[i] for i in order], known.copy(), percent / 100).search(percent)
        first = np.unique(found, return_index=True)[1]
        heads = np.zeros(found.max() + 1, np.int64)
        heads[found[first]] = names[first]
        out = pd.DataFrame({"a": names, "b": heads[found]})
        return out[out["a"] != out["b"]]

    return sets.groupBy("family", "tree").applyInPandas(search, "a long, b long")


def join_families(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` over the sets that link with another one.
    ``sets``: ``family``, ``n`` (sets in the family), ``set_id, shingles``."""
    dealt = sets.withColumn("trees", F.ceil(F.col("n") / TREE_DOCS).cast("int"))
    place = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("trees")).cast("int")
    # Sets that all trees of a large family share tie the trees' components together.
    shared = F.pmod(F.xxhash64("set_id", F.lit(3)), F.col("n")) < SHARED_DOCS
    trees = F.when(shared, F.sequence(F.lit(0), F.col("trees") - 1)).otherwise(F.array(place))
    columns = ["family", "tree", "set_id", "known", "shingles"]
    links = keep(linked(dealt.withColumn("tree", F.explode(trees)).withColumn("known", F.col("set_id"))
                        .select(columns), percent), "links")
    found = components(links, "linked")
    large = dealt.where("trees > 1")
    if large.isEmpty():
        return found
    # Whatever isn't in a family's largest component yet is searched against all of the family.
    state = keep(large.join(found, F.col("set_id") == F.col("node"), "left")
                 .select("family", "set_id", "trees", "shingles",
                         F.coalesce("component", "set_id").alias("known")), "large-families")
    counts = state.groupBy("family", "known").count()
    main = counts.groupBy("family").agg(F.max(F.struct("count", "known")).alias("m"), F.sum("count").alias("n")).select(
        "family", F.col("m.known").alias("main"), F.ceil((F.col("n") - F.col("m.count")) / TREE_DOCS).cast("int").alias("groups"))
    parts = state.join(main, "family").where("groups > 0")
    group = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("groups")).cast("int")
    # Tree g * trees + t holds group g of the rest and part t of the family.
    as_part = F.transform(F.sequence(F.lit(0), F.col("groups") - 1), lambda g: g * F.col("trees") + place)
    as_rest = F.transform(F.sequence(F.lit(0), F.col("trees") - 1), lambda t: group * F.col("trees") + t)
    trees = F.when(F.col("known") == F.col("main"), as_part).otherwise(F.array_union(as_part, as_rest))
    more = linked(parts.withColumn("tree", F.explode(trees)).select(columns), percent)
    joined = state.select(F.col("set_id").alias("a"), F.col("known").alias("b"))
    return components(links.unionByName(joined).unionByName(more), "linked")


def _with_components(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, component, component_id`` for every row.
    ``component`` tells components apart that share their smallest id."""
    keyed = keep(describe_sets(documents, size, percent), "shingle-sets")
    family = keep(families(keyed, percent), "set-families")
    sets = keep(keyed.drop("keys", "profile"), "sets")
    discard(keyed)
    one_each = (sets.join(family, "set_id").where("doc_id is not null")
                .groupBy("set_id", "family").agg(F.min("doc_id").alias("doc_id")))
    sizes = one_each.groupBy("family").agg(F.count("*").alias("n"))
    chosen = keep(one_each.join(sizes, "family").select("doc_id", "set_id", "family", "n"), "set-documents")

    def shingles(batches):
        hasher = textops.SpanHasher(textops.LOWER_VALUES)
        for batch in batches:
            for part in textops.text_slices(batch.column(3), 8 * textops.SLICE_BYTES):
                found = list(shingle_sets(part, hasher, size))
                own = [set_name(x) if len(x) else None for x in found]
                rows = slice(part.first, part.last)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[rows] for i in range(3)), pa.array(own, pa.int64()),
                     pa.array([x.tobytes() for x in found], pa.binary())], ["family", "n", "set_id", "own", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Most texts have no relatives and stay where they are.
    texts = members.rows_in(texts, members.bitmap(chosen), True).join(chosen, "doc_id")
    # Rows that share a document's id but not its text have another set.
    own = (texts.select("family", "n", "set_id", "text")
           .mapInArrow(shingles, "family long, n long, set_id long, own long, shingles binary")
           .where("own = set_id").drop("own"))
    kept = keep(own, "family-members")
    found = join_families(kept, percent)
    discard(kept)
    named = (sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(found, F.col("set_id") == F.col("node"), "left")
             .select("set_id", "least", F.coalesce("component", "set_id").alias("component")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(least, "component").select("set_id", "component", "component_id")
    return (sets.join(names, "set_id", "left")
            .select("doc_id", "n_shingles", "set_id", "component", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_copy_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``size``: words in a shingle; A-Z count as a-z and white space separates
    words.  ``percent``: documents link when ``100 * common >= percent *
    all`` shingles.  ``component_id`` is the smallest ``doc_id`` reachable
    through links.  A text of fewer words is one shingle; a null, empty or
    blank text has none and links with nothing.  Rows that repeat a
    ``doc_id`` are kept and count as documents of their own; a null
    ``doc_id`` gets the component of its text, which is null if no other
    document is in it.
    """
    return _with_components(documents, size, percent).drop("set_id", "component")


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each component: one with the ``doc_id``
    that names it.  Rows without words all stay.

    Rows are told apart by id and text: a text of its own stays even where a
    copy has its id, and of rows that repeat id and text one stays.  Rows
    without an id go if a document with one is in their component.
    """
    found = keep(_with_components(documents, size, percent).where("set_id is not null")
                 .groupBy("doc_id", "set_id", "component", "component_id").agg(F.count("*").alias("n")), "components")
    names_it = F.col("doc_id").eqNullSafe(F.col("component_id"))
    first = Window.partitionBy("component").orderBy("set_id")
    stays = found.where(names_it).withColumn("place", F.row_number().over(first)).where("place = 1").select("doc_id", "set_id")
    # Only ids with a row that goes need a closer look: copies, repeated ids and missing ones.
    open_ = found.groupBy("doc_id").agg(F.sum("n").alias("n"), F.min(names_it).alias("alone"))
    bits = members.bitmap(open_.where("n > 1 or not alone or doc_id is null"))

    def name_sets(texts: pa.Array) -> list[pa.Array]:
        hasher = textops.SpanHasher(textops.LOWER_VALUES)
        sets = (x for part in textops.text_slices(texts) for x in shingle_sets(part, hasher, size))
        return [pa.array([set_name(x) if len(x) else None for x in sets], pa.int64())]

    columns = ["doc_id", "text", *(c for c in documents.columns if c not in ("doc_id", "text"))]
    named = add_results(members.rows_in(documents, bits, True).select(columns), lambda: name_sets, "own long")
    chosen = (named.join(stays.withColumnsRenamed({"doc_id": "id"}),
                         F.col("doc_id").cast("long").eqNullSafe(F.col("id")) & (F.col("own") == F.col("set_id")), "left_semi")
              .withColumn("id", F.col("doc_id").cast("long")).dropDuplicates(["id", "own"]).drop("id"))
    kept = chosen.unionByName(named.where("own is null")).drop("own").toDF(*columns)
    return members.rows_in(documents, bits, False).unionByName(kept).select(documents.columns)
