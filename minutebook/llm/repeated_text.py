"""Removing long strings that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts at
another place.  All such strings are found exactly:

1. Of the half-length strings inside a string of ``length`` bytes, the one with
   the smallest hash is its anchor.  Equal strings have equal anchors, so only
   texts around anchors that occur twice can hold a repeat.  Neighbouring
   starts with one anchor form a stretch; equal stretches are sent once.
2. The stretches of one anchor are lined up at it.  Extending them backward,
   one column at a time and all at once, keeps them in the order of their
   Burrows-Wheeler transform, and the common prefix of neighbours grows by one
   for each column on which they agree.  It is followed up to ``length`` only:
   a start whose neighbour shares that much is a repeat.
3. Anchors with more than ``CROWD`` different stretches don't go to one task:
   each of their strings is counted by its hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm import textops
from minutebook.llm.storage import keep

PLACE_BITS = np.uint64(21)
PIECE_BYTES = 1 << 20
CROWD = 50_000
TASK_ROWS = 16_384
PAD = 256
RANGES = "array<struct<first: int, last: int>>"


class Stretches(NamedTuple):
    """Runs of starts with one anchor: the row, the anchor's hash and place,
    and the first and last start (places count from the row's first byte)."""

    rows: np.ndarray
    anchors: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def find_stretches(part: textops.Slice, hasher: textops.SpanHasher, length: int) -> Iterator[Stretches]:
    """The stretches of a slice, long rows piece by piece."""
    core = length // 2
    ends = part.starts[1:]
    for offset in range(0, max(0, len(part.data) - length + 1), PIECE_BYTES):
        data = part.data[offset:offset + PIECE_BYTES + length - 1]
        hashes = hasher.windows(hasher.sums(data), core)
        marked = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        places = (sliding_least(marked, length - core + 1) & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        cuts = np.concatenate([part.starts, ends - length + 1]) - offset
        firsts = np.unique(np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1,
                                           cuts[(cuts > 0) & (cuts < len(places))]]))
        lasts = np.append(firsts[1:], len(places)) - 1
        rows = np.searchsorted(part.starts, firsts + offset, "right") - 1
        inside = firsts + offset + length <= ends[rows]
        firsts, lasts, rows = firsts[inside], lasts[inside], rows[inside]
        shift = offset - part.starts[rows]
        yield Stretches(rows, hashes[places[firsts]].view(np.int64), places[firsts] + shift,
                        firsts + shift, lasts + shift)


def repeated_starts(letters: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which starts of lined-up stretches repeat within their group.

    ``letters[column, row]``: what comes before and after the anchor, half of
    the columns each.  A start is a column of the first half or the one after
    it, and its string has as many columns as a half.  Rows are sorted by
    ``group``.  Returns ``[start, row]``.
    """
    columns, n = letters.shape
    half = columns // 2
    order = np.arange(n)
    shared = np.zeros(n + 1, np.int32)
    found = np.zeros((half + 1, n), bool)
    base = group.astype(np.int64) * 512
    for column in range(columns - 1, -1, -1):
        keys = base + letters[column][order]
        before = shared[1:n].copy()
        if (keys[1:] < keys[:-1]).any():
            moved = np.argsort(keys, kind="stable")
            keys, order = keys[moved], order[moved]
            above, below = moved[:-1], moved[1:]
            before = shared[below]
            far = np.flatnonzero((keys[1:] == keys[:-1]) & (below != above + 1))
            if len(far):
                ranges = np.stack([above[far] + 1, below[far] + 1], 1).ravel()
                before[far] = np.minimum.reduceat(shared, ranges)[::2]
        shared[1:n] = np.where(keys[1:] == keys[:-1], np.minimum(before + 1, half), 0)
        shared[0] = 0
        if column <= half:
            same = shared[1:n] == half
            found[column, order[1:][same]] = True
            found[column, order[:-1][same]] = True
    return found


def line_up(before: pa.Array, after: pa.Array, half: int) -> np.ndarray:
    """``letters`` of ``repeated_starts``; what a stretch lacks is ``PAD``."""
    n = len(before)
    letters = np.full((n, 2 * half), PAD, np.int16)
    flat, rows = letters.reshape(-1), np.arange(n) * 2 * half
    for column, at_end in ((before, True), (after, False)):
        raw, at = textops.text_bytes(column)
        sizes = np.diff(at)
        flat[textops.spread(rows + half - (sizes if at_end else 0), sizes)] = raw[at[0]:at[-1]]
    return np.ascontiguousarray(letters.T)


def true_ranges(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]


def describe_texts(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_id, n_bytes, digest, anchors`` for every row."""
    def describe(batches):
        hasher = textops.SpanHasher()
        for batch in batches:
            raw, at = textops.text_bytes(batch.column(1))
            digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            rows, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in textops.text_slices(batch.column(1)):
                for found in find_stretches(part, hasher, length):
                    rows.append(found.rows + part.first)
                    anchors.append(found.anchors)
            rows, anchors = np.concatenate(rows), np.concatenate(anchors)
            order = np.lexsort((anchors, rows))
            rows, anchors = rows[order], anchors[order]
            # An anchor is listed twice at most for each text: that tells already that it repeats.
            third = (rows[2:] == rows[:-2]) & (anchors[2:] == anchors[:-2])
            rows, anchors = (x[np.append([True, True], ~third)[:len(x)]] for x in (rows, anchors))
            starts = np.searchsorted(rows, np.arange(len(at))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(at)), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(anchors))],
                ["doc_id", "text_id", "n_bytes", "digest", "anchors"])

    return named(documents).mapInArrow(
        describe, "doc_id long, text_id long, n_bytes long, digest string, anchors array<long>")


def named(documents: DataFrame) -> DataFrame:
    """``doc_id, text, text_id``: equal texts have equal ids."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn(
        "text_id", F.xxhash64("text"))


def cut_stretches(texts: DataFrame, length: int, with_text: bool) -> DataFrame:
    """The stretches of ``texts`` (``text_id, text, anchors``) around the
    anchors listed there: ``anchor, stretch, text_id, first, n_starts`` and, if
    asked for, the anchor's ``core`` and the bytes ``before`` and ``after``."""
    core = length // 2

    def cut(batches):
        hasher = textops.SpanHasher()
        for batch in batches:
            ids = batch.column(0)
            wanted = batch.column(2)
            for part in textops.text_slices(batch.column(1)):
                own = wanted.slice(part.first, part.last - part.first)
                known = np.unique(own.flatten().to_numpy(zero_copy_only=False))
                for found in find_stretches(part, hasher, length):
                    kept = np.flatnonzero(np.isin(found.anchors, known))
                    rows, anchors, places, firsts, lasts = (x[kept] for x in found)
                    at = part.starts[rows]
                    spans = list(zip((at + firsts).tolist(), (at + places).tolist(), (at + lasts + length).tolist()))
                    whole = part.data.tobytes() if spans else b""
                    names = [int.from_bytes(hashlib.blake2b(whole[a:b], digest_size=8).digest(), "little", signed=True)
                             for a, _, b in spans]
                    columns = [pa.array(anchors), pa.array(names, pa.int64()), ids.take(pa.array(rows + part.first)),
                               pa.array(firsts), pa.array(lasts - firsts + 1)]
                    if with_text:
                        columns += [pa.array([hashlib.blake2b(whole[p:p + core], digest_size=8).digest()
                                              for _, p, _ in spans], pa.binary()),
                                    pa.array([whole[a:p] for a, p, _ in spans], pa.binary()),
                                    pa.array([whole[p + core:b] for _, p, b in spans], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, fields)

    schema = "anchor long, stretch long, text_id long, first long, n_starts long"
    if with_text:
        schema += ", core binary, before binary, after binary"
    fields = [x.split()[0] for x in schema.split(", ")]
    return texts.select("text_id", "text", "anchors").mapInArrow(cut, schema)


def search_stretches(stretches: DataFrame, half: int) -> DataFrame:
    """``anchor, stretch, ranges``: the starts of each stretch that repeat in
    another stretch of its anchor.  Rows of an anchor are in one task; a task
    looks at some ``TASK_ROWS`` of them at a time."""
    def search(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        keys = [table.column("anchor").to_numpy(), np.array(table.column("core").to_pylist(), "S8")]
        change = np.append(False, (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]))
        before, after = (table.column(c).chunk(0) for c in ("before", "after"))
        found = repeated_starts(line_up(before, after, half), np.cumsum(change))
        rows = np.flatnonzero(found.any(0))
        skipped = half - np.diff(textops.text_bytes(before)[1])
        counts = table.column("n_starts").to_numpy()
        ranges = [true_ranges(found[skipped[r]:skipped[r] + counts[r], r]) for r in rows.tolist()]
        return pa.RecordBatch.from_arrays(
            [table.column("anchor").chunk(0).take(pa.array(rows)), table.column("stretch").chunk(0).take(pa.array(rows)),
             pa.array(ranges, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
            ["anchor", "stretch", "ranges"])

    def run(batches):
        waiting = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, table]) if waiting is not None else table
            if waiting.num_rows >= TASK_ROWS:
                anchors = waiting.column("anchor").to_numpy()
                ready = int(np.searchsorted(anchors, anchors[-1]))
                if ready:
                    yield search(waiting.slice(0, ready))
                    waiting = waiting.slice(ready)
        if waiting is not None:
            yield search(waiting)

    return (stretches.repartition("anchor").sortWithinPartitions("anchor", "core")
            .mapInArrow(run, f"anchor long, stretch long, ranges {RANGES}"))


def count_strings(stretches: DataFrame, half: int) -> DataFrame:
    """What ``search_stretches`` returns, by counting every string's hash:
    for anchors with very many different stretches."""
    def strings(batches):
        for batch in batches:
            out = []
            for anchor, name, core, before, after, n in zip(*(batch.column(c).to_pylist() for c in (
                    "anchor", "stretch", "core", "before", "after", "n_starts"))):
                text = before + after
                out += [(anchor, name, i, hashlib.blake2b(text[i:i + half] + core + (len(before) - i).to_bytes(8),
                                                          digest_size=16).digest()) for i in range(n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["anchor", "stretch", "start", "string"])

    every = stretches.mapInArrow(strings, "anchor long, stretch long, start int, string binary")
    several = (every.groupBy("string").agg(F.min("stretch").alias("low"), F.max("stretch").alias("high"))
               .where("low <> high").select("string"))
    return (every.join(several, "string").groupBy("anchor", "stretch")
            .agg(F.collect_list(F.struct(F.col("start").alias("first"), F.col("start").alias("last"))).alias("ranges")))


def remove_spans(texts: DataFrame) -> DataFrame:
    """``text_id, n_removed, n_spans, text`` (what is left, as bytes) for
    ``texts`` (``text_id, text, spans``)."""
    def remove(batches):
        for batch in batches:
            sizes, counts, left = [], [], []
            raw, at = textops.text_bytes(batch.column(1))
            for a, b, spans in zip(at[:-1].tolist(), at[1:].tolist(), batch.column(2).to_pylist()):
                text, change = raw[a:b], np.zeros(b - a + 1, np.int32)
                np.add.at(change, [s["first"] for s in spans], 1)
                np.add.at(change, [s["last"] for s in spans], -1)
                gone = np.cumsum(change[:-1]) > 0
                sizes.append(int(gone.sum()))
                counts.append(len(true_ranges(gone)))
                left.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(left, pa.binary())],
                ["text_id", "n_removed", "n_spans", "text"])

    return texts.select("text_id", "text", "spans").mapInArrow(
        remove, "text_id long, n_removed long, n_spans long, text binary")


def repeated_spans(documents: DataFrame, length: int = 400, crowd: int = CROWD) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``doc_id, text_id, n_bytes, digest, copies`` for every row
    of ``documents``, and ``text_id, text, spans`` for texts that occur once
    and share strings of ``length`` bytes with others or within themselves
    (``spans``: first byte and the one after the last; they may overlap)."""
    half = length - length // 2
    rows = keep(describe_texts(documents, length), "text-anchors")
    classes = rows.groupBy("text_id", "digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("holder"),
                                                    F.first("anchors").alias("anchors"))
    entries = classes.select("text_id", "holder", F.explode("anchors").alias("anchor"))
    shared = entries.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = entries.join(shared, "anchor").groupBy("text_id", "holder").agg(F.collect_set("anchor").alias("anchors"))
    texts = named(documents)
    texts = keep(texts.join(wanted, (texts.text_id == wanted.text_id) & texts.doc_id.eqNullSafe(wanted.holder))
                 .select(texts.text_id, "text", "anchors"), "repeating-texts")

    place = F.xxhash64("text_id", "first")
    distinct = keep(cut_stretches(texts, length, True).groupBy("anchor", "stretch").agg(
        F.min(place).alias("low"), F.max(place).alias("high"), F.first("n_starts").alias("n_starts"),
        F.first("core").alias("core"), F.first("before").alias("before"), F.first("after").alias("after")), "stretches")
    crowded = keep(distinct.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
                   .select("anchor"), "crowded-anchors")
    if crowded.isEmpty():
        partly = search_stretches(distinct, half)
    else:
        partly = search_stretches(distinct.join(crowded, "anchor", "left_anti"), half).unionByName(
            count_strings(distinct.join(crowded, "anchor", "left_semi"), half))
    whole = distinct.where("low <> high").select("anchor", "stretch", F.array(F.struct(
        F.lit(0).alias("first"), (F.col("n_starts") - 1).cast("int").alias("last"))).alias("ranges"))
    found = keep(partly.unionByName(whole), "repeats")
    spans = (cut_stretches(texts, length, False).join(found, ["anchor", "stretch"])
             .select("text_id", "first", F.explode("ranges").alias("range"))
             .groupBy("text_id").agg(F.collect_set(F.struct(
                 (F.col("first") + F.col("range.first")).alias("first"),
                 (F.col("first") + F.col("range.last") + length).alias("last"))).alias("spans")))
    copies = classes.select("text_id", "digest", "copies")
    rows = rows.drop("anchors").join(copies, ["text_id", "digest"])
    return rows, texts.dropDuplicates(["text_id"]).select("text_id", "text").join(spans, "text_id")


def remove_repeated_text(documents: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row.

    ``kept`` is the text as UTF-8 bytes without those covered by a string of
    ``length`` bytes that also starts elsewhere in the corpus, this row
    included; it is null where nothing was removed.  Strings never cross rows.
    A null text counts as empty.  Rows that repeat one another are copies, so
    nothing of them stays if they are long enough.
    """
    rows, texts = repeated_spans(documents, length, crowd)
    left = remove_spans(texts).withColumnRenamed("text", "left")
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    return rows.join(left, "text_id", "left").select(
        "doc_id", "n_bytes", "digest",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.lit(b"")).otherwise(F.col("left")).alias("kept"))
