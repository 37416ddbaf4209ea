"""What text filters remove, in every order that they can run in.

One filter drops repeated texts, so whether a document fails it depends on all
the others.  Documents are therefore read as a stream.  For every text, the
stream's state holds the smallest ``doc_id`` seen so far, with the filters that
this document fails.  When a smaller id arrives, the earlier document becomes a
copy: its old count is taken back and it counts with one more failed filter.
What is left is a small table of documents for each part and set of failed
filters, and every order of the filters can be read from that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.llm import textops
from minutebook.llm.storage import keep
from minutebook.session import new_run_dir
from minutebook.sources.fs import list_names
from minutebook.streaming.exports import stream_source_path

#: A: under 50 words.  B: under 65 % of the words differ.  C: over 5 % of the characters are capitals A-Z.
#: D: holds one of MARKS.  E: a document with a smaller id has the same text.
FILTERS = "ABCDE"
MARKS = b"#$%&*|"
COPY, GOOD, TOXIC = 16, 32, 64
#: What the state keeps of the documents that are no copies so far.  Texts share its keys, as each key has its cost.
HELD, TEXTS_PER_KEY = ["digest", "doc_id", "part", "failed", "n"], 64
COUNTERS = "part string, failed int, n long"
WORD_BYTES = ~textops.byte_class((0x20, 0x20), (0x09, 0x0D))
CAPITALS = textops.byte_class((0x41, 0x5A))
MARK_BYTES = np.isin(np.arange(256), list(MARKS))
#: The bytes that don't go on with a character.
CHARACTERS = ~textops.byte_class((0x80, 0xBF))


def failed_filters(texts: pa.Array, hasher: textops.SpanHasher) -> np.ndarray:
    """The filters A to D that each text fails, as the bits 1, 2, 4 and 8."""
    out = [np.zeros(0, np.int32)]
    for part in textops.text_slices(texts):
        def count(table: np.ndarray, part: textops.Slice = part) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(table[part.data]))[part.starts])

        words = textops.find_words(part, WORD_BYTES)
        n = np.diff(words.rows)
        rows = np.repeat(np.arange(len(n)), n)
        names = hasher.spans(hasher.sums(part.data), words.starts, words.ends)
        first = np.unique(textops.mix(names + rows.astype(np.uint64) * textops.ORDER_VALUES[0]), return_index=True)[1]
        different = np.bincount(rows[first], minlength=len(n))
        fails = [n < 50, 100 * different < 65 * n, 100 * count(CAPITALS) > 5 * count(CHARACTERS), count(MARK_BYTES) > 0]
        out.append(sum(f.astype(np.int32) << i for i, f in enumerate(fails)))
    return np.concatenate(out)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = textops.SpanHasher()
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(failed_filters(batch.column(3), hasher))],
                                         ["digest", "doc_id", "part", "failed"])


def _beaten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one text, counted: those with the smallest id near them, and
    the others, which are copies whatever else arrives."""
    for rows in frames:
        copy = rows["doc_id"] > rows.groupby("digest")["doc_id"].transform("min")
        rows = rows.assign(copy=copy, doc_id=rows["doc_id"].mask(copy, 0))
        yield rows.groupby(list(rows.columns), as_index=False).size().rename(columns={"size": "n"})


def _update(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters by the new rows of the texts that share a key."""
    held: dict[bytes, tuple[int, Counter]] = {}
    for digest, doc_id, part, failed, n in zip(*(state.get if state.exists else [[]] * len(HELD))):
        held.setdefault(bytes(digest), (doc_id, Counter()))[1][part, failed] += n
    found: Counter = Counter()
    for rows in frames:
        for digest, doc_id, part, failed, n, copy in zip(*(rows[c].tolist() for c in (*HELD, "copy"))):
            least, own = held.get(digest, (None, Counter()))
            if copy or (least is not None and doc_id > least):
                found[part, failed | COPY] += n
                continue
            if doc_id != least:
                # What was held until now becomes a copy: its count moves on.
                for (earlier, bits), count in own.items():
                    found[earlier, bits] -= count
                    found[earlier, bits | COPY] += count
                own = Counter()
                held[digest] = doc_id, own
            own[part, failed] += n
            found[part, failed] += n
    left = [(digest, doc_id, *name, n) for digest, (doc_id, own) in held.items() for name, n in own.items()]
    state.update(tuple(map(list, zip(*left))) if left else tuple([] for _ in HELD))
    yield pd.DataFrame({"part": [part for part, _ in found], "failed": [bits for _, bits in found], "n": list(found.values())})


def count_failures(spark: SparkSession, path: str, labels: DataFrame, files_per_batch: int = 64) -> DataFrame:
    """``part, failed, n``: the documents under ``path`` (a Parquet table with
    ``doc_id``, ``text`` and ``source``) by source and failed filters.

    ``failed`` has the bits 1 to 16 for the filters A to E, 32 for documents
    that ``labels`` (``doc_id``, ``quality``, ``toxic``) calls good, and 64 for
    toxic ones; one such row is enough.  A null text is empty, a null source
    too.  Rows that share both id and text are no copies of each other, and
    documents without an id neither are nor have copies.

    All files are read once, ``files_per_batch`` in each micro-batch.
    """
    marked = keep(labels.groupBy(F.col("doc_id").alias("id")).agg(
        (F.max((F.col("quality") == 1).cast("int")) * GOOD).alias("good"),
        (F.max((F.col("toxic") == 1).cast("int")) * TOXIC).alias("toxic")), "marked-documents")
    table = spark.read.parquet(path)
    keys = 1 + table.count() // TEXTS_PER_KEY
    texts = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(stream_source_path(spark, path)))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.concat(F.sha2(text, 256), F.when(F.col("doc_id").isNull(), "00").otherwise("")))
    judged = texts.select(digest.alias("digest"), F.col("doc_id").cast("long"),
                          F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text")).mapInArrow(
        _judge, "digest binary, doc_id long, part string, failed int")
    failed = F.col("failed") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))
    rows = judged.join(marked, F.col("doc_id") == F.col("id"), "left").select(
        "digest", F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "part", failed.alias("failed"))
    changes = (rows.mapInPandas(_beaten, "digest binary, doc_id long, part string, failed int, copy boolean, n long")
               .withColumn("key", F.pmod(F.xxhash64("digest"), F.lit(keys))).groupBy("key").applyInPandasWithState(
                   _update, COUNTERS,
                   "digests array<binary>, ids array<long>, parts array<string>, failed array<int>, counts array<long>",
                   "append", "NoTimeout"))
    run = new_run_dir(spark, "filter-audit")

    def add(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "failed").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{run}/counters/{number}")

    (changes.writeStream.outputMode("append").foreachBatch(add).option("checkpointLocation", f"{run}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    if not list_names(spark, f"{run}/counters"):  # a folder without files starts no batch
        return spark.createDataFrame([], COUNTERS)
    return spark.read.schema(COUNTERS).parquet(f"{run}/counters/*").groupBy("part", "failed").agg(F.sum("n").alias("n")).where("n <> 0")


def filter_orders(failures: DataFrame) -> DataFrame:
    """The report on :func:`count_failures`: for each ``part``,
    ``filter_order`` and ``step`` (its filter is that letter of the order) the
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (they fail it
    but were removed before), ``unique_fails`` (they fail nothing else),
    ``good_lost`` and ``toxic_lost`` (removed here), and ``shapley``: what the
    filter removes in all orders together."""
    steps = [(order, i + 1, sum(1 << FILTERS.index(f) for f in order[:i]), 1 << FILTERS.index(order[i]))
             for order in map("".join, permutations(FILTERS)) for i in range(len(FILTERS))]
    literal = ", ".join(f"struct('{order}' AS filter_order, {step} AS step, {before} AS before, {own} AS own)"
                        for order, step, before, own in steps)
    rows = failures.select("part", "failed", "n", F.explode(F.expr(f"array({literal})")).alias("s")).select("*", "s.*")
    fails, earlier = (F.col("failed").bitwiseAND(F.col(c)) != 0 for c in ("own", "before"))
    any_filter = F.col("failed").bitwiseAND(2 * COPY - 1)

    def documents(condition, name: str, weight=F.lit(1)):
        return F.sum(F.when(condition, F.col("n") * weight).otherwise(0)).cast("long").alias(name)

    removed = fails & ~earlier
    # A document that fails k filters is removed first by each of them in 120 / k orders.
    orders = len(steps) // len(FILTERS)
    return rows.groupBy("part", "filter_order", "step").agg(
        documents(~fails & ~earlier, "kept"), documents(removed, "removed"), documents(fails & earlier, "redundant"),
        documents(any_filter == F.col("own"), "unique_fails"),
        documents(removed & (F.col("failed").bitwiseAND(GOOD) != 0), "good_lost"),
        documents(removed & (F.col("failed").bitwiseAND(TOXIC) != 0), "toxic_lost"),
        documents(fails, "shapley", F.expr(f"{orders} div greatest(1, bit_count(failed & {2 * COPY - 1}))")))


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, files_per_batch: int = 64) -> DataFrame:
    """:func:`filter_orders` of :func:`count_failures`."""
    return filter_orders(count_failures(spark, path, labels, files_per_batch))
