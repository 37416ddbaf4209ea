"""Archives of token ids in which single short documents are quick to reach.

An archive is a Parquet table of blocks in ascending order of ``doc_id``.  A
block holds a run of documents: their ids as little-endian integers, each
document compressed on its own with a Zstandard dictionary that all share,
``offsets`` to where each one starts, and the dictionary's hash.  The
dictionary is a table beside it.  Reading one document takes its block's row,
two offsets and one small decompression.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutebook.llm.encoding import encode_column, encoder
from minutebook.session import new_run_dir

SAMPLE_TEXTS, SAMPLE_IDS = 1000, 4096
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
BLOCKS = ("part long, block long, dictionary string, width int, doc_ids array<long>, offsets array<long>, "
          "n_tokens long, data binary")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for texts like ``samples``; a plain one, of the samples
    themselves, where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\0" * 8


def write_archive(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text of ``documents`` and write the archive to
    ``path``.  ``end_id`` closes each document.  A null text is empty; rows
    without a ``doc_id`` come first.  The dictionary is trained on the first
    ``SAMPLE_IDS`` ids of ``SAMPLE_TEXTS`` texts."""
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    width = 2 if len(encoder(definition.value).bytes) <= 1 << 16 else 4

    def serialize(column: pa.Array) -> Iterator[tuple[int, bytes]]:
        for ids in encode_column(column, encoder(definition.value)):
            ids = np.append(ids, np.uint32(end_id))
            yield len(ids), ids.astype(f"<u{width}").tobytes()

    def sample(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[:SAMPLE_IDS * width] for _, x in serialize(batch.column(0))], pa.binary())], ["ids"])

    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_TEXTS)
    some = texts.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(sample, "ids binary").toArrow()
    dictionary = train_dictionary(sorted(some.column(0).to_pylist()))
    name = hashlib.sha256(dictionary).hexdigest()
    spark.range(1).select(F.lit(name).alias("dictionary"), F.lit(dictionary).alias("data")).write.parquet(
        f"{path}/dictionary")

    def pack(batches):
        compressor = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, block = TaskContext.get().partitionId(), 0
        ids, frames, tokens, size = [], [], 0, 0

        def row():
            offsets = np.append(0, np.cumsum([len(x) for x in frames]))
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "dictionary": name, "width": width, "doc_ids": ids,
                "offsets": offsets.tolist(), "n_tokens": tokens, "data": b"".join(frames)}], schema)

        for batch in batches:
            for doc_id, (count, data) in zip(batch.column(0).to_pylist(), serialize(batch.column(1))):
                frame = compressor.compress(data)
                ids.append(doc_id)
                frames.append(frame)
                tokens, size = tokens + count, size + len(frame)
                if size >= BLOCK_BYTES:
                    yield row()
                    block, ids, frames, tokens, size = block + 1, [], [], 0, 0
        if ids:
            yield row()

    numbers = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("dictionary", pa.string()), ("width", pa.int32()),
                        ("doc_ids", numbers), ("offsets", numbers), ("n_tokens", pa.int64()), ("data", pa.binary())])
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_document(row, dictionary: bytes, place: int) -> np.ndarray:
    """The ids of one document of a block, without reading the others."""
    if hashlib.sha256(dictionary).hexdigest() != row["dictionary"]:
        raise ValueError("the block was written with another dictionary")
    tool = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    first, last = row["offsets"][place:place + 2]
    return np.frombuffer(tool.decompress(bytes(row["data"][first:last])), f"<u{row['width']}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` for every document of an
    archive: the ids before it, its own, and the checksum of these as unsigned
    32-bit little-endian integers."""
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["data"])
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = (blocks.select("part", "block", "n_tokens").withColumn("within", within)
              .join(sizes.select("part", earlier.alias("earlier")), "part")
              .select("part", "block", (F.col("within") + F.col("earlier")).alias("start")))

    def read(batches):
        tool = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for start, width, ids, offsets, data in zip(*(c.to_pylist() for c in batch.columns)):
                firsts, counts, sums = [], [], []
                for a, b in zip(offsets, offsets[1:]):
                    own = np.frombuffer(tool.decompress(data[a:b]), f"<u{width}")
                    firsts.append(start)
                    counts.append(len(own))
                    sums.append(zlib.crc32(own.astype("<u4").tobytes()))
                    start += len(own)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, firsts, counts, sums)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.join(starts, ["part", "block"]).select("start", "width", "doc_ids", "offsets", "data")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def archive_and_check(documents: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write an archive to the shared folder and read every document back."""
    spark = documents.sparkSession
    path = new_run_dir(spark, "token-archive")
    write_archive(documents, tokenizer_file, path, end_id)
    return read_archive(spark, path)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
