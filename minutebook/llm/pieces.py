"""SentencePiece ids of whole texts, and texts from ids.

The library puts a marker in front of a text and in place of every space.
Where no piece holds a marker after another character, pieces never cross from
one marked word into the next, so each word can be segmented on its own.  A run
of texts becomes a table of its distinct marked words; the library segments
each of them once, and their ids are joined back by position.  Decoding does
the same with the distinct runs of ids between markers.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from minutebook.llm import textops
from minutebook.llm.rows import describe_texts

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
SPACE = 0x20
#: Bytes of text, or number of ids, that share one table of distinct words.
TABLE_BYTES, TABLE_IDS = 1 << 21, 1 << 19


class Pieces:
    """A model's ids for columns of texts, and the way back."""

    def __init__(self, model: bytes):
        self.own = SentencePieceProcessor(model_proto=model)
        names = [self.own.id_to_piece(i) for i in range(self.own.get_piece_size())]
        if any(MARKER in name.lstrip(MARKER) for name in names):
            raise ValueError("the model has pieces that cross from one word into the next")
        if self.own.encode("a  b ") == self.own.encode("a b"):
            raise ValueError("the model drops spaces")
        self.marker = self.own.piece_to_id(MARKER)
        self.opens = np.array([name.startswith(MARKER) for name in names])
        self.silent = np.array([self.own.is_control(i) for i in range(len(names))])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as the library's ``encode`` gives them; a
        null text is empty."""
        parts = [self._encode(texts.slice(part.first, part.last - part.first))
                 for part in textops.text_slices(texts, TABLE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def _encode(self, texts: pa.Array) -> pa.Array:
        spaced = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
        marked = pc.if_else(pc.equal(pc.binary_length(spaced), 0), "", pc.binary_join_element_wise(" ", spaced, ""))
        raw, at = textops.text_bytes(marked)
        data, at = raw[at[0]:at[-1]], at - at[0]
        space = data == SPACE
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[at[:-1][at[:-1] < at[1:]]] = True
        starts = np.flatnonzero(first)
        edges = np.append(starts, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data)))
        table = words.dictionary_encode()
        # The library adds each word's first marker itself, but not to an empty text.
        found = self.own.encode([word[1:] for word in table.dictionary.to_pylist()], num_threads=1)
        ids = pa.array([x or [self.marker] for x in found], pa.list_(pa.int32())).take(table.indices)
        before = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(before[np.searchsorted(starts, at)].astype(np.int32), ids.flatten())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids, as the library's ``decode`` gives it;
        a null list is empty."""
        ids = pc.if_else(ids.is_null(), pa.scalar([], ids.type), ids)
        sizes = np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))
        parts, first = [], 0
        while first < len(ids):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + TABLE_IDS, "right")))
            parts.append(self._decode(ids.slice(first, last - first)))
            first = last
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def _decode(self, ids: pa.Array) -> pa.Array:
        values = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        at = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        # A run starts with a row, and with each marker after something that is heard in its row.
        heard = np.append(0, np.cumsum(~self.silent[values]))
        row = np.repeat(np.arange(len(ids)), np.diff(at))
        first = self.opens[values] & (heard[:-1] > heard[at[row]])
        first[at[:-1][at[:-1] < at[1:]]] = True
        starts = np.flatnonzero(first)
        edges = (np.append(starts, len(values)) * 4).astype(np.int32)
        runs = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(values)])
        table = runs.dictionary_encode()
        texts = pa.array(self.own.decode([np.frombuffer(x, np.int32).tolist() for x in table.dictionary.to_pylist()]),
                         pa.string())
        # The library drops the marker that a run starts with; it stands for the space between two runs.
        rows = pa.ListArray.from_arrays(np.searchsorted(starts, at).astype(np.int32), texts.take(table.indices))
        return pc.binary_join(rows, " ")


@functools.lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """One copy of a model for each worker process."""
    return Pieces(model)


def default_model() -> bytes:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents`` (``doc_id``, ``text``):
    the ids that ``SentencePieceProcessor.encode`` gives the whole text.

    ``model``: the content of a model file that keeps all spaces and has no
    piece that crosses from one word into the next; others raise an error.
    Null and empty texts have no ids.  Rows that repeat an id are kept.
    """
    return describe_texts(documents, lambda: lambda texts: [pieces(model).encode(texts)], "ids array<int>")


def encode_and_decode(documents: DataFrame, model: bytes) -> DataFrame:
    """:func:`encode_pieces` with ``text``: what :func:`decode_pieces` makes of
    the ids, in the same pass over the texts."""
    def both(texts: pa.Array) -> list[pa.Array]:
        ids = pieces(model).encode(texts)
        return [ids, pieces(model).decode(ids)]

    return describe_texts(documents, lambda: both, "ids array<int>, text string")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``text``: what
    ``SentencePieceProcessor.decode`` makes of ``ids``.  Null and empty lists
    give an empty text."""
    def decode(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces(model).decode(batch.column(1))],
                                             ["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(
        decode, "doc_id long, ids array<int>, text string")
