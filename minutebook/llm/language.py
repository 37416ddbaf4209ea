"""Telling the language of texts with a string kernel.

Two texts are as similar as the share of byte sequences (of one to three
bytes) that both contain, however often.  Kernel ridge regression, one class
against the rest, learns from labelled texts; the Nystrom method expresses
every text by its similarity to some landmark texts.  As this is linear in
the sequences of a text, the landmarks fold into one weight matrix, and
batches of texts are scored by one matrix product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.llm import textops
from minutebook.llm.rows import TextWork, describe_texts

#: Labelled texts to learn from and landmarks, for each language at most.
TEXTS, LANDMARKS = 400, 60
SIZE_BITS = 15
RIDGE = 0.1
ROWS = 128
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray


def spectrum(texts: pa.Array) -> np.ndarray:
    """Which sequences each text has: one row of ``2 ** SIZE_BITS`` flags."""
    out = np.zeros((len(texts), 1 << SIZE_BITS), bool)
    shift = np.uint32(32 - SIZE_BITS)
    for part in textops.text_slices(texts):
        data = textops.LOWER_BYTES[part.data].astype(np.uint32)
        one = data + np.uint32(1)
        two = one[:-1] << np.uint32(9) | one[1:]
        three = two[:-1] << np.uint32(9) | one[2:]
        found = [(x * np.uint32(0x9E3779B1) ^ x >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> shift
                 for x in (one, two, three)]
        for row, (a, b) in enumerate(zip(part.starts[:-1].tolist(), part.starts[1:].tolist()), part.first):
            for size, places in enumerate(found):
                out[row, places[a:max(a, b - size)]] = True
    return out


def learn(examples: DataFrame) -> LanguageModel:
    """A model from ``examples`` (``doc_id, text, lang``): at most ``TEXTS``
    whole texts of each language, chosen by the hash of their ids.  Rows
    without text or language are left out."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (examples.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("rank", rank).where(F.col("rank") <= TEXTS))

    def flags(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                own = batch.slice(first, ROWS)
                packed = np.packbits(spectrum(own.column(2)), axis=1)
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(
                    [x.tobytes() for x in packed], pa.binary())], ["lang", "rank", "flags"])

    rows = sorted(examples.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "rank", "text")
                  .mapInArrow(flags, "lang string, rank int, flags binary").collect())
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((1 << SIZE_BITS, 0), np.float32))
    texts = np.stack([np.unpackbits(np.frombuffer(r["flags"], np.uint8)) for r in rows]).astype(np.float32)
    texts /= np.sqrt(np.maximum(1, texts.sum(1)))[:, None]
    landmarks = texts[[r["rank"] <= LANDMARKS for r in rows]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    real = values > 1e-6 * values.max()
    whitening = vectors[:, real] / np.sqrt(values[real])
    features = texts @ landmarks.T @ whitening
    target = np.where(np.array([r["lang"] for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    ridge = features.T @ features + RIDGE * np.eye(features.shape[1])
    weights = landmarks.T @ (whitening @ np.linalg.solve(ridge, features.T @ target))
    return LanguageModel(languages, weights.astype(np.float32))


def identify_work(model: LanguageModel) -> TextWork:
    names = np.array([*model.languages, UNKNOWN], object)

    def work(texts: pa.Array) -> list[pa.Array]:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, scores = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for first in range(0, len(texts) if model.languages else 0, ROWS):
            found = spectrum(texts.slice(first, ROWS)).astype(np.float32)
            margins = found @ model.weights / np.sqrt(np.maximum(1, found.sum(1)))[:, None]
            best[first:first + ROWS] = margins.argmax(1)
            scores[first:first + ROWS] = np.clip((1 + margins.max(1)) / 2, 0, 1)
        return [pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                pa.array(np.where(letters, scores, 0.0))]

    return work


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang, score`` (0 to 1) for every row.  Texts without any
    letter, null and empty ones included, are ``und`` with a score of 0."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return describe_texts(documents, lambda: identify_work(sent.value), "lang string, score double")
