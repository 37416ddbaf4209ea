"""Removal of repeated strings against counting every string."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from corpora import documents, empty, odd_texts, read_rows, words

from minutebook.llm import queries, repeated_text


def expected(rows: list[tuple[int, str | None]], length: int) -> Counter:
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(hash(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    out: Counter = Counter()
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, bool)
        end = 0
        for i in range(len(text) - length + 1):
            if seen[hash(text[i:i + length])] > 1:
                gone[max(i, end):i + length] = True
                end = i + length
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        left = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        out[doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()] += 1
    return out


def found(frame) -> Counter:
    return Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"],
                    r["digest"] if r["kept"] is None else hashlib.sha256(r["kept"]).hexdigest()) for r in frame.collect())


@pytest.mark.parametrize(("length", "crowd"), [(40, 50_000), (41, 50_000), (40, 2)])
def test_every_repeat_is_found(spark, length, crowd):
    """Passages of just over and under the length, in different surroundings."""
    shared = " ".join(words(60, 9)) + " ünïcödé 中文字"
    texts = odd_texts() + ["ab" * 60, "abc" * 40]
    for k in range(40):
        a = " ".join(words(30, 200 + k))
        texts.append(a[:80 + k] + shared[k:k + 20 + k] + a[80 + k:] + shared[7 * k % 90:][:38 + k % 5])
    result = repeated_text.remove_repeated_text(documents(spark, texts), length, crowd)
    assert found(result) == expected(list(enumerate(texts)), length)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    result = Counter(tuple(r) for r in queries.repeated_strings(spark, folder).collect())
    assert result == expected(read_rows(folder, "documents", "doc_id", "text"), 400)


def test_empty_table(spark):
    assert repeated_text.remove_repeated_text(empty(spark)).count() == 0
