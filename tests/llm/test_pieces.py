"""SentencePiece ids and decoded texts against the library's own."""

from __future__ import annotations

import hashlib
import random

import pytest
from corpora import documents, empty, odd_texts, read_rows
from sentencepiece import SentencePieceProcessor

from minutebook.llm import pieces, queries


@pytest.fixture(scope="module")
def model():
    return pieces.default_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def test_texts_of_all_kinds(spark, model, library, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_BYTES", 500)
    pick = random.Random(3)
    texts = [*odd_texts(), " ", "  ", "a ", " a", "a▁b", "▁", "\n", "a\r\n b\t", "x\x00y", "<s> </s><unk>", "a\u3000b\u00a0c",
             *("".join(pick.choices("ab \n▁é中🙂.1", k=pick.randint(0, 14))) for _ in range(500))]
    coded = pieces.encode_pieces(documents(spark, texts), model)
    found = sorted(map(tuple, pieces.decode_pieces(coded, model).collect()))
    ids = [library.encode(t or "") for t in texts]
    assert found == [(i, own, library.decode(own)) for i, own in enumerate(ids)]


def test_ids_that_no_text_gives(spark, model, library):
    """Control ids, bytes that form no character and missing lists."""
    pick = random.Random(4)
    own = [pick.choice([0, 1, 2, 3, 13, 200, 259, 264, 287, 28705]) for _ in range(4000)]
    lists = [None, [], *(own[i:i + i % 7] for i in range(0, 4000, 7))]
    coded = spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["text"] for r in pieces.decode_pieces(coded, model).collect()}
    assert found == {i: library.decode(x or []) for i, x in enumerate(lists)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request, library):
    folder = request.getfixturevalue(folder)
    want = []
    for doc_id, text in read_rows(folder, "documents", "doc_id", "text"):
        ids = library.encode(text or "")
        parts = ",".join(map(str, ids)), library.decode(ids)
        want.append((doc_id, len(ids), *(hashlib.sha256(p.encode()).hexdigest() for p in parts)))
    assert sorted(map(tuple, queries.piece_ids(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_no_documents(spark, model):
    assert pieces.decode_pieces(pieces.encode_pieces(empty(spark), model), model).collect() == []
