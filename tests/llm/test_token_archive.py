"""Token archives against encoding each text on its own."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from corpora import documents, empty, odd_texts, read_rows
from tokenizers import Tokenizer

from minutebook.llm import encoding, token_archive


def expected(rows) -> list[tuple[int, int, int, int]]:
    tokenizer, start, out = Tokenizer.from_file(token_archive.default_tokenizer()), 0, []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_odd_texts(spark):
    texts = odd_texts() + ["a  b　  c   x", "  two  spaces \n\n lines\r\n\t", "it's I'll WE'RE 123 4567 !?",
                           "<|endoftext|> <|im_start|>", "x<|endoftext|>y  ", "👩‍👩‍👧 é ẞ", "   a  ", "a   b\u0085 c"]
    result = token_archive.archive_and_check(documents(spark, texts), token_archive.default_tokenizer())
    assert sorted(map(tuple, result.collect())) == expected(list(enumerate(texts)))


def test_encoder_remembers_chunks_in_little_memory():
    """Idle workers keep this table too: 25 bytes for each of its places."""
    with open(token_archive.default_tokenizer(), encoding="utf-8") as file:
        own = encoding.Encoder(file.read())
    assert own.names.nbytes + own.counts.nbytes + own.ids.nbytes <= 25 << encoding.TABLE_BITS


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    result = sorted(map(tuple, token_archive.archive_and_check(frame, token_archive.default_tokenizer()).collect()))
    rows = read_rows(folder, "documents", "doc_id", "text")
    assert sorted((r[0], r[2], r[3]) for r in result) == sorted((r[0], r[2], r[3]) for r in expected(rows))
    by_start = sorted(result, key=lambda r: r[1])
    assert [r[0] for r in by_start] == sorted(r[0] for r in rows)
    assert [r[1] for r in by_start] == [0, *np.cumsum([r[2] for r in by_start]).tolist()[:-1]]


def test_one_document_is_read_alone(spark, tmp_path):
    path = str(tmp_path / "archive")
    token_archive.write_archive(documents(spark, ["one", "two words", None]), token_archive.default_tokenizer(), path)
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["data"])
    block = spark.read.parquet(f"{path}/blocks").where("array_contains(doc_ids, 1)").first()
    own = token_archive.read_document(block, dictionary, block["doc_ids"].index(1))
    tokenizer = Tokenizer.from_file(token_archive.default_tokenizer())
    assert own.tolist() == [*tokenizer.encode("two words", add_special_tokens=False).ids, 2]
    with pytest.raises(ValueError):
        token_archive.read_document(block, dictionary + b"x", 0)


def test_empty_table(spark):
    assert token_archive.archive_and_check(empty(spark), token_archive.default_tokenizer()).count() == 0
