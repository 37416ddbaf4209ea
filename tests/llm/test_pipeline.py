"""The corpus pipeline, stage by stage, on documents made for the test."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from corpora import DOCUMENTS, changed, words
from tokenizers import Tokenizer

import corpus_pipeline
from minutebook.llm.token_archive import default_tokenizer

STAGES = dict(corpus_pipeline.STAGES)
#: Made up to stand for abuse: every toxic document holds some of these words.
ABUSE = ["blorf", "quuxhead", "snarglet", "vilefump", "grobnik", "dunderzap"]
ITEM = words(40, 77, "klmnopqr")


def texts() -> dict[int, tuple[str | None, str]]:
    """``doc_id``: text and kind."""
    out: dict[int, tuple[str | None, str]] = {}
    for i in range(120):
        own = words(60, i)
        if i % 4 == 0:
            own[5::12] = [ABUSE[(i + k) % len(ABUSE)] for k in range(len(own[5::12]))]
        out[i] = " ".join(own), "toxic" if i % 4 == 0 else "clean"
    base = words(150, 500)
    out |= {200 + k: (" ".join(changed(base, k, k)), "first copy" if k == 0 else "copy") for k in range(4)}
    out |= {210: (out[1][0], "copy"), 211: (None, "clean"), 212: ("", "clean")}
    out |= {220: (" ".join(words(30, 600) + ITEM[5:20] + words(30, 601)), "leak"),
            221: (" ".join(words(30, 602) + ITEM[5:14] + words(30, 603)), "clean")}
    return out


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, ["en", "uk"][i % 2], f"site{i % 3}", None if text is None else len(text)) for i, (text, _) in texts().items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(kind == "toxic")) for i, (_, kind) in texts().items() if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(ITEM)), (2, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def left(spark, stage: str, docs, folder: str) -> set[int]:
    kept = STAGES[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    assert {r["doc_id"]: r["text"] for r in rows}.items() <= {i: text for i, (text, _) in texts().items()}.items()
    return {r["doc_id"] for r in rows}


@pytest.mark.parametrize(("stage", "removed"), [
    ("toxicity", {"toxic"}), ("near copies", {"copy"}), ("benchmark texts", {"leak"})])
def test_filters_remove_their_kind_only(spark, folder, docs, stage, removed):
    assert left(spark, stage, docs, folder) == {i for i, (_, kind) in texts().items() if kind not in removed}


def test_half_of_the_tokens_stay(spark, folder, docs):
    kept = left(spark, "source mix", docs, folder)
    size = {i: -(-len((text or "").encode()) // 4) for i, (text, _) in texts().items()}
    assert 0.45 <= sum(size[i] for i in kept) / sum(size.values()) <= 0.55


def test_token_ids(spark, folder, docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    found = {r["doc_id"]: (r["n_tokens"], r["ids_crc32"]) for r in STAGES["token ids"](spark, docs, folder).collect()}
    want = {}
    for i, (text, _) in texts().items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[i] = len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
    assert found == want


def test_all_stages(spark, folder):
    """Each stage works on what the one before it kept."""
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids and {texts()[i][1] for i in ids} <= {"clean", "first copy"}


def test_no_documents(spark, folder, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
