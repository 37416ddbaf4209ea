"""Toxicity and language: accuracy on documents that were held out."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from conftest import data_dir
from corpora import documents, empty, odd_texts, read_rows

from minutebook.llm import language, queries, toxicity


@pytest.fixture(scope="module")
def folder() -> str:
    """The largest tables: accuracy needs some hundred toxic examples."""
    return f"{data_dir()}/sf0.1"


def test_toxicity_on_held_out_documents(spark, folder):
    toxic = dict(read_rows(folder, "labels", "doc_id", "toxic"))
    rows = [r for r in queries.toxicity_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in toxic]
    caught = [r["predicted"] for r in rows if toxic[r["doc_id"]] == 1]
    wrong = [r["predicted"] for r in rows if toxic[r["doc_id"]] == 0]
    assert sum(caught) >= 0.9 * len(caught) and sum(wrong) <= 0.02 * len(wrong)


def test_language_of_held_out_documents(spark, folder):
    known = dict(read_rows(folder, "documents", "doc_id", "lang"))
    rows = [r for r in queries.document_languages(spark, folder).collect() if r["held_out"] and known[r["doc_id"]]]
    right = sum(r["lang_pred"] == known[r["doc_id"]] for r in rows)
    assert right >= 0.95 * len(rows)


def test_blocks_are_skipped_without_loss(monkeypatch):
    """The nearest examples, with and without small blocks."""
    examples = [(i, i % 3 == 0, tuple(sorted({(i * k % 17, 1 + i % k) for k in range(2, 2 + i % 5)}))) for i in range(400)]
    examples = [(i, int(t), tuple(dict(c).items())) for i, t, c in examples]
    terms = language.np.arange(17, dtype="uint64")
    whole = toxicity.ExampleIndex(terms, examples)
    scores = [whole.score(counts)[0] for _, _, counts in examples]
    monkeypatch.setattr(toxicity, "BLOCK", 4)
    blocks = toxicity.ExampleIndex(terms, examples)
    assert [blocks.score(counts)[0] for _, _, counts in examples] == pytest.approx(scores)


def test_term_table_is_built_in_little_memory():
    """Workers build their tables at the same time, so none may need a multiple of what it keeps."""
    terms = np.unique(np.random.default_rng(1).integers(0, 2**64 - 1, 200_000, np.uint64, endpoint=True))
    tracemalloc.start()
    try:
        counter = toxicity.TermCounter(terms)
        kept, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * kept
    assert counter.places(terms).tolist() == list(range(len(terms)))
    assert (counter.places(terms[:-1] + np.uint64(1)) >= len(terms)).all()


def test_odd_texts(spark):
    frame = documents(spark, odd_texts())
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)] + [(3, None)], "doc_id long, toxic int")
    for own in (labels, labels.limit(0)):
        rows = toxicity.score_toxicity(frame, toxicity.learn(frame, own)).collect()
        assert len(rows) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in rows)
    for examples in (frame, empty(spark)):
        found = {r["doc_id"]: r["lang"] for r in language.identify_languages(frame, language.learn(examples)).collect()}
        assert [found[i] for i in (0, 1, 2, 9)] == ["und"] * 4 and len(found) == len(odd_texts())


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(empty(spark), toxicity.learn(empty(spark), labels)).count() == 0
    assert toxicity.remove_toxic(empty(spark), toxicity.learn(empty(spark), labels)).count() == 0
    assert language.identify_languages(empty(spark), language.learn(empty(spark))).count() == 0


def nearest_examples(spark, examples, asked):
    """The id of the nearest of ``examples`` (text and mark) for each text."""
    frame = documents(spark, [t for t, _ in examples] + asked)
    labels = spark.createDataFrame([(i, mark) for i, (_, mark) in enumerate(examples)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(frame, toxicity.learn(frame, labels)).where(f"doc_id >= {len(examples)}").collect()
    return [r["evidence"][0]["doc_id"] if r["evidence"] else None for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_every_word_counts(spark):
    """Rare words, words in one fixed phrase and clean words lead to their examples."""
    examples = [(f"plain words in every text {'you utter blorf' if i < 3 else f'{i}garden'}", int(i < 3)) for i in range(40)]
    examples += [("a quiet meadow", 0), ("a vile quux", 1)]
    assert nearest_examples(spark, examples, ["utter blorf", "meadow", "quux", "zzz", ""]) == [0, 40, 41, None, None]


def test_words_are_not_cut(spark):
    """Words with one start differ; parts of words count in every script.
    The texts are made up for this test."""
    examples = [("это обычный текст", 0), ("это отвратительный текст", 1), ("今天天气很好我们去公园", 0), ("你这个大坏蛋快点走开", 1),
                ("an international meeting", 0), ("an internecine brawl", 1)]
    asked = ["отвратный", "обычные", "天气很好", "他是大坏蛋", "international", "internecine"]
    assert nearest_examples(spark, examples, asked) == [1, 0, 2, 3, 4, 5]
