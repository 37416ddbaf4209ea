"""Pattern spans against plain regular expressions; added spans by agreement."""

from __future__ import annotations

import random
import re

import pytest
from corpora import documents, empty, odd_texts, read_rows

from minutebook.llm import personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def expected(text: str | None) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in zip(personal_data.KINDS, PATTERNS):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            right = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match[0].split(".")),
                     "card": 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                     "phone": 9 <= len(digits) <= 15}
            if right[kind]:
                out.append((kind, *match.span()))
    return out


def test_patterns_on_random_strings():
    pick = random.Random(4)
    for _ in range(20_000):
        text = "".join(pick.choices("01259@@..+- ()ab_é", k=pick.randint(1, 40)))
        assert [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.pattern_spans(text)] == expected(text), text


def test_luhn():
    assert personal_data.passes_luhn("4111111111111111")  # a well-known test number
    assert not personal_data.passes_luhn("4111111111111112")


def test_numbers_without_their_code_are_added(spark):
    """All addresses and numbers here are made up for the test."""
    texts = odd_texts() + [f"call +1 555 010{i:04d} or mail user{i}@example.org now" for i in range(300)]
    texts.append("reach +15550109999 today, I repeat 5550109999 at once")
    frame = documents(spark, texts)
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame, personal_data.learn(frame)).collect()}
    for doc_id, text in enumerate(texts):
        assert [(s["kind"], s["first"], s["last"]) for s in found[doc_id] if s["by_pattern"]] == expected(text)
    added = [texts[-1][s["first"]:s["last"]] for s in found[len(texts) - 1] if not s["by_pattern"]]
    assert added == ["5550109999"]


def test_cards_side_by_side(spark):
    """The pattern takes two numbers in a row for one that is too long.  The
    cards here are well-known test numbers, the others are made up."""
    texts = [f"card 4111111111111111 for order {i:05d}, thanks" for i in range(300)]
    texts += ["cards 4111111111111111 5500000000000004 on file", "numbers 4111111111111112 5500000000000005 on file"]
    frame = documents(spark, texts)
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame, personal_data.learn(frame)).collect()}
    added = {i: [texts[i][s["first"]:s["last"]] for s in found[i] if not s["by_pattern"]] for i in (300, 301)}
    assert added == {300: ["4111111111111111", "5500000000000004"], 301: []}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    result = personal_data.find_personal_data(frame, personal_data.learn(frame)).collect()
    found = sorted((r["doc_id"], [(s["kind"], s["first"], s["last"]) for s in r["spans"] if s["by_pattern"]]) for r in result)
    assert found == sorted((i, expected(t)) for i, t in read_rows(folder, "documents", "doc_id", "text"))


def test_empty_table(spark):
    assert personal_data.find_personal_data(empty(spark), personal_data.learn(empty(spark))).count() == 0
