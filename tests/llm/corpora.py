"""Small corpora with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Some columns of a table as plain rows."""
    found = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*(found.column(c).to_pylist() for c in columns)))


def words(n: int, seed: int, letters: str = "abcdefghij") -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n)]


def changed(text: list[str], n: int, seed: int) -> list[str]:
    """``text`` with ``n`` of its words replaced."""
    out, pick = list(text), random.Random(seed)
    for place in pick.sample(range(len(text)), n):
        out[place] = f"new{seed}x{place}"
    return out


def odd_texts() -> list[str | None]:
    """Texts that are missing, empty, blank, tiny, repeated or very long."""
    return [None, "", " \t\n", "one", "One", "one two", "ONE  two", "é ß 中文", "a b", "." * 900,
            " ".join(words(40_000, 5)), "same text here again " * 60, "same text here again " * 60]


def documents(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)], DOCUMENTS)


def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)
