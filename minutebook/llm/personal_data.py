"""Finding personal data: e-mail and IP addresses, payment cards and phones.

Patterns find what is written in full.  A skip-chain conditional random field
then looks at every token with a digit or an at sign: its look, its
neighbours, and, through skip edges, tokens of the same document that repeat
it or share its last digits.  Loopy message passing makes such tokens agree,
so a number that once had its country code is found again without it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.rows import TextWork, describe_texts

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9@]\S*")
EDGE_MARKS = ".,;:!?()[]{}<>\"'"
#: Documents to learn from at most, rounds of message passing, the least
#: probability of an added span, and the digits that similar tokens share.
DOCUMENTS, ROUNDS, LEAST, TAIL = 5000, 6, 0.5, 7
BATCH_TOKENS = 50_000
SPANS = "spans array<struct<kind: string, first: int, last: int, by_pattern: boolean>>"


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def is_card(text: str) -> bool:
    """Whether the digits of ``text`` can be a card number."""
    digits = re.sub("[^0-9]", "", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, first, last`` (exclusive) of all that the patterns find, by
    kind and place; each kind's spans don't overlap."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        first = at
        while first > end and text[first - 1] in LOCAL_PART:
            first -= 1
        match = DOMAIN.match(text, at + 1) if first < at else None
        if match:
            end = match.end()
            found.append((0, first, end))
        at = text.find("@", max(at + 1, end))
    for match in ADDRESS.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in match[0].split(".")):
            found.append((1, *match.span()))
    found += [(2, *match.span()) for match in CARD.finditer(text) if is_card(match[0])]
    found += [(3, *match.span()) for match in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15]
    return found


def look(token: str) -> list[bool]:
    """What a token looks like; the last entry is always true."""
    n, dots = sum(map(token.count, "0123456789")), token.count(".")
    return ["@" in token, "@" in token and "." in token.partition("@")[2], any(map(str.isalpha, token)),
            token[0] == "+", "(" in token, "-" in token, 0 < dots < 3, dots == 3,
            n < 5, 5 <= n < 9, 9 <= n < 13, 13 <= n < 20, n >= 20, True]


#: Looks of tokens that can be personal data alone: an at sign, three dots or five digits.
WHOLE = [0, 7, 9, 10, 11, 12]


def tokens_of(text: str) -> Iterator[tuple[int, int]]:
    """Words with a digit or an at sign, without the marks around them."""
    end = 0
    for match in TOKEN.finditer(text):
        first, last = match.span()
        while first > end and not text[first - 1].isspace():
            first -= 1
        end = last
        while last > first and text[last - 1] in EDGE_MARKS:
            last -= 1
        while first < last and text[first] in EDGE_MARKS:
            first += 1
        if first < last:
            yield first, last


class Graph:
    """The tokens of some documents.  ``known``: the kind that the patterns
    gave (0: none); ``edges``: token pairs, neighbours or skips."""

    def __init__(self):
        self.looks: list[list[bool]] = []
        self.known: list[int] = []
        self.spans: list[tuple[int, int, int]] = []
        self.edges: tuple[list[tuple[int, int]], ...] = ([], [])

    def add(self, row: int, text: str, found: list[tuple[int, int, int]]) -> None:
        """Add a document whose patterns found ``found``."""
        ordered = sorted((first, last, kind) for kind, first, last in found)
        last_with: dict[str, int] = {}
        place, before = 0, -1
        for first, last in tokens_of(text):
            while place < len(ordered) and ordered[place][1] <= first:
                place += 1
            own = ordered[place][2] + 1 if place < len(ordered) and ordered[place][0] < last else 0
            token, number = text[first:last], len(self.looks)
            self.looks.append(look(token))
            self.known.append(own)
            self.spans.append((row, first, last))
            if before >= 0 and first - self.spans[before][2] <= 2:
                self.edges[0].append((before, number))
            digits = re.sub("[^0-9]", "", token)
            for key in {token.lower(), digits[-TAIL:]} if len(digits) >= TAIL else {token.lower()}:
                if key in last_with:
                    self.edges[1].append((last_with[key], number))
                last_with[key] = number
            before = number


class Field(NamedTuple):
    """Log potentials: looks to kinds, and pairs of kinds for each sort of edge."""

    weights: np.ndarray
    pairs: np.ndarray

    def beliefs(self, graph: Graph) -> np.ndarray:
        """The probability of each kind (0: none) for each token, by loopy
        message passing; what the patterns found is certain."""
        known = np.array(graph.known)
        own = np.array(graph.looks, float) @ self.weights
        own[known > 0] = np.where(np.arange(own.shape[1]) == known[known > 0, None], 0.0, -30.0)
        edges = [np.array(e, np.int64).reshape(-1, 2) for e in graph.edges]
        ends = np.concatenate(edges + [e[:, ::-1] for e in edges])
        sorts = np.repeat([0, 1, 0, 1], [len(e) for e in edges + edges])
        half = len(ends) // 2
        back = np.concatenate([np.arange(half, 2 * half), np.arange(half)])
        links = self.pairs[sorts]
        links[half:] = links[half:].transpose(0, 2, 1)
        messages = np.zeros((len(ends), own.shape[1]))
        for _ in range(ROUNDS if len(ends) else 0):
            total = own.copy()
            np.add.at(total, ends[:, 1], messages)
            sent = total[ends[:, 0]] - messages[back]
            new = np.logaddexp.reduce(sent[:, :, None] + links, axis=1)
            messages = 0.5 * messages + 0.5 * (new - np.logaddexp.reduce(new, axis=1)[:, None])
        np.add.at(own, ends[:, 1], messages)
        return np.exp(own - np.logaddexp.reduce(own, axis=1)[:, None])


def graphs(texts: pa.Array) -> Iterator[tuple[Graph, dict[int, list[tuple[int, int, int]]]]]:
    """Graphs of some ``BATCH_TOKENS`` tokens, whole documents each, and what
    the patterns found in their rows."""
    rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False))
    graph, found = Graph(), {}
    for row in rows.tolist():
        text = texts[row].as_py()
        found[row] = pattern_spans(text)
        graph.add(row, text, found[row])
        if len(graph.looks) >= BATCH_TOKENS:
            yield graph, found
            graph, found = Graph(), {}
    yield graph, found


def learn(documents: DataFrame) -> Field:
    """Potentials from what the patterns find in at most ``DOCUMENTS``
    documents, chosen by the hash of their ids."""
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(DOCUMENTS)

    def count(batches):
        for batch in batches:
            for graph, _ in graphs(batch.column(0)):
                rows = [("look", int("".join("01"[x] for x in f), 2), k) for f, k in zip(graph.looks, graph.known)]
                for sort, edges in zip(("next", "skip"), graph.edges):
                    rows += [(sort, graph.known[a], graph.known[b]) for a, b in edges]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows) if rows else ((), (), ()), (pa.string(), pa.int64(), pa.int64()))], ["sort", "a", "b"])

    counts = (documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen.distinct()), "doc_id")
              .select("text").mapInArrow(count, "sort string, a long, b long").groupBy("sort", "a", "b").count().collect())
    size, kinds = len(look("0")), len(KINDS) + 1
    looks = [r for r in counts if r["sort"] == "look"]
    features = np.array([[int(x) for x in f"{r['a']:0{size}b}"] for r in looks], float).reshape(-1, size)
    target = np.eye(kinds)[[r["b"] for r in looks]]
    n = np.array([r["count"] for r in looks], float)[:, None]
    weights = np.zeros((size, kinds))
    for _ in range(400 if looks else 0):
        scores = features @ weights
        chance = np.exp(scores - np.logaddexp.reduce(scores, axis=1)[:, None])
        weights += 2.0 * (features.T @ (n * (target - chance)) / n.sum() - 1e-4 * weights)
    pairs = np.ones((2, kinds, kinds)) * 0.5 + np.eye(kinds)
    for r in counts:
        if r["sort"] != "look":
            pairs[int(r["sort"] == "skip"), r["a"], r["b"]] += r["count"]
    pairs = pairs + pairs.transpose(0, 2, 1)
    share = pairs.sum(2) / pairs.sum((1, 2))[:, None]
    return Field(weights, np.log(pairs / pairs.sum((1, 2))[:, None, None] / share[:, :, None] / share[:, None, :]))


def search_work(field: Field) -> TextWork:
    kind = pa.struct([("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("by_pattern", pa.bool_())])

    def work(texts: pa.Array) -> list[pa.Array]:
        out: list[list[tuple]] = [[] for _ in range(len(texts))]
        for graph, found in graphs(texts):
            for row, spans in found.items():
                out[row] = [(k, first, last, True) for k, first, last in spans]
            if graph.looks:
                beliefs = field.beliefs(graph)
                best = beliefs.argmax(1)
                whole = np.array(graph.looks)[:, WHOLE].any(1)
                more = (best > 0) & (np.array(graph.known) == 0) & (beliefs.max(1) > LEAST) & whole
                for i in np.flatnonzero(more).tolist():
                    row, first, last = graph.spans[i]
                    if KINDS[best[i] - 1] != "card" or is_card(texts[row].as_py()[first:last]):
                        out[row].append((int(best[i]) - 1, first, last, False))
        return [pa.array([[(KINDS[k], *rest) for k, *rest in sorted(x)] for x in out], pa.list_(kind))]

    return work


def find_personal_data(documents: DataFrame, field: Field) -> DataFrame:
    """``doc_id, spans`` for every row: kind, first code point and the one
    after the last, by kind and place.  ``by_pattern`` tells whether a pattern
    found it or the random field added it; a card that it adds has a right
    check sum too.  A null text counts as empty."""
    sent = documents.sparkSession.sparkContext.broadcast(field)
    return describe_texts(documents, lambda: search_work(sent.value), SPANS)
