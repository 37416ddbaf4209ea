"""Encoding whole columns of texts with a byte-level BPE tokenizer.

Such a tokenizer never merges across the place where white space follows
something else, so a text falls into chunks that can be encoded on their own.
Most chunks were seen before; a table of fixed size remembers the ids of
recent ones, and the tokenizers library encodes the others.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from minutebook.llm import textops

TABLE_BITS = 20
KEPT_IDS = 8
JOINED = 200
SPACE = textops.byte_class((0x09, 0x0D), (0x20, 0x20))
#: The last two bytes of white space beyond ASCII: it may join the spaces after it.
WIDE_SPACE = [(0xC2, 0x85), (0xC2, 0xA0), (0x9A, 0x80), (0x81, 0x9F), (0x80, 0xA8), (0x80, 0xA9), (0x80, 0xAF),
              *((0x80, x) for x in range(0x80, 0x8B))]


class Encoder:
    """Ids of texts, as ``Tokenizer.encode(text, add_special_tokens=False)``
    gives them."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        special = {k: len(t.content.encode()) for k, t in self.tokenizer.get_added_tokens_decoder().items()}
        #: Bytes of each id: a byte-level token has one character for each byte.
        self.bytes = np.array([special.get(i, len(self.tokenizer.id_to_token(i) or "")) for i in range(size)])
        self.wide = np.zeros(1 << 16, bool)
        self.wide[[a << 8 | b for a, b in WIDE_SPACE]] = True
        self.hasher = textops.SpanHasher()
        self.names = np.zeros(1 << TABLE_BITS, np.uint64)
        # A worker holds the table as long as it lives: both types are the smallest that fit.
        self.counts = np.zeros(1 << TABLE_BITS, np.uint8)
        self.ids = np.zeros((1 << TABLE_BITS, KEPT_IDS), np.min_scalar_type(size))

    def encode(self, part: textops.Slice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and where each row's ids start."""
        data, n = part.data, len(part.data)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(len(part.starts), np.int64)
        space = SPACE[data]
        cut = np.zeros(n + 1, bool)
        cut[1:n] = space[1:] & ~space[:-1]
        at = np.flatnonzero(cut & np.append(False, data >= 0x80))
        at = at[at > 1]
        cut[at[self.wide[data[at - 2].astype(np.int64) << 8 | data[at - 1]]]] = False
        cut[part.starts] = True
        edges = np.flatnonzero(cut[:n])
        ends = np.append(edges[1:], n)
        names = self.hasher.spans(self.hasher.sums(data), edges, ends)
        slots = (names >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        known = self.names[slots] == names
        ids, counts = self.ids[slots].astype(np.uint32), self.counts[slots].astype(np.int64)
        others: list[np.ndarray] = []
        new = np.flatnonzero(~known)
        if len(new):
            _, first, which = np.unique(names[new], return_index=True, return_inverse=True)
            found = self._encode_chunks(data, edges[new[first]], ends[new[first]])
            sizes = np.array([len(x) for x in found])
            kept = np.zeros((len(found), KEPT_IDS), np.uint32)
            short = sizes <= KEPT_IDS
            kept[np.arange(KEPT_IDS) < np.where(short, sizes, 0)[:, None]] = np.concatenate(
                [np.zeros(0, np.uint32), *(x for x, fits in zip(found, short) if fits)])
            ids[new], counts[new] = kept[which], sizes[which]
            place = slots[new[first[short]]]
            self.names[place], self.counts[place], self.ids[place] = names[new[first[short]]], sizes[short], kept[short]
            # Two chunks of one slot: the last one written owns the slot.
            others = [found[i] for i in which[~short[which]]]
        out = np.zeros(int(counts.sum()), np.uint32)
        small = counts <= KEPT_IDS
        own = np.repeat(small, counts)
        out[own] = ids[(np.arange(KEPT_IDS) < counts[:, None]) & small[:, None]]
        if others:
            out[~own] = np.concatenate(others)
        before = np.append(0, np.cumsum(counts))
        return out, before[np.searchsorted(edges, part.starts)]

    def _encode_chunks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Ids of each chunk.  Chunks that start with white space and end
        without it are joined, as fewer calls take less time."""
        last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
        alone = ~SPACE[data[starts]] | SPACE[last] | self.wide[before.astype(np.int64) << 8 | last]
        raw = data.tobytes()
        texts = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        joined, single = np.flatnonzero(~alone), np.flatnonzero(alone)
        groups = [joined[i:i + JOINED] for i in range(0, len(joined), JOINED)] + [single[i:i + 1] for i in range(len(single))]
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        for group in groups:
            text = b"".join(texts[i] for i in group).decode()
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            edges = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum(ends[group] - starts[group]), "left") + 1
            for i, own in zip(group.tolist(), np.split(ids, edges[:-1])):
                out[i] = own
        return out


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each worker process, as what it remembers serves all
    its tasks."""
    return Encoder(definition)


def encode_column(column: pa.Array, own: Encoder):
    """The ids of each text of a column, in order; a null text is empty."""
    for part in textops.text_slices(column):
        ids, starts = own.encode(part)
        for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield ids[first:last]
