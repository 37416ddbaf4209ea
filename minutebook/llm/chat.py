"""Formatting conversations for training on one reply at a time.

Every assistant turn becomes an example of its own: all turns before it are
its context, and only the reply is trainable.  Turns are marked with control
strings; where a text holds such a string itself, a backslash keeps it apart.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
BATCH_CHARS = 1 << 22
EXAMPLES = "conv_id long, example long, text string, train_from long, train_to long"


def escape(text: str) -> str:
    """``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<" in text else text


def mark_turn(role: str, text: str) -> tuple[str, str, str]:
    """What comes before a turn's text, the text, and what comes after it."""
    name = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{name}\n", escape(text), END


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of an example."""
    for turn in formatted.split(START)[1:]:
        name, text = turn.split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
        yield unescape(role), unescape(text.removesuffix(END))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn: ``conv_id, example`` (from 0),
    ``text`` and the trainable part of it (``train_from`` to ``train_to``, in
    code points, end exclusive).

    Turns are taken in the order of ``turn`` (nulls first, ties by role and
    text).  A null role or text counts as empty; rows without a ``conv_id``
    are one conversation.  Turns after the last reply make up one more
    example, with nothing to train on, so that no turn is lost.
    """
    def run(batches):
        rows, chars = [], 0
        conversation, parts, length, example, waiting = None, [], 0, 0, False

        def finish():
            return [(conversation, example, "".join(parts), length, length)] if waiting else []

        for batch in batches:
            for name, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (name,) != conversation:
                    rows += finish()
                    conversation, parts, length, example, waiting = (name,), [], 0, 0, False
                before, body, after = mark_turn(role, text)
                parts += [before, body, after]
                first = length + len(before)
                length = first + len(body) + len(after)
                waiting = role != "assistant"
                if not waiting:
                    parts = ["".join(parts)]
                    rows.append((conversation, example, parts[0], first, first + len(body)))
                    example += 1
                    chars += length
                if chars >= BATCH_CHARS:
                    yield pack(rows)
                    rows, chars = [], 0
        rows += finish()
        yield pack(rows)

    def pack(rows):
        names, *columns = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array([n[0] for n in names], pa.int64()), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.string(), pa.int64(), pa.int64())))],
            ["conv_id", "example", "text", "train_from", "train_to"])

    empty = F.lit("")
    turns = conversations.select(F.col("conv_id").cast("long"), "turn",
                                 F.coalesce(F.col("role").cast("string"), empty).alias("role"),
                                 F.coalesce(F.col("text").cast("string"), empty).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, EXAMPLES))


def read_examples(examples: DataFrame) -> DataFrame:
    """``conv_id, example, n_turns, turns_sha256`` (of role, newline, text and
    newline for each turn), ``trained`` (the trainable text, unescaped; null
    if there is none) and ``n_chars``, from the examples' own text."""
    def run(batches):
        for batch in batches:
            counts, digests, trained, sizes = [], [], [], []
            for text, first, last in zip(*(batch.column(c).to_pylist() for c in ("text", "train_from", "train_to"))):
                turns = list(read_turns(text))
                counts.append(len(turns))
                digests.append(hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest())
                trained.append(unescape(text[first:last]) if text[first:] else None)
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(trained, pa.string()), pa.array(sizes, pa.int64())],
                ["conv_id", "example", "n_turns", "turns_sha256", "trained", "n_chars"])

    return examples.mapInArrow(run, "conv_id long, example long, n_turns long, turns_sha256 string, "
                                    "trained string, n_chars long")


def summarize_conversations(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from them:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  All turns are in a conversation's last example."""
    loss = F.array_join(F.transform(F.array_sort(F.collect_list(
        F.when(F.col("trained").isNotNull(), F.struct("example", "trained")))), lambda x: x["trained"]), "")
    last = F.max(F.struct("example", "n_turns", "turns_sha256"))
    return (read_examples(examples).groupBy("conv_id")
            .agg(last.alias("last"), loss.alias("loss"), F.sum("n_chars").alias("formatted_chars"))
            .select("conv_id", "last.n_turns", "last.turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
