"""Chat examples: an exact round trip."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from corpora import read_rows

from minutebook.llm import chat


def expected(rows) -> dict:
    rows = sorted(((c, (t is not None, t or 0), r or "", x or "") for c, t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    out = {}
    for name, turns in groupby(rows, key=lambda r: r[0]):
        turns = list(turns)
        every = "".join(f"{r}\n{x}\n" for _, _, r, x in turns)
        loss = "".join(x for _, _, r, x in turns if r == "assistant")
        out[name] = (len(turns), hashlib.sha256(every.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


def found(frame) -> dict:
    result = chat.summarize_conversations(chat.format_conversations(frame)).collect()
    assert len({r["conv_id"] for r in result}) == len(result)
    return {r["conv_id"]: tuple(r)[1:5] for r in result}


def test_round_trip_of_control_strings(spark):
    """The turns are made up; many hold what looks like the template itself."""
    odd = ["", None, "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_start|>", "<\\\\|", "<", "|>", "a\nb", "<<||"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(odd)]
    rows += [(2, i, ("assistant", "system\n<|x", None, "tool\\n")[i % 4], t) for i, t in enumerate(odd)]
    rows += [(3, 0, "user", "alone"), (None, None, "assistant", "no id"), (4, 5, "assistant", "same"), (4, 5, "assistant", "same")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert found(frame) == expected(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    frame = spark.read.parquet(f"{folder}/conversations.parquet")
    assert found(frame) == expected(read_rows(folder, "conversations", "conv_id", "turn", "role", "text"))


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "conv_id long, turn long, role string, text string")) == {}
