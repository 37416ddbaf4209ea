"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that the one before it kept, and
the folder of tables, and returns documents with the same columns; the last
one returns what it wrote for every document.

Null and empty texts pass every filter and have no token but the last.  Rows
that share an id but not a text are told apart; of equal rows one stays.  Other
columns are kept, whatever their names, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutebook.llm import decontaminate, mixture, near_copies, token_archive, toxicity
from minutebook.llm.queries import LEARNT_FROM, MIX_LEVELS, MIX_WEIGHTS
from minutebook.llm.storage import keep, open_table


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7."""
    labels = open_table(spark, sf_dir, "labels").where(LEARNT_FROM)
    return toxicity.remove_toxic(docs, toxicity.learn(docs, labels), 0.7)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles."""
    return near_copies.keep_one_of_each(docs, 5, 80)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without 10 consecutive words of a benchmark item."""
    return decontaminate.remove_benchmark_text(docs, open_table(spark, sf_dir, "benchmark"), 10)


def with_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Half of what is left, mixed to the target weights."""
    return mixture.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=0.5)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids in an archive, read back."""
    return token_archive.archive_and_check(docs, token_archive.default_tokenizer())


STAGES = [
    ("toxicity", without_toxic_texts),
    ("near copies", without_near_copies),
    ("benchmark texts", without_benchmark_texts),
    ("source mix", with_target_mix),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder.  Each stage's result is
    written to the shared folder and read again by the next."""
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
