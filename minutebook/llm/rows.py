"""Running a function over the text column of a table, row order kept."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Takes a text column (nulls included), returns one array for each result.
TextWork = Callable[[pa.Array], list[pa.Array]]


def _mapped(frame: DataFrame, start: Callable[[], TextWork], results: str) -> DataFrame:
    """``c0, c1, ...`` (the columns of ``frame``) and ``results``: names that
    can't clash with each other whatever ``frame`` holds."""
    text = frame.columns.index("text")
    plain = frame.withColumn("text", F.col("text").cast("string")).toDF(
        *(f"c{i}" for i in range(len(frame.columns))))
    schema = T.StructType([*plain.schema.fields, *T._parse_datatype_string(results).fields])
    names = schema.fieldNames()

    def run(batches):
        work = start()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *work(batch.column(text))], names)

    return plain.mapInArrow(run, schema)


def add_results(documents: DataFrame, start: Callable[[], TextWork], results: str) -> DataFrame:
    """``doc_id``, ``text``, the other columns of ``documents`` as ``c2, c3,
    ...`` and ``results``, for a table that starts with these two columns."""
    return _mapped(documents, start, results).withColumnsRenamed({"c0": "doc_id", "c1": "text"})


def describe_texts(documents: DataFrame, start: Callable[[], TextWork], results: str) -> DataFrame:
    """``doc_id`` and ``results`` for every row.  ``start`` runs once in each
    task and returns the function for its batches."""
    out = _mapped(documents.select(F.col("doc_id").cast("long"), "text"), start, results)
    return out.withColumnRenamed("c0", "doc_id").drop("c1")


def filter_texts(documents: DataFrame, start: Callable[[], TextWork], results: str, condition: str) -> DataFrame:
    """The rows of ``documents``, all columns kept, whose ``results`` meet the
    SQL ``condition``.  Texts are not shuffled."""
    out = _mapped(documents, start, results).where(condition)
    return out.select(*(F.col(f"c{i}") for i in range(len(documents.columns)))).toDF(*documents.columns)
