"""Intermediate results in the folder that driver and executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from minutebook.session import new_run_dir, share_library
from minutebook.sources.folder import read_table
from minutebook.sources.fs import delete

#: Folders written by this process, by the table that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``, for jobs that run Python in tasks."""
    share_library(spark)
    return read_table(spark, folder, name)


def keep(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared folder and read it
    back: the result has no lineage, so a lost executor costs no earlier step,
    and its size is known to the planner."""
    spark = frame.sparkSession
    path = new_run_dir(spark, label)
    frame.write.parquet(path)
    out = spark.read.schema(frame.schema).parquet(path)
    _written[out] = path
    return out


def discard(*frames: DataFrame) -> None:
    """Remove what :func:`keep` wrote for ``frames``, once nothing reads it."""
    for frame in frames:
        delete(frame.sparkSession, _written.pop(frame))
