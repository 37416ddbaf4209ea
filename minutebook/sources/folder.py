"""Reading the Parquet tables of one folder (one file or directory per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` as a DataFrame; filters and projections
    applied later are pushed into the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
