"""Access to tables stored as one Parquet file or folder per table under a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_given(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
