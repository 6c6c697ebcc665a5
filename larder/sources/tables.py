"""Reading input tables from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``; filters and projections applied later reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
