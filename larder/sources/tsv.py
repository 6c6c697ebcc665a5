"""Raw tab-separated exports read with Spark's CSV reader.

Every column is read as a string (no inference); the header names the columns, a short line is
padded with nulls and surplus fields are dropped (permissive mode), empty fields are null, and a
field opened with a double quote runs to the closing quote. Reader options pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_position() -> Column:
    """Where a row stands in a folder of text files: its file, the start of its block, and its place
    among the rows that one task reads. Orders rows by file path and then as written, in whatever order
    Spark reads the files."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )


def read_tsv(spark: SparkSession, path: str, row_order: str | None = "row_no", **options) -> DataFrame:
    """Read tab-separated text with a header, all columns as strings.

    With ``row_order`` a column of that name holds each row's ``file_position``, which is unique and
    rises in file order; cleaning uses it to keep the earliest copy of a key.
    """
    opts = {"sep": "\t", "header": "true", "mode": "PERMISSIVE", "inferSchema": "false"}
    opts.update({k: str(v) for k, v in options.items()})
    df = spark.read.options(**opts).csv(path)
    if row_order:
        df = df.withColumn(row_order, file_position())
    return df
