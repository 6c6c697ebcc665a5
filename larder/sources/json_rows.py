"""JSON rows for interchange with other services: one JSON object per row.

Writing keeps every key (nulls explicit) and writes non-finite doubles as null, since JSON has no
NaN or infinity. Reading applies a typed row schema and reports rows missing a required field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from larder.schema import FEATURES


def to_json_rows(df: DataFrame) -> DataFrame:
    """``df`` plus a ``json`` column holding each row as a JSON object with explicit nulls."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None)).otherwise(c)
        fields.append(c.alias(f.name))
    return df.withColumn("json", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def from_json_rows(df: DataFrame, features=FEATURES, with_cluster: bool = False, col: str = "json") -> DataFrame:
    """Typed rows from a column of JSON objects: ``code``, optional ``cluster_id`` and nullable
    double features; ``valid`` is false when a required field is missing."""
    ddl = ", ".join(["code string"] + (["cluster_id int"] if with_cluster else []) + [f"{f} double" for f in features])
    parsed = df.select(F.from_json(F.col(col), ddl).alias("r")).select("r.*")
    valid = F.col("code").isNotNull()
    if with_cluster:
        valid = valid & F.col("cluster_id").isNotNull()
    return parsed.withColumn("valid", valid)
