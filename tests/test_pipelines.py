"""Preprocess, train and predict chained on a small store, and their failure paths."""

import json

import pytest
from pyspark.sql import functions as F

from larder.errors import NotFound
from larder.operators.runs import current_runs
from larder.plans.train import train
from larder.schema import FEATURES
from larder.session import fresh_dir

# made-up nutrition profiles of three product groups (oil-like, bread-like, drink-like)
GROUPS = [
    (880.0, 99.0, 14.0, 0.0, 0.0, 0.0, 0.0),
    (250.0, 3.0, 0.5, 48.0, 4.0, 9.0, 1.2),
    (40.0, 0.0, 0.0, 10.0, 10.0, 0.0, 0.01),
]


def raw_export(spark, n=60):
    rows = []
    for i in range(n):
        g = GROUPS[i % 3]
        vals = [f"{v + (i % 5) * 0.01:.4f}" for v in g]
        rows.append((i, f"{i:013d}", *vals))
    rows.append((n, f"{0:013d}", *["1"] * 7))  # a later copy of code 0
    rows.append((n + 1, "bad", "abc", "1", "1", "1", "1", "1", "1"))
    rows.append((n + 2, "inf", "Infinity", "1", "1", "2", "1", "1", "1"))
    return spark.createDataFrame(rows, "row_no bigint, code string, " + ", ".join(f"{f} string" for f in FEATURES))


def test_export_writes_rows_and_cluster_sizes(spark, sf):
    from larder.jobs.predictions import export_run_predictions

    target = fresh_dir(spark, "export")
    out = export_run_predictions(spark, sf, target=target)
    sizes = spark.read.parquet(f"{target}_cluster_sizes").orderBy("cluster_id").collect()
    assert sum(r["products"] for r in sizes) == out.count()
    want = {r["cluster_id"]: r["n"] for r in out.groupBy("cluster_id").agg(F.count("*").alias("n")).collect()}
    assert {r["cluster_id"]: r["products"] for r in sizes} == want


def test_export_of_unknown_run_is_an_error(spark, sf):
    from larder.jobs.predictions import export_run_predictions

    with pytest.raises(NotFound):
        export_run_predictions(spark, sf, run_id=-1)
