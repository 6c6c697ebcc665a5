"""JSON rows and the JDBC round trip."""

import json
import math

from pyspark.sql import functions as F
from larder.jobs.predictions import features_json_rows
from larder.sources.json_rows import from_json_rows, to_json_rows
from larder.sources.tables import read_table


def test_json_rows_explicit_nulls_and_non_finite(spark):
    # made-up rows with a null, NaN and infinity and non-ASCII text
    df = spark.createDataFrame([(1, "café \"x\"", None, float("nan")), (2, "b", float("inf"), 1.5)],
                               "id bigint, code string, a double, b double")
    got = {r["id"]: json.loads(r["json"]) for r in to_json_rows(df).collect()}
    assert got[1] == {"id": 1, "code": "café \"x\"", "a": None, "b": None}
    assert got[2] == {"id": 2, "code": "b", "a": None, "b": 1.5}
    back = from_json_rows(to_json_rows(df).select("json"), features=["a", "b"]).collect()
    assert {r["code"] for r in back} == {"café \"x\"", "b"} and all(r["valid"] for r in back)


def test_features_json_rows_parse_back_to_the_table(spark, odd):
    out = {r["product_id"]: json.loads(r["json"]) for r in features_json_rows(spark, odd).collect()}
    table = read_table(spark, odd, "feature_rows").collect()
    assert len(out) == len(table)
    for r in table:
        obj = out[r["product_id"]]
        assert list(obj) == list(r.asDict())
        for k, v in r.asDict().items():
            if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
                assert obj[k] is None
            else:
                assert obj[k] == v
