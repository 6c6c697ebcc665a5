"""Error paths of the jobs, and a key that holds a third of all rows."""

import pytest
from pyspark.sql import functions as F
from larder.jobs import cleaning as c
from larder.jobs import predictions as p
from larder.operators import cleaning
from larder.schema import FEATURES


def test_strict_cast_fails_on_junk(spark, sf):
    with pytest.raises(Exception):
        c.cast_dump_columns(spark, sf, strict=True).collect()


def test_first_n_features_is_ordered_and_bounded(spark, sf):
    got = [row["product_id"] for row in p.first_n_features(spark, sf, n=25).collect()]
    assert got == sorted(got) and len(got) == 25


def test_hot_key_dedup_keeps_the_earliest_row(spark):
    # made-up export where one in-store code holds a third of all rows
    n = 3000
    rows = [(i, "2000000000008" if i % 3 == 0 else f"{i:013d}", *[float(i % 7 + 1)] * 7) for i in range(n)]
    df = spark.createDataFrame(rows, "row_no bigint, code string, " + ", ".join(f"{f} double" for f in FEATURES))
    out = cleaning.dedup_typed(df.repartition(16))
    assert out.count() == n - n // 3 + 1
    hot = out.filter(F.col("code") == "2000000000008").first()
    assert hot["row_no"] == 0 and hot["energy_kcal_100g"] == 1.0
    tagged = cleaning.tag_steps(df.repartition(16))
    assert tagged.filter(F.col("fail_pos") == 1).count() == n // 3 - 1
