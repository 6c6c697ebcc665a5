"""Pipeline stages and operators on rows with repeated and missing ids and awkward column names.

All texts, credentials included, are made up for the tests.
"""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm.decontamination import decontaminate
from larder.llm.rows import change_rows, drop_rows, text_key
from larder.llm.secrets import redact_secrets

NAMES = "doc_id long, text string, source string, row string, id string, _id string, _key string, _live string, _cut string, listed string, `a.b` string, place string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "s", *"xxxxxxxxx") for i, t in rows], NAMES)


def left(df):
    assert df.columns == [f.split()[0].strip("`") for f in NAMES.split(", ")]
    return Counter((r.doc_id, r.text) for r in df.select("doc_id", "text").collect())


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 7))) for _ in range(n))


ROWS = [(1, "a"), (1, "b"), (1, "b"), (None, "a"), (None, "c"), (2, None), (2, ""), (None, None)]


@pytest.mark.parametrize("gone", [[(1, "b")], [(None, "a"), (2, None)], [(None, None), (1, "a"), (1, "a")], [], [(9, "z")]])
def test_only_listed_rows_go(spark, gone):
    listed = spark.createDataFrame(gone, "doc_id long, text string").select("doc_id", text_key().alias("text_key"))
    assert left(drop_rows(table(spark, ROWS), listed)) == Counter(r for r in ROWS if r not in gone)


def test_a_full_bitmap_changes_nothing_else(spark, monkeypatch):
    monkeypatch.setattr("larder.llm.rows.BITMAP_BITS", 2)  # every row meets the exact list
    rows = [(i, str(i)) for i in range(50)]
    listed = spark.createDataFrame(rows[:20], "doc_id long, text string").select("doc_id", text_key().alias("text_key"))
    changed = change_rows(table(spark, rows), listed, lambda r: r.select(F.col("row").withField("text", F.when(F.col("listed"), "x").otherwise(F.col("row.text"))).alias("row")))
    assert left(changed) == Counter([(i, "x") for i in range(20)] + rows[20:])


def test_contaminated_texts_go_one_by_one(spark):
    item, clean = prose(1, 30), prose(2, 40)
    rows = [(1, item), (1, clean), (None, item), (None, clean), (3, clean + " " + item)]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert left(decontaminate(table(spark, rows), bench)) == Counter([(1, clean), (None, clean)])
    assert left(decontaminate(table(spark, rows), bench, "spans")) == Counter([(1, ""), (1, clean), (None, ""), (None, clean), (3, clean + " ")])


def test_credentials_are_hidden_whatever_the_columns(spark):
    secret = "token = Zx9kQ2mW7pLr4TnB8vYc"
    rows = [(1, f"first {secret}."), (1, "plain"), (None, f"{secret} end"), (None, None)]
    found = left(redact_secrets(table(spark, rows)))
    assert found[(1, "plain")] == found[(None, None)] == 1 and not any("Zx9k" in (t or "") for _, t in found)


def test_poor_text_goes_by_itself(spark, tmp_path):
    good = [prose(i, 120).capitalize().replace(" a", ". A") + "." for i in range(60)]
    poor = ["$$ ## " * 40 + f"{i} {i} {i} " * 30 for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = list(enumerate(good + poor)) + [(5, poor[1]), (70, good[2]), (None, poor[3]), (None, good[4])]
    kept = left(corpus_pipeline.keep_good_text(spark, table(spark, rows), str(tmp_path)))
    assert kept == Counter((i, t) for i, t in rows if t in good)


def test_stages_take_a_table_without_rows(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf).count() == 0
