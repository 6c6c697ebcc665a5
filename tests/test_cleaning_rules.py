"""Number parsing and the ordered cleaning rules on small hand-made rows."""

import math

import pytest
from larder.functions.numbers import parse_number
from larder.operators import cleaning
from larder.schema import FEATURES

ROW_SCHEMA = "row_no bigint, code string, " + ", ".join(f"{f} double" for f in FEATURES)


def test_parse_number_grammar(spark):
    vals = ["1.5", " 1.5 ", "abc", "1,5", " ", "", None, "NaN", "-NaN", "Infinity", "-Infinity",
            "+Infinity", "1.234e+01", "-2", ".5", "1.", "<0.5", "n/a", "-", "traces", "1d", "0x1p3", "inf"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = dict((r["v"], r["x"]) for r in df.select("v", parse_number("v").alias("x")).collect())
    assert got["1.5"] == 1.5 and got[" 1.5 "] == 1.5 and got["1.234e+01"] == 12.34
    assert got["-2"] == -2.0 and got[".5"] == 0.5 and got["1."] == 1.0
    assert math.isnan(got["NaN"]) and math.isnan(got["-NaN"])
    assert got["Infinity"] == math.inf and got["+Infinity"] == math.inf and got["-Infinity"] == -math.inf
    for bad in ["abc", "1,5", " ", "", None, "<0.5", "n/a", "-", "traces", "1d", "0x1p3", "inf"]:
        assert got[bad] is None, bad


def test_parse_number_strict_fails_on_junk(spark):
    df = spark.createDataFrame([("1.5",), ("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_number("v", strict=True)).collect()
    ok = spark.createDataFrame([("1.5",), (None,)], "v string").select(parse_number("v", strict=True).alias("x"))
    assert sorted([r["x"] for r in ok.collect()], key=lambda x: (x is None, x)) == [1.5, None]


# Edge rows: (row_no, code, energy, fat, saturated, carbs, sugars, proteins, salt) and the step
# that drops each (None = kept). Leading zeros survive; a dirty first copy beats a clean later one.
NINES_64 = "9" * 64
NINES_65 = "9" * 65
EDGE_ROWS = [
    (1, "001", 100, 10, 2, 20, 5, 5, 1, None),
    (2, "001", 200, 10, 2, 20, 5, 5, 1, "duplicates"),
    (3, None, 100, 10, 2, 20, 5, 5, 1, "duplicates"),
    (4, NINES_65, 100, 10, 2, 20, 5, 5, 1, "duplicates"),
    (5, NINES_64, 100, 10, 2, 20, 5, 5, 1, None),
    (6, "006", 100, 10, 2, 20, 5, 5, None, "nulls"),
    (7, "007", float("nan"), 10, 2, 20, 5, 5, 1, "nulls"),
    (8, "008", 100, 10, 2, 20, 5, -1, 1, "negative"),
    (9, "009", 0, 0, 0, 0, 0, 0, 0, "zeros"),
    (10, "010", 0, 0, 0, 0, 0, 0, 1, None),
    (11, "011", 100, 10, 2, 20, 21, 5, 1, "sugar_gt_carbs"),
    (12, "012", 100, 10, 2, 20, 20, 5, 1, None),
    (13, "013", 100, 50, 2, 40, 5, 10, 1, None),
    (14, "014", 100, 50, 2, 40, 5, 10.25, 1, "macro_sum"),
    (15, "006", 100, 10, 2, 20, 5, 5, 1, "duplicates"),
    (16, "016", float("inf"), 10, 2, 20, 5, 5, 1, None),
    (17, "017", 100, 10, 20, 20, 5, 5, 1, None),
]


@pytest.fixture()
def edge(spark):
    rows = [tuple(float(x) if isinstance(x, int) and i >= 2 else x for i, x in enumerate(r[:9])) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, ROW_SCHEMA)


def test_edge_rows_funnel(edge):
    got = [r["rows"] for r in cleaning.funnel(cleaning.tag_steps(edge)).orderBy("position").collect()]
    assert got == [17, 13, 11, 10, 9, 8, 7]


def test_edge_rows_first_failing_step(edge):
    tagged = cleaning.quarantine(cleaning.tag_steps(edge)).collect()
    got = {r["row_no"]: r["step"] for r in tagged}
    want = {r[0]: r[9] for r in EDGE_ROWS if r[9] is not None}
    assert got == want


def test_clean_is_idempotent_and_keys_unique(edge):
    once = cleaning.clean(edge)
    twice = cleaning.clean(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    codes = [r["code"] for r in once.collect()]
    assert len(codes) == len(set(codes))
    assert sorted(r["row_no"] for r in once.collect()) == [1, 5, 10, 12, 13, 16, 17]


def test_clean_survives_repartitioning(edge):
    base = sorted(cleaning.clean(edge).collect())
    for n in (1, 3, 7):
        assert sorted(cleaning.clean(edge.repartition(n)).collect()) == base


def test_funnel_never_rises_on_real_rows(spark, sf):
    from larder.jobs.cleaning import cleaning_funnel

    rows = [r["rows"] for r in cleaning_funnel(spark, sf).orderBy("position").collect()]
    assert all(a >= b for a, b in zip(rows, rows[1:]))


def test_project_features_by_header_name(spark):
    # made-up raw export rows with raw header spellings and an extra text column
    df = spark.createDataFrame(
        [("0042", " 1.5 ", "1,5", "2", "3", "1", "4", "0.1", "x")],
        "code string, `energy-kcal_100g` string, fat_100g string, `saturated-fat_100g` string, "
        "carbohydrates_100g string, sugars_100g string, proteins_100g string, salt_100g string, brands string",
    )
    r = cleaning.project_features(df).first()
    assert r["code"] == "0042" and r["energy_kcal_100g"] == 1.5 and r["fat_100g"] is None
    assert r["saturated_fat_100g"] == 2.0 and r.asDict().keys() == {"code", *FEATURES}
    missing = cleaning.project_features(df.drop("salt_100g")).first()
    assert missing["salt_100g"] is None
