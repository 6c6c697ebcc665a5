"""Property tests: the number grammar against a plain-Python statement of it, and cleaning laws
on generated rows."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.functions.numbers import parse_number
from larder.operators import cleaning
from larder.schema import FEATURES

# a decimal with optional sign, fraction and exponent, or NaN or Infinity with an optional sign
NUMBER = r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)"
PIECES = ["0", "1", "9", "42", ".", "e", "E", "+", "-", " ", ",", "NaN", "Infinity", "inf", "x", "d", "\t", "<"]


def expected(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(NUMBER, t, re.ASCII):
        return None
    return float(t)


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=6).map("".join), min_size=40, max_size=40))
def test_parse_number_matches_the_grammar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r["i"]: r["x"] for r in df.select("i", parse_number("v").alias("x")).collect()}
    for i, t in enumerate(texts):
        assert same(got[i], expected(t)), (t, got[i], expected(t))


ROW = st.tuples(
    st.sampled_from(["001", "002", "003", None, "9" * 65, " 001"]),
    *[st.one_of(st.none(), st.sampled_from([0.0, 1.0, 5.0, 40.0, 60.0, -1.0, float("nan"), float("inf")]))
      for _ in FEATURES],
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=30))
def test_cleaning_laws(spark, rows):
    schema = "row_no bigint, code string, " + ", ".join(f"{f} double" for f in FEATURES)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    once = cleaning.clean(df)
    counts = [r["rows"] for r in cleaning.funnel_rows(cleaning.typed_funnel_counts(df)).orderBy("position").collect()]
    assert counts[0] == len(rows) and all(a >= b for a, b in zip(counts, counts[1:]))
    kept = sorted(once.collect())
    assert counts[-1] == len(kept)
    assert sorted(cleaning.clean(once).collect()) == kept
    assert sorted(cleaning.clean(df.repartition(3)).collect()) == kept
    tagged = cleaning.tag_steps(df)
    assert tagged.filter("fail_pos = 7").count() == len(kept)
