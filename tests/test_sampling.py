"""Exact hash samples, Bernoulli samples, the budget and row numbering."""

import hashlib
import math

import pytest

from larder.errors import InvalidInput
from larder.operators import sampling


@pytest.fixture()
def codes(spark):
    # made-up product codes with leading zeros, spaces and mixed case
    vals = [f"{i:013d}" for i in range(2000)] + [" 1", "A1", "a1", "0 1", "ü7"]
    return spark.createDataFrame([(c, float(i)) for i, c in enumerate(vals)], "code string, v double")


def brute_hash(codes_list, n, seed=42):
    keyed = sorted(codes_list, key=lambda c: (hashlib.md5(f"{seed}:{c}".encode()).hexdigest(), c.encode()))
    return keyed[:n]


@pytest.mark.parametrize("n", [1, 7, 100, 1999, 2005, 5000])
def test_hash_sample_is_exact(codes, n):
    got = sorted(r["code"] for r in sampling.hash_sample(codes, n).collect())
    want = sorted(brute_hash([r["code"] for r in codes.collect()], n))
    assert got == want and len(got) == min(n, 2005)


def test_hash_sample_ignores_partitioning(codes):
    base = sorted(r["code"] for r in sampling.hash_sample(codes, 333).collect())
    for p in (1, 5, 13):
        assert sorted(r["code"] for r in sampling.hash_sample(codes.repartition(p), 333).collect()) == base


def test_hash_sample_rejects_non_positive(codes):
    with pytest.raises(InvalidInput):
        sampling.hash_sample(codes, 0)


def test_bernoulli_sample_bounds_and_repeatability(codes):
    rows = codes.count()
    for n in (10, 300, 1500, 5000):
        got = sampling.bernoulli_sample(codes, n).collect()
        f = min(1.0, 1.1 * n / rows)
        low = min(n, f * rows - 4 * math.sqrt(f * (1 - f) * rows))
        assert low <= len(got) <= n
        assert len({r["code"] for r in got}) == len(got)
        again = sampling.bernoulli_sample(codes.repartition(3), n).collect()
        assert sorted(got) == sorted(again)


def test_budget_ties_go_to_the_earliest_cap(spark):
    df = spark.range(10).withColumnRenamed("id", "x")
    r = sampling.sample_budget(df, max_rows=10).first()
    assert (r["total_rows"], r["target_rows"], r["limited_by"]) == (10, 10, "all_rows")
    r = sampling.sample_budget(df, max_rows=4, cpu_rows=6, memory_rows=4).first()
    assert (r["target_rows"], r["limited_by"]) == (4, "memory")
    r = sampling.sample_budget(df, max_rows=3).first()
    assert (r["target_rows"], r["limited_by"]) == (3, "max_rows")
    with pytest.raises(InvalidInput):
        sampling.sample_budget(df, max_rows=0)


@pytest.mark.parametrize("n", [3, 250, 1999])
def test_refined_cut_gives_the_same_exact_sample(codes, n):
    h = sampling.hash_key()
    prefixes = [sampling.F.substring(h, 1, 1), sampling.F.substring(h, 1, 2), sampling.F.substring(h, 1, 8)]
    got = sorted(r["code"] for r in sampling.smallest_n(codes, n, prefixes, [h, sampling.F.col("code")], max_edge=5).collect())
    assert got == sorted(brute_hash([r["code"] for r in codes.collect()], n))
