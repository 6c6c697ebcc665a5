"""Exact search over many blocks against all inner products."""

import numpy as np
import pytest

from larder.llm import topk_search
from larder.llm.topk_search import top_k


@pytest.mark.parametrize("blocks", [(8192, 8192, 512), (7, 30, 3), (20, 9, 20)])
def test_blocks_match_all_products(spark, monkeypatch, blocks):
    for name, rows in zip(("QUERY_BLOCK", "CANDIDATE_BLOCK", "SCORED_TOGETHER"), blocks):
        monkeypatch.setattr(topk_search, name, rows)
    rng = np.random.default_rng(4)
    weights = rng.integers(-3, 4, (150, 6)) * (rng.random((150, 6)) < 0.6)
    weights[:40] = weights[0]  # ties
    vectors = [(i * 3, w.tolist()) for i, w in enumerate(weights)]
    # repeated rows, and one id with two vectors, of which the first in order counts
    table = spark.createDataFrame([*vectors, *vectors[:9], (vectors[-1][0], [9] * 6)], "vec_id long, weights array<long>")
    expected = []
    for i in range(0, 150, 4):
        best = sorted((-int(weights[i] @ w), j) for (j, _), w in zip(vectors, weights) if j != 3 * i)[:5]
        expected += [(3 * i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    found = top_k(table.where("vec_id % 12 = 0"), table)
    assert sorted(map(tuple, found.collect())) == expected


def test_few_candidates(spark):
    one = spark.createDataFrame([(1, [2])], "vec_id long, weights array<long>")
    assert top_k(one, one).isEmpty()
    assert top_k(one, one.limit(0)).isEmpty() and top_k(one.limit(0), one).isEmpty()
    two = one.union(spark.createDataFrame([(2, [3, 4])], one.schema))
    assert [tuple(r) for r in top_k(one, two).collect()] == [(1, 1, 2, 6)]
