"""Nearest neighbours against all pairs."""

import numpy as np
import pytest

from larder.jobs.similar import similar_products
from larder.operators import neighbours
from larder.operators.clustering import fit_scaler
from larder.operators.neighbours import nearest_rows
from larder.operators.predictions import complete_rows
from larder.schema import FEATURES
from larder.sources.tables import read_table


def check(found, ids, x, k):
    """Every row has its k least distances, each by a different other row that really lies there."""
    distance = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    place = {i: n for n, i in enumerate(ids)}
    np.fill_diagonal(distance, np.inf)
    least = np.sort(distance, 1)[:, :k]
    rows = {i: [] for i in ids}
    for r in sorted(found.collect()):
        rows[r[0]].append(r)
    for i, listed in rows.items():
        assert [r.position for r in listed] == list(range(1, min(k, len(ids) - 1) + 1))
        assert len({r.neighbour_id for r in listed} - {i}) == len(listed)
        assert [r.distance for r in listed] == pytest.approx(least[place[i]][: len(listed)], abs=1e-9)
        assert [distance[place[i], place[r.neighbour_id]] for r in listed] == pytest.approx([r.distance for r in listed], abs=1e-9)


@pytest.mark.parametrize(("n", "cell"), [(400, 5), (400, 1000), (4, 2), (1, 1), (0, 1)])
def test_neighbours_match_all_pairs(spark, monkeypatch, n, cell):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell)
    rng = np.random.default_rng(n)
    x = np.round(rng.normal(0, 1, (n, 3)) * rng.choice([0.1, 1, 30], (n, 1)), 1)
    x[: n // 3] = [1, 2, 3]  # a third of all rows are equal
    ids = [int(i) * 7 - 50 + 60 for i in range(n)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "product_id long, scaled array<double>")
    check(nearest_rows(rows, 5), ids, x, 5)


def test_similar_products_match_all_pairs(spark, sf, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 50)
    stored = complete_rows(read_table(spark, sf, "feature_rows"))
    rows = stored.select("product_id", *FEATURES).toPandas()
    check(similar_products(spark, sf), rows.product_id.tolist(), rows[FEATURES].to_numpy() / np.array(fit_scaler(stored)), 5)
