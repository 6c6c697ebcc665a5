"""Scaler, K-Means, assignment and silhouette on small hand-made points."""

import pytest
from pyspark.sql import functions as F

from larder.errors import InvalidInput
from larder.operators import clustering as C


def points(spark, rows):
    return spark.createDataFrame(rows, "cluster_id int, scaled array<double>")


def test_scaler_sample_deviation_and_zero_divisor(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stds = C.fit_scaler(df, ["a", "b"])
    assert stds == [1.0, 0.0]
    got = [r["scaled"] for r in C.scale(df, stds, ["a", "b"]).orderBy("a").collect()]
    assert got == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]
    one = spark.createDataFrame([(4.0, 1.0)], "a double, b double")
    assert C.fit_scaler(one, ["a", "b"]) == [0.0, 0.0]


@pytest.mark.parametrize(
    "rows,want",
    [
        ([(0, [0.0]), (0, [2.0]), (1, [10.0]), (1, [12.0])], 0.959216),
        ([(0, [0.0]), (0, [2.0]), (1, [10.0])], 0.6325),
        ([(0, [1.0]), (0, [1.0]), (1, [1.0]), (1, [1.0])], 0.0),
    ],
)
def test_silhouette_small_cases(spark, rows, want):
    n, k, s = C.silhouette_value(points(spark, rows))
    assert n == len(rows) and k == 2 and s == pytest.approx(want, abs=1e-4)


def test_silhouette_one_cluster_is_an_error(spark):
    with pytest.raises(InvalidInput):
        C.silhouette_value(points(spark, [(0, [0.0]), (0, [1.0])]))


def test_grouped_silhouette_matches_single(spark):
    rows = [(0, [0.0, 1.0]), (0, [2.0, 1.0]), (1, [10.0, 0.0]), (1, [12.0, 3.0]), (2, [5.0, 5.0])]
    single = C.silhouette_value(points(spark, rows))[2]
    df = points(spark, rows)
    grouped = C.silhouette(df.withColumn("g", F.lit(7)).unionByName(df.withColumn("g", F.lit(8))), group=["g"])
    assert [round(r["silhouette"], 9) for r in grouped.orderBy("g").collect()] == [round(single, 9)] * 2


def test_kmeans_with_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([([0.0],), ([0.0],), ([2.0],), ([2.0],)], "scaled array<double>")
    centres = C.fit_kmeans(df, 5)
    assert centres == [[0.0], [2.0]]


def test_kmeans_recovers_separated_groups_with_canonical_ids(spark):
    # made-up groups far apart: canonical ids follow the lexicographic order of the centres
    rows = [([10.0 + 0.01 * i, 0.0],) for i in range(20)] + [([0.0 + 0.01 * i, 5.0],) for i in range(20)]
    rows += [([5.0, -3.0 + 0.01 * i],) for i in range(20)]
    df = spark.createDataFrame(rows, "scaled array<double>")
    centres = C.fit_kmeans(df, 3)
    assert centres == sorted(centres)
    labelled = C.assign(df, centres).collect()
    by_first = {}
    for r in labelled:
        by_first.setdefault(round(r["scaled"][0] // 5), set()).add(r["cluster_id"])
    assert by_first == {0: {0}, 1: {1}, 2: {2}}


def test_nearest_centre_ties_go_to_lowest_slot(spark):
    df = spark.createDataFrame([([1.0],)], "scaled array<double>")
    got = C.assign(df, [[0.0], [2.0]]).first()["cluster_id"]
    assert got == 0


def test_best_k_prefers_smaller_k_on_ties():
    assert C.best_k([(2, 0.5), (3, 0.7), (4, 0.7)]) == (3, 0.7)
    with pytest.raises(InvalidInput):
        C.best_k([(2, None)])
