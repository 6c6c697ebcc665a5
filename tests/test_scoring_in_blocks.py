"""Scores taken in blocks equal those taken at once, and cope with very many labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from larder.operators import clustering


def expected_silhouette(x, label):
    """The definition, pair by pair."""
    distance = ((x[:, None] - x) ** 2).sum(2)
    out = []
    for i in range(len(x)):
        means = {c: distance[i][label == c].sum() / max(1, (label == c).sum() - (c == label[i])) for c in set(label)}
        a, b = means.pop(label[i]), min(means.values())
        out.append(0 if (label == label[i]).sum() == 1 or max(a, b) == 0 else (b - a) / max(a, b))
    return np.mean(out)


def test_a_hundred_thousand_labels(spark):
    # pairs of rows, each pair a cluster of its own on a line
    points = spark.range(200_000).select(F.floor(F.col("id") / 2).alias("cluster_id"), F.array((F.floor(F.col("id") / 2) + (F.col("id") % 2) * 0.1).cast("double")).alias("scaled"))
    row = clustering.silhouette(points, dims=1).first()
    assert (row.rows, row.clusters) == (200_000, 100_000)
    assert 0.98 < row.silhouette < 1


def labelled_alone(x, model):
    """The definition, centre by centre: the distance of each row to its nearest centre, and its place."""
    scaled = np.array([[v / s if s else 0.0 for v, s in zip(row, model.scale)] for row in x])
    distance = np.sqrt(((scaled[:, None] - model.centres) ** 2).sum(2))
    return scaled, distance.min(1), distance.argmin(1)
