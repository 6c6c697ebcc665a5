"""Laws of the jobs whose output depends on a fit: sizes, centres, labels and scores."""

import pytest
from pyspark.sql import functions as F
from larder.operators import clustering as C
from larder.operators.predictions import complete_rows
from larder.sources.tables import read_table


def scaled_rows(spark, root):
    rows = complete_rows(read_table(spark, root, "feature_rows"))
    return C.scale(rows, C.fit_scaler(rows))


def test_sweep_scores_match_the_dataframe_silhouette(spark, sf):
    scaled = scaled_rows(spark, sf).select("scaled")
    scores, models = C.sweep_k(scaled, 2, 6)
    for kk, score in scores:
        labelled = C.assign(scaled, models[kk], out="label")
        assert C.silhouette_value(labelled, label="label")[2] == pytest.approx(score, abs=1e-9)
