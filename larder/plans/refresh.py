"""Refresh: a new product export becomes the stored feature table, a new model and its labels."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.predict import predict
from larder.plans.preprocess import preprocess
from larder.plans.train import train
from larder.schema import DEFAULT_SEED, FEATURES
from larder.sources.store import Store


def refresh(raw: DataFrame, store: Store, output: str, k_min: int = 2, k_max: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Clean ``raw``, replace the feature table with every clean product, train on it, score it with
    the saved model and export the labelled products to ``output``, replacing an earlier export.

    Returns the export with ``silhouette``, the score of the chosen clustering. Each step stores its
    result before the next begins. An error leaves the earlier export as it is; the run it happened
    in is recorded as FAILED.
    """
    preprocess(raw, store, max_rows=sys.maxsize, seed=seed)
    run_id, labelled = train(store, k_min=k_min, k_max=k_max, seed=seed)
    silhouette = labelled.select("silhouette").first()[0]
    exported = predict(store, output, train_run_id=run_id)
    return exported.select("code", "cluster_id", *FEATURES, F.lit(silhouette).alias("silhouette"))
