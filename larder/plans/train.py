"""Train: stored features -> scaled vectors -> K-Means for each k -> best silhouette -> saved
model, predictions and run record.

Order of writes: the run is registered first; the model and the predictions are written before
the SUCCESS event, so a reader that trusts SUCCESS never finds a half-written run. Any error
records FAILED with its message and is raised again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.errors import InvalidInput
from larder.operators import clustering as C
from larder.operators.models import model_frame, read_spark_models, save_model
from larder.operators.predictions import complete_rows
from larder.plans.runlog import finish_run, start_run
from larder.schema import DEFAULT_K_MAX, DEFAULT_K_MIN, DEFAULT_SEED, FEATURES
from larder.sources.store import Store


def one_per_code(labelled: DataFrame) -> DataFrame:
    """One prediction per code (the row with the lowest product_id), as the predictions table
    is keyed on (run_id, code). Pre-aggregated per code."""
    first = F.min_by(F.col("cluster_id"), F.col("product_id"))
    return labelled.groupBy("code").agg(first.alias("cluster_id"))


def train(
    store: Store,
    k_min: int = DEFAULT_K_MIN,
    k_max: int = DEFAULT_K_MAX,
    seed: int = DEFAULT_SEED,
    models_root: str | None = None,
    scaler_path: str = "models/scaler",
) -> tuple[int, DataFrame]:
    """Fit, select, save and record a model; returns the run id and the labelled rows
    (product_id, code, cluster_id, best_k, silhouette)."""
    spark = store.spark
    run_id = start_run(store, "train", {"k_min": k_min, "k_max": k_max}, scaler_path)
    try:
        if k_min < 2 or k_max <= k_min:
            raise InvalidInput(f"empty or invalid k range [{k_min}, {k_max})")
        rows = complete_rows(store.read("feature_rows")).select("product_id", "code", *FEATURES)
        stds = C.fit_scaler(rows)
        scaled = C.scale(rows, stds).select("product_id", "code", "scaled")
        scaled = store.stage(f"scaled/run_{run_id}", scaled)
        rows_in = scaled.count()
        if rows_in == 0:
            raise InvalidInput("the feature table has no complete row")

        scores, models = C.sweep_k(scaled, k_min, k_max, seed=seed)
        k, sil = C.best_k(scores)
        centres = models[k]

        model_path = f"{models_root or store.path('models')}/run_{run_id}"
        save_model(spark, run_id, stds, centres, model_path)
        store.append("fitted_models", model_frame(spark, run_id, stds, centres), partition_by="run_id")

        labelled = C.assign(scaled, centres).select("product_id", "code", "cluster_id")
        labelled = store.stage(f"train_output/run_{run_id}", labelled)
        preds = one_per_code(labelled).select(F.lit(run_id).cast("bigint").alias("run_id"), "code", "cluster_id")
        store.append("predictions", preds, partition_by="run_id")

        params = {
            "k_min": k_min,
            "k_max": k_max,
            "features": list(FEATURES),
            "silhouette_by_k": [{"k": kk, "silhouette": s} for kk, s in scores],
            "model_path": model_path,
        }
        finish_run(store, run_id, "SUCCESS", rows_in=rows_in, best_k=k, best_silhouette=sil,
                   params=params, scaler_path=model_path)
    except Exception as e:
        finish_run(store, run_id, "FAILED", error_message=f"{type(e).__name__}: {e}")
        raise
    return run_id, labelled.select(
        "product_id", "code", "cluster_id", F.lit(k).alias("best_k"), F.lit(float(sil)).alias("silhouette")
    )


def adopt_spark_models(store: Store, scaler_path: str, clustering_path: str) -> int:
    """Take over a scaler and a clustering that another Spark program saved, trained on the features
    in vector order: they are recorded as a successful train run, whose id ``predict`` can score with."""
    scale, centres = read_spark_models(scaler_path, clustering_path)
    if len(scale) != len(FEATURES) or len(centres[0]) != len(FEATURES):
        raise InvalidInput(f"the models need {len(FEATURES)} features")
    run_id = start_run(store, "train", None, scaler_path)
    store.append("fitted_models", model_frame(store.spark, run_id, scale, centres), partition_by="run_id")
    params = {"features": list(FEATURES), "model_path": clustering_path}
    finish_run(store, run_id, "SUCCESS", best_k=len(centres), params=params)
    return run_id
