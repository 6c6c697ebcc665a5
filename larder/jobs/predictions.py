"""Jobs over stored predictions, incoming prediction batches and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import InvalidInput
from larder.functions.json import json_int_field
from larder.jobs.runs import CURRENT_RUNS_CTE, PARAMS_OK, _int_field
from larder.jobs.sqlparts import COMPLETE_STORED, FEATURE_COLS
from larder.operators import predictions as P
from larder.operators.joins import broadcast_if_small
from larder.operators import runs as R
from larder.schema import FEATURES
from larder.session import fresh_dir
from larder.sources.folders import path_exists, replace_folder
from larder.sources.store import Store
from larder.sources.tables import read_table

_VALID_START = (
    f"status = 'RUNNING' AND command IN ('train', 'predict') AND scaler_path IS NOT NULL AND {PARAMS_OK}"
)


def predictions_with_features(spark: SparkSession, root: str) -> DataFrame:
    """Every run's predictions joined to the current feature table on exact code."""
    preds = read_table(spark, root, "predictions")
    feats = read_table(spark, root, "feature_rows")
    return P.with_features(preds, feats).select("run_id", "product_id", "code", "cluster_id", *FEATURES)


PREDICTIONS_WITH_FEATURES_SQL = (
    f"SELECT p.run_id, f.product_id, p.code, p.cluster_id, {FEATURE_COLS} "
    "FROM predictions p JOIN feature_rows f ON p.code = f.code"
)


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Products per (run, cluster) over predictions that still match a stored product."""
    joined = P.with_features(read_table(spark, root, "predictions"), read_table(spark, root, "feature_rows").select("code"))
    return joined.groupBy("run_id", "cluster_id").agg(F.count("*").alias("products"))


CLUSTER_SIZES_SQL = (
    "SELECT p.run_id, p.cluster_id, count(*)::BIGINT AS products FROM predictions p "
    "JOIN feature_rows f ON p.code = f.code GROUP BY ALL"
)


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean stored nutrition of each run's clusters."""
    joined = P.with_features(read_table(spark, root, "predictions"), read_table(spark, root, "feature_rows"))
    return joined.groupBy("run_id", "cluster_id").agg(
        F.count("*").alias("products"), *[F.avg(f).alias(f"mean_{f}") for f in FEATURES]
    )


CLUSTER_PROFILES_SQL = (
    "SELECT p.run_id, p.cluster_id, count(*)::BIGINT AS products, "
    + ", ".join(f"avg({f}) AS mean_{f}" for f in FEATURES)
    + " FROM predictions p JOIN feature_rows f ON p.code = f.code GROUP BY ALL"
)


def prediction_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run: stored predictions, how many still match a stored code, and how many went stale."""
    preds = read_table(spark, root, "predictions")
    codes = read_table(spark, root, "feature_rows").select("code").distinct().withColumn("_m", F.lit(1))
    return (
        preds.join(codes, "code", "left")
        .groupBy("run_id")
        .agg(F.count("*").alias("predicted"), F.count("_m").alias("matched"))
        .withColumn("stale", F.col("predicted") - F.col("matched"))
    )


PREDICTION_COVERAGE_SQL = (
    "SELECT run_id, count(*)::BIGINT AS predicted, "
    "count(*) FILTER (WHERE code IN (SELECT code FROM feature_rows))::BIGINT AS matched, "
    "(predicted - matched)::BIGINT AS stale FROM predictions GROUP BY run_id"
)


def unscored_products(spark: SparkSession, root: str) -> DataFrame:
    """Stored products no run has ever labelled."""
    feats = read_table(spark, root, "feature_rows").select("product_id", "code")
    return feats.join(read_table(spark, root, "predictions").select("code"), "code", "left_anti").select(
        "product_id", "code"
    )


UNSCORED_PRODUCTS_SQL = (
    "SELECT product_id, code FROM feature_rows WHERE code NOT IN (SELECT code FROM predictions)"
)


def run_label_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """For each predict run and the train run whose model it used: products per label pair."""
    events = read_table(spark, root, "run_events")
    links = (
        events.filter((F.col("status") == "RUNNING") & (F.col("command") == "predict"))
        .filter(F.coalesce(F.col("params").rlike(r"^\s*\{"), F.lit(False)))
        .select(F.col("run_id").alias("predict_run_id"), json_int_field("params", "train_run_id").alias("train_run_id"))
        .filter(F.col("train_run_id").isNotNull())
        .distinct()
    )
    preds = read_table(spark, root, "predictions")
    p = preds.select(F.col("run_id").alias("predict_run_id"), "code", F.col("cluster_id").alias("predict_cluster"))
    t = preds.select(F.col("run_id").alias("train_run_id"), "code", F.col("cluster_id").alias("train_cluster"))
    # labels of runs that no predict run used never reach the join
    t = t.join(broadcast_if_small(links.select("train_run_id").distinct()), "train_run_id", "left_semi")
    return (
        p.join(broadcast_if_small(links), "predict_run_id", "inner")
        .join(t, ["train_run_id", "code"], "inner")
        .groupBy("predict_run_id", "train_run_id", "train_cluster", "predict_cluster")
        .agg(F.count("*").alias("products"))
    )


RUN_LABEL_CROSSTAB_SQL = f"""
WITH l AS (SELECT DISTINCT run_id AS predict_run_id, {_int_field('params', 'train_run_id')} AS train_run_id
           FROM run_events WHERE status = 'RUNNING' AND command = 'predict' AND json_valid(params)
           AND json_type(params) = 'OBJECT')
SELECT l.predict_run_id, l.train_run_id, t.cluster_id AS train_cluster, p.cluster_id AS predict_cluster,
  count(*)::BIGINT AS products
FROM l JOIN predictions p ON p.run_id = l.predict_run_id
JOIN predictions t ON t.run_id = l.train_run_id AND t.code = p.code
WHERE l.train_run_id IS NOT NULL GROUP BY ALL
"""


def unknown_run_batches(spark: SparkSession, root: str) -> DataFrame:
    """Prediction batches naming a run that was never registered."""
    reg = R.registered_runs(read_table(spark, root, "run_events"))
    return read_table(spark, root, "prediction_batches").join(reg, "run_id", "left_anti").select("batch_id", "run_id")


UNKNOWN_RUN_BATCHES_SQL = (
    f"SELECT batch_id, run_id FROM prediction_batches WHERE run_id NOT IN "
    f"(SELECT run_id FROM run_events WHERE {_VALID_START})"
)


def already_saved_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs named by incoming batches that already have stored predictions."""
    b = read_table(spark, root, "prediction_batches").groupBy("run_id").agg(F.count("*").alias("batches"))
    s = read_table(spark, root, "predictions").groupBy("run_id").agg(F.count("*").alias("stored_rows"))
    return b.join(s, "run_id", "inner")


ALREADY_SAVED_RUNS_SQL = (
    "SELECT b.run_id, b.n::BIGINT AS batches, s.n::BIGINT AS stored_rows FROM "
    "(SELECT run_id, count(*) AS n FROM prediction_batches GROUP BY run_id) b JOIN "
    "(SELECT run_id, count(*) AS n FROM predictions GROUP BY run_id) s ON b.run_id = s.run_id"
)

_ENTRIES = """
arrays AS (SELECT batch_id, run_id, rows_json::JSON AS j FROM prediction_batches
           WHERE json_valid(rows_json) AND json_type(rows_json) = 'ARRAY'),
entries AS (SELECT batch_id, run_id, (i - 1)::INT AS position, json_extract(j, '$[' || (i - 1) || ']') AS e
            FROM arrays, range(1, json_array_length(j)::BIGINT + 1) r(i)),
typed AS (SELECT batch_id, run_id, position,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.code') = 'VARCHAR' THEN e->>'$.code' END AS code,
  CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.cluster_id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(e->>'$.cluster_id' AS INT) END AS cluster_id FROM entries)
"""


def parse_batch_rows(spark: SparkSession, root: str) -> DataFrame:
    """The JSON rows of each prediction batch as a typed table, invalid entries flagged."""
    return P.batch_entries(read_table(spark, root, "prediction_batches"))


PARSE_BATCH_ROWS_SQL = (
    f"WITH {_ENTRIES} SELECT batch_id, run_id, position, code, cluster_id, "
    "(code IS NOT NULL AND cluster_id IS NOT NULL) AS valid FROM typed"
)


def duplicate_prediction_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes repeated inside a prediction batch."""
    return P.duplicate_codes(P.batch_entries(read_table(spark, root, "prediction_batches")))


DUPLICATE_PREDICTION_CODES_SQL = (
    f"WITH {_ENTRIES} SELECT batch_id, run_id, code, count(*)::BIGINT AS copies FROM typed "
    "WHERE code IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"
)


def append_prediction_batches(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Check incoming batches in arrival order and append the accepted ones to the store's
    predictions, one partition per run. Decisions are written before the append and kept: a
    rerun after a stop decides only batches that have no decision yet, and writes the accepted
    runs' partitions again instead of adding copies."""
    store = store or Store(spark, fresh_dir(spark, "store"), base=root)
    batches = read_table(spark, root, "prediction_batches")
    # parse every body once; the checks and the append read the parsed entries
    entries = store.stage("batch_entries", P.batch_entries(batches))
    undecided = batches
    if path_exists(spark, store.path("batch_outcomes")):
        undecided = batches.join(store.read("batch_outcomes").select("batch_id"), "batch_id", "left_anti").select(batches.columns)
    outcomes = P.batch_outcomes(
        undecided, R.registered_runs(store.read("run_events")), store.read("predictions").select("run_id"), entries
    )
    store.append("batch_outcomes", outcomes)
    decided = store.read("batch_outcomes")
    store.append("predictions", P.accepted_rows(batches, decided, entries), partition_by="run_id")
    return decided


APPEND_PREDICTION_BATCHES_SQL = f"""
WITH {_ENTRIES},
bad AS (SELECT DISTINCT batch_id FROM typed WHERE code IS NULL OR cluster_id IS NULL),
dup AS (SELECT DISTINCT batch_id FROM typed WHERE code IS NOT NULL GROUP BY batch_id, code HAVING count(*) > 1),
reg AS (SELECT DISTINCT run_id FROM run_events WHERE {_VALID_START}),
b AS (SELECT p.batch_id, p.run_id, p.received_at,
        CASE WHEN json_valid(rows_json) AND json_type(rows_json) = 'ARRAY' THEN json_array_length(rows_json) END::BIGINT AS entries
      FROM prediction_batches p),
pre AS (SELECT b.*, CASE
  WHEN entries IS NULL OR batch_id IN (SELECT batch_id FROM bad) OR entries = 0
       OR batch_id IN (SELECT batch_id FROM dup) THEN 'invalid_input'
  WHEN run_id NOT IN (SELECT run_id FROM reg) THEN 'not_found'
  WHEN run_id IN (SELECT run_id FROM predictions) THEN 'conflict' END AS pre FROM b),
firsts AS (SELECT batch_id FROM pre WHERE pre IS NULL
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at, batch_id) = 1)
SELECT batch_id, run_id, entries, coalesce(pre, CASE WHEN batch_id IN (SELECT batch_id FROM firsts)
  THEN 'accepted' ELSE 'conflict' END) AS outcome FROM pre
"""


def delete_runs_cascade(
    spark: SparkSession, root: str, deleted_runs: list[int] | None = None, store: Store | None = None
) -> DataFrame:
    """Delete runs (by default every run whose current status is FAILED) together with their
    predictions, and predictions of runs the history does not know. Returns the predictions that
    remain. Files of other runs are not touched."""
    store = store or Store(spark, fresh_dir(spark, "store"), base=root)
    runs = R.current_runs(store.read("run_events"))
    if deleted_runs is None:
        keep = runs.filter(F.col("status") != "FAILED").select("run_id")
    else:
        keep = runs.filter(~F.col("run_id").isin([int(r) for r in deleted_runs])).select("run_id")
    known = runs.select("run_id").union(store.read("predictions").select("run_id")).distinct()
    store.delete_runs(known.join(broadcast_if_small(keep), "run_id", "left_anti"))
    return store.read("predictions").select("run_id", "code", "cluster_id")


DELETE_RUNS_CASCADE_SQL = f"""
WITH {CURRENT_RUNS_CTE}
SELECT run_id, code, cluster_id FROM predictions WHERE run_id IN (SELECT run_id FROM cur WHERE status <> 'FAILED')
"""


def export_run_predictions(spark: SparkSession, root: str, run_id: int = 5, target: str | None = None) -> DataFrame:
    """One run's predictions with the current stored features, exported as parquet to
    ``target`` (replacing it); products per cluster, in cluster order, are written beside it as
    ``<target>_cluster_sizes``."""
    from larder.plans.predict import cluster_report, export_predictions

    preds = read_table(spark, root, "predictions")
    feats = read_table(spark, root, "feature_rows")
    target = target or fresh_dir(spark, "export")
    out = export_predictions(preds, feats, run_id, target)
    replace_folder(cluster_report(out).coalesce(1), f"{target.rstrip('/')}_cluster_sizes")
    return out


EXPORT_RUN_PREDICTIONS_SQL = (
    f"SELECT p.code, p.cluster_id, {FEATURE_COLS} FROM predictions p JOIN feature_rows f ON p.code = f.code "
    "WHERE p.run_id = 5"
)


def complete_features(spark: SparkSession, root: str) -> DataFrame:
    """Stored feature rows with all seven features present; an empty result is an error."""
    out = P.complete_rows(read_table(spark, root, "feature_rows"))
    if out.isEmpty():
        raise InvalidInput("the feature table has no complete row")
    return out


COMPLETE_FEATURES_SQL = f"SELECT * FROM feature_rows WHERE {COMPLETE_STORED}"


def first_n_features(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` complete stored rows in product_id order (a bounded top-n)."""
    if n <= 0:
        raise InvalidInput("n must be positive")
    return P.complete_rows(read_table(spark, root, "feature_rows")).orderBy("product_id").limit(n)


FIRST_N_FEATURES_SQL = f"SELECT * FROM feature_rows WHERE {COMPLETE_STORED} ORDER BY product_id LIMIT 1000"


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the inputs each job needs, with an empty flag."""
    counts = {
        "product_dump": read_table(spark, root, "product_dump").count(),
        "feature_rows_complete": P.complete_rows(read_table(spark, root, "feature_rows")).count(),
        "prediction_batches": read_table(spark, root, "prediction_batches").count(),
        "predictions": read_table(spark, root, "predictions").count(),
    }
    return spark.createDataFrame(
        [(k, int(v), v == 0) for k, v in counts.items()], "input_name string, rows bigint, empty boolean"
    )


TABLE_ROW_COUNTS_SQL = f"""
SELECT 'product_dump' AS input_name, count(*)::BIGINT AS rows, count(*) = 0 AS empty FROM product_dump
UNION ALL SELECT 'feature_rows_complete', count(*)::BIGINT, count(*) = 0 FROM feature_rows WHERE {COMPLETE_STORED}
UNION ALL SELECT 'prediction_batches', count(*)::BIGINT, count(*) = 0 FROM prediction_batches
UNION ALL SELECT 'predictions', count(*)::BIGINT, count(*) = 0 FROM predictions
"""


def feature_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored feature rows breaking each rule of the feature store; always five rows."""
    feats = read_table(spark, root, "feature_rows")
    repeated = (
        feats.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"))
        .select(F.lit("product_id_repeated").alias("check_name"), "rows")
    )
    not_finite = F.lit(False)
    for f in FEATURES:
        not_finite = not_finite | F.coalesce(F.isnan(f) | F.col(f).isin(float("inf"), float("-inf")), F.lit(False))
    checks = {
        "product_id_null": F.col("product_id").isNull(),
        "code_null": F.col("code").isNull(),
        "code_too_long": F.coalesce(F.char_length("code") > 64, F.lit(False)),
        "feature_not_finite": not_finite,
    }
    return R.count_checks(feats, checks).unionByName(repeated)


FEATURE_CONSTRAINT_VIOLATIONS_SQL = (
    "SELECT 'product_id_null' AS check_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS rows FROM feature_rows "
    "UNION ALL SELECT 'product_id_repeated', coalesce(sum(n), 0)::BIGINT FROM "
    "(SELECT count(*) AS n FROM feature_rows WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) "
    "UNION ALL SELECT 'code_null', count(*) FILTER (WHERE code IS NULL)::BIGINT FROM feature_rows "
    "UNION ALL SELECT 'code_too_long', count(*) FILTER (WHERE length(code) > 64)::BIGINT FROM feature_rows "
    "UNION ALL SELECT 'feature_not_finite', count(*) FILTER (WHERE "
    + " OR ".join(f"coalesce(isnan({f}) OR isinf({f}), false)" for f in FEATURES)
    + ")::BIGINT FROM feature_rows"
)


def features_json_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each stored feature row as one JSON object with explicit nulls, written as JSON lines."""
    from larder.sources.json_rows import to_json_rows

    feats = read_table(spark, root, "feature_rows")
    target = target or fresh_dir(spark, "features_json")
    to_json_rows(feats).select("json").write.mode("overwrite").text(target)
    return spark.read.text(target).select(
        F.get_json_object("value", "$.product_id").cast("bigint").alias("product_id"), F.col("value").alias("json")
    )


def stale_predictions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month in which registered runs started: their stored predictions, how many still
    match a stored product code, and the stale share, to decide when to rescore."""
    runs = R.current_runs(read_table(spark, root, "run_events")).select(
        "run_id", F.date_trunc("month", F.col("started_at")).cast("date").alias("month")
    )
    codes = read_table(spark, root, "feature_rows").select("code").distinct().withColumn("_m", F.lit(1))
    per_run = (
        read_table(spark, root, "predictions")
        .join(codes, "code", "left")
        .groupBy("run_id")
        .agg(F.count("*").alias("predicted"), F.count("_m").alias("matched"))
    )
    return (
        per_run.join(broadcast_if_small(runs), "run_id", "inner")
        .groupBy("month")
        .agg(F.countDistinct("run_id").alias("runs"), F.sum("predicted").alias("predicted"), F.sum("matched").alias("matched"))
        .select(
            "month",
            "runs",
            F.col("predicted").cast("bigint"),
            F.col("matched").cast("bigint"),
            ((F.col("predicted") - F.col("matched")) / F.col("predicted")).alias("stale_share"),
        )
    )


STALE_PREDICTIONS_BY_MONTH_SQL = f"""
WITH {CURRENT_RUNS_CTE},
m AS (SELECT run_id, date_trunc('month', started_at)::DATE AS month FROM cur),
p AS (SELECT run_id, count(*) AS predicted,
        count(*) FILTER (WHERE code IN (SELECT code FROM feature_rows)) AS matched FROM predictions GROUP BY run_id)
SELECT m.month, count(DISTINCT p.run_id)::BIGINT AS runs, sum(predicted)::BIGINT AS predicted,
  sum(matched)::BIGINT AS matched, (sum(predicted) - sum(matched)) / sum(predicted) AS stale_share
FROM p JOIN m ON p.run_id = m.run_id GROUP BY m.month
"""


def label_stability(spark: SparkSession, root: str) -> DataFrame:
    """Product codes that predict runs using the same train model labelled differently: per
    (train_run_id, code), the number of such runs labelling it and of distinct clusters given,
    listed when the clusters disagree. Scoring with one model should be repeatable."""
    events = read_table(spark, root, "run_events")
    links = (
        events.filter((F.col("status") == "RUNNING") & (F.col("command") == "predict"))
        .select("run_id", json_int_field("params", "train_run_id").alias("train_run_id"))
        .filter(F.col("train_run_id").isNotNull())
        .groupBy("run_id")
        .agg(F.min("train_run_id").alias("train_run_id"))
    )
    preds = read_table(spark, root, "predictions").join(broadcast_if_small(links), "run_id", "inner")
    return (
        preds.groupBy("train_run_id", "code")
        .agg(F.countDistinct("run_id").alias("runs"), F.countDistinct("cluster_id").alias("clusters"))
        .filter(F.col("clusters") > 1)
    )


LABEL_STABILITY_SQL = f"""
WITH l AS (SELECT run_id, min({_int_field('params', 'train_run_id')}) AS train_run_id FROM run_events
           WHERE status = 'RUNNING' AND command = 'predict' GROUP BY run_id)
SELECT l.train_run_id, p.code, count(DISTINCT p.run_id)::BIGINT AS runs, count(DISTINCT p.cluster_id)::BIGINT AS clusters
FROM predictions p JOIN l ON p.run_id = l.run_id WHERE l.train_run_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT p.cluster_id) > 1
"""
