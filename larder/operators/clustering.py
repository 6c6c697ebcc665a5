"""Feature scaling, K-Means, nearest-centre assignment and the silhouette score.

* The scaler divides each feature by its sample standard deviation and does not centre; a zero
  deviation scales to 0. Fitting it is one aggregate; only seven numbers reach the driver.
* K-Means is ``pyspark.ml.clustering.KMeans`` (k-means||, Euclidean). Its centres are renumbered
  in lexicographic order of their coordinates, so labels do not depend on the partition layout
  or on the fit's internal numbering. Only the k centres reach the driver.
* Assignment is a single codegen expression over literal centres; no Python runs per row.
* The silhouette uses squared Euclidean distance and is computed from per-cluster aggregates:
  for a point x and a cluster C, the mean distance is x.x + mean(y.y) - 2 x.mean(y), so the
  score needs one aggregate per cluster and one pass over the points, never point pairs. A
  single clustering is scored by Spark's ``ClusteringEvaluator``, which uses the same form in
  compiled code; ``silhouette`` here scores many clusterings (one per run) in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import InvalidInput
from larder.functions.vectors import dot, nearest_slot, scaled_vector, squared_norm
from larder.operators.scoring import silhouette_of_many
from larder.schema import DEFAULT_SEED, FEATURES
from larder.side_by_side import run_side_by_side

# Most labels of one clustering whose summaries every row looks through as one array; more are taken in
# blocks. Summaries of many groups are broadcast up to a number of values, beyond it they are shuffled.
MAX_BROADCAST_SUMMARIES = 10_000
MAX_BROADCAST_NUMBERS = 2_000_000

# Rows of one K-Means input partition.
LAYOUT_ROWS = 50_000


def assemble(df: DataFrame, features=FEATURES, out: str = "features") -> DataFrame:
    """Pack the features into one ``array<double>`` column in list order."""
    return df.withColumn(out, F.array(*[F.col(f).cast("double") for f in features]))


def fit_scaler(df: DataFrame, features=FEATURES) -> list[float]:
    """Sample standard deviation of each feature (0 with fewer than two rows)."""
    row = df.agg(*[F.stddev_samp(F.col(f)).alias(f) for f in features]).first()
    return [float(row[f]) if row[f] is not None else 0.0 for f in features]


def scale(df: DataFrame, stds: Sequence[float], features=FEATURES, out: str = "scaled") -> DataFrame:
    """Divide each feature by its deviation (0 when the deviation is 0), as an array column."""
    return df.withColumn(out, scaled_vector(features, stds))


def stable_layout(df: DataFrame, vec: str) -> DataFrame:
    """``df`` laid out by its own content: K-Means draws its first centres partition by partition,
    so rows are dealt by a hash of their vector into a number of partitions that follows from their
    count, and sorted there. The same rows then give the same model on any cluster."""
    partitions = -(-df.count() // LAYOUT_ROWS) or 1
    return df.repartition(partitions, F.xxhash64(vec)).sortWithinPartitions(vec)


def fit_kmeans_model(
    df: DataFrame,
    k: int,
    vec: str = "scaled",
    seed: int = DEFAULT_SEED,
    max_iter: int = 20,
    tol: float = 1e-4,
    vector_col: str | None = None,
):
    """Fit K-Means on an array column (or on an existing vector column ``vector_col``). Returns
    the fitted model (on a vector column ``_v``), its centres in canonical order, and the
    canonical id of each of the model's raw ids."""
    data = df.select(F.col(vector_col).alias("_v")) if vector_col else stable_layout(df.select(vec), vec).select(array_to_vector(F.col(vec)).alias("_v"))
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_v", distanceMeasure="euclidean"
    ).fit(data)
    raw = [list(map(float, c.tolist())) for c in model.clusterCenters()]
    order = sorted(range(len(raw)), key=lambda i: raw[i])
    canonical = [raw[i] for i in order]
    raw_to_canonical = [0] * len(raw)
    for new, old in enumerate(order):
        raw_to_canonical[old] = new
    return model, canonical, raw_to_canonical


def fit_kmeans(
    df: DataFrame,
    k: int,
    vec: str = "scaled",
    seed: int = DEFAULT_SEED,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> list[list[float]]:
    """Fit K-Means on an array column and return its centres in canonical order."""
    return fit_kmeans_model(df, k, vec, seed, max_iter, tol)[1]


def assign(df: DataFrame, centres: Sequence[Sequence[float]], vec: str = "scaled", out: str = "cluster_id") -> DataFrame:
    """Label each row with the slot of its nearest centre (ties to the lowest slot)."""
    return df.withColumn(out, nearest_slot(vec, list(enumerate(centres))))


def cluster_sizes(labelled: DataFrame, centres: Sequence[Sequence[float]], label: str = "cluster_id") -> DataFrame:
    """One row per centre: cluster_id, centre, size (0 when no row is nearest to it)."""
    spark = labelled.sparkSession
    cdf = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster_id int, centre array<double>"
    )
    counts = labelled.groupBy(F.col(label).alias("cluster_id")).agg(F.count("*").alias("size"))
    return cdf.join(counts, "cluster_id", "left").select(
        "cluster_id", "centre", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


def _dims(points: DataFrame, vec: str) -> int:
    d = points.select(F.max(F.size(vec))).first()[0]
    if d is None or d < 1:
        raise InvalidInput("no vectors to score")
    return int(d)


def _score(a: Column, b: Column, n_own: Column) -> Column:
    """s = (b - a) / max(a, b); 0 for a one-row cluster or when a = b = 0. Divisors are guarded
    so no branch divides by zero."""
    m = F.greatest(a, b)
    safe_m = F.when(m == 0, F.lit(1.0)).otherwise(m)
    return F.when(n_own <= 1, F.lit(0.0)).when(m == 0, F.lit(0.0)).otherwise((b - a) / safe_m)


def _mean_dist(c: Column, dot_product: Column) -> Column:
    """Mean squared distance from the row to cluster summary ``c``: x.x + mean(y.y) - 2 x.mean(y)."""
    return F.col("_xx") + c["syy"] / c["n"] - F.lit(2.0) * dot_product / c["n"]


def _own_factor(n: Column) -> Column:
    """n / (n - 1), turning a mean over the whole own cluster into one over the other rows."""
    return n / F.greatest(n - F.lit(1.0), F.lit(1.0))


def _row_score() -> Column:
    """The per-row score against the group's k cluster summaries ``_cs`` (array lambdas over k
    entries; measured faster here than unrolling the k x d terms into one expression)."""
    own = F.filter(F.col("_cs"), lambda c: c["label"] == F.col("_label"))[0]
    others = F.filter(F.col("_cs"), lambda c: c["label"] != F.col("_label"))
    a = _mean_dist(own, dot(F.col("_v"), own["sy"])) * _own_factor(own["n"])
    b = F.array_min(F.transform(others, lambda c: _mean_dist(c, dot(F.col("_v"), c["sy"]))))
    return _score(a, b, own["n"])


def silhouette(
    points: DataFrame,
    vec: str = "scaled",
    label: str = "cluster_id",
    group: Sequence[str] = (),
    dims: int | None = None,
) -> DataFrame:
    """Mean silhouette with squared Euclidean distance, per group.

    For a row in cluster A: a = mean distance to the other rows of A, b = least mean distance to
    the rows of another cluster, s = (b - a) / max(a, b); s = 0 for a one-row cluster or when
    a = b = 0. Returns the group columns plus ``rows``, ``clusters`` and ``silhouette`` (null
    when a group has fewer than two clusters). There may be any number of groups, and of labels without
    groups; one group should not have more than some thousands.
    """
    group = list(group)
    d = dims or _dims(points, vec)
    pts = points.select(*group, F.col(label).alias("_label"), F.col(vec).alias("_v")).withColumn(
        "_xx", squared_norm("_v")
    )
    stats = pts.groupBy(*group, "_label").agg(
        F.count("*").alias("n"),
        F.sum("_xx").alias("syy"),
        *[F.sum(F.col("_v")[i]).alias(f"_s{i}") for i in range(d)],
    )
    n_labels = stats.count()
    if not group and n_labels > MAX_BROADCAST_SUMMARIES:
        return silhouette_of_many(pts, stats, n_labels, d)
    summaries = stats.groupBy(*group).agg(
        F.collect_list(
            F.struct(
                F.col("_label").alias("label"),
                F.col("n").cast("double").alias("n"),
                "syy",
                F.array(*[F.col(f"_s{i}") for i in range(d)]).alias("sy"),
            )
        ).alias("_cs")
    )
    if group:
        right = F.broadcast(summaries) if n_labels * (d + 2) <= MAX_BROADCAST_NUMBERS else summaries
        joined = pts.join(right, on=group, how="inner")
    else:
        # a single summary row: broadcast, so the points are never shuffled
        joined = pts.withColumn("_g", F.lit(0)).join(F.broadcast(summaries.withColumn("_g", F.lit(0))), "_g")

    s = _row_score()
    scored = joined.select(*group, F.size("_cs").alias("_k"), s.alias("_s"))
    out = scored.groupBy(*group).agg(
        F.count("*").alias("rows"),
        F.max("_k").cast("bigint").alias("clusters"),
        F.avg("_s").alias("_mean"),
    )
    return out.withColumn(
        "silhouette", F.when(F.col("clusters") >= 2, F.col("_mean"))
    ).drop("_mean")


def silhouette_value(points: DataFrame, vec: str = "scaled", label: str = "cluster_id") -> tuple[int, int, float]:
    """(rows, clusters, silhouette) of one clustering, scored by Spark's clustering evaluator
    (squared Euclidean: cluster summaries broadcast once, rows scored in the JVM). Fewer than
    two clusters is an error."""
    counts = points.agg(F.count("*").alias("n"), F.countDistinct(label).alias("k")).first()
    if counts["k"] is None or counts["k"] < 2:
        raise InvalidInput("the silhouette needs at least two clusters")
    data = points.select(
        array_to_vector(F.col(vec).cast("array<double>")).alias("_v"), F.col(label).cast("double").alias("_label")
    )
    evaluator = ClusteringEvaluator(featuresCol="_v", predictionCol="_label", distanceMeasure="squaredEuclidean")
    return int(counts["n"]), int(counts["k"]), float(evaluator.evaluate(data))


def sweep_k(
    scaled: DataFrame,
    k_min: int,
    k_max: int,
    vec: str = "scaled",
    seed: int = DEFAULT_SEED,
    parallelism: int | None = None,
) -> tuple[list[tuple[int, float | None]], dict[int, list[list[float]]]]:
    """Fit K-Means for each k in [k_min, k_max) and score each fit by silhouette.

    Returns ``[(k, silhouette)]`` and the canonical centres of each fit. All k share one
    persisted input and run as concurrent Spark jobs (a fit is a chain of small iterations, so
    running them side by side keeps the cluster busy). Each fit is scored by Spark's clustering
    evaluator with squared Euclidean distance, which summarises each cluster once, broadcasts the
    k summaries and scores every row in the JVM; the score does not depend on how clusters are
    numbered. Results do not depend on the concurrency: each fit has its own fixed seed.
    """
    if k_min < 2 or k_max <= k_min:
        raise InvalidInput(f"empty or invalid k range [{k_min}, {k_max})")
    ks = list(range(k_min, k_max))
    data = stable_layout(scaled.select(vec), vec).select(array_to_vector(F.col(vec)).alias("_v")).persist()
    evaluator = ClusteringEvaluator(featuresCol="_v", predictionCol="_raw", distanceMeasure="squaredEuclidean")

    def fit_and_score(k: int):
        model, centres, _ = fit_kmeans_model(data, k, "_v_array", seed, vector_col="_v")
        if len(centres) < 2:
            return k, centres, None
        return k, centres, float(evaluator.evaluate(model.setPredictionCol("_raw").transform(data)))

    try:
        data.count()
        workers = max(1, min(len(ks), parallelism or len(ks)))
        results = run_side_by_side(data.sparkSession, fit_and_score, ks, workers)
    finally:
        data.unpersist()
    models = {k: centres for k, centres, _ in results}
    return [(k, score) for k, _, score in results], models


def best_k(scores: Sequence[tuple[int, float | None]]) -> tuple[int, float]:
    """Highest silhouette wins; ties go to the smaller k. A score must beat -1."""
    best = None
    for k, s in scores:
        if s is None:
            continue
        if best is None or s > best[1]:
            best = (k, s)
    if best is None or best[1] <= -1.0:
        raise InvalidInput("no k produced a usable clustering")
    return best
