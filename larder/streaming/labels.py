"""Products labelled continuously while export rows arrive, in any order.

The first export row of a code decides about it. Each micro-batch stores, per code, its lowest row number
and that row's label, which is null when the row is not clean; the lowest of all stored rows counts. So a
lower row that arrives later replaces the label or takes it away, a restart resumes from the checkpoint,
and no other state has to be kept for the codes seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.predicates import valid_key
from larder.functions.vectors import nearest_slot, scaled_vector
from larder.operators.cleaning import cast_features, passes_rules
from larder.operators.models import centres_with_slots
from larder.plans.preprocess import has_infinite
from larder.schema import FEATURES
from larder.streaming.common import latest_updates, run_available, store_updates

EXPORT_SCHEMA = "row_no bigint, code string, " + ", ".join(f"{f} string" for f in FEATURES)
LABEL_SCHEMA = "code string, row_no bigint, cluster_id int"


def current_labels(spark: SparkSession, labels_dir: str) -> DataFrame:
    """The label of every clean product after the last finished micro-batch: code, row_no, cluster_id."""
    return latest_updates(spark, labels_dir, "code", LABEL_SCHEMA, lowest="row_no").drop("batch_id").where("cluster_id IS NOT NULL")


def label_export_stream(
    spark: SparkSession,
    source_dir: str,
    fitted: DataFrame,
    labels_dir: str,
    checkpoint: str,
    run_id: int = 5,
    files_per_batch: int = 1,
) -> DataFrame:
    """Clean and label every export row available in ``source_dir`` with the model that train run
    ``run_id`` left in ``fitted``; returns the current labels. A run without a scale row or centres is
    a NotFound error."""
    scale, centres = centres_with_slots(fitted, run_id)
    stream = spark.readStream.schema(EXPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    typed = cast_features(stream.where(valid_key("code")))
    scaled = typed.select("row_no", "code", F.when(passes_rules() & ~has_infinite(), scaled_vector(FEATURES, scale)).alias("scaled"))
    labelled = scaled.select("row_no", "code", F.when(F.col("scaled").isNotNull(), nearest_slot("scaled", centres)).alias("cluster_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("code").agg(F.min("row_no").alias("row_no"), F.min_by("cluster_id", "row_no").alias("cluster_id"))
        store_updates(first, batch_id, labels_dir, "code", LABEL_SCHEMA, lowest="row_no")

    run_available(labelled.writeStream.foreachBatch(apply), checkpoint)
    return current_labels(spark, labels_dir)
