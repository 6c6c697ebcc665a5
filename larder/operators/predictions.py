"""Stored predictions: read-back joins, incoming batch parsing and the write-once checks.

Codes are compared exactly everywhere (case, spaces and leading zeros count). All joins are
equi-joins on ``code``, ``run_id`` or ``batch_id``; run-level tables are small and adaptive
execution turns their joins into broadcasts once their real size is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.json import variant_type
from larder.schema import FEATURES


def with_features(preds: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join of predictions to the stored feature rows on exact code."""
    return preds.join(features, on="code", how="inner")


def batch_entries(batches: DataFrame) -> DataFrame:
    """One row per element of each batch whose ``rows_json`` is a JSON array.

    Columns: batch_id, run_id, position, code (when a JSON string), cluster_id (when a JSON
    integer) and valid (an object with both). Extra keys are ignored.
    """
    # null unless the body is a JSON array, and exploding null gives no rows: one parse per body
    arr = F.try_variant_get(F.try_parse_json("rows_json"), "$", "array<variant>")
    exploded = batches.select("batch_id", "run_id", F.posexplode(arr).alias("position", "e"))
    code_v = F.try_variant_get(F.col("e"), "$.code", "variant")
    cid_v = F.try_variant_get(F.col("e"), "$.cluster_id", "variant")
    code = F.when(variant_type(code_v) == "string", F.try_variant_get(code_v, "$", "string"))
    cid = F.when(variant_type(cid_v) == "integer", F.try_variant_get(cid_v, "$", "int"))
    is_obj = F.coalesce(variant_type(F.col("e")) == "object", F.lit(False))
    return exploded.select(
        "batch_id",
        "run_id",
        F.col("position").cast("int"),
        F.when(is_obj, code).alias("code"),
        F.when(is_obj, cid).alias("cluster_id"),
    ).withColumn("valid", F.col("code").isNotNull() & F.col("cluster_id").isNotNull())


def duplicate_codes(entries: DataFrame) -> DataFrame:
    """(batch_id, run_id, code, copies) for string codes occurring twice or more in a batch."""
    return (
        entries.filter(F.col("code").isNotNull())
        .groupBy("batch_id", "run_id", "code")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def batch_outcomes(
    batches: DataFrame, registered_runs: DataFrame, stored: DataFrame, entries: DataFrame | None = None
) -> DataFrame:
    """Outcome of each batch in (received_at, batch_id) order: invalid_input, not_found,
    conflict or accepted. At most one batch per run is accepted, and none for a run that already
    has stored predictions.

    The checks are set operations keyed by batch_id or run_id; arrival order only matters among
    batches that pass every other check, where the earliest per run wins. Pass ``entries``
    (``batch_entries`` of the same batches, e.g. already written) to parse each body only once.
    """
    entries = entries if entries is not None else batch_entries(batches)
    bad_entry = entries.filter(~F.col("valid")).select("batch_id").distinct().withColumn("_bad", F.lit(True))
    dup = duplicate_codes(entries).select("batch_id").distinct().withColumn("_dup", F.lit(True))
    reg = registered_runs.select("run_id").distinct().withColumn("_reg", F.lit(True))
    saved = stored.select("run_id").distinct().withColumn("_saved", F.lit(True))
    arr = F.try_variant_get(F.try_parse_json("rows_json"), "$", "array<variant>")
    b = (
        batches.select(
            "batch_id", "run_id", "received_at",
            F.when(arr.isNotNull(), F.size(arr)).cast("bigint").alias("entries"),
        )
        .join(bad_entry, "batch_id", "left")
        .join(dup, "batch_id", "left")
        .join(reg, "run_id", "left")
        .join(saved, "run_id", "left")
    )
    pre = (
        F.when(F.col("entries").isNull() | F.col("_bad").isNotNull(), F.lit("invalid_input"))
        .when(F.col("entries") == 0, F.lit("invalid_input"))
        .when(F.col("_dup").isNotNull(), F.lit("invalid_input"))
        .when(F.col("_reg").isNull(), F.lit("not_found"))
        .when(F.col("_saved").isNotNull(), F.lit("conflict"))
    )
    b = b.withColumn("_pre", pre)
    first = (
        b.filter(F.col("_pre").isNull())
        .groupBy("run_id")
        .agg(F.min(F.struct("received_at", "batch_id")).alias("m"))
        .select(F.col("m.batch_id").alias("batch_id"), F.lit(True).alias("_first"))
    )
    return b.join(first, "batch_id", "left").select(
        "batch_id",
        "run_id",
        "entries",
        F.coalesce(
            F.col("_pre"), F.when(F.col("_first").isNotNull(), F.lit("accepted")).otherwise(F.lit("conflict"))
        ).alias("outcome"),
    )


def accepted_rows(batches: DataFrame, outcomes: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """(run_id, code, cluster_id) rows of the accepted batches (from ``entries`` when given)."""
    ok = outcomes.filter(F.col("outcome") == "accepted").select("batch_id")
    if entries is not None:
        return entries.join(ok, "batch_id", "left_semi").select("run_id", "code", "cluster_id")
    return batch_entries(batches.join(ok, "batch_id", "left_semi")).select("run_id", "code", "cluster_id")


def complete_rows(features: DataFrame, cols=FEATURES) -> DataFrame:
    """Stored feature rows with no null feature."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)
