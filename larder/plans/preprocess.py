"""Preprocess: raw product export -> stored feature table and a report.

Stages, each written to the store so a restart replaces rather than appends and later stages
read a stable table instead of recomputing the lineage:

1. type the key and features found by header name, stage them as parquet;
2. deduplicate the staged rows in one hash aggregate and tag each survivor with the first row
   rule it breaks (written once; the funnel and the survivors are scans of it);
3. size the sample from the survivor count and the caps;
4. draw the exact hash sample, quarantine rows holding an infinite feature;
5. number products 1..n in code order and replace the feature table whole;
6. write the report: the funnel and the sample budget as one JSON document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import InvalidInput
from larder.operators import cleaning
from larder.operators.numbering import number_rows
from larder.operators.sampling import budget_caps, budget_columns, hash_sample
from larder.schema import CLEANING_STEPS, DEFAULT_MAX_ROWS, DEFAULT_SEED, FEATURES, KEY
from larder.sources.store import Store


def report_columns(counts: DataFrame, caps) -> DataFrame:
    """The report row built from the one-row funnel counts: ``cleaning`` and ``sample``."""
    cleaning_arr = F.array(
        *[F.struct(F.lit(s).alias("step"), F.col(f"c{i}").alias("rows")) for i, s in enumerate(CLEANING_STEPS)]
    )
    total: Column = F.col(f"c{len(CLEANING_STEPS) - 1}")
    target, limited = budget_columns(total, caps)
    sample = F.struct(total.alias("total_rows"), target, limited)
    return counts.select(cleaning_arr.alias("cleaning"), sample.alias("sample"))


def build_report(typed: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, cpu_rows=None, memory_rows=None) -> DataFrame:
    """The report row over typed export rows."""
    return report_columns(cleaning.typed_funnel_counts(typed), budget_caps(max_rows, cpu_rows, memory_rows))


def has_infinite(features=FEATURES) -> Column:
    out = F.lit(False)
    for f in features:
        out = out | F.col(f).isin(float("inf"), float("-inf"))
    return out


def preprocess(
    raw: DataFrame,
    store: Store,
    max_rows: int = DEFAULT_MAX_ROWS,
    seed: int = DEFAULT_SEED,
    order_by: str = "row_no",
    key: str = KEY,
    cpu_rows: int | None = None,
    memory_rows: int | None = None,
) -> DataFrame:
    """Turn raw export rows into the store's feature table; returns the stored table.

    ``raw`` holds the key, the features under their raw or stored names (as text) and a unique
    ``order_by`` column giving export order. Fails if ``max_rows <= 0`` or no row survives.
    """
    caps = budget_caps(max_rows, cpu_rows, memory_rows)
    spark = raw.sparkSession
    if order_by not in raw.columns:
        raw = raw.withColumn(order_by, F.monotonically_increasing_id())

    typed = cleaning.project_features(raw, key=key, keep=[order_by])
    staged = store.stage("staged_products", typed)

    deduped = cleaning.dedup_typed(staged, key, order_by).withColumn("fail_pos", cleaning.rule_position())
    tagged = store.stage("deduped_products", deduped)

    counts = cleaning.counts_after_dedup(tagged, staged)
    report = report_columns(counts, caps)
    store.replace("preprocess_report", report.coalesce(1), fmt="json")
    budget = spark.read.json(store.path("preprocess_report"), schema=report.schema).first()["sample"]
    if budget["total_rows"] == 0:
        raise InvalidInput("no row survives the cleaning")

    cleaned = tagged.filter(F.col("fail_pos") == len(CLEANING_STEPS)).drop("fail_pos")
    if budget["target_rows"] < budget["total_rows"]:
        sampled = store.stage("sampled_products", hash_sample(cleaned, int(budget["target_rows"]), key, seed))
    else:
        # nothing to cut: every survivor is kept, read straight from the stored survivors
        sampled = cleaned

    store.replace("quarantine_infinite", sampled.filter(has_infinite()))
    finite = sampled.filter(~has_infinite())
    numbered = number_rows(finite, [key], "product_id")
    store.replace("feature_rows", numbered.select("product_id", key, *FEATURES))
    return store.read("feature_rows")
