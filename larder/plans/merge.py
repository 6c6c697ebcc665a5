"""Merging a delta export into the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import cleaning
from larder.operators.numbering import number_rows
from larder.plans.preprocess import has_infinite
from larder.schema import FEATURES
from larder.sources.store import Store


def merge_delta(delta: DataFrame, store: Store) -> DataFrame:
    """Bring the clean products of ``delta`` (export rows with ``row_no``) into the store's feature table;
    returns the stored table.

    Stored rows of a known code take its new features and keep their ids, products new to the table get
    the ids after the highest one, in code order, and all other rows stay. The old table is in place until
    the merged one is complete, and merging the same delta again changes nothing.
    """
    new = cleaning.clean(cleaning.cast_features(delta)).where(~has_infinite()).select("code", F.struct(*FEATURES).alias("new"))
    stored = store.read("feature_rows").select("product_id", "code", *FEATURES)
    known = stored.join(new, "code", "left").select(
        "product_id", "code", *[F.when(F.col("new").isNotNull(), F.col(f"new.{f}")).otherwise(F.col(f)).alias(f) for f in FEATURES]
    )
    last = stored.agg(F.max("product_id")).first()[0] or 0
    added = number_rows(new.join(stored.select("code"), "code", "left_anti"), ["code"], "product_id", start=int(last) + 1)
    store.replace("feature_rows", known.unionByName(added.select("product_id", "code", "new.*")))
    return store.read("feature_rows")
