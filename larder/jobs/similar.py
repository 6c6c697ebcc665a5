"""Jobs that compare stored products with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import clustering as C
from larder.operators.neighbours import nearest_rows
from larder.operators.predictions import complete_rows
from larder.sources.tables import read_table


def similar_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` stored products nearest in nutrition to each complete stored product, to suggest
    substitutes and to spot double entries (at distance 0)."""
    rows = complete_rows(read_table(spark, root, "feature_rows"))
    return nearest_rows(C.scale(rows, C.fit_scaler(rows)).select("product_id", "scaled"), k)
