"""larder: clean, sample, cluster and score tables of numeric product features on Spark.

Every operation is a DataFrame -> DataFrame function (or a Column predicate) that runs on the
caller's SparkSession. Product nutrition data is the default preset: see ``larder.schema``.
"""

from larder.schema import FEATURES, RAW_FEATURE_NAMES

__all__ = ["FEATURES", "RAW_FEATURE_NAMES"]
