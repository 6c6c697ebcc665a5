"""Joining a run-level table to row-level data.

Predictions and events are keyed by run, and one run can hold a large share of all rows. A
shuffle join on ``run_id`` would send that run to a single task, so the run-level side is
broadcast instead, after checking that it is within a row bound; beyond the bound the join is
left to a shuffle, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (counted), else as is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
