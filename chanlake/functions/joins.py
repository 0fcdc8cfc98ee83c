"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows up to which a broadcast is safe on every executor (a few MB of rows).
BROADCAST_MAX_ROWS = 2_000_000


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join facts to a dimension, broadcasting the dimension only when its row count is within max_rows.

    Beyond the bound the join is left to the planner (a shuffle join, split by adaptive execution
    when a key is skewed). Pass a dimension that is already written or cached: it is counted first.
    """
    if dim.count() <= max_rows:
        dim = F.broadcast(dim)
    return facts.join(dim, on, how)
