"""Join helpers for fact-to-dimension lookups.

Dimensions grow with the fleet, so a dimension is broadcast only when its planned size is
below a bound; otherwise the join stays a shuffle join, which adaptive execution may still
turn into a broadcast at run time or split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest planned size, in bytes, of a dimension that is broadcast explicitly.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def planned_size_bytes(df: DataFrame) -> int | None:
    """Optimizer's size estimate of a plan (an upper bound for a filtered file scan)."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def small_side(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark a dimension for broadcast when its planned size is known and under the limit."""
    size = planned_size_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df


def lookup(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Fact-to-dimension join on exactly equal keys; the dimension is broadcast if small."""
    return fact.join(small_side(dim), on=on, how=how)
