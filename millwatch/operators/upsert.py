"""Keyed merges of a source into a target table, as DataFrame operators.

`upsert` replaces matched rows whole and inserts new keys; `upsert_newer` does the same but
replaces a matched row only when the source is at least as new. Both are idempotent: merging
the same source twice gives the same table. Each is one equi-join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Matched target rows are replaced whole by the source; unmatched rows of both are kept.

    The source must hold one row per key. Target rows are kept as they are, NULLs included.
    """
    keys = list(keys)
    columns = target.columns
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(source.select(*columns))


def upsert_newer(
    target: DataFrame,
    source: DataFrame,
    key: str,
    newer_by: str,
) -> DataFrame:
    """Guarded merge: a matched row is replaced only if source[newer_by] >= target[newer_by].

    A NULL time on either side makes the comparison unknown, and the target row stays.
    Unmatched source rows are inserted; unmatched target rows stay unchanged.
    """
    columns = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in columns])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in columns])
    joined = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"), "full_outer")
    take_source = F.col(f"s_{key}").isNotNull() & (
        F.col(f"t_{key}").isNull() | F.coalesce(F.col(f"s_{newer_by}") >= F.col(f"t_{newer_by}"), F.lit(False))
    )
    return joined.select(
        *[F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in columns]
    )


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `after` that are new or differ (null-safe, in any column) from `before`."""
    cols = after.columns
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("b__present"))
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"b_{k}"))
        cond = part if cond is None else cond & part
    joined = after.join(b, cond, "left")
    same = None
    for c in cols:
        part = F.col(c).eqNullSafe(F.col(f"b_{c}"))
        same = part if same is None else same & part
    op = F.when(F.col("b__present").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return joined.where(~same).select(*cols, op.alias("_op"))
