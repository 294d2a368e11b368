"""Publication checks: hold back rows that would break a foreign key of the serving tables.

Each check is a left join of the rows' keys to a dimension's key set, so a row's fate is
decided by exact key matches only, and the rejects keep the first broken key as a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.operators.joins import small_side


def _with_known(df: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    known = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(small_side(known), key, "left")


def split_windows(windows: DataFrame, machines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(windows of known machines, windows held back with reason `unknown_machine`)."""
    cols = windows.columns
    marked = _with_known(windows, machines, "machine_id", "_machine_ok")
    ok = marked.where(F.col("_machine_ok")).select(*cols)
    held = marked.where(F.col("_machine_ok").isNull()).select(*cols, F.lit("unknown_machine").alias("reason"))
    return ok, held


def split_state(state: DataFrame, sensors: DataFrame, machines: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(publishable state rows, held-back rows with the first broken key as reason).

    A row is publishable when its sensor is known, and its machine and site are NULL or known.
    """
    cols = state.columns
    marked = _with_known(state, sensors, "sensor_id", "_sensor_ok")
    marked = _with_known(marked, machines, "machine_id", "_machine_ok")
    marked = _with_known(marked, sites, "site_id", "_site_ok")
    reason = (
        F.when(F.col("_sensor_ok").isNull(), F.lit("unknown_sensor"))
        .when(F.col("machine_id").isNotNull() & F.col("_machine_ok").isNull(), F.lit("unknown_machine"))
        .when(F.col("site_id").isNotNull() & F.col("_site_ok").isNull(), F.lit("unknown_site"))
    )
    marked = marked.withColumn("reason", reason)
    return marked.where(F.col("reason").isNull()).select(*cols), marked.where(F.col("reason").isNotNull()).select(*cols, "reason")
