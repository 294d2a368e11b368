"""New nominal ranges for readings that are stored already.

Only sensors whose range changed are looked at, and the tables built on the readings are
corrected by what changed: a flag that turned adds one to the anomaly counts of the reading's
windows or takes one away. Nothing is computed anew from all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.columns import out_of_range
from millwatch.operators.joins import lookup
from millwatch.operators.lateness import into_windows
from millwatch.schemas import STATE_COLUMNS, WINDOW_COLUMNS, WINDOW_KEYS

FLAG_CHANGE_COLUMNS = (
    "event_id", "sensor_id", "machine_id", "event_ts", "value", "old_min", "old_max", "new_min", "new_max", "was_anomaly", "is_anomaly",
)


def changed_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sensors whose nominal range differs between two states of the dimension, with both ranges."""
    old, new = (d.select("sensor_id", F.col("nominal_min").alias(f"{s}_min"), F.col("nominal_max").alias(f"{s}_max")) for d, s in ((before, "old"), (after, "new")))
    same = F.col("old_min").eqNullSafe(F.col("new_min")) & F.col("old_max").eqNullSafe(F.col("new_max"))
    return old.join(new, "sensor_id", "full_outer").where(~same)


def flag_changes(clean: DataFrame, ranges: DataFrame) -> DataFrame:
    """Clean readings whose flag differs from what their sensor's changed range asks for, with
    their event date. Flags that are right already give no row."""
    now = lookup(clean.withColumnRenamed("is_anomaly", "was_anomaly"), ranges, "sensor_id", "inner")
    now = now.withColumn("is_anomaly", out_of_range("value", "new_min", "new_max"))
    return now.where(F.col("is_anomaly") != F.col("was_anomaly")).select(*FLAG_CHANGE_COLUMNS, "event_date")


def with_new_flags(clean: DataFrame, ranges: DataFrame) -> DataFrame:
    """The clean readings with the flags that the changed ranges ask for; all others stay."""
    joined = lookup(clean, ranges.select("sensor_id", "new_min", "new_max", F.lit(True).alias("_changed")), "sensor_id")
    flag = F.when(F.col("_changed"), out_of_range("value", "new_min", "new_max")).otherwise(F.col("is_anomaly"))
    return joined.withColumn("is_anomaly", flag).select(*clean.columns)


def corrected_window_counts(windows: DataFrame, flips: DataFrame) -> DataFrame:
    """Stored machine windows whose anomaly count changes with the flags, with the new count."""
    turn = F.sum(F.when(F.col("is_anomaly"), 1).otherwise(-1)).alias("_turn")
    turned = into_windows(flips).groupBy(*WINDOW_KEYS).agg(turn).where("_turn <> 0")
    joined = windows.join(turned, list(WINDOW_KEYS))
    return joined.withColumn("n_anomalies", F.col("n_anomalies") + F.col("_turn")).select(*WINDOW_COLUMNS)


def corrected_states(states: DataFrame, ranges: DataFrame) -> DataFrame:
    """Stored sensor states whose anomaly flag changes with their sensor's range."""
    joined = lookup(states, ranges, "sensor_id", "inner")
    flag = out_of_range("latest_value", "new_min", "new_max")
    return joined.where(flag != F.col("latest_is_anomaly")).withColumn("latest_is_anomaly", flag).select(*STATE_COLUMNS)
