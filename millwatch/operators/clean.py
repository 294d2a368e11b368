"""Cleaning: one reading per event id, flagged against its sensor's nominal range.

Deduplication keeps the copy delivered first, a total order on (broker_ts, partition,
offset), so the result does not depend on how the input was split. It is a top-1 per event
id: Spark plans it as a partial group limit before the shuffle and a final one after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import out_of_range
from millwatch.operators.joins import lookup
from millwatch.schemas import CLEAN_COLUMNS

DELIVERY_ORDER = ("broker_ts", "kafka_partition", "kafka_offset")


def first_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order: list) -> DataFrame:
    """Keep the first row of each key under the given total order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def deduplicate_first_delivered(readings: DataFrame) -> DataFrame:
    """One reading per non-NULL event id: the copy delivered first; later copies are dropped."""
    return first_per_key(
        readings.where(F.col("event_id").isNotNull()),
        ["event_id"],
        [F.col(c).asc() for c in DELIVERY_ORDER],
    )


def sensor_ranges(sensors: DataFrame) -> DataFrame:
    """The range lookup: sensor id and its nominal bounds only (column pruning at the scan)."""
    return sensors.select("sensor_id", "nominal_min", "nominal_max")


def with_ranges(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Left join on the exact sensor id; readings of unknown sensors keep NULL bounds."""
    return lookup(readings, sensor_ranges(sensors), "sensor_id", "left")


def flag_anomalies(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add `is_anomaly`; no reading is dropped. Measure type is not compared."""
    joined = with_ranges(readings, sensors)
    flagged = joined.withColumn("is_anomaly", out_of_range("value", "nominal_min", "nominal_max"))
    return flagged.select(*CLEAN_COLUMNS)


def clean_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Batch cleaning: deduplicate by event id, then flag out-of-range values."""
    return flag_anomalies(deduplicate_first_delivered(readings), sensors)


def anomalies(clean: DataFrame) -> DataFrame:
    """Clean readings flagged outside their nominal range."""
    return clean.where(F.col("is_anomaly"))
