"""Latest state per sensor.

The newest reading wins by event time, ties going to the greatest event id, so the answer
does not depend on delivery order. The top-1 is planned as a group limit on both sides of
the shuffle, so a sensor that sends a third of all messages still leaves each map task as
one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.operators.clean import first_per_key
from millwatch.schemas import STATE_COLUMNS


def latest_per_key(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """The whole newest row per key under the given descending order."""
    return first_per_key(df, keys, order_by)


def state_rows(clean: DataFrame) -> DataFrame:
    """Project clean readings onto the state schema (one candidate row per reading)."""
    return clean.select(
        "sensor_id",
        "machine_id",
        "site_id",
        F.col("value").alias("latest_value"),
        F.col("unit").alias("latest_unit"),
        F.col("is_anomaly").alias("latest_is_anomaly"),
        F.col("signal_quality").alias("latest_signal_quality"),
        F.col("battery_pct").alias("latest_battery_pct"),
        F.col("event_ts").alias("latest_ts"),
        "event_id",
    )


def sensor_state(clean: DataFrame) -> DataFrame:
    """Latest reading of each sensor over clean readings with a sensor id and event time."""
    rows = state_rows(clean.where(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull()))
    latest = latest_per_key(rows, ["sensor_id"], [F.col("latest_ts").desc(), F.col("event_id").desc()])
    return latest.select(*STATE_COLUMNS)


def write_history(clean: DataFrame, wave: str) -> DataFrame:
    """Inserts and updates made to the state table when clean readings arrive wave by wave.

    Each wave is merged with the time guard: a sensor seen for the first time is inserted,
    and a known sensor is updated when the newest reading of the wave is at least as new
    as the stored one, which is the newest of all earlier waves. So only one row per
    (sensor, wave) is needed: the wave's newest event time, reduced map-side, so a sensor
    that sends a third of all readings is one row per task before the shuffle. The
    per-sensor ordering then runs over those few rows (one per wave).

    Returns one row per wave that changed the table: `wave`, `n_inserted`, `n_updated`.
    """
    rows = clean.where(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    per_wave = rows.groupBy("sensor_id", F.col(wave).alias("_wave")).agg(F.max("event_ts").alias("_newest"))
    by_sensor = Window.partitionBy("sensor_id").orderBy("_wave")
    stored = F.max("_newest").over(by_sensor.rowsBetween(Window.unboundedPreceding, -1))
    marked = per_wave.withColumn("_stored", stored)
    counts = marked.groupBy("_wave").agg(
        F.count_if(F.col("_stored").isNull()).alias("n_inserted"),
        F.count_if(F.col("_newest") >= F.col("_stored")).alias("n_updated"),
    )
    return counts.where(F.col("n_inserted") + F.col("n_updated") > 0).select(
        F.col("_wave").alias(wave), "n_inserted", "n_updated"
    )
