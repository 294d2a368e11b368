"""Slow changes of sensors: drift against a twin on the same machine, and draining batteries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.columns import MICROS_PER_DAY, epoch_micros
from millwatch.operators.kpis import LOW_BATTERY_THRESHOLD
from millwatch.operators.windows import WINDOW_SIZE, WINDOW_SLIDE

#: Where the time axis of trends starts (2026-01-01 UTC, in microseconds). Any start gives the same
#: lines; one near the readings loses fewer digits in doubles.
TREND_ORIGIN = 1_767_225_600_000_000


def twin_sensor_offsets(clean: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """How far apart two sensors of one measure type on one machine are, over their shared windows.

    A sensor's level is the mean of its known values in a window. One row per pair that shares a
    window, `sensor_a` being the smaller id: the number of shared windows, the mean of a's level
    less b's, and the greatest distance. Readings are reduced to levels before sensors are paired,
    so a busy sensor counts once in each window. Readings without machine, sensor, measure type,
    event time or value are left out.
    """
    keys = ["machine_id", "measure_type", "window"]
    rows = clean.where(~F.isnan("value")).dropna(subset=["machine_id", "measure_type", "sensor_id", "event_ts", "value"])
    levels = rows.groupBy(*keys[:2], F.window("event_ts", size, slide).alias("window"), "sensor_id").agg(F.avg("value").alias("level"))
    a, b = (levels.select(*keys, F.col("sensor_id").alias(f"sensor_{s}"), F.col("level").alias(f"level_{s}")) for s in "ab")
    offset = F.col("level_a") - F.col("level_b")
    pairs = a.join(b, keys).where("sensor_a < sensor_b").groupBy(*keys[:2], "sensor_a", "sensor_b").agg(
        F.count("*").alias("n_windows"), F.avg(offset).alias("mean_offset"), F.max(F.abs(offset)).alias("max_offset")
    )
    # Sums of equal values in another order differ in their last digits.
    exact = {c: F.when(F.abs(c) <= 1e-9, 0.0).otherwise(F.col(c)) for c in ("mean_offset", "max_offset")}
    return pairs.withColumns(exact)


def battery_forecast(clean: DataFrame, threshold: float = LOW_BATTERY_THRESHOLD) -> DataFrame:
    """Days until each sensor's battery falls to the threshold, along its least-squares line.

    One row per sensor with readings at two times or more. `pct_per_day` is the line's slope and
    `level_pct` its value at the last reading. `days_left` is 0 for a battery below the threshold
    and NULL for one that doesn't drain. The line comes from one grouped aggregate, whatever the
    number or order of a sensor's readings.
    """
    rows = clean.dropna(subset=["sensor_id", "event_ts", "battery_pct"]).withColumn("at", (epoch_micros("event_ts") - TREND_ORIGIN).cast("double"))
    lines = rows.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"),
        F.max("event_ts").alias("last_ts"),
        F.when(F.min("battery_pct") == F.max("battery_pct"), 0.0).otherwise(F.regr_slope("battery_pct", "at") * MICROS_PER_DAY).alias("pct_per_day"),
        F.avg("battery_pct").alias("mean_pct"),
        ((F.max("at") - F.avg("at")) / MICROS_PER_DAY).alias("days_from_mean"),
        F.min("event_ts").alias("first_ts"),
    )
    lines = lines.where("first_ts < last_ts").withColumn("level_pct", F.col("mean_pct") + F.col("pct_per_day") * F.col("days_from_mean"))
    above = F.col("level_pct") - threshold
    days_left = F.when(above < -1e-6, 0.0).when(F.col("pct_per_day") < 0, F.when(above <= 1e-6, 0.0).otherwise(above / -F.col("pct_per_day")))
    return lines.select("sensor_id", "n_readings", "last_ts", "pct_per_day", "level_pct", days_left.alias("days_left"))
