"""Readings that a live window stream drops, found from the stored readings.

A live stream takes the readings in micro-batches by broker time. Its watermark follows the
newest event time of earlier batches, and a reading misses each window that has closed by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_to, utc_date
from millwatch.operators.joins import lookup
from millwatch.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, flatten_window, window_aggregates
from millwatch.schemas import WINDOW_COLUMNS, WINDOW_KEYS

LATE_COLUMNS = ("event_id", "window_start", "window_end", "machine_id", "sensor_id", "event_ts", "broker_ts", "value", "is_anomaly", "watermark")


def batch_watermarks(readings: DataFrame, trigger_micros: int, delay_micros: int) -> DataFrame:
    """`batch` (start of its broker-time interval) and `watermark`: the newest event time of all
    earlier batches less the delay, NULL for the first.

    The running maximum is taken within each broker day and then carried over the days, so no
    task orders more than a day's batches.
    """
    newest = readings.groupBy(floor_to("broker_ts", trigger_micros).alias("batch")).agg(F.max("event_ts").alias("newest"))
    newest = newest.withColumn("day", utc_date("batch"))
    days = newest.groupBy("day").agg(F.max("newest").alias("of_day"))
    # One row per broker day.
    days = days.select("day", F.max("of_day").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    within = Window.partitionBy("day").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    seen = lookup(newest.withColumn("seen", F.max("newest").over(within)), days, "day")
    watermark = F.timestamp_micros(F.unix_micros(F.greatest("seen", "carried")) - F.lit(delay_micros))
    return seen.select("batch", watermark.alias("watermark"))


def into_windows(readings: DataFrame) -> DataFrame:
    """One row per reading and machine window that it lies in."""
    rows = readings.where(F.col("machine_id").isNotNull() & F.col("event_ts").isNotNull())
    return flatten_window(rows.withColumn("window", F.window("event_ts", WINDOW_SIZE, WINDOW_SLIDE)))


def late_window_readings(clean: DataFrame, trigger_micros: int = 30 * MICROS_PER_SECOND, delay_micros: int = 2 * MICROS_PER_MINUTE) -> DataFrame:
    """Clean readings that a live window stream drops, one row for each window they miss.

    The stream takes a batch every `trigger_micros` of broker time, with a watermark
    `delay_micros` behind the newest event time. A reading may miss both of its windows or only the
    earlier one. Readings without machine, event time or broker time are in no window or batch.
    """
    timed = clean.where(F.col("event_ts").isNotNull() & F.col("broker_ts").isNotNull())
    marks = batch_watermarks(timed, trigger_micros, delay_micros)
    late = lookup(timed.withColumn("batch", floor_to("broker_ts", trigger_micros)), marks, "batch")
    # A window ends after each of its readings, so others need not be put into windows.
    missed = into_windows(late.where(F.col("event_ts") < F.col("watermark"))).where(F.col("window_end") <= F.col("watermark"))
    return missed.select(*LATE_COLUMNS)


def live_windows(clean: DataFrame, late: DataFrame) -> DataFrame:
    """The machine windows as a live stream left them, without the readings that missed them."""
    rows = into_windows(clean).join(late.select("event_id", "window_start"), ["event_id", "window_start"], "left_anti")
    return rows.groupBy("machine_id", "window_start", "window_end").agg(*window_aggregates()).select(*WINDOW_COLUMNS)


def corrected_windows(stored: DataFrame, clean: DataFrame, late: DataFrame) -> DataFrame:
    """Windows that missed readings, computed again from all readings, beside the stored values
    (`old_`). Windows that are right already give no row, so that a second run finds nothing."""
    touched = late.select(*WINDOW_KEYS).distinct()
    rows = into_windows(clean).join(touched, list(WINDOW_KEYS), "left_semi")
    right = rows.groupBy("machine_id", "window_start", "window_end").agg(*window_aggregates()).select(*WINDOW_COLUMNS)
    values = WINDOW_COLUMNS[3:]
    old = stored.select(*WINDOW_KEYS, *[F.col(c).alias(f"old_{c}") for c in values])
    wrong = ~F.col("n_readings").eqNullSafe(F.col("old_n_readings"))
    return right.join(old, list(WINDOW_KEYS), "left").where(wrong).select(*WINDOW_COLUMNS[:3], *[f"old_{c}" for c in values], *values)


def with_dropped(readings: DataFrame, trigger_micros: int = 10 * MICROS_PER_SECOND, delay_micros: int = 10 * MICROS_PER_MINUTE) -> DataFrame:
    """Readings with `dropped`: whether the live cleaning stage leaves them out as late.

    The stage takes a batch every `trigger_micros` of broker time, with a watermark `delay_micros`
    behind the newest event time. Readings without event time are never late.
    """
    marks = batch_watermarks(readings, trigger_micros, delay_micros)
    rows = lookup(readings.withColumn("batch", floor_to("broker_ts", trigger_micros)), marks, "batch")
    late = F.coalesce(F.col("event_ts") <= F.col("watermark"), F.lit(False))
    return rows.select(*readings.columns, late.alias("dropped"))
