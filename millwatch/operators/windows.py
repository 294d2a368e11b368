"""Sliding-window statistics per machine.

Windows are half-open and epoch-aligned (UTC). With a size of twice the slide every reading
lies in two windows; Spark expands each row into its windows and aggregates partially before
the shuffle, so a hot machine costs no more than its number of windows after the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.schemas import WINDOW_COLUMNS

WINDOW_SIZE = "2 minutes"
WINDOW_SLIDE = "1 minute"


def window_aggregates(value: str = "value", flag: str = "is_anomaly") -> list:
    """Mean and maximum of known values (NaN is largest and makes the mean NaN), row count
    including NULL values, and the count of flagged rows (0 when none)."""
    return [
        F.avg(value).alias("avg_value"),
        F.max(value).alias("max_value"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col(flag)).alias("n_anomalies"),
    ]


def window_stats(
    clean: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    keys: tuple[str, ...] = ("machine_id",),
    time_col: str = "event_ts",
) -> DataFrame:
    """Mean, max, reading count and anomaly count per key and sliding window.

    Rows with a NULL key part of `machine_id` or NULL time are left out; empty windows give
    no row. Extra grouping keys (such as `measure_type`) keep NULL as a group of its own.
    """
    rows = clean.where(F.col("machine_id").isNotNull() & F.col(time_col).isNotNull())
    grouped = rows.groupBy(*keys, F.window(time_col, size, slide).alias("window")).agg(*window_aggregates())
    extra = [k for k in keys if k != "machine_id"]
    return flatten_window(grouped).select(*WINDOW_COLUMNS, *extra)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the window struct by `window_start` and `window_end` columns."""
    return (
        df.withColumn("window_start", F.col("window.start"))
        .withColumn("window_end", F.col("window.end"))
        .drop("window")
    )


def windows_by_wave(clean: DataFrame, wave: str) -> DataFrame:
    """Each machine window as it stands after every wave of readings that touches it.

    Readings are aggregated once per window and wave, and the values of a wave then add up those
    of the waves before it. Returns the window columns and the wave.
    """
    rows = clean.where(F.col("machine_id").isNotNull() & F.col("event_ts").isNotNull())
    grouped = rows.groupBy("machine_id", F.window("event_ts", WINDOW_SIZE, WINDOW_SLIDE).alias("window"), wave).agg(
        F.sum("value").alias("total"), F.count("value").alias("known"), *window_aggregates()[1:]
    )
    so_far = Window.partitionBy("machine_id", "window").orderBy(wave)
    known = F.sum("known").over(so_far)
    return flatten_window(
        grouped.select(
            "machine_id",
            "window",
            F.when(known > 0, F.sum("total").over(so_far) / known).alias("avg_value"),
            F.max("max_value").over(so_far).alias("max_value"),
            F.sum("n_readings").over(so_far).alias("n_readings"),
            F.sum("n_anomalies").over(so_far).alias("n_anomalies"),
            wave,
        )
    ).select(*WINDOW_COLUMNS, wave)
