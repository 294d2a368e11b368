"""Anomaly episodes: a sensor's consecutive out-of-range readings as one incident.

A sensor's readings are cut into time slices, so that a sensor that sends much of all data is
spread over many tasks. Runs of anomalous readings are found within each slice; only those that
touch the start or end of their slice can go on in another, and these are joined by a pass over
one row per sensor and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import MICROS_PER_HOUR, floor_to

EPISODE_COLUMNS = ("sensor_id", "first_event_id", "started_at", "ended_at", "n_readings", "min_value", "max_value", "is_open")


def anomaly_episodes(clean: DataFrame, slice_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Longest runs of consecutive anomalous readings per sensor, ordered by event time and id.

    Any other reading ends an episode, silence does not. `is_open` marks episodes that no later
    reading of the sensor has ended. Readings without sensor or event time are left out. The
    result does not depend on the length of the slices.
    """
    rows = clean.where(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    rows = rows.select("sensor_id", "event_id", "event_ts", "value", "is_anomaly", floor_to("event_ts", slice_micros).alias("slice"))
    in_slice = Window.partitionBy("sensor_id", "slice").orderBy("event_ts", "event_id")
    # The normal readings so far number the runs between them.
    rows = rows.withColumn("run", F.count_if(~F.col("is_anomaly")).over(in_slice))
    runs = rows.groupBy("sensor_id", "slice", "run").agg(
        F.count_if("is_anomaly").alias("n"),
        F.min(F.when(F.col("is_anomaly"), F.struct("event_ts", "event_id"))).alias("first"),
        F.max(F.when(F.col("is_anomaly"), F.col("event_ts"))).alias("last"),
        F.min(F.when(F.col("is_anomaly"), F.col("value"))).alias("low"),
        F.max(F.when(F.col("is_anomaly"), F.col("value"))).alias("high"),
    )
    of_slice = Window.partitionBy("sensor_id", "slice")
    pieces = runs.withColumn("last_run", F.max("run").over(of_slice))

    # Run 0 has no normal reading before it, and the last run none after it.
    slices = pieces.groupBy("sensor_id", "slice").agg(
        F.max("last_run").alias("n_normal"), F.max(F.when(F.col("run") == F.col("last_run"), F.col("n") > 0)).alias("ends_in_run")
    )
    along = Window.partitionBy("sensor_id").orderBy("slice")
    before = F.coalesce(F.lag("ends_in_run").over(along), F.lit(False))
    begins = F.col("ends_in_run") & ~(before & (F.col("n_normal") == 0))
    slices = slices.select(
        "sensor_id", "slice", before.alias("goes_on"), F.lead("slice").over(along).isNull().alias("is_last"), F.count_if(begins).over(along).alias("chain"), begins.alias("begins")
    )

    pieces = pieces.where("n > 0").join(slices, ["sensor_id", "slice"])
    from_before = (F.col("run") == 0) & F.col("goes_on")
    to_end = F.col("run") == F.col("last_run")
    # The chain that a slice's last run begins is counted already; one from before has the number before it.
    chain = F.when(from_before, F.col("chain") - F.col("begins").cast("int")).when(to_end, F.col("chain"))
    single = F.when(chain.isNull(), F.struct("slice", "run"))
    return (
        pieces.groupBy("sensor_id", chain.alias("chain"), single.alias("single"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("ended_at"),
            F.sum("n").alias("n_readings"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.max(to_end & F.col("is_last")).alias("is_open"),
        )
        .withColumns({"first_event_id": F.col("first.event_id"), "started_at": F.col("first.event_ts")})
        .select(*EPISODE_COLUMNS)
    )
