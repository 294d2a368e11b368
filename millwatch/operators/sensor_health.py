"""Per-sensor, per-site and per-machine health reports over the clean readings.

Every report is a grouped aggregate with map-side partial aggregation, so a sensor that sends
a third of all messages is reduced inside each map task before the shuffle. Where an order
within a sensor matters (reporting gaps), the work is first reduced to per-bucket summaries,
so no task ever holds all the readings of one sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_to,
    local_date,
    ratio,
    seconds_between,
)
from millwatch.operators.clean import first_per_key
from millwatch.operators.joins import lookup, small_side


def sensor_topology(clean: DataFrame) -> DataFrame:
    """Distinct (sensor, machine, site) seen on readings, with counts and time span."""
    return (
        clean.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "machine_id", "site_id")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )


def sensor_moves(clean: DataFrame) -> DataFrame:
    """Sensors whose readings name more than one machine, one row per (sensor, machine).

    Each row gives the readings seen on that machine and the first and last event time
    there, so a moved sensor shows as consecutive spans and a miswired one as overlapping
    spans. The first aggregate combines map-side, so a hot sensor is reduced in every task;
    the machine count per sensor then runs over those few summary rows only.
    """
    spans = (
        clean.where(F.col("sensor_id").isNotNull() & F.col("machine_id").isNotNull())
        .groupBy("sensor_id", "machine_id")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    )
    n_machines = F.count(F.lit(1)).over(Window.partitionBy("sensor_id"))
    return (
        spans.withColumn("n_machines", n_machines)
        .where(F.col("n_machines") > 1)
        .select("sensor_id", "machine_id", "n_machines", "n_readings", "first_ts", "last_ts")
    )


def sensor_reading_counts(clean: DataFrame) -> DataFrame:
    """Readings and anomalies per sensor (NULL one group) and each sensor's share of all rows.

    The grand total is a scalar subquery, evaluated once and passed to every task.
    """
    per_sensor = clean.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("is_anomaly")).alias("n_anomalies")
    )
    total = clean.select(F.count(F.lit(1))).scalar()
    return per_sensor.select("sensor_id", "n_readings", "n_anomalies", ratio(F.col("n_readings"), total).alias("share"))


def stale_sensors(state: DataFrame, hours: float = 6.0) -> DataFrame:
    """State rows older than the fleet's newest reading by more than `hours`."""
    now = state.select(F.max("latest_ts")).scalar()
    silent = seconds_between(now, F.col("latest_ts")) / F.lit(3600.0)
    return (
        state.where(epoch_micros("latest_ts") < epoch_micros(now) - F.lit(int(hours * MICROS_PER_HOUR)))
        .select("sensor_id", "machine_id", "latest_ts", silent.alias("hours_silent"))
    )


def window_count_reconciliation(clean: DataFrame, windows: DataFrame) -> DataFrame:
    """Per machine: clean readings and the sum of window reading counts (should be twice)."""
    per_machine = (
        clean.where(F.col("machine_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("n_clean"))
    )
    slots = windows.groupBy("machine_id").agg(F.sum("n_readings").cast("long").alias("n_window_slots"))
    joined = per_machine.join(slots, "machine_id", "left").withColumn(
        "n_window_slots", F.coalesce(F.col("n_window_slots"), F.lit(0).cast("long"))
    )
    return joined.select(
        "machine_id", "n_clean", "n_window_slots", (F.col("n_window_slots") == 2 * F.col("n_clean")).alias("ok")
    )


def sensor_reporting_gaps(clean: DataFrame, gap_minutes: float = 10.0) -> DataFrame:
    """Silences longer than `gap_minutes` between consecutive distinct reading times per sensor.

    Times are bucketed by the gap length: two readings in one bucket are closer than the gap,
    so a gap can only run from the last time of a bucket to the first time of the sensor's
    next non-empty bucket. Each bucket is reduced to its (min, max) by a partial aggregate,
    and only those summaries are ordered per sensor.
    """
    gap_micros = int(gap_minutes * MICROS_PER_MINUTE)
    rows = clean.where(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    buckets = rows.groupBy("sensor_id", floor_to("event_ts", gap_micros).alias("_bucket")).agg(
        F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last")
    )
    w = Window.partitionBy("sensor_id").orderBy("_bucket")
    paired = buckets.withColumn("gap_start", F.lag("_last").over(w)).withColumn("gap_end", F.col("_first"))
    return (
        paired.where(F.col("gap_start").isNotNull())
        .where(epoch_micros("gap_end") - epoch_micros("gap_start") > F.lit(gap_micros))
        .select(
            "sensor_id",
            "gap_start",
            "gap_end",
            (seconds_between("gap_end", "gap_start") / F.lit(60.0)).alias("gap_minutes"),
        )
    )


def sensor_value_extremes(clean: DataFrame, sensors: DataFrame) -> DataFrame:
    """Observed min and max (NULL and NaN left out), NaN and NULL counts, beside the range."""
    finite = F.when(~F.isnan("value"), F.col("value"))
    per_sensor = (
        clean.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            F.count_if(F.isnan("value")).alias("n_nan"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
        )
    )
    bounds = sensors.select("sensor_id", "nominal_min", "nominal_max")
    return per_sensor.join(small_side(bounds), "sensor_id", "left")


def battery_drain(clean: DataFrame) -> DataFrame:
    """Battery at each sensor's first and last reading (by event time, ties to the greatest
    event id), the drop between them and the hours elapsed.

    Each end is a top-1 per sensor, planned as a partial group limit before the shuffle, so
    only two rows per sensor and map task cross the network.
    """
    rows = clean.where(
        F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("battery_pct").isNotNull()
    ).select("sensor_id", "event_id", "event_ts", "battery_pct")
    first = first_per_key(rows, ["sensor_id"], [F.col("event_ts").asc(), F.col("event_id").desc()])
    last = first_per_key(rows, ["sensor_id"], [F.col("event_ts").desc(), F.col("event_id").desc()])
    joined = first.select(
        "sensor_id", F.col("battery_pct").alias("first_battery_pct"), F.col("event_ts").alias("_first_ts")
    ).join(
        last.select("sensor_id", F.col("battery_pct").alias("last_battery_pct"), F.col("event_ts").alias("_last_ts")),
        "sensor_id",
    )
    return joined.select(
        "sensor_id",
        "first_battery_pct",
        "last_battery_pct",
        (F.col("first_battery_pct") - F.col("last_battery_pct")).alias("drop_pct"),
        (seconds_between("_last_ts", "_first_ts") / F.lit(3600.0)).alias("hours"),
    )


def sensor_anomaly_rates(clean: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor: readings, readings with a value, anomalies, rate and recorded measure type."""
    per_sensor = (
        clean.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count("value").alias("n_with_value"),
            F.count_if(F.col("is_anomaly")).alias("n_anomalies"),
        )
    )
    dim = sensors.select("sensor_id", "measure_type")
    return per_sensor.join(small_side(dim), "sensor_id", "left").select(
        "sensor_id", "measure_type", "n_readings", "n_with_value", "n_anomalies",
        ratio("n_anomalies", "n_readings").alias("anomaly_rate"),
    )


def site_daily_anomaly_rate(clean: DataFrame) -> DataFrame:
    """Per site (as on the reading) and event date: readings, anomalies and rate."""
    return clean.groupBy("site_id", "event_date").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("is_anomaly")).alias("n_anomalies")
    ).withColumn("anomaly_rate", ratio("n_anomalies", "n_readings"))


def site_local_daily_anomaly_rate(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site (as on the reading) and the plant's own calendar day: readings, anomalies, rate.

    The day comes from the site's `time_zone`, so a plant's day runs from its local midnight
    to the next, as its shift reports count it. The sites dimension is a broadcast lookup
    (one row per plant), so the readings are not shuffled for the join, and the aggregate
    combines map-side. Readings whose site is unknown, or has no zone, keep a NULL day.
    """
    zones = sites.select("site_id", "time_zone")
    rows = lookup(clean.select("site_id", "event_ts", "is_anomaly"), zones, "site_id", "left")
    day = local_date("event_ts", "time_zone").alias("local_date")
    return (
        rows.groupBy("site_id", "time_zone", day)
        .agg(F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("is_anomaly")).alias("n_anomalies"))
        .withColumn("anomaly_rate", ratio("n_anomalies", "n_readings"))
    )


def site_hourly_means(clean: DataFrame) -> DataFrame:
    """Hourly tumbling statistics per site and measure type (UTC hours)."""
    rows = clean.where(F.col("event_ts").isNotNull())
    return rows.groupBy("site_id", "measure_type", floor_to("event_ts", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.count_if(F.col("is_anomaly")).alias("n_anomalies"),
    )


def silent_sensors(sensors: DataFrame, clean: DataFrame) -> DataFrame:
    """Reference sensors with no clean reading under their exact id."""
    seen = clean.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    return sensors.join(seen, "sensor_id", "left_anti").select("sensor_id", "measure_type", "manufacturer", "installed_on")


def approx_sensors_by_site_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting sensors per site and day (HyperLogLog++ sketch)."""
    return (
        clean.where(F.col("sensor_id").isNotNull())
        .groupBy("site_id", "event_date")
        .agg(F.approx_count_distinct("sensor_id", rsd).cast("double").alias("n_sensors"))
    )


def approx_value_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of finite values per measure type, with an exact count."""
    rows = clean.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return rows.groupBy("measure_type").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    ).select("measure_type", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
