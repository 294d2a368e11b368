"""Dashboard model: star joins over the two facts, the four measures and their visuals.

The facts are the machine window table and the sensor state table; the dimensions are
machines, sites and sensors. Star joins are left joins on exact keys, so they never change
a fact's row count (the dimensions are unique on their keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import ratio
from millwatch.operators.joins import small_side

LOW_BATTERY_THRESHOLD = 30


def machine_site(machines: DataFrame, sites: DataFrame, machine_cols: list[str], site_cols: list[str]) -> DataFrame:
    """Machines with their site attributes (left join: unknown sites give NULL)."""
    m = machines.select("machine_id", *machine_cols, "site_id")
    s = sites.select("site_id", *site_cols)
    return m.join(small_side(s), "site_id", "left")


def window_star(windows: DataFrame, machines: DataFrame, sites: DataFrame) -> DataFrame:
    """Machine windows with machine type, line, criticality, site id, site name and region."""
    dim = machine_site(machines, sites, ["machine_type", "production_line", "criticality"], ["site_name", "region"])
    return windows.join(small_side(dim), "machine_id", "left").select(
        *windows.columns, "machine_type", "production_line", "criticality", "site_id", "site_name", "region"
    )


def state_star(state: DataFrame, sensors: DataFrame, machines: DataFrame, sites: DataFrame) -> DataFrame:
    """Sensor state with its sensor's range and maker, its machine's type and that machine's site name."""
    sensor_dim = sensors.select("sensor_id", "measure_type", "nominal_min", "nominal_max", "manufacturer")
    machine_dim = machine_site(machines, sites, ["machine_type"], ["site_name"]).drop("site_id")
    return (
        state.join(small_side(sensor_dim), "sensor_id", "left")
        .join(small_side(machine_dim), "machine_id", "left")
        .select(
            "sensor_id",
            "machine_id",
            "latest_value",
            "latest_is_anomaly",
            "latest_battery_pct",
            "latest_ts",
            "measure_type",
            "nominal_min",
            "nominal_max",
            "manufacturer",
            "machine_type",
            "site_name",
        )
    )


def filter_by(fact: DataFrame, dim: DataFrame, key: str, predicate) -> DataFrame:
    """Restrict a fact to keys whose dimension row satisfies a predicate (a semi join)."""
    keys = dim.where(predicate).select(key)
    return fact.join(small_side(keys), key, "left_semi")


def anomalies_by_machine_type(windows: DataFrame, machines: DataFrame) -> DataFrame:
    """Sum of window anomaly counts per machine type (each anomaly counted once per window)."""
    dim = machines.select("machine_id", "machine_type")
    joined = windows.join(small_side(dim), "machine_id", "left")
    return joined.groupBy("machine_type").agg(F.sum("n_anomalies").cast("long").alias("n_anomalies_windowed"))


def anomalies_by_site(windows: DataFrame, machines: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum of window anomaly counts per site of the window's machine."""
    dim = machine_site(machines, sites, [], ["site_name"])
    joined = windows.join(small_side(dim), "machine_id", "left")
    return joined.groupBy("site_id", "site_name").agg(F.sum("n_anomalies").cast("long").alias("n_anomalies_windowed"))


def mean_of_window_means(windows: DataFrame) -> DataFrame:
    """Per machine: window count and the unweighted mean of the window means."""
    return windows.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_windows"), F.avg("avg_value").alias("mean_of_window_means")
    )


def low_battery_by_site(state: DataFrame, threshold: int = LOW_BATTERY_THRESHOLD) -> DataFrame:
    """Per site of the state rows: sensors whose latest battery is strictly below the threshold."""
    return state.groupBy("site_id").agg(
        F.count_if(F.col("latest_battery_pct") < F.lit(threshold)).alias("n_low_battery")
    )


def low_battery_sensors(state: DataFrame, threshold: int = LOW_BATTERY_THRESHOLD) -> DataFrame:
    """The sensors counted by the low-battery card."""
    return state.where(F.col("latest_battery_pct") < F.lit(threshold)).select(
        "sensor_id", "machine_id", "site_id", "latest_battery_pct", "latest_ts"
    )


def anomalous_sensors_by_site(state: DataFrame) -> DataFrame:
    """Per site of the state rows: sensors and sensors whose latest reading is flagged."""
    return state.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_sensors"), F.count_if(F.col("latest_is_anomaly")).alias("n_anomalous_sensors")
    )


def fleet_kpi_cards(windows: DataFrame, state: DataFrame, threshold: int = LOW_BATTERY_THRESHOLD) -> DataFrame:
    """The four measures over the whole fleet in one row; counts are 0 when nothing matches.

    Both facts are stacked into one column set and reduced by a single global aggregate.
    """
    w = windows.select(
        F.col("n_anomalies").cast("long").alias("n_anomalies"),
        F.col("avg_value"),
        F.lit(None).cast("int").alias("battery"),
        F.lit(None).cast("boolean").alias("flag"),
    )
    s = state.select(
        F.lit(None).cast("long").alias("n_anomalies"),
        F.lit(None).cast("double").alias("avg_value"),
        F.col("latest_battery_pct").alias("battery"),
        F.col("latest_is_anomaly").alias("flag"),
    )
    return w.unionByName(s).agg(
        F.coalesce(F.sum("n_anomalies"), F.lit(0)).cast("long").alias("n_anomalies_windowed"),
        F.avg("avg_value").alias("mean_of_window_means"),
        F.count_if(F.col("battery") < F.lit(threshold)).alias("n_low_battery"),
        F.count_if(F.col("flag")).alias("n_anomalous_sensors"),
    )


def true_anomalies_by_machine_type(clean: DataFrame, windowed: DataFrame, machines: DataFrame) -> DataFrame:
    """Anomalous readings per machine type counted once, beside the windowed sum."""
    dim = machines.select("machine_id", "machine_type")
    rows = clean.where(F.col("machine_id").isNotNull() & F.col("event_ts").isNotNull())
    true_counts = (
        rows.join(small_side(dim), "machine_id", "left")
        .groupBy("machine_type")
        .agg(F.count_if(F.col("is_anomaly")).alias("n_anomalies_true"))
    )
    joined = true_counts.join(windowed, true_counts["machine_type"].eqNullSafe(windowed["machine_type"]), "left")
    return joined.select(
        true_counts["machine_type"],
        "n_anomalies_true",
        F.coalesce(windowed["n_anomalies_windowed"], F.lit(0)).cast("long").alias("n_anomalies_windowed"),
    )


def anomaly_summary(clean: DataFrame) -> DataFrame:
    """Clean readings, anomalies and their rate (NULL on an empty table), in one pass."""
    agg = clean.agg(F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("is_anomaly")).alias("n_anomalies"))
    return agg.select("n_readings", "n_anomalies", ratio("n_anomalies", "n_readings").alias("anomaly_rate"))


def anomalous_readings(clean: DataFrame, sensors: DataFrame) -> DataFrame:
    """Flagged readings with the bounds they broke."""
    bounds = sensors.select("sensor_id", "nominal_min", "nominal_max")
    flagged = clean.where(F.col("is_anomaly"))
    return flagged.join(small_side(bounds), "sensor_id", "left").select(
        "event_id", "sensor_id", "machine_id", "value", "nominal_min", "nominal_max", "event_ts"
    )


def top_n(df: DataFrame, n: int, order: list) -> DataFrame:
    """First n rows under a total order (planned as a take-ordered, no global sort)."""
    return df.orderBy(*order).limit(n)


def machine_status_board(state: DataFrame, machines: DataFrame, sites: DataFrame) -> DataFrame:
    """One line per machine of the state table: sensors, anomalies, lowest battery, last update."""
    per_machine = (
        state.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.count(F.lit(1)).alias("n_sensors"),
            F.count_if(F.col("latest_is_anomaly")).alias("n_anomalous"),
            F.min("latest_battery_pct").alias("min_battery_pct"),
            F.max("latest_ts").alias("last_ts"),
        )
    )
    dim = machine_site(machines, sites, ["machine_type"], ["site_name"]).drop("site_id")
    return per_machine.join(small_side(dim), "machine_id", "left").select(
        "machine_id", "machine_type", "site_name", "n_sensors", "n_anomalous", "min_battery_pct", "last_ts"
    )


def top_anomalous_machines(clean: DataFrame, machines: DataFrame, n: int = 10) -> DataFrame:
    """Machines ranked by anomalous readings (ties by id), the first n, with type and rate."""
    per_machine = (
        clean.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("is_anomaly")).alias("n_anomalies"))
    )
    top = top_n(per_machine, n, [F.col("n_anomalies").desc(), F.col("machine_id").asc()])
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("n_anomalies").desc(), F.col("machine_id").asc())).cast("int"),
    )
    dim = machines.select("machine_id", "machine_type")
    return ranked.join(small_side(dim), "machine_id", "left").select(
        "rank",
        "machine_id",
        "machine_type",
        "n_readings",
        "n_anomalies",
        ratio("n_anomalies", "n_readings").alias("anomaly_rate"),
    )
