"""Declared schemas of every table the telemetry pipeline reads or writes.

Schemas are fixed and declared up front: no inference and no evolution, so that a
malformed input shows up as NULLs or as a rejected message rather than as a new column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten fields of one sensor message, in wire order.
MESSAGE_FIELDS: tuple[tuple[str, object], ...] = (
    ("event_id", StringType()),
    ("sensor_id", StringType()),
    ("machine_id", StringType()),
    ("site_id", StringType()),
    ("measure_type", StringType()),
    ("value", DoubleType()),
    ("unit", StringType()),
    ("signal_quality", DoubleType()),
    ("battery_pct", IntegerType()),
    ("timestamp", StringType()),
)

FIELD_NAMES: tuple[str, ...] = tuple(name for name, _ in MESSAGE_FIELDS)

MESSAGE_SCHEMA = StructType([StructField(n, t, True) for n, t in MESSAGE_FIELDS])

# A delivered broker record: position in the log, broker time and the raw payload.
BROKER_SCHEMA = StructType(
    [
        StructField("kafka_partition", IntegerType(), True),
        StructField("kafka_offset", LongType(), True),
        StructField("broker_ts", TimestampType(), True),
        StructField("payload", StringType(), True),
    ]
)

POSITION_COLUMNS: tuple[str, ...] = ("kafka_partition", "kafka_offset", "broker_ts")

READING_COLUMNS: tuple[str, ...] = FIELD_NAMES + ("event_ts", "event_date") + POSITION_COLUMNS

READINGS_SCHEMA = StructType(
    list(MESSAGE_SCHEMA.fields)
    + [StructField("event_ts", TimestampType(), True), StructField("event_date", DateType(), True)]
    + list(BROKER_SCHEMA.fields[:3])
)

# Messages set aside because they cannot make a complete reading.
QUARANTINE_SCHEMA = StructType(
    list(BROKER_SCHEMA.fields[:3])
    + [StructField("payload", StringType(), True), StructField("reason", StringType(), True), StructField("field", StringType(), True)]
)

CLEAN_COLUMNS: tuple[str, ...] = READING_COLUMNS + ("is_anomaly",)

CLEAN_SCHEMA = StructType(list(READINGS_SCHEMA.fields) + [StructField("is_anomaly", BooleanType(), True)])

WINDOW_COLUMNS: tuple[str, ...] = (
    "machine_id",
    "window_start",
    "window_end",
    "avg_value",
    "max_value",
    "n_readings",
    "n_anomalies",
)

WINDOW_SCHEMA = StructType(
    [
        StructField("machine_id", StringType(), True),
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("avg_value", DoubleType(), True),
        StructField("max_value", DoubleType(), True),
        StructField("n_readings", LongType(), True),
        StructField("n_anomalies", LongType(), True),
    ]
)

WINDOW_KEYS: tuple[str, ...] = ("machine_id", "window_start")

STATE_COLUMNS: tuple[str, ...] = (
    "sensor_id",
    "machine_id",
    "site_id",
    "latest_value",
    "latest_unit",
    "latest_is_anomaly",
    "latest_signal_quality",
    "latest_battery_pct",
    "latest_ts",
)

STATE_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType(), True),
        StructField("machine_id", StringType(), True),
        StructField("site_id", StringType(), True),
        StructField("latest_value", DoubleType(), True),
        StructField("latest_unit", StringType(), True),
        StructField("latest_is_anomaly", BooleanType(), True),
        StructField("latest_signal_quality", DoubleType(), True),
        StructField("latest_battery_pct", IntegerType(), True),
        StructField("latest_ts", TimestampType(), True),
    ]
)

STATE_KEYS: tuple[str, ...] = ("sensor_id",)

SENSOR_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType(), True),
        StructField("measure_type", StringType(), True),
        StructField("nominal_min", DoubleType(), True),
        StructField("nominal_max", DoubleType(), True),
        StructField("manufacturer", StringType(), True),
        StructField("installed_on", DateType(), True),
        StructField("accuracy", DoubleType(), True),
    ]
)

MACHINE_SCHEMA = StructType(
    [
        StructField("machine_id", StringType(), True),
        StructField("machine_type", StringType(), True),
        StructField("production_line", StringType(), True),
        StructField("criticality", StringType(), True),
        StructField("commissioned_on", DateType(), True),
        StructField("nominal_capacity", IntegerType(), True),
        StructField("technician", StringType(), True),
        StructField("site_id", StringType(), True),
    ]
)

SITE_SCHEMA = StructType(
    [
        StructField("site_id", StringType(), True),
        StructField("site_name", StringType(), True),
        StructField("region", StringType(), True),
        StructField("site_capacity", IntegerType(), True),
        StructField("time_zone", StringType(), True),
        StructField("manager", StringType(), True),
    ]
)

REVISION_SCHEMA = StructType(
    [
        StructField("revision_id", LongType(), True),
        StructField("batch_no", IntegerType(), True),
        StructField("sensor_id", StringType(), True),
        StructField("measure_type", StringType(), True),
        StructField("nominal_min", StringType(), True),
        StructField("nominal_max", StringType(), True),
        StructField("manufacturer", StringType(), True),
        StructField("installed_on", StringType(), True),
        StructField("accuracy", StringType(), True),
    ]
)
