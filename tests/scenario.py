"""A hand-sized two-wave delivery of sensor messages with known windows and state.

Made-up readings for the tests: five sensors with ranges, one sensor missing from the
dimension, two machines, and a second wave that repeats one event, brings an older
reading, a NULL value, a tie on event time and an unknown sensor.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from millwatch.schemas import BROKER_SCHEMA, MACHINE_SCHEMA, SENSOR_SCHEMA

# (wave, event, sensor, machine, value, battery, event time on 2024-01-01)
READINGS = [
    (1, "e1", "s1", "m1", 50.0, 80, "10:00:10"),
    (1, "e2", "s1", "m1", 85.0, 79, "10:00:50"),
    (1, "e3", "s2", "m1", 15.0, 29, "10:01:00"),
    (1, "e4", "s3", "m2", 0.5, 19, "10:00:30"),
    (1, "e5", "s4", "m2", 5.5, 30, "10:00:40"),
    (2, "e1", "s1", "m1", 50.0, 80, "10:00:10"),
    (2, "e6", "s1", "m1", 99.0, 81, "10:00:20"),
    (2, "e7", "s3", "m2", None, 18, "10:01:30"),
    (2, "e8", "s2", "m1", 13.0, 28, "10:01:00"),
    (2, "e9", "s9", "m2", 300.0, 50, "10:01:40"),
]

# sensor -> (measure type, nominal min, nominal max)
RANGES = {
    "s1": ("temperature", 10.0, 85.0),
    "s2": ("vibration", 0.0, 12.0),
    "s3": ("pressure", 1.0, 10.0),
    "s4": ("temperature", 10.0, None),
    "s5": ("temperature", 10.0, 85.0),
}
UNITS = {"temperature": "celsius", "vibration": "mm/s", "pressure": "bar"}
MACHINES = {"m1": ("press", "site-a"), "m2": ("conveyor", "site-a")}


def payload(event, sensor, machine, value, battery, clock) -> str:
    measure = RANGES.get(sensor, ("temperature",))[0]
    return json.dumps(
        {
            "event_id": event,
            "sensor_id": sensor,
            "machine_id": machine,
            "site_id": MACHINES[machine][1],
            "measure_type": measure,
            "value": value,
            "unit": UNITS[measure],
            "signal_quality": 0.9,
            "battery_pct": battery,
            "timestamp": f"2024-01-01T{clock}.000Z",
        }
    )


def messages(spark: SparkSession, waves: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Broker records of the chosen waves, wave 2 stored an hour after wave 1."""
    rows = []
    for offset, (wave, event, sensor, machine, value, battery, clock) in enumerate(READINGS):
        if wave not in waves:
            continue
        stored = dt.datetime(2024, 1, 1, 10 + wave, 0, offset)
        rows.append((0, offset, stored, payload(event, sensor, machine, value, battery, clock)))
    return spark.createDataFrame(rows, BROKER_SCHEMA)


def sensors(spark: SparkSession) -> DataFrame:
    rows = [(s, m, lo, hi, "acme", None, None) for s, (m, lo, hi) in RANGES.items()]
    return spark.createDataFrame(rows, SENSOR_SCHEMA)


def machines(spark: SparkSession) -> DataFrame:
    rows = [(m, t, "line-1", "high", None, None, None, site) for m, (t, site) in MACHINES.items()]
    return spark.createDataFrame(rows, MACHINE_SCHEMA)
