"""Sensor reference loads: validate incoming reference lines and apply them (type 1 SCD).

Lines arrive as text in numbered batches. Valid lines overwrite every attribute of a known
sensor or add a new one; no sensor is ever deleted. Applying batches in order and keeping the
greatest revision within a batch is the same as keeping, per sensor, the valid line with the
greatest (batch_no, revision_id), so the whole load is one top-1 per key and one merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwatch.operators.clean import first_per_key
from millwatch.operators.upsert import upsert

# Measure types a sensor may record.
MEASURE_TYPES = ("temperature", "vibration", "pressure")

SENSOR_ID_PATTERN = r"^cpt-[0-9]{8}$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trimmed(c: Column) -> Column:
    """Text with leading and trailing white space (spaces, tabs, line ends) removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _valid_date(c: Column) -> Column:
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def revision_reason(df: DataFrame) -> Column:
    """First failing check of a reference line, or NULL when the line is valid."""
    sid = trimmed(F.col("sensor_id"))
    checks = [
        ("bad_sensor_id", F.coalesce(sid.rlike(SENSOR_ID_PATTERN), F.lit(False))),
        ("bad_measure_type", F.coalesce(F.col("measure_type").isin(*MEASURE_TYPES), F.lit(False))),
        ("bad_nominal_min", F.coalesce(F.col("nominal_min").rlike(DECIMAL_PATTERN), F.lit(False))),
        ("bad_nominal_max", F.coalesce(F.col("nominal_max").rlike(DECIMAL_PATTERN), F.lit(False))),
        ("bad_installed_on", F.coalesce(_valid_date(F.col("installed_on")), F.lit(False))),
        ("bad_accuracy", F.coalesce(F.col("accuracy").rlike(DECIMAL_PATTERN), F.lit(False))),
    ]
    expr = F.lit(None).cast("string")
    for reason, ok in reversed(checks):
        expr = F.when(~ok, F.lit(reason)).otherwise(expr)
    return expr


def invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Reference lines that fail validation, with the first reason (a quarantine listing)."""
    return (
        revisions.withColumn("reason", revision_reason(revisions))
        .where(F.col("reason").isNotNull())
        .select("revision_id", "batch_no", "sensor_id", "reason")
    )


def typed_revisions(revisions: DataFrame) -> DataFrame:
    """Valid lines cast to the sensor schema, with their batch and revision order."""
    valid = revisions.where(revision_reason(revisions).isNull())
    return valid.select(
        trimmed(F.col("sensor_id")).alias("sensor_id"),
        F.col("measure_type"),
        F.col("nominal_min").cast("double").alias("nominal_min"),
        F.col("nominal_max").cast("double").alias("nominal_max"),
        F.col("manufacturer"),
        F.to_date("installed_on", "yyyy-MM-dd").alias("installed_on"),
        F.col("accuracy").cast("double").alias("accuracy"),
        "batch_no",
        "revision_id",
    )


def load_sensor_dimension(sensors: DataFrame, revisions: DataFrame) -> DataFrame:
    """The sensor dimension after applying every batch of reference lines in order."""
    latest = first_per_key(
        typed_revisions(revisions), ["sensor_id"], [F.col("batch_no").desc(), F.col("revision_id").desc()]
    ).drop("batch_no", "revision_id")
    return upsert(sensors, latest, ["sensor_id"])


def revision_loads(sensors: DataFrame, revisions: DataFrame) -> DataFrame:
    """What each batch of reference lines changes in the sensor dimension, one row per batch.

    Of a batch's valid lines for a sensor the greatest revision wins. It inserts the sensor,
    updates it if a typed attribute differs from what it was before the batch (NULL equals
    NULL), or changes nothing. `n_invalid` counts the lines that fail validation.
    """
    attributes = [c for c in sensors.columns if c != "sensor_id"]
    winners = first_per_key(typed_revisions(revisions), ["batch_no", "sensor_id"], [F.col("revision_id").desc()])
    states = winners.select("sensor_id", "batch_no", F.struct(*attributes).alias("now"))
    start = sensors.select("sensor_id", F.lit(None).cast("int").alias("batch_no"), F.struct(*attributes).alias("now"))
    before = F.lag("now").over(Window.partitionBy("sensor_id").orderBy(F.col("batch_no").asc_nulls_first()))
    steps = states.unionByName(start).withColumn("before", before).where("batch_no is not null")
    known, same = F.col("before").isNotNull(), F.col("before").eqNullSafe(F.col("now"))
    changed = steps.groupBy("batch_no").agg(
        F.count_if(~known).alias("n_inserted"), F.count_if(known & ~same).alias("n_updated"), F.count_if(known & same).alias("n_unchanged")
    )
    lines = revisions.groupBy("batch_no").agg(F.count_if(revision_reason(revisions).isNotNull()).alias("n_invalid"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_inserted", "n_updated", "n_unchanged")]
    return lines.join(changed, "batch_no", "left").select("batch_no", *counts, "n_invalid")
