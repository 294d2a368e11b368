"""Delivery diagnostics over the decoded broker log: repeats, resends, delays, partitions.

All are grouped aggregates on event id, partition or date with map-side partial aggregation;
quantiles use Spark's mergeable approximate percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.columns import seconds_between, utc_date
from millwatch.schemas import FIELD_NAMES


def duplicate_deliveries(readings_with_payload: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, distinct payloads and the delivery span."""
    return (
        readings_with_payload.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct(F.col("payload")).alias("n_payloads"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .where(F.col("n_copies") > 1)
    )


def _content_key() -> F.Column:
    """Null-safe, NaN-safe identity of the ten decoded fields (to_json writes NULL and NaN)."""
    return F.to_json(F.struct(*[F.col(n) for n in FIELD_NAMES]), {"ignoreNullFields": "false"})


def conflicting_resends(readings: DataFrame) -> DataFrame:
    """Event ids whose copies disagree in content, with the copy kept (first delivered) and
    the value of the copy delivered last."""
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    rows = readings.where(F.col("event_id").isNotNull()).select(
        "event_id", "value", "kafka_partition", "kafka_offset", order.alias("_order"), _content_key().alias("_content")
    )
    grouped = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("_content").alias("n_versions"),
        F.min_by(F.struct("kafka_partition", "kafka_offset", "value"), "_order").alias("_kept"),
        F.max_by(F.col("value"), "_order").alias("last_value"),
    )
    return grouped.where(F.col("n_versions") > 1).select(
        "event_id",
        "n_copies",
        "n_versions",
        F.col("_kept.kafka_partition").alias("kept_partition"),
        F.col("_kept.kafka_offset").alias("kept_offset"),
        F.col("_kept.value").alias("kept_value"),
        "last_value",
    )


def delayed_deliveries(readings: DataFrame, limit_seconds: float = 600.0) -> DataFrame:
    """Readings that reached the broker more than `limit_seconds` after their event time
    (late) or before it (early), with the delay."""
    delay = seconds_between("broker_ts", "event_ts")
    rows = readings.where(F.col("event_ts").isNotNull()).withColumn("delay_seconds", delay)
    kind = F.when(F.col("delay_seconds") > F.lit(limit_seconds), F.lit("late")).when(
        F.col("delay_seconds") < F.lit(0.0), F.lit("early")
    )
    return (
        rows.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("kafka_partition", "kafka_offset", "event_id", "sensor_id", "event_ts", "broker_ts", "delay_seconds", "kind")
    )


def ingest_latency_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of delivery delay per log partition and broker day."""
    rows = readings.where(F.col("event_ts").isNotNull()).select(
        "kafka_partition", utc_date("broker_ts").alias("broker_date"), seconds_between("broker_ts", "event_ts").alias("delay")
    )
    return rows.groupBy("kafka_partition", "broker_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", [0.5, 0.99], accuracy).alias("_q"),
    ).select("kafka_partition", "broker_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def event_date_partitions(readings: DataFrame) -> DataFrame:
    """Per event date of the readings table: rows, distinct events and delivery span."""
    return readings.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_id").alias("n_events"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    )
