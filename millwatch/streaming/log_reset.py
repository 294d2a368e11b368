"""Ingesting from a broker whose log may be lost and started anew.

A checkpoint names offsets of one log. When the broker starts a new log at offset 0, these offsets
are missing there or belong to other messages, and a stream that goes on from the checkpoint
stalls or skips messages. So each log has a number and a checkpoint of its own. Before the stream
starts, the last stored position of every partition is looked up in the log that is there now.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from millwatch.operators.ingest import decode_messages
from millwatch.operators.joins import lookup
from millwatch.schemas import BROKER_SCHEMA, READINGS_SCHEMA
from millwatch.sinks import lake
from millwatch.sources.tables import stream_messages
from millwatch.streaming.pipeline import CATCH_UP, BatchSink, PipelinePaths, fan_out

log = logging.getLogger(__name__)

NUMBERED_READINGS_SCHEMA = StructType([*READINGS_SCHEMA.fields, StructField("log_no", IntegerType())])


def stored_readings(spark: SparkSession, paths: PipelinePaths) -> DataFrame:
    """The readings of all logs with their `log_no` (1, 2, ...); empty before the first."""
    return lake.read_waves(spark, paths.readings, NUMBERED_READINGS_SCHEMA)


def replaced_partitions(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Partitions whose last stored reading isn't at its offset in the log that is there now.

    `stored` holds the readings of one log. One row per such partition: `last_offset`, the last
    stored offset, and `end_offset`, the newest of the log now. A partition is also fine if its
    retention has deleted the old message; then all its offsets are larger. One without any message
    tells nothing.
    """
    last = stored.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("last_offset"), F.max_by("broker_ts", "kafka_offset").alias("last_ts"))
    at_last = F.when(F.col("kafka_offset") == F.col("last_offset"), F.col("broker_ts"))
    now = lookup(messages.select("kafka_partition", "kafka_offset", "broker_ts"), last, "kafka_partition", "inner")
    now = now.groupBy("kafka_partition", "last_offset", "last_ts").agg(F.max("kafka_offset").alias("end_offset"), F.max(at_last).alias("ts_now"))
    return now.where((F.col("end_offset") < F.col("last_offset")) | (F.col("ts_now") != F.col("last_ts"))).select("kafka_partition", "last_offset", "end_offset")


def current_log(spark: SparkSession, messages: DataFrame, paths: PipelinePaths) -> int:
    """Number of the log that is there now: that of the newest stored readings, or the next one if
    the log was replaced since. A replaced log is reported in the table `log_resets`."""
    stored = stored_readings(spark, paths)
    newest = stored.agg(F.max("log_no")).first()[0]
    if newest is None:
        return 1
    replaced = replaced_partitions(messages, stored.where(F.col("log_no") == newest))
    found = replaced.collect()  # one row per partition of the topic at most
    if not found:
        return newest
    log.warning("log %s was replaced: the last stored offsets of %s partitions are not in it", newest, len(found))
    report = spark.createDataFrame(found, replaced.schema)
    lake.write_wave(report.withColumn("log_no", F.lit(newest + 1)), paths.table("log_resets"), newest + 1)
    return newest + 1


def numbered_sink(paths: PipelinePaths, log_no: int) -> BatchSink:
    """Sink that stores the readings of one log; a batch that is repeated adds no row."""
    return lambda readings, batch: lake.write_wave(readings.withColumn("log_no", F.lit(log_no)), paths.readings, batch, ("event_date", "log_no"))


def ingest_log_stage(
    spark: SparkSession, source: str, paths: PipelinePaths, trigger: dict = CATCH_UP, fmt: str = "parquet", sinks: list[BatchSink] | None = None, **source_options: str
) -> StreamingQuery:
    """Decode broker records into the readings table, from the start of the log if it is a new one.

    No message is lost or stored twice, whenever the stage stops and restarts. `source_options`
    go to the stream; those of a broker are also used to look up positions before it starts.
    """
    reader = spark.read.format(fmt).options(**source_options)
    if fmt == "kafka":
        messages = reader.load().selectExpr("partition as kafka_partition", "offset as kafka_offset", "timestamp as broker_ts")
        # A new checkpoint must begin with the first message of its log.
        source_options = {**source_options, "startingOffsets": "earliest"}
    else:
        messages = reader.schema(BROKER_SCHEMA).load(source)
    log_no = current_log(spark, messages, paths)
    readings = decode_messages(stream_messages(spark, source, fmt, **source_options))
    writer = readings.writeStream.option("checkpointLocation", paths.checkpoint(f"ingest_log_{log_no}"))
    return writer.foreachBatch(fan_out(*(sinks or [numbered_sink(paths, log_no)]))).trigger(**trigger).start()
