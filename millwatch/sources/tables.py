"""Readers for the pipeline's input and lake tables.

Every reader takes a location as an argument. Batch reads go through Parquet (or another
format passed in), so Catalyst pushes filters and column pruning into the scan; streaming
reads declare their schema because file streams cannot infer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from millwatch.schemas import (
    MACHINE_SCHEMA,
    REVISION_SCHEMA,
    SENSOR_SCHEMA,
    SITE_SCHEMA,
    STATE_SCHEMA,
    WINDOW_SCHEMA,
    BROKER_SCHEMA,
)

# The serving window table stores its counts as 32-bit integers.
SNAPSHOT_WINDOW_SCHEMA = StructType(
    [
        StructField(f.name, IntegerType(), True) if f.name in ("n_readings", "n_anomalies") else f
        for f in WINDOW_SCHEMA.fields
    ]
)

# Declared schemas of the named input tables of a data folder.
INPUT_SCHEMAS: dict[str, StructType] = {
    "sensor_messages": BROKER_SCHEMA,
    "sensors": SENSOR_SCHEMA,
    "machines": MACHINE_SCHEMA,
    "sites": SITE_SCHEMA,
    "sensor_revisions": REVISION_SCHEMA,
    "state_snapshot": STATE_SCHEMA,
    "window_snapshot": SNAPSHOT_WINDOW_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder: a file `<name>.parquet` or a directory."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a named input table with its declared column set."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def spread_scan(df: DataFrame, keys: list[str], min_tasks: int | None = None) -> DataFrame:
    """Hash-spread a scan that yields fewer tasks than the cluster has cores.

    A table of a few large files (or one file of a single row group) is read by a few
    tasks, and everything before the first shuffle (such as JSON decoding) would run in
    them alone. Such a scan is repartitioned on `keys`; a scan of many files, as at
    fleet scale, already has enough tasks and is left as it is, so no shuffle is added.
    """
    target = min_tasks or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def spread_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread the rows that a filter leaves of a scan.

    A table is mostly stored in the order of its writes, so the rows of a span of time lie in few
    files: the scan has many tasks, but few of them get any rows. Spark sizes the new partitions.
    """
    return df.repartition(*keys)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current snapshot of a lake table written by this library."""
    return spark.read.format(fmt).load(path)


def stream_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """Incremental read of an append-only table; each new file is read once."""
    reader = spark.readStream.format(fmt).schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def stream_messages(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Broker records as a stream.

    With `fmt="kafka"` the Kafka source yields partition, offset, timestamp and value, which
    are renamed to the broker schema; with a file format, `location` is a folder of landed
    broker records (optionally narrowed by a `pathGlobFilter` option).
    """
    if fmt == "kafka":
        from pyspark.sql import functions as F

        reader = spark.readStream.format("kafka")
        for k, v in options.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("broker_ts"),
            F.col("value").cast("string").alias("payload"),
        )
    if max_files_per_trigger is not None:
        options = {**options, "maxFilesPerTrigger": str(max_files_per_trigger)}
    return stream_table(spark, location, BROKER_SCHEMA, fmt, **options)


def read_dimension_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A reference CSV with a header and explicit types; a reordered header fails the read."""
    return (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )
