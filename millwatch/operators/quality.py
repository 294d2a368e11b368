"""Data-quality checks of the star schema: orphans, duplicate keys, layer counts, mismatches.

Each check is an aggregation or an anti/semi join, so it scales with the tables it reads and
returns only the offending keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.functions.columns import expected_unit
from millwatch.operators.joins import small_side


class DuplicateKeyError(ValueError):
    """A table that must be unique on a key holds some key more than once."""


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row (NULL grouped like a value), with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def assert_unique_keys(df: DataFrame, keys: list[str], name: str = "table") -> None:
    """Fail fast when a dimension breaks its primary key (one small aggregate job)."""
    bad = duplicate_key_rows(df, keys).limit(5).collect()
    if bad:
        raise DuplicateKeyError(f"{name} is not unique on {keys}: {[tuple(r) for r in bad]}")


def orphans(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, relation: str) -> DataFrame:
    """Non-NULL key values of `fact` with no exactly equal key in `dim`, with their row count."""
    keys = fact.select(F.col(fact_key).alias("key_value")).where(F.col("key_value").isNotNull())
    counted = keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows"))
    ref = dim.select(F.col(dim_key).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    missing = counted.join(small_side(ref), "key_value", "left_anti")
    return missing.select(F.lit(relation).alias("relation"), "key_value", "n_rows")


def key_text(*parts: Column) -> Column:
    """Key parts as text joined by '|'; a single NULL key stays NULL."""
    if len(parts) == 1:
        return parts[0].cast("string")
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def duplicate_keys_report(checks: list[tuple[str, DataFrame, list[Column]]]) -> DataFrame:
    """Union of per-check duplicate keys: (check, key_value, n_rows)."""
    parts = []
    for name, df, key_cols in checks:
        keyed = df.select(key_text(*key_cols).alias("key_value"), *[c.alias(f"_k{i}") for i, c in enumerate(key_cols)])
        dup = (
            keyed.groupBy(*[f"_k{i}" for i in range(len(key_cols))])
            .agg(F.first("key_value").alias("key_value"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
        )
        parts.append(dup.select(F.lit(name).alias("check"), "key_value", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def null_key_report(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Per table and required column: rows in all and rows that are NULL in it.

    One aggregate per table, however many of its columns are checked.
    """
    parts = []
    for table, df, columns in tables:
        counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        checks = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("check"), "n_rows", F.col(c).alias("n_null")) for c in columns])
        parts.append(counts.select(F.inline(checks)))
    return reduce(DataFrame.unionByName, parts)


def layer_count(df: DataFrame, layer: str, keys: list[str]) -> DataFrame:
    """Rows and distinct non-NULL keys of one layer."""
    if len(keys) == 1:
        distinct_keys = F.count_distinct(F.col(keys[0]))
    else:
        distinct_keys = F.count_distinct(*[F.col(k) for k in keys])
    return df.agg(F.count(F.lit(1)).alias("n_rows"), distinct_keys.alias("n_keys")).select(
        F.lit(layer).alias("layer"), "n_rows", "n_keys"
    )


def unit_mismatches(clean: DataFrame) -> DataFrame:
    """Readings of a known measure type whose non-NULL unit is not the implied one."""
    exp = expected_unit("measure_type")
    return (
        clean.withColumn("expected_unit", exp)
        .where(F.col("expected_unit").isNotNull() & F.col("unit").isNotNull() & (F.col("unit") != F.col("expected_unit")))
        .select("event_id", "sensor_id", "measure_type", "unit", "expected_unit")
    )


def measure_type_mismatches(clean: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings whose measure type differs from the one recorded for their sensor."""
    dim = sensors.select("sensor_id", F.col("measure_type").alias("sensor_measure_type"))
    joined = clean.join(small_side(dim), "sensor_id", "inner")
    return joined.where(
        F.col("measure_type").isNotNull()
        & F.col("sensor_measure_type").isNotNull()
        & (F.col("measure_type") != F.col("sensor_measure_type"))
    ).select(
        "event_id",
        "sensor_id",
        F.col("measure_type").alias("message_measure_type"),
        "sensor_measure_type",
        "value",
        "is_anomaly",
    )


def site_mismatches(clean: DataFrame, machines: DataFrame) -> DataFrame:
    """Readings whose site is not null-safe equal to the site recorded for their machine."""
    dim = machines.select("machine_id", F.col("site_id").alias("machine_site_id"))
    joined = clean.join(small_side(dim), "machine_id", "inner")
    return joined.where(~F.col("site_id").eqNullSafe(F.col("machine_site_id"))).select(
        "event_id", "machine_id", F.col("site_id").alias("reading_site_id"), "machine_site_id"
    )
