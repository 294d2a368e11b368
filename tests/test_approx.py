"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millwatch.plans import batch
from tests.conftest import data_dir

DATA = data_dir("sf0.01")


def rank_ok(values_df, group_cols, value_col, quantiles, got_df):
    """Every approximate quantile is a value of its group at a rank within 1% of ceil(q * n)."""
    w = Window.partitionBy(*group_cols).orderBy(value_col)
    ranked = values_df.select(*group_cols, value_col, F.rank().over(w).alias("lo"), F.count(F.lit(1)).over(Window.partitionBy(*group_cols)).alias("n"))
    # Tied values share a rank span [lo, lo + ties - 1].
    spans = ranked.groupBy(*group_cols, value_col, "n").agg(F.min("lo").alias("lo"), F.count(F.lit(1)).alias("ties"))
    spans = {(tuple(r[c] for c in group_cols), r[value_col]): (r["lo"], r["lo"] + r["ties"] - 1, r["n"]) for r in spans.collect()}
    for row in got_df.collect():
        key = tuple(row[c] for c in group_cols)
        for q, name in quantiles:
            lo, hi, n = spans[(key, row[name])]
            target = math.ceil(q * n)
            assert max(lo - target, target - hi, 0) <= 0.01 * n, (key, name)


def test_value_quantiles(spark):
    clean = batch.clean(spark, DATA).where(F.col("value").isNotNull() & ~F.isnan("value"))
    got = batch.approx_value_quantiles(spark, DATA)
    exact_n = {r.measure_type: r["count"] for r in clean.groupBy("measure_type").count().collect()}
    assert {r.measure_type: r.n_values for r in got.collect()} == exact_n
    rank_ok(clean, ["measure_type"], "value", [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")], got)


def test_latency_quantiles(spark):
    r = batch.readings(spark, DATA).where(F.col("event_ts").isNotNull())
    delays = r.select(
        "kafka_partition",
        F.to_date(F.col("broker_ts")).alias("broker_date"),
        ((F.unix_micros("broker_ts") - F.unix_micros("event_ts")) / 1e6).alias("delay"),
    )
    got = batch.ingest_latency_quantiles(spark, DATA)
    assert got.agg(F.sum("n")).first()[0] == delays.count()
    rank_ok(delays, ["kafka_partition", "broker_date"], "delay", [(0.5, "p50"), (0.99, "p99")], got)


def test_distinct_sensors_within_five_percent(spark):
    clean = batch.clean(spark, DATA).where(F.col("sensor_id").isNotNull())
    exact = {(r.site_id, r.event_date): r.n for r in clean.groupBy("site_id", "event_date").agg(F.count_distinct("sensor_id").alias("n")).collect()}
    got = {(r.site_id, r.event_date): r.n_sensors for r in batch.approx_sensors_by_site_day(spark, DATA).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == pytest.approx(n, rel=0.05), k
