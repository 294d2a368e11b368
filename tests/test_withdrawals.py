"""Deliveries taken back from all tables, and trends of twin sensors and batteries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millwatch.operators import clean as clean_ops
from millwatch.operators import ingest, trends
from millwatch.operators.state import sensor_state
from millwatch.operators.windows import window_stats
from millwatch.plans import maintenance
from millwatch.schemas import CLEAN_SCHEMA, READINGS_SCHEMA, STATE_SCHEMA, WINDOW_KEYS, WINDOW_SCHEMA
from millwatch.sinks import keyed, lake
from tests import scenario
from tests.compare import spark_rows

NOON = dt.datetime(2024, 1, 1, 11, 30, tzinfo=dt.timezone.utc)
HALF_DAY = dt.timedelta(hours=12)


@pytest.mark.parametrize("since, until, changes", [
    # The second copy of e1 takes the place of the first; windows with e2 to e5 lose readings.
    (NOON - HALF_DAY, NOON, {("m1", "09:59", "changed"), ("m1", "10:00", "changed"), ("m1", "10:01", "changed"), ("m2", "09:59", "removed"), ("m2", "10:00", "changed")}),
    (NOON, NOON + HALF_DAY, {("m1", "09:59", "changed"), ("m1", "10:00", "changed"), ("m1", "10:01", "changed"), ("m2", "10:00", "changed"), ("m2", "10:01", "removed")}),
])
def test_withdrawn_messages_leave_no_trace(spark, scratch_dir, since, until, changes):
    messages, sensors = scenario.messages(spark).persist(), scenario.sensors(spark)
    tables = maintenance.ReadingTables(scratch_dir)
    readings = ingest.decode_messages(messages)
    clean = clean_ops.clean_readings(readings, sensors)
    lake.commit_version(readings, tables.readings, ("event_date",))
    lake.commit_version(clean, tables.clean, ("event_date",))
    keyed.write_batch(window_stats(clean), tables.windows, 0, "load")
    keyed.write_batch(sensor_state(clean), tables.states, 0, "load")

    found = maintenance.withdraw_period(spark, messages, sensors, tables, since, until, 1)
    assert {(r.machine_id, r.window_start.strftime("%H:%M"), r.change) for r in found.collect()} == changes

    def as_if_never_delivered():
        kept = ingest.decode_messages(messages.where((F.col("broker_ts") < F.lit(since)) | (F.col("broker_ts") >= F.lit(until))))
        clean = clean_ops.clean_readings(kept, sensors)
        assert spark_rows(lake.read_current(spark, tables.readings, READINGS_SCHEMA)) == spark_rows(kept)
        assert spark_rows(lake.read_current(spark, tables.clean, CLEAN_SCHEMA)) == spark_rows(clean)
        assert spark_rows(keyed.current(spark, tables.windows, WINDOW_SCHEMA, WINDOW_KEYS)) == spark_rows(window_stats(clean))
        assert spark_rows(keyed.current(spark, tables.states, STATE_SCHEMA, ["sensor_id"])) == spark_rows(sensor_state(clean))

    as_if_never_delivered()
    assert maintenance.withdraw_period(spark, messages, sensors, tables, since, until, 2).isEmpty()
    as_if_never_delivered()
    assert spark.read.parquet(f"{tables.root}/withdrawn_messages").where("wave = 1").count() == 5


def test_stored_tables_are_searched_once_for_withdrawn_readings(spark, scratch_dir, monkeypatch):
    messages, sensors = scenario.messages(spark), scenario.sensors(spark)
    tables = maintenance.ReadingTables(scratch_dir)
    # Made-up odd messages beside those of the scenario: one that can't be read, and two of one event without a machine.
    odd = [(1, n, NOON - dt.timedelta(minutes=9 - n), text) for n, text in enumerate([None, '{"event_id": "x", "sensor_id": "s1"}', '{"event_id": "x", "sensor_id": "s1"}'])]
    messages = messages.unionByName(spark.createDataFrame(odd, messages.schema)).persist()
    readings = ingest.decode_messages(messages)
    lake.commit_version(readings, tables.readings, ("event_date",))
    lake.commit_version(clean_ops.clean_readings(readings, sensors), tables.clean, ("event_date",))
    clean = lake.read_current(spark, tables.clean, CLEAN_SCHEMA)
    keyed.write_batch(window_stats(clean), tables.windows, 0, "load")
    keyed.write_batch(sensor_state(clean), tables.states, 0, "load")

    scans, steps = {}, maintenance.written

    def written(rows, path):
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        files = [leaves.apply(i).relation().location().rootPaths().mkString(",") for i in range(leaves.size()) if leaves.apply(i).nodeName().startswith("LogicalRelation")]
        scans[path.split("/")[-2]] = sum(f"{tables.clean}/v=" in f for f in files)
        return steps(rows, path)

    monkeypatch.setattr(maintenance, "written", written)
    maintenance.withdraw_period(spark, messages, sensors, tables, NOON - HALF_DAY, NOON, 1)
    assert scans == {"withdrawn_readings": 1, "next_copies": 0, "differing_windows": 0, "window_changes": 1, "reviewed_sensors": 0, "newest_states": 1}
    kept = ingest.decode_messages(messages.where(F.col("broker_ts") >= F.lit(NOON)))
    assert spark_rows(lake.read_current(spark, tables.readings, READINGS_SCHEMA)) == spark_rows(kept)
    assert spark_rows(lake.read_current(spark, tables.clean, CLEAN_SCHEMA)) == spark_rows(clean_ops.clean_readings(kept, sensors))


def test_deleted_keys_stay_deleted_after_folding_and_can_return(spark, scratch_dir):
    schema, root = "k string, v int", f"{scratch_dir}/table"
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    keyed.write_batch(first, root, 0, "load")
    keyed.fold(spark, root, first.schema, ["k"])
    keyed.merge_replace(spark, first.where("k = 'z'"), root, first.schema, ["k"], 1, removed=first.where("k = 'a'"))
    assert spark_rows(keyed.current(spark, root, first.schema, ["k"])) == [("b", 2)]
    keyed.fold(spark, root, first.schema, ["k"])
    assert spark_rows(keyed.current(spark, root, first.schema, ["k"])) == [("b", 2)]
    keyed.merge_replace(spark, first, root, first.schema, ["k"], 2)
    assert spark_rows(keyed.current(spark, root, first.schema, ["k"])) == [("a", 1), ("b", 2)]
    assert [(r.n_inserted, r.n_updated) for r in keyed.history(spark, root, first.schema).orderBy("version").collect()][-1] == (1, 1)


def test_swapping_twins_turns_the_sign(spark):
    t = dt.datetime(2024, 1, 1, 10)
    # Made-up levels: b reads 2 above a in one minute and 4 above in a later one.
    rows = [("m", "temperature", s, t + dt.timedelta(minutes=5 * i), v) for s, values in (("a", (1.0, 1.0)), ("b", (3.0, 5.0))) for i, v in enumerate(values)]
    rows += [("m", "pressure", "c", t, 9.0), ("m", "temperature", "a", t, float("nan")), ("m", "temperature", "d", t, None)]
    clean = spark.createDataFrame(rows, "machine_id string, measure_type string, sensor_id string, event_ts timestamp, value double")
    assert spark_rows(trends.twin_sensor_offsets(clean)) == [("m", "temperature", "a", "b", 4, -3.0, 4.0)]
    swapped = clean.withColumn("sensor_id", F.translate("sensor_id", "ab", "ba"))
    assert spark_rows(trends.twin_sensor_offsets(swapped)) == [("m", "temperature", "a", "b", 4, 3.0, 4.0)]


def test_batteries_are_forecast_along_their_line(spark):
    t = dt.datetime(2024, 1, 1)
    levels = {"drains": (60, 50, 40), "low": (40, 20, 0), "full": (90, 90), "charges": (50, 60), "at threshold": (32, 31, 30), "once": (50,)}
    rows = [(s, t + dt.timedelta(days=i), v) for s, values in levels.items() for i, v in enumerate(values)]
    found = trends.battery_forecast(spark.createDataFrame(rows, "sensor_id string, event_ts timestamp, battery_pct int")).collect()
    assert {r.sensor_id: r.days_left if r.days_left is None else round(r.days_left, 6) for r in found} == {
        "drains": 1.0, "low": 0.0, "full": None, "charges": None, "at threshold": 0.0,
    }
    assert {r.sensor_id: r.pct_per_day for r in found}["full"] == 0.0
