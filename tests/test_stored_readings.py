"""Stored readings compared with everything delivered: dedup for any length of time, restored
readings, the publication history, and filters over the star model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from millwatch.operators import clean as clean_ops
from millwatch.operators import first_seen, ingest, lateness
from millwatch.operators.star_filter import Filter, Relation, mark_kept, routes
from millwatch.operators.state import sensor_state
from millwatch.operators.windows import window_stats
from millwatch.plans import maintenance, oracle
from millwatch.schemas import CLEAN_SCHEMA, STATE_SCHEMA, WINDOW_KEYS, WINDOW_SCHEMA
from millwatch.sinks import keyed, lake
from tests import scenario
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import data_dir


def test_filters_miss_no_stored_id(spark):
    ids = spark.range(3000).select(F.concat(F.lit("evt-"), "id").alias("event_id"), F.when(F.col("id") % 3 > 0, F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int"))).alias("event_date"))
    stored = ids.where("event_id < 'evt-2'")
    maybe = first_seen.maybe_stored(ids.select("event_id"), first_seen.id_filter(stored))
    assert stored.join(maybe, "event_id", "left_anti").isEmpty() and maybe.count() < stored.count() + 10
    new = first_seen.not_stored(ids, stored, first_seen.id_filter(stored))
    assert spark_rows(new) == spark_rows(ids.exceptAll(stored))


def test_lost_readings_are_restored_once(spark, scratch_dir):
    readings = ingest.decode_messages(scenario.messages(spark)).persist()
    # A reading that moves the watermark on, so that those of the second wave come too late.
    ahead = readings.where("event_id = 'e9'").limit(1).withColumns({"event_id": F.lit("e0"), "event_ts": F.col("event_ts") + F.expr("INTERVAL 30 MINUTES"), "broker_ts": F.col("broker_ts") - F.expr("INTERVAL 30 MINUTES")})
    readings, sensors = readings.unionByName(ahead), scenario.sensors(spark)
    tables = maintenance.ReadingTables(scratch_dir)
    maintenance.store_live_tables(spark, readings, sensors, tables)
    restored = maintenance.restore_missing(spark, readings, sensors, tables, 1)
    assert {(r.event_id, r.n_copies) for r in restored.collect()} == {("e6", 1), ("e7", 1), ("e8", 1), ("e9", 1)}

    def same_as_in_one_run():
        clean = clean_ops.clean_readings(readings, sensors)
        assert spark_rows(lake.read_waves(spark, tables.clean, CLEAN_SCHEMA)) == spark_rows(clean)
        assert spark_rows(keyed.current(spark, tables.windows, WINDOW_SCHEMA, WINDOW_KEYS)) == spark_rows(window_stats(clean))
        assert spark_rows(keyed.current(spark, tables.states, STATE_SCHEMA, ["sensor_id"])) == spark_rows(sensor_state(clean))

    same_as_in_one_run()
    maintenance.restore_missing(spark, readings, sensors, tables, 1)  # as after a failure
    assert maintenance.restore_missing(spark, readings, sensors, tables, 2).isEmpty()
    same_as_in_one_run()


def test_readings_at_the_watermark_are_late(spark):
    t = dt.datetime(2024, 1, 1, 12, 0)
    rows = [("a", t, t), ("b", t - dt.timedelta(minutes=10), t + dt.timedelta(seconds=10)), ("c", t - dt.timedelta(minutes=10), t + dt.timedelta(seconds=9)), ("d", None, t + dt.timedelta(hours=1))]
    found = lateness.with_dropped(spark.createDataFrame(rows, "event_id string, event_ts timestamp, broker_ts timestamp"))
    assert {r.event_id: r.dropped for r in found.collect()} == {"a": False, "b": True, "c": False, "d": False}


def test_filters_pass_in_the_direction_of_relations(spark):
    tables = {
        "shops": spark.createDataFrame([("x", 1), ("y", 2), (None, 1)], "shop string, size int"),
        "sales": spark.createDataFrame([("x", "p"), ("y", "q"), (None, "r"), ("z", None)], "shop string, item string"),
        "items": spark.createDataFrame([("p",), ("q",), ("r",), ("s",)], "item string"),
    }
    relations = (Relation("shops", "sales", "shop"), Relation("sales", "items", "item"), Relation("items", "sales", "item"))
    filters = [Filter("small", "shops", F.col("size") == 1), Filter("late", "items", F.col("item") > "p")]
    assert routes(filters, relations) == {relations[0]: ["small"], relations[1]: ["small"], relations[2]: ["late"]}
    kept = {name: sorted(map(str, (tuple(r)[0] for r in t.where("_kept_small").select(tables[name].columns[-1]).collect()))) for name, t in mark_kept(tables, filters, relations).items()}
    assert kept == {"shops": ["1", "1"], "sales": ["p"], "items": ["p"]}
    marked = mark_kept(tables, filters, relations)
    assert marked["shops"].where("_kept_late").count() == 3 and {r.item for r in marked["sales"].where("_kept_late").collect()} == {"q", "r"}


def test_repeated_publications_add_no_version(spark):
    folder = data_dir("sf0.001")
    want = duck_rows(duck(folder), oracle.layered_sql("publish_history"))
    assert spark_rows(maintenance.publish_history(spark, folder, replays=1)) == want
