"""Maintenance of stored tables: folding, corrections after new ranges or late readings, loads."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millwatch.functions.columns import MICROS_PER_DAY, MICROS_PER_MINUTE
from millwatch.operators import dimension, episodes, lateness
from millwatch.operators.windows import window_stats
from millwatch.plans import batch, maintenance
from millwatch.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, REVISION_SCHEMA, SENSOR_SCHEMA, STATE_SCHEMA, WINDOW_KEYS, WINDOW_SCHEMA
from millwatch.sinks import keyed, lake
from tests.compare import spark_rows
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1, 10, 0)


def window_rows(spark, *rows):
    """Windows from (machine, minute, readings)."""
    start = [T0 + dt.timedelta(minutes=m) for _, m, _ in rows]
    full = [(k, s, s + dt.timedelta(minutes=2), 1.0, None, n, 0) for (k, _, n), s in zip(rows, start)]
    return spark.createDataFrame(full, WINDOW_SCHEMA)


def counts(spark, root, **options):
    found = keyed.current(spark, root, WINDOW_SCHEMA, WINDOW_KEYS, **options).collect()
    return sorted((r.machine_id, (r.window_start - T0).seconds // 60, r.n_readings) for r in found)


def test_folding_changes_no_current_row(spark, scratch_dir):
    root = os.path.join(scratch_dir, "windows")
    waves = [[("a", 0, 1), ("a", 1, 1), ("b", 0, 1)], [("a", 1, 5), ("c", 9, 1)], [("a", 1, 6), ("b", 0, 2), ("d", 3, 1)]]
    keyed.write_batch(window_rows(spark, *waves[0]), root, 0, "load")

    def merge(i):
        keyed.merge_replace(spark, window_rows(spark, *waves[i]), root, WINDOW_SCHEMA, WINDOW_KEYS, i, span="window_start")

    merge(1)
    before = counts(spark, root)
    assert keyed.fold(spark, root, WINDOW_SCHEMA, WINDOW_KEYS) and not keyed.fold(spark, root, WINDOW_SCHEMA, WINDOW_KEYS)
    assert counts(spark, root) == before == [("a", 0, 1), ("a", 1, 5), ("b", 0, 1), ("c", 9, 1)]
    merge(1)  # a replay of a batch that the base holds
    assert counts(spark, root) == before
    merge(2)
    after = [("a", 0, 1), ("a", 1, 6), ("b", 0, 2), ("c", 9, 1), ("d", 3, 1)]
    assert counts(spark, root) == after and counts(spark, root, before_batch=2) == before
    keyed.fold(spark, root, WINDOW_SCHEMA, WINDOW_KEYS)
    assert counts(spark, root) == after and counts(spark, root, before_batch=2) == before and counts(spark, root, before_batch=1) == sorted(waves[0])
    ops = {r.batch_id: (r.n_inserted, r.n_updated) for r in keyed.history(spark, root, WINDOW_SCHEMA).collect()}
    assert ops == {0: (0, 0), 1: (1, 1), 2: (1, 2)}


def test_a_fold_that_stops_leaves_the_table_readable(spark, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "windows")
    keyed.write_batch(window_rows(spark, ("a", 0, 1)), root, 0, "load")

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(lake, "record_commit", stop)
        with pytest.raises(RuntimeError):
            keyed.fold(spark, root, WINDOW_SCHEMA, WINDOW_KEYS)
    assert counts(spark, root) == [("a", 0, 1)]
    assert keyed.fold(spark, root, WINDOW_SCHEMA, WINDOW_KEYS) and counts(spark, root) == [("a", 0, 1)]


def test_replaced_dates_and_tables_committed_together(spark, scratch_dir, monkeypatch):
    root, day = os.path.join(scratch_dir, "t"), dt.date(2024, 1, 1)
    schema = "k long, event_date date"
    lake.commit_version(spark.createDataFrame([(1, day), (2, None), (3, day + dt.timedelta(1))], schema), root, ("event_date",))
    lake.commit_version(spark.createDataFrame([(10, day)], schema), root, ("event_date",), dates=[day])
    lake.commit_version(spark.createDataFrame([(20, None)], schema), root, ("event_date",), dates=[None])
    assert sorted(r.k for r in lake.read_current(spark, root, spark.createDataFrame([], schema).schema).collect()) == [3, 10, 20]

    root, kind = os.path.join(scratch_dir, "set"), spark.range(1).schema
    lake.commit_tables({"a": spark.range(1), "b": spark.range(2)}, root)
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        lake.commit_tables({"a": spark.range(5), "b": broken}, root)
    assert [lake.read_table(spark, root, name, kind).count() for name in "abc"] == [1, 2, 0]
    lake.commit_tables({"b": spark.range(7)}, root)
    assert [lake.read_table(spark, root, name, kind).count() for name in "ab"] == [1, 7]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_ranges_correct_all_tables(spark, scratch_dir, folder):
    path, tables = data_dir(folder), maintenance.ReadingTables(scratch_dir)
    maintenance.store_layers(spark, path, tables)
    before, after = batch._input(spark, path, "sensors"), batch.load_sensor_dimension(spark, path)
    flips = maintenance.apply_new_ranges(spark, tables, before, after, 1)
    assert flips.count() > 0

    clean = batch.clean_ops.clean_readings(batch.readings(spark, path), after)
    assert spark_rows(lake.read_current(spark, tables.clean, CLEAN_SCHEMA)) == spark_rows(clean)
    assert spark_rows(keyed.current(spark, tables.windows, WINDOW_SCHEMA, WINDOW_KEYS)) == spark_rows(window_stats(clean))
    assert spark_rows(keyed.current(spark, tables.states, STATE_SCHEMA, ["sensor_id"])) == spark_rows(batch.state_of(clean))
    assert maintenance.apply_new_ranges(spark, tables, before, after, 2).count() == 0
    assert lake.committed_version(spark, tables.clean) == 2


def clean_rows(spark, rows):
    """Clean readings from dicts with some of the columns."""
    return spark.createDataFrame([tuple(r.get(c) for c in CLEAN_COLUMNS) for r in rows], CLEAN_SCHEMA)


def made_up_readings(seed, n, busy_share=0.5):
    """One sensor sends half of all readings; times repeat, and delays go up to 20 minutes."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        sensor = "busy" if draw.random() < busy_share else f"s{draw.randrange(4)}"
        at = T0 + dt.timedelta(seconds=draw.randrange(0, 4 * 3600, 5))
        delay = draw.choice([1, 5, 40, 1200])
        value = draw.choice([None, float("nan"), 1.0, 2.0, 3.0])
        rows.append({"event_id": f"e{i}", "sensor_id": sensor, "machine_id": draw.choice(["m1", "m2", None]), "value": value, "event_ts": at,
                     "broker_ts": at + dt.timedelta(seconds=delay), "is_anomaly": value is not None and draw.random() < 0.7})
    return rows


@pytest.mark.parametrize("slice_micros", [10 * MICROS_PER_MINUTE, MICROS_PER_DAY])
def test_episodes_against_a_plain_loop(spark, slice_micros):
    rows = made_up_readings(1, 500)
    # A run of an hour that crosses slices without a break, and one that is still open.
    rows += [{"event_id": f"x{i}", "sensor_id": "steady", "event_ts": T0 + dt.timedelta(minutes=i), "value": 5.0, "is_anomaly": i not in (0, 61)} for i in range(70)]
    want = set()
    for sensor, own in groupby(sorted(rows, key=lambda r: (r["sensor_id"], r["event_ts"], r["event_id"])), key=lambda r: r["sensor_id"]):
        own = list(own)
        for is_anomaly, run in groupby(own, key=lambda r: r["is_anomaly"]):
            run = list(run)
            if is_anomaly:
                want.add((sensor, run[0]["event_id"], run[0]["event_ts"], run[-1]["event_ts"], len(run), run[-1] is own[-1]))
    odd = [{"event_id": "n1", "event_ts": T0, "is_anomaly": True}, {"event_id": "n2", "sensor_id": "s1", "is_anomaly": True}]
    found = episodes.anomaly_episodes(clean_rows(spark, rows + odd), slice_micros).collect()
    assert {(r.sensor_id, r.first_event_id, r.started_at, r.ended_at, r.n_readings, r.is_open) for r in found} == want and len(found) == len(want)


def test_late_readings_against_a_plain_loop(spark):
    rows, want, newest = made_up_readings(2, 400), set(), None
    for row in rows:
        row["half"] = (row["broker_ts"] - T0).total_seconds() // 30
    for _, taken in groupby(sorted(rows, key=lambda r: r["half"]), key=lambda r: r["half"]):
        taken = list(taken)
        for r in taken if newest else []:
            for back in (0, 1):
                start = r["event_ts"].replace(second=0) - dt.timedelta(minutes=back)
                if r["machine_id"] and start + dt.timedelta(minutes=2) <= newest - dt.timedelta(minutes=2):
                    want.add((r["event_id"], start, newest - dt.timedelta(minutes=2)))
        newest = max([newest or T0] + [r["event_ts"] for r in taken])
    clean = clean_rows(spark, rows)
    late = lateness.late_window_readings(clean)
    assert {(r.event_id, r.window_start, r.watermark) for r in late.collect()} == want and want

    live = lateness.live_windows(clean, late)
    fixed = lateness.corrected_windows(live, clean, late)
    assert fixed.agg(F.sum(F.col("n_readings") - F.coalesce("old_n_readings", F.lit(0)))).first()[0] == len(want)
    assert lateness.corrected_windows(window_stats(clean), clean, late).count() == 0


def test_late_windows_are_corrected_in_the_table(spark, scratch_dir):
    clean = clean_rows(spark, made_up_readings(3, 200))
    table = os.path.join(scratch_dir, "windows")
    keyed.write_batch(lateness.live_windows(clean, lateness.late_window_readings(clean)), table, 0, "load")
    assert maintenance.correct_late_windows(spark, clean, table, 1).count() > 0
    assert spark_rows(keyed.current(spark, table, WINDOW_SCHEMA, WINDOW_KEYS)) == spark_rows(window_stats(clean))
    assert maintenance.correct_late_windows(spark, clean, table, 2).count() == 0


def test_revision_loads_compare_typed_values(spark):
    sensors = spark.createDataFrame([("cpt-00000001", "pressure", 1.0, 2.0, None, dt.date(2024, 1, 2), 0.5)], SENSOR_SCHEMA)
    line = ("pressure", "1.0", "2", None, "2024-01-02", "0.50")
    lines = [
        (1, 3, "cpt-00000001", *line), (2, 4, "cpt-00000001", *line[:3], "", *line[4:]), (3, 4, "cpt-00000002", *line),
        (4, 4, "bad", *line), (5, 6, "cpt-00000002", *line), (6, 6, "cpt-00000002", "pressure", "1.5", *line[2:]), (7, 7, "bad", *line),
    ]
    found = dimension.revision_loads(sensors, spark.createDataFrame(lines, REVISION_SCHEMA)).orderBy("batch_no").collect()
    assert [tuple(r) for r in found] == [(3, 0, 0, 1, 0), (4, 1, 1, 0, 1), (6, 0, 1, 0, 0), (7, 0, 0, 0, 1)]


def test_a_days_messages_are_spread_over_all_tasks(spark, scratch_dir):
    """Stored by time, a day's messages lie in few of the table's files."""
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/sensor_messages.parquet")
    messages.repartitionByRange(32, "broker_ts").write.parquet(f"{scratch_dir}/sensor_messages.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        day = batch.messages_until(spark, scratch_dir, before=dt.date(2026, 3, 4), since=dt.date(2026, 3, 3))
        sizes = [r["count"] for r in day.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8
