"""The two-wave scenario end to end in batch: clean readings, windows, state and measures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millwatch.operators import clean as clean_ops
from millwatch.operators import ingest, kpis, quality
from millwatch.operators.state import sensor_state
from millwatch.operators.windows import window_stats
from tests import scenario


def at(clock: str) -> dt.datetime:
    h, m = (int(x) for x in clock.split(":"))
    return dt.datetime(2024, 1, 1, h, m)


@pytest.fixture(scope="module")
def clean(spark):
    readings = ingest.decode_messages(scenario.messages(spark))
    return clean_ops.clean_readings(readings, scenario.sensors(spark)).cache()


def test_repeat_removed_and_flags(clean):
    rows = {r.event_id: r.is_anomaly for r in clean.collect()}
    assert len(rows) == 9
    assert rows == {
        "e1": False, "e2": False, "e3": True, "e4": True, "e5": False,
        "e6": True, "e7": False, "e8": True, "e9": False,
    }


def test_first_delivered_copy_kept(clean):
    kept = clean.where("event_id = 'e1'").select("kafka_offset").first()[0]
    assert kept == 0


def test_windows(clean):
    got = {
        (r.machine_id, r.window_start): (round(r.avg_value, 6), r.max_value, r.n_readings, r.n_anomalies)
        for r in window_stats(clean).collect()
    }
    assert got == {
        ("m1", at("9:59")): (78.0, 99.0, 3, 1),
        ("m1", at("10:00")): (52.4, 99.0, 5, 3),
        ("m1", at("10:01")): (14.0, 15.0, 2, 2),
        ("m2", at("9:59")): (3.0, 5.5, 2, 1),
        ("m2", at("10:00")): (102.0, 300.0, 4, 1),
        ("m2", at("10:01")): (300.0, 300.0, 2, 0),
    }


def test_windows_end_two_minutes_later(clean):
    w = window_stats(clean)
    assert w.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 2 MINUTES")).count() == 0


def test_state_takes_newest_and_breaks_ties_by_event_id(clean):
    state = {r.sensor_id: (r.latest_value, r.latest_battery_pct) for r in sensor_state(clean).collect()}
    assert state == {"s1": (85.0, 79), "s2": (13.0, 28), "s3": (None, 18), "s4": (5.5, 30), "s9": (300.0, 50)}


def test_windowed_anomaly_sum_counts_twice(spark, clean):
    got = {r.machine_type: r.n_anomalies_windowed for r in kpis.anomalies_by_machine_type(window_stats(clean), scenario.machines(spark)).collect()}
    assert got == {"press": 6, "conveyor": 2}


def test_mean_of_means(clean):
    got = {r.machine_id: r.mean_of_window_means for r in kpis.mean_of_window_means(window_stats(clean)).collect()}
    assert got["m1"] == pytest.approx((78.0 + 52.4 + 14.0) / 3)


def test_battery_and_anomaly_cards(clean):
    state = sensor_state(clean)
    assert kpis.low_battery_sensors(state, 30).count() == 2
    assert kpis.low_battery_sensors(state, 20).count() == 1
    assert state.where("latest_is_anomaly").count() == 1


def test_only_unknown_sensor_is_orphan(spark, clean):
    orphans = quality.orphans(sensor_state(clean), scenario.sensors(spark), "sensor_id", "sensor_id", "state")
    assert [r.key_value for r in orphans.collect()] == ["s9"]


def test_one_wave_at_a_time_equals_one_batch(spark):
    """Cleaning the first wave, then the whole delivery, keeps the first wave's rows."""
    sensors = scenario.sensors(spark)
    first = clean_ops.clean_readings(ingest.decode_messages(scenario.messages(spark, (1,))), sensors)
    both = clean_ops.clean_readings(ingest.decode_messages(scenario.messages(spark)), sensors)
    assert first.exceptAll(both).count() == 0
    assert both.count() - first.count() == 4
