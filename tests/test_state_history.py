"""Write history of the sensor state table under guarded, wave-by-wave merges."""

from __future__ import annotations

import datetime as dt

from millwatch.operators.state import write_history

SCHEMA = "sensor_id string, event_ts timestamp, wave int"


def t(minute):
    return dt.datetime(2024, 1, 1, 10, minute)


def test_inserts_guarded_updates_and_empty_waves(spark):
    rows = [
        ("a", t(5), 1),
        ("a", t(1), 1),
        ("b", t(3), 1),
        ("a", t(4), 2),     # older than stored 10:05: no update
        ("b", t(3), 2),     # as new as stored: the guard (>=) lets it replace
        ("c", t(0), 2),     # first seen: insert
        ("a", t(9), 3),     # newer: update
        ("a", None, 3),     # no event time: never reaches the state table
        (None, t(9), 3),    # no sensor: never reaches the state table
        ("a", t(2), 4),     # wave 4 only brings an older reading: no version
        (None, t(1), 5),    # wave 5 only brings unusable rows: no version
    ]
    got = write_history(spark.createDataFrame(rows, SCHEMA), "wave").orderBy("wave").collect()
    assert [(r.wave, r.n_inserted, r.n_updated) for r in got] == [(1, 2, 0), (2, 1, 1), (3, 0, 1)]


def test_stored_time_is_newest_of_all_earlier_waves(spark):
    rows = [("a", t(8), 1), ("a", t(2), 2), ("a", t(5), 3), ("a", t(8), 4)]
    got = write_history(spark.createDataFrame(rows, SCHEMA), "wave").orderBy("wave").collect()
    assert [(r.wave, r.n_inserted, r.n_updated) for r in got] == [(1, 1, 0), (4, 0, 1)]
