"""One key holding a third of all rows: dedup, latest state and the state write history
stay exact against brute force, and the top-1s are reduced before their shuffle."""

from __future__ import annotations

import datetime as dt

from millwatch.operators.clean import deduplicate_first_delivered
from millwatch.operators.state import sensor_state, write_history

N = 3000
BASE = dt.datetime(2024, 1, 1)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_limited_before_shuffle(text: str, key: str) -> None:
    """The plan has a partial top-1 below (after, in the printed tree) the shuffle on `key`."""
    shuffle = text.index(f"Exchange hashpartitioning({key}")
    assert "row_number(), 1, Partial" in text[shuffle:]
    assert "row_number(), 1, Final" in text[:shuffle]


def deliveries(spark):
    """Made-up deliveries: every third row is another copy of event "hot"."""
    rows = []
    for i in range(N):
        event = "hot" if i % 3 == 0 else f"e{i:05d}"
        # Copies arrive out of order across log partitions; offset breaks broker-time ties.
        rows.append((event, BASE + dt.timedelta(seconds=(i * 7919) % 997), i % 4, i))
    df = spark.createDataFrame(rows, "event_id string, broker_ts timestamp, kafka_partition int, kafka_offset long")
    return df.repartition(6), rows


def test_hot_event_id_deduplicates_exactly(spark):
    df, rows = deliveries(spark)
    got = {r.event_id: (r.broker_ts, r.kafka_partition, r.kafka_offset) for r in deduplicate_first_delivered(df).collect()}
    want = {}
    for event, ts, part, off in rows:
        if event not in want or (ts, part, off) < want[event]:
            want[event] = (ts, part, off)
    assert got == want
    assert_limited_before_shuffle(plan_text(deduplicate_first_delivered(df)), "event_id")


def readings(spark):
    """Made-up clean readings: sensor "s-hot" sends every third one, over four waves."""
    rows = []
    for i in range(N):
        sensor = "s-hot" if i % 3 == 0 else f"s{i % 50:02d}"
        ts = BASE + dt.timedelta(minutes=(i * 37) % 1440)
        rows.append((f"e{i:05d}", sensor, "m1", "site1", float(i), "bar", False, 0.9, 50, ts, i % 4))
    schema = (
        "event_id string, sensor_id string, machine_id string, site_id string, value double, unit string, "
        "is_anomaly boolean, signal_quality double, battery_pct int, event_ts timestamp, wave int"
    )
    return spark.createDataFrame(rows, schema).repartition(6), rows


def test_hot_sensor_state_is_exact(spark):
    df, rows = readings(spark)
    got = {r.sensor_id: r.latest_value for r in sensor_state(df).collect()}
    newest = {}
    for r in rows:
        key = (r[9], r[0])
        if r[1] not in newest or key > newest[r[1]][0]:
            newest[r[1]] = (key, r[4])
    assert got == {s: v for s, (_, v) in newest.items()}
    assert_limited_before_shuffle(plan_text(sensor_state(df)), "sensor_id")


def test_hot_sensor_write_history_is_exact(spark):
    df, rows = readings(spark)
    got = [(r.wave, r.n_inserted, r.n_updated) for r in write_history(df, "wave").orderBy("wave").collect()]
    stored: dict[str, dt.datetime] = {}
    want = []
    for wave in sorted({r[10] for r in rows}):
        newest: dict[str, dt.datetime] = {}
        for r in rows:
            if r[10] == wave:
                newest[r[1]] = max(newest.get(r[1], r[9]), r[9])
        inserted = sum(1 for s in newest if s not in stored)
        updated = sum(1 for s, ts in newest.items() if s in stored and ts >= stored[s])
        for s, ts in newest.items():
            stored[s] = max(stored.get(s, ts), ts)
        if inserted + updated:
            want.append((wave, inserted, updated))
    assert got == want
