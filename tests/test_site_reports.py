"""Hand-sized checks of the plant-calendar anomaly rate and the sensor move report, with rows
placed on the edges: local midnight, unknown sites, NULL zones and NULL keys."""

from __future__ import annotations

import datetime as dt

from millwatch.operators import sensor_health

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_local_day_follows_the_site_zone(spark):
    sites = spark.createDataFrame(
        [("s-in", "Asia/Kolkata"), ("s-ca", "America/Toronto"), ("s-nz", None)],
        "site_id string, time_zone string",
    )
    clean = spark.createDataFrame(
        [
            ("s-in", ts("2026-03-03 18:29:59"), False),  # 23:59:59 in Kolkata: still the 3rd
            ("s-in", ts("2026-03-03 18:30:00"), True),  # local midnight: the 4th
            ("s-ca", ts("2026-03-04 04:59:00"), True),  # 23:59 on the 3rd in Toronto (UTC-5)
            ("s-ca", ts("2026-03-04 05:00:00"), False),
            ("s-nz", ts("2026-03-04 12:00:00"), True),  # site without a zone
            ("s-xx", ts("2026-03-04 12:00:00"), False),  # site not in the dimension
            (None, ts("2026-03-04 12:00:00"), True),
            ("s-in", None, True),
        ],
        "site_id string, event_ts timestamp, is_anomaly boolean",
    )
    got = {
        (r.site_id, r.local_date): (r.time_zone, r.n_readings, r.n_anomalies, r.anomaly_rate)
        for r in sensor_health.site_local_daily_anomaly_rate(clean, sites).collect()
    }
    assert got == {
        ("s-in", dt.date(2026, 3, 3)): ("Asia/Kolkata", 1, 0, 0.0),
        ("s-in", dt.date(2026, 3, 4)): ("Asia/Kolkata", 1, 1, 1.0),
        ("s-in", None): ("Asia/Kolkata", 1, 1, 1.0),
        ("s-ca", dt.date(2026, 3, 3)): ("America/Toronto", 1, 1, 1.0),
        ("s-ca", dt.date(2026, 3, 4)): ("America/Toronto", 1, 0, 0.0),
        ("s-nz", None): (None, 1, 1, 1.0),
        ("s-xx", None): (None, 1, 0, 0.0),
        (None, None): (None, 1, 1, 1.0),
    }


def test_sensor_moves_lists_every_machine_of_a_moved_sensor(spark):
    clean = spark.createDataFrame(
        [
            ("a", "m1", ts("2026-03-03 10:00:00")),
            ("a", "m1", ts("2026-03-03 11:00:00")),
            ("a", "m2", ts("2026-03-03 12:00:00")),
            ("a", None, ts("2026-03-03 13:00:00")),  # no machine: not a third machine
            ("b", "m1", ts("2026-03-03 10:00:00")),  # one machine only
            ("b", None, ts("2026-03-03 10:05:00")),
            ("c", "m3", None),  # a NULL time still counts as a reading on m3
            ("c", "m4", ts("2026-03-03 09:00:00")),
            (None, "m1", ts("2026-03-03 10:00:00")),
            (None, "m2", ts("2026-03-03 10:00:00")),
        ],
        "sensor_id string, machine_id string, event_ts timestamp",
    )
    got = sorted(tuple(r) for r in sensor_health.sensor_moves(clean).collect())
    assert got == [
        ("a", "m1", 2, 2, ts("2026-03-03 10:00:00").replace(tzinfo=None), ts("2026-03-03 11:00:00").replace(tzinfo=None)),
        ("a", "m2", 2, 1, ts("2026-03-03 12:00:00").replace(tzinfo=None), ts("2026-03-03 12:00:00").replace(tzinfo=None)),
        ("c", "m3", 2, 1, None, None),
        ("c", "m4", 2, 1, ts("2026-03-03 09:00:00").replace(tzinfo=None), ts("2026-03-03 09:00:00").replace(tzinfo=None)),
    ]
