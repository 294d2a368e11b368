"""Batch jobs: each reads the input tables of a data folder and returns its result frame.

The layers are built once per job as lazy plans (readings -> clean readings -> windows and
state), so Catalyst sees the whole query, prunes the columns each report needs down to the
Parquet scan and pushes filters (such as a broker-time prefix) into it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import date_start, utc_date
from millwatch.operators import clean as clean_ops
from millwatch.operators import delivery, dimension, episodes, ingest, kpis, publish, quality, sensor_health, trends
from millwatch.operators import state as state_ops
from millwatch.operators.star_filter import Filter, filtered_measures
from millwatch.operators.state import sensor_state as state_of
from millwatch.operators.upsert import upsert, upsert_newer
from millwatch.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, flatten_window, window_stats
from millwatch.schemas import CLEAN_SCHEMA, READINGS_SCHEMA, STATE_COLUMNS, STATE_SCHEMA, WINDOW_COLUMNS, WINDOW_KEYS, WINDOW_SCHEMA
from millwatch.sinks import keyed, lake
from millwatch.sources.tables import read_input, spread_rows, spread_scan
from millwatch.workspace import job_folder


def _input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, name)


def messages_until(spark: SparkSession, data_dir: str, before: dt.date | None = None, since: dt.date | None = None) -> DataFrame:
    """Broker records, optionally only those stored before 00:00 UTC of a date, or since that of another."""
    msgs = _input(spark, data_dir, "sensor_messages")
    if since is not None:
        msgs = msgs.where(F.col("broker_ts") >= date_start(F.lit(since)))
    if before is not None:
        msgs = msgs.where(F.col("broker_ts") < date_start(F.lit(before)))
    position = ["kafka_partition", "kafka_offset"]
    return spread_scan(msgs, position) if since is None else spread_rows(msgs, position)


def readings(spark: SparkSession, data_dir: str, keep_payload: bool = False, before: dt.date | None = None) -> DataFrame:
    return ingest.decode_messages(messages_until(spark, data_dir, before), keep_payload=keep_payload)


def clean(spark: SparkSession, data_dir: str, before: dt.date | None = None) -> DataFrame:
    return clean_ops.clean_readings(readings(spark, data_dir, before=before), _input(spark, data_dir, "sensors"))


def stored_clean(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The clean layer written once, for jobs that use it in three or more branches.

    Decoding the payloads and deduplicating them are the costly steps, and Spark runs them
    again in every branch that reads the clean layer. A job with many such branches writes
    the clean readings to a date-partitioned table in its shared folder and reads that back
    in each branch, with the columns each branch needs pruned at the scan. With two
    branches, two pruned recomputes shuffle less than one full-width dedup and write.
    """
    root = job_folder(spark, job)
    lake.write_partitioned(clean(spark, data_dir), f"{root}/clean")
    return lake.read_partitioned(spark, f"{root}/clean", CLEAN_SCHEMA)


def windows(spark: SparkSession, data_dir: str, before: dt.date | None = None) -> DataFrame:
    return window_stats(clean(spark, data_dir, before))


def delivered_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without repeated deliveries, for reports that need no anomaly flag."""
    return clean_ops.deduplicate_first_delivered(readings(spark, data_dir))


def state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state per sensor. The newest reading is picked before ranges are joined, so a
    sensor that sends much of all data brings one row to that join."""
    timed = delivered_once(spark, data_dir).where(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    newest = state_ops.latest_per_key(timed, ["sensor_id"], [F.col("event_ts").desc(), F.col("event_id").desc()])
    return state_of(clean_ops.flag_anomalies(newest, _input(spark, data_dir, "sensors")))


# --- ingest -----------------------------------------------------------------------------


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered message decoded into a typed reading with its log position."""
    return readings(spark, data_dir)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot make a complete reading, with payload and reason."""
    return ingest.rejected_messages(messages_until(spark, data_dir))


def null_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message field, decoded JSON objects that lack it."""
    return ingest.null_field_counts(messages_until(spark, data_dir))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings serialised back into JSON messages for a replay."""
    return ingest.encode_readings(clean(spark, data_dir))


# --- clean layer ------------------------------------------------------------------------


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings flagged against their sensor's range; the sensor keys are checked."""
    sensors = _input(spark, data_dir, "sensors")
    quality.assert_unique_keys(sensors, ["sensor_id"], "sensors")
    return clean_ops.clean_readings(readings(spark, data_dir), sensors)


def write_clean_table(spark: SparkSession, data_dir: str, root: str) -> str:
    """Write the clean readings as version 1 of a table partitioned by event date."""
    return lake.commit_version(clean(spark, data_dir), root, ("event_date",))


def machine_readings_on_day(
    spark: SparkSession, data_dir: str, machine_id: str = "m-0000001", day: dt.date = dt.date(2026, 3, 3)
) -> DataFrame:
    """All clean readings of one machine on one event date.

    The clean table is stored partitioned by event date, so the date filter becomes a
    partition filter: the scan lists and reads that one date's files only.
    """
    root = job_folder(spark, "clean_readings")
    write_clean_table(spark, data_dir, root)
    table = lake.read_current(spark, root, CLEAN_SCHEMA)
    on_day = table.where((F.col("event_date") == F.lit(day)) & (F.col("machine_id") == F.lit(machine_id)))
    return on_day.select(
        "event_id", "sensor_id", "machine_id", "site_id", "measure_type", "value", "unit", "event_ts", "event_date", "is_anomaly"
    )


def compact_clean_readings(spark: SparkSession, data_dir: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """The clean table after compaction into fewer, larger files per event date.

    The table is first written as the clean stage writes it (one file per write task and
    date); compaction then commits a rewritten version, which readers switch to.
    """
    root = job_folder(spark, "clean_readings")
    write_clean_table(spark, data_dir, root)
    lake.compact(spark, root, CLEAN_SCHEMA, rows_per_file)
    return lake.read_current(spark, root, CLEAN_SCHEMA)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.anomaly_summary(clean(spark, data_dir))


def anomalous_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.anomalous_readings(clean(spark, data_dir), _input(spark, data_dir, "sensors"))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's consecutive out-of-range readings as one incident."""
    return episodes.anomaly_episodes(clean(spark, data_dir))


def preview_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    c = clean(spark, data_dir).select("event_id", "sensor_id", "value", "event_ts", "is_anomaly")
    return kpis.top_n(c, n, [F.col("event_id").asc()])


# --- windows ----------------------------------------------------------------------------


def machine_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-minute windows sliding by 1 minute per machine."""
    return windows(spark, data_dir)


def machine_windows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-day windows sliding by 1 day per machine."""
    return window_stats(clean(spark, data_dir), size="2 days", slide="1 day")


def machine_windows_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-minute sliding windows per machine and measure type."""
    return window_stats(clean(spark, data_dir), keys=("machine_id", "measure_type"))


def windows_as_of_day(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 3, 3)) -> DataFrame:
    """The window table as it stood after the given day's deliveries were loaded."""
    return windows(spark, data_dir, before=day + dt.timedelta(days=1))


def list_windows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return kpis.top_n(windows(spark, data_dir), n, [F.col("machine_id").asc(), F.col("window_start").asc()])


def window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes made to the window table when messages arrive one broker day at a time.

    A clean reading enters the table with the wave of its kept copy (the first delivered,
    so the same copy is kept in every prefix). A window key is inserted by the first wave
    that brings one of its readings and updated by every later wave that brings another,
    because each new reading changes its count. So the history is two aggregates over
    (window key, wave) pairs, with no replay of the table.
    """
    c = clean(spark, data_dir).withColumn("wave_date", utc_date("broker_ts"))
    rows = c.where(F.col("machine_id").isNotNull() & F.col("event_ts").isNotNull())
    pairs = rows.groupBy("machine_id", F.window("event_ts", "2 minutes", "1 minute").alias("w"), "wave_date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    first_wave = F.min("wave_date").over(
        Window.partitionBy("machine_id", "w")
    )
    tagged = pairs.withColumn("_first", first_wave)
    per_wave = tagged.groupBy("wave_date").agg(
        F.count_if(F.col("wave_date") == F.col("_first")).alias("n_inserted"),
        F.count_if(F.col("wave_date") > F.col("_first")).alias("n_updated"),
    )
    changed = per_wave.where(F.col("n_inserted") + F.col("n_updated") > 0)
    version = F.row_number().over(Window.orderBy("wave_date"))
    return changed.select(
        version.cast("long").alias("version"), "wave_date", F.lit("MERGE").alias("operation"), "n_inserted", "n_updated"
    )


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes made to the sensor state table when messages arrive one broker day at a time.

    A clean reading enters with the wave (broker day) of its kept copy. Each wave's merge
    inserts the sensors it brings for the first time and, under the time guard, updates a
    known sensor when the wave's newest reading is at least as new as the stored one. A
    wave that changes nothing adds no version.
    """
    c = clean(spark, data_dir).withColumn("wave_date", utc_date("broker_ts"))
    changed = state_ops.write_history(c, "wave_date")
    # One row per broker day that changed the table: a small, bounded set to number.
    version = F.row_number().over(Window.orderBy("wave_date"))
    return changed.select(
        version.cast("long").alias("version"), "wave_date", F.lit("MERGE").alias("operation"), "n_inserted", "n_updated"
    )


# --- sensor state -----------------------------------------------------------------------


def sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading of each sensor."""
    return state(spark, data_dir)


def sensor_status(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    s = state(spark, data_dir).select("sensor_id", "latest_value", "latest_is_anomaly", "latest_ts")
    return kpis.top_n(s, n, [F.col("sensor_id").asc()])


def stale_sensors(spark: SparkSession, data_dir: str, hours: float = 6.0) -> DataFrame:
    return sensor_health.stale_sensors(state_of(stored_clean(spark, data_dir, "stale_sensors")), hours)


def machine_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.machine_status_board(state(spark, data_dir), _input(spark, data_dir, "machines"), _input(spark, data_dir, "sites"))


# --- dashboard --------------------------------------------------------------------------


def kpi_anomalies_by_machine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.anomalies_by_machine_type(windows(spark, data_dir), _input(spark, data_dir, "machines"))


def kpi_anomalies_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.anomalies_by_site(windows(spark, data_dir), _input(spark, data_dir, "machines"), _input(spark, data_dir, "sites"))


def kpi_mean_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.mean_of_window_means(windows(spark, data_dir))


def kpi_low_battery(spark: SparkSession, data_dir: str, threshold: int = kpis.LOW_BATTERY_THRESHOLD) -> DataFrame:
    return kpis.low_battery_by_site(state(spark, data_dir), threshold)


def low_battery_sensors(spark: SparkSession, data_dir: str, threshold: int = kpis.LOW_BATTERY_THRESHOLD) -> DataFrame:
    return kpis.low_battery_sensors(state(spark, data_dir), threshold)


def kpi_anomalous_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.anomalous_sensors_by_site(state(spark, data_dir))


def fleet_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean(spark, data_dir)
    return kpis.fleet_kpi_cards(window_stats(c), state_of(c))


def filter_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and measures left on the dashboard under a filter on each table, and under all four."""
    c = stored_clean(spark, data_dir, "filter_dashboard")
    tables = {name: _input(spark, data_dir, name) for name in ("sites", "machines", "sensors")}
    filters = [
        Filter("site", "sites", F.col("time_zone") == "Europe/Paris"),
        Filter("machine", "machines", F.col("criticality") == "high"),
        Filter("sensor", "sensors", F.col("manufacturer") == "Kestrel Metrology"),
        Filter("state", "states", F.col("latest_is_anomaly")),
    ]
    return filtered_measures(tables | {"windows": window_stats(c), "states": state_of(c)}, filters)


def true_anomalies_by_machine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean(spark, data_dir)
    machines = _input(spark, data_dir, "machines")
    windowed = kpis.anomalies_by_machine_type(window_stats(c), machines)
    return kpis.true_anomalies_by_machine_type(c, windowed, machines)


def window_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.window_star(windows(spark, data_dir), _input(spark, data_dir, "machines"), _input(spark, data_dir, "sites"))


def state_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.state_star(
        state(spark, data_dir),
        _input(spark, data_dir, "sensors"),
        _input(spark, data_dir, "machines"),
        _input(spark, data_dir, "sites"),
    )


def cross_filter_state(spark: SparkSession, data_dir: str, manufacturer: str = "Kestrel Metrology") -> DataFrame:
    """Sensor state restricted to sensors of one manufacturer, as a dashboard filter does."""
    filtered = kpis.filter_by(
        state(spark, data_dir), _input(spark, data_dir, "sensors"), "sensor_id", F.col("manufacturer") == F.lit(manufacturer)
    )
    return filtered.select("sensor_id", "machine_id", "site_id", "latest_value", "latest_is_anomaly", "latest_ts")


def top_anomalous_machines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return kpis.top_anomalous_machines(clean(spark, data_dir), _input(spark, data_dir, "machines"), n)


# --- quality ----------------------------------------------------------------------------


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key breaks across the star schema, before publishing."""
    c = stored_clean(spark, data_dir, "orphan_keys")
    w, s = window_stats(c), state_of(c)
    machines, sites, sensors = (_input(spark, data_dir, n) for n in ("machines", "sites", "sensors"))
    parts = [
        quality.orphans(w, machines, "machine_id", "machine_id", "machine_windows.machine_id"),
        quality.orphans(s, sensors, "sensor_id", "sensor_id", "sensor_state.sensor_id"),
        quality.orphans(s, machines, "machine_id", "machine_id", "sensor_state.machine_id"),
        quality.orphans(s, sites, "site_id", "site_id", "sensor_state.site_id"),
        quality.orphans(machines, sites, "site_id", "site_id", "machines.site_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated where the load inputs demand uniqueness."""
    ws = _input(spark, data_dir, "window_snapshot")
    rev = _input(spark, data_dir, "sensor_revisions")
    # Without a zone of its own, so that the text is in UTC whatever the session's time zone.
    ts_text = F.expr("cast(timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(window_start)) as string)")
    checks = [
        ("sites.site_id", _input(spark, data_dir, "sites"), [F.col("site_id")]),
        ("machines.machine_id", _input(spark, data_dir, "machines"), [F.col("machine_id")]),
        ("sensors.sensor_id", _input(spark, data_dir, "sensors"), [F.col("sensor_id")]),
        ("state_snapshot.sensor_id", _input(spark, data_dir, "state_snapshot"), [F.col("sensor_id")]),
        ("window_snapshot (machine_id, window_start)", ws, [F.col("machine_id"), ts_text]),
        ("sensor_revisions.(batch_no, sensor_id)", rev, [F.col("batch_no"), F.col("sensor_id")]),
    ]
    return quality.duplicate_keys_report(checks)


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of facts and dimensions that are NULL in a column the serving tables require.

    Facts are counted with the rows whose key is NULL, which the publishing jobs leave out.
    """
    timed = delivered_once(spark, data_dir).where(F.col("event_ts").isNotNull())
    span = F.window("event_ts", WINDOW_SIZE, WINDOW_SLIDE).alias("window")
    return quality.null_key_report([
        ("sites", _input(spark, data_dir, "sites"), ["site_id"]),
        ("machines", _input(spark, data_dir, "machines"), ["machine_id"]),
        ("sensors", _input(spark, data_dir, "sensors"), ["sensor_id", "measure_type"]),
        ("machine_windows", flatten_window(timed.select("machine_id", span).distinct()), ["machine_id", "window_start", "window_end"]),
        ("sensor_state", timed.select("sensor_id").distinct(), ["sensor_id"]),
    ])


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct keys per layer, to spot loss or duplication between layers.

    Each layer feeds several counts, so the decoded readings and the clean readings are
    written once to date-partitioned tables in the job's shared folder and the counts read
    them back: the payloads are decoded and deduplicated once, not once per count.
    """
    root = job_folder(spark, "layer_counts")
    lake.write_partitioned(readings(spark, data_dir), f"{root}/readings")
    r = lake.read_partitioned(spark, f"{root}/readings", READINGS_SCHEMA)
    lake.write_partitioned(clean_ops.clean_readings(r, _input(spark, data_dir, "sensors")), f"{root}/clean")
    c = lake.read_partitioned(spark, f"{root}/clean", CLEAN_SCHEMA)
    parts = [
        quality.layer_count(r, "readings", ["event_id"]),
        quality.layer_count(c, "clean_readings", ["event_id"]),
        quality.layer_count(clean_ops.anomalies(c), "anomalies", ["event_id"]),
        quality.layer_count(window_stats(c), "machine_windows", list(WINDOW_KEYS)),
        quality.layer_count(state_of(c), "sensor_state", ["sensor_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unit_mismatches(clean(spark, data_dir))


def measure_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.measure_type_mismatches(clean(spark, data_dir), _input(spark, data_dir, "sensors"))


def site_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.site_mismatches(clean(spark, data_dir), _input(spark, data_dir, "machines"))


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.silent_sensors(_input(spark, data_dir, "sensors"), delivered_once(spark, data_dir))


def window_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean(spark, data_dir)
    return sensor_health.window_count_reconciliation(c, window_stats(c))


# --- deliveries -------------------------------------------------------------------------


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.duplicate_deliveries(readings(spark, data_dir, keep_payload=True))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.conflicting_resends(readings(spark, data_dir))


def delayed_deliveries(spark: SparkSession, data_dir: str, limit_seconds: float = 600.0) -> DataFrame:
    return delivery.delayed_deliveries(readings(spark, data_dir), limit_seconds)


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.ingest_latency_quantiles(readings(spark, data_dir))


def event_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.event_date_partitions(readings(spark, data_dir))


# --- sensor and site reports ------------------------------------------------------------


def sensor_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.sensor_topology(delivered_once(spark, data_dir))


def sensor_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.sensor_reading_counts(clean(spark, data_dir))


def sensor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors seen on more than one machine, with each machine's span of readings."""
    return sensor_health.sensor_moves(delivered_once(spark, data_dir))


def sensor_reporting_gaps(spark: SparkSession, data_dir: str, gap_minutes: float = 10.0) -> DataFrame:
    return sensor_health.sensor_reporting_gaps(clean(spark, data_dir), gap_minutes)


def sensor_value_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.sensor_value_extremes(clean(spark, data_dir), _input(spark, data_dir, "sensors"))


def battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.battery_drain(delivered_once(spark, data_dir))


def battery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until each sensor's battery counts as low, from its trend so far."""
    return trends.battery_forecast(delivered_once(spark, data_dir))


def twin_sensor_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between sensors that measure the same on the same machine."""
    return trends.twin_sensor_offsets(delivered_once(spark, data_dir))


def sensor_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.sensor_anomaly_rates(clean(spark, data_dir), _input(spark, data_dir, "sensors"))


def site_daily_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.site_daily_anomaly_rate(clean(spark, data_dir))


def site_local_daily_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily anomaly rate per plant by the plant's own calendar day."""
    sites = _input(spark, data_dir, "sites")
    quality.assert_unique_keys(sites, ["site_id"], "sites")
    return sensor_health.site_local_daily_anomaly_rate(clean(spark, data_dir), sites)


def site_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.site_hourly_means(clean(spark, data_dir))


def approx_sensors_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.approx_sensors_by_site_day(clean(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_health.approx_value_quantiles(clean(spark, data_dir))


# --- merges and the reference load ------------------------------------------------------


def window_table_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving window table as found before a load; its repeated rows are exact copies."""
    target = _input(spark, data_dir, "window_snapshot").dropDuplicates(list(WINDOW_KEYS))
    return target.select(*[target[c].cast("long").alias(c) if c in ("n_readings", "n_anomalies") else target[c] for c in WINDOW_COLUMNS])


def state_table_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving state table as found before a load."""
    return _input(spark, data_dir, "state_snapshot").select(*STATE_COLUMNS)


def upsert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh machine windows merged into the existing window table (matched rows replaced)."""
    return upsert(window_table_found(spark, data_dir), windows(spark, data_dir), WINDOW_KEYS)


def upsert_state_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readings merged into the existing state table, never going back in time."""
    return upsert_newer(state_table_found(spark, data_dir), state(spark, data_dir), "sensor_id", "latest_ts")


def publish_windows(spark: SparkSession, data_dir: str, replays: int = 0) -> DataFrame:
    """The serving window table after publishing the fresh windows of known machines.

    The table as found is batch 0 of a keyed serving table; the publishable windows are
    merged as batch 1, written in one job commit, and windows of unknown machines go to a
    side table of held-back rows. `replays` repeats the publication of batch 1, as a
    restart after a failure would; the table does not change.
    """
    root = job_folder(spark, "publish_windows")
    serving, held_back = f"{root}/serving_machine_windows", f"{root}/held_back_windows"
    keyed.write_batch(window_table_found(spark, data_dir), serving, 0, "load")
    fresh = windows(spark, data_dir).persist()
    try:
        ok, held = publish.split_windows(fresh, _input(spark, data_dir, "machines"))
        for _ in range(1 + replays):
            keyed.merge_replace(spark, ok, serving, WINDOW_SCHEMA, WINDOW_KEYS, 1)
        held.write.mode("overwrite").parquet(held_back)
    finally:
        fresh.unpersist()
    return keyed.current(spark, serving, WINDOW_SCHEMA, WINDOW_KEYS)


def publish_state(spark: SparkSession, data_dir: str, replays: int = 0) -> DataFrame:
    """The serving state table after a guarded publication of the latest sensor state.

    Rows whose sensor is unknown, or whose machine or site is set but unknown, are held
    back to a side table and leave the served row as it was. Batch 1 is published
    `1 + replays` times, as restarts would; the table converges after the first.
    """
    root = job_folder(spark, "publish_state")
    serving, held_back = f"{root}/serving_sensor_state", f"{root}/held_back_state"
    keyed.write_batch(state_table_found(spark, data_dir), serving, 0, "load")
    latest = state(spark, data_dir).persist()
    try:
        ok, held = publish.split_state(
            latest, _input(spark, data_dir, "sensors"), _input(spark, data_dir, "machines"), _input(spark, data_dir, "sites")
        )
        for _ in range(1 + replays):
            keyed.merge_newer(spark, ok, serving, STATE_SCHEMA, "sensor_id", "latest_ts", 1)
        held.write.mode("overwrite").parquet(held_back)
    finally:
        latest.unpersist()
    return keyed.current(spark, serving, STATE_SCHEMA, ["sensor_id"])


def invalid_sensor_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension.invalid_revisions(_input(spark, data_dir, "sensor_revisions"))


def load_sensor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor dimension after every batch of reference lines."""
    return dimension.load_sensor_dimension(_input(spark, data_dir, "sensors"), _input(spark, data_dir, "sensor_revisions"))
