"""Maintenance jobs: loads, corrections and compaction of tables that are kept for long.

Each job builds the tables it maintains from the data folder, in a new folder of its own, and
then runs the maintenance step as a deployment runs it on its tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from millwatch.functions.columns import utc_date
from millwatch.operators import clean as clean_ops
from millwatch.operators import dimension, ingest, lateness, publish, quality, reflag, withdraw
from millwatch.operators.first_seen import on_dates
from millwatch.operators.state import sensor_state
from millwatch.operators.windows import window_stats, windows_by_wave
from millwatch.plans import batch
from millwatch.schemas import CLEAN_SCHEMA, MACHINE_SCHEMA, QUARANTINE_SCHEMA, READINGS_SCHEMA, SENSOR_SCHEMA, SITE_SCHEMA, STATE_SCHEMA, WINDOW_COLUMNS, WINDOW_KEYS, WINDOW_SCHEMA
from millwatch.sinks import keyed, lake
from millwatch.sources.tables import read_input
from millwatch.streaming.pipeline import PipelinePaths, fan_out, first_delivery_sink, quarantine_sinks
from millwatch.workspace import job_folder


def compact_window_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine window table after its per-batch changes are folded into one base.

    The table starts as found before the load; the messages of each broker day are merged as a
    change set of their own, and then all change sets are folded.
    """
    root = job_folder(spark, "compact_window_table")
    table = f"{root}/machine_windows"
    keyed.write_batch(batch.window_table_found(spark, data_dir), table, 0, "load")
    waves = windows_by_wave(batch.clean(spark, data_dir).withColumn("wave", utc_date("broker_ts")), "wave")
    lake.write_partitioned(waves, f"{root}/waves", ("wave",))
    waves = spark.read.parquet(f"{root}/waves")
    for i, day in enumerate(sorted(r.wave for r in waves.select("wave").distinct().collect()), start=1):
        keyed.merge_replace(spark, waves.where(F.col("wave") == F.lit(day)), table, WINDOW_SCHEMA, WINDOW_KEYS, i, span="window_start")
    keyed.fold(spark, table, WINDOW_SCHEMA, WINDOW_KEYS)
    return keyed.current(spark, table, WINDOW_SCHEMA, WINDOW_KEYS)


@dataclass(frozen=True)
class ReadingTables:
    """Where the clean readings and the tables built on them are."""

    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_readings"

    @property
    def windows(self) -> str:
        return f"{self.root}/machine_windows"

    @property
    def states(self) -> str:
        return f"{self.root}/sensor_state"

    def flag_changes(self, batch_id: int) -> str:
        return f"{self.root}/flag_changes/batch={batch_id}"


def store_layers(spark: SparkSession, data_dir: str, tables: ReadingTables) -> None:
    """Write the clean readings, machine windows and sensor states of a data folder."""
    lake.commit_version(batch.clean(spark, data_dir), tables.clean, ("event_date",))
    clean = lake.read_current(spark, tables.clean, CLEAN_SCHEMA)
    keyed.write_batch(window_stats(clean), tables.windows, 0, "load")
    keyed.write_batch(sensor_state(clean), tables.states, 0, "load")


def apply_new_ranges(spark: SparkSession, tables: ReadingTables, before: DataFrame, after: DataFrame, batch_id: int) -> DataFrame:
    """Correct stored readings, windows and states after a change of sensor ranges; returns the
    readings whose flag changed.

    The clean readings are switched last, and only in the event dates concerned. A run that
    stopped before that finds the same changes again, and what it merged already is left alone.
    """
    ranges = reflag.changed_ranges(before, after)
    clean = lake.read_current(spark, tables.clean, CLEAN_SCHEMA)
    reflag.flag_changes(clean, ranges).write.mode("overwrite").parquet(tables.flag_changes(batch_id))
    flips = spark.read.parquet(tables.flag_changes(batch_id))

    windows = keyed.current(spark, tables.windows, WINDOW_SCHEMA, WINDOW_KEYS, before_batch=batch_id)
    keyed.merge_replace(spark, reflag.corrected_window_counts(windows, flips), tables.windows, WINDOW_SCHEMA, WINDOW_KEYS, batch_id)
    states = keyed.current(spark, tables.states, STATE_SCHEMA, ["sensor_id"], before_batch=batch_id)
    keyed.merge_replace(spark, reflag.corrected_states(states, ranges), tables.states, STATE_SCHEMA, ["sensor_id"], batch_id)

    dates = [r.event_date for r in flips.select("event_date").distinct().collect()]
    if dates:
        concerned = clean.where(on_dates(dates))
        lake.commit_version(reflag.with_new_flags(concerned, ranges), tables.clean, ("event_date",), dates=dates)
    return flips.select(*reflag.FLAG_CHANGE_COLUMNS)


def reflag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose anomaly flag changes when the sensor revisions are loaded."""
    tables = ReadingTables(job_folder(spark, "reflag_readings"))
    store_layers(spark, data_dir, tables)
    return apply_new_ranges(spark, tables, read_input(spark, data_dir, "sensors"), batch.load_sensor_dimension(spark, data_dir), 1)


def late_window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that the live window stream drops as late, with each window they miss."""
    return lateness.late_window_readings(batch.clean(spark, data_dir))


def correct_late_windows(spark: SparkSession, clean: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Merge the windows that missed late readings into a live window table, with their right
    values; returns them beside the values that they had."""
    stored = keyed.current(spark, table, WINDOW_SCHEMA, WINDOW_KEYS, before_batch=batch_id)
    found = lateness.corrected_windows(stored, clean, lateness.late_window_readings(clean))
    found.write.mode("overwrite").parquet(f"{table}-corrections/batch={batch_id}")
    found = spark.read.parquet(f"{table}-corrections/batch={batch_id}")
    keyed.merge_replace(spark, found.select(*WINDOW_COLUMNS), table, WINDOW_SCHEMA, WINDOW_KEYS, batch_id, span="window_start")
    return found


def backfill_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of the live stream that missed late readings, before and after their correction."""
    root = job_folder(spark, "backfill_late_windows")
    lake.write_partitioned(batch.clean(spark, data_dir), f"{root}/clean")
    clean = lake.read_partitioned(spark, f"{root}/clean", CLEAN_SCHEMA)
    table = f"{root}/machine_windows"
    keyed.write_batch(lateness.live_windows(clean, lateness.late_window_readings(clean)), table, 0, "load")
    return correct_late_windows(spark, clean, table, 1)


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plants, machines and sensors, then the sensor revisions; what each load changed.

    The first load commits all three dimensions together. The revisions follow batch by batch;
    their invalid lines are set aside with the reason.
    """
    root = job_folder(spark, "load_dimensions")
    revisions = read_input(spark, data_dir, "sensor_revisions")
    first = {"sites": SITE_SCHEMA, "machines": MACHINE_SCHEMA, "sensors": SENSOR_SCHEMA}
    tables = {name: read_input(spark, data_dir, name).select(*schema.fieldNames()) for name, schema in first.items()}
    for name, table in tables.items():
        quality.assert_unique_keys(table, [table.columns[0]], name)
    lake.commit_tables(tables, f"{root}/dimensions")

    sensors = lake.read_table(spark, f"{root}/dimensions", "sensors", SENSOR_SCHEMA)
    dimension.invalid_revisions(revisions).write.parquet(f"{root}/invalid_sensor_revisions")
    lake.commit_tables({"sensors": dimension.load_sensor_dimension(sensors, revisions)}, f"{root}/dimensions")

    none = [F.lit(0).cast("long").alias(c) for c in ("n_updated", "n_unchanged", "n_invalid")]
    loads = None
    for name, table in tables.items():
        n = table.agg(F.count("*").alias("n_inserted"))
        load = n.select(F.lit(name).alias("dimension"), F.lit(0).alias("batch_no"), "n_inserted", *none)
        loads = load if loads is None else loads.unionByName(load)
    later = dimension.revision_loads(sensors, revisions).withColumn("dimension", F.lit("sensors"))
    loads = loads.unionByName(later)
    # One row per load: a small, bounded set to number.
    order = Window.orderBy("batch_no")
    so_far = Window.partitionBy("dimension").orderBy("batch_no")
    return loads.select(
        "dimension",
        F.dense_rank().over(order).cast("long").alias("load_no"),
        "n_inserted", "n_updated", "n_unchanged", "n_invalid",
        F.sum("n_inserted").over(so_far).alias("n_rows"),
    )


def wave_counts(readings: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Messages stored per broker day, as readings and in quarantine by reason."""
    rows = readings.select("broker_ts", F.lit(None).cast("string").alias("reason")).unionByName(quarantine.select("broker_ts", "reason"))
    reasons = ("not_json", "missing_field", "bad_timestamp")
    return rows.groupBy(utc_date("broker_ts").alias("wave_date")).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("reason").isNull()).alias("n_readings"),
        F.count("reason").alias("n_quarantined"),
        *[F.count_if(F.col("reason").eqNullSafe(r)).alias(f"n_{r}") for r in reasons],
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each broker day's messages loaded into the readings and quarantine tables; both accounted for."""
    paths = PipelinePaths(job_folder(spark, "ingest_with_quarantine"))
    messages = read_input(spark, data_dir, "sensor_messages")
    day = utc_date("broker_ts")
    load = fan_out(*quarantine_sinks(paths))
    for wave, found in enumerate(sorted(r.day for r in messages.select(day.alias("day")).distinct().collect())):
        load(ingest.checked_messages(batch.messages_until(spark, data_dir, before=found + dt.timedelta(days=1), since=found)), wave)
    return wave_counts(lake.read_partitioned(spark, paths.readings, READINGS_SCHEMA), spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine))


def broker_days(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """The UTC days on which the broker stored messages, in order."""
    days = read_input(spark, data_dir, "sensor_messages").select(utc_date("broker_ts").alias("day")).distinct()
    return sorted(r.day for r in days.collect())


def dedup_without_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivered reading of each event, taken day by day; ids are never forgotten."""
    paths = PipelinePaths(job_folder(spark, "dedup_without_expiry"))
    load = fan_out(first_delivery_sink(spark, paths.first_deliveries))
    for wave, day in enumerate(broker_days(spark, data_dir)):
        load(ingest.decode_messages(batch.messages_until(spark, data_dir, before=day + dt.timedelta(days=1), since=day)), wave)
    return lake.read_waves(spark, paths.first_deliveries, READINGS_SCHEMA)


RESTORED_COLUMNS = ("event_id", "sensor_id", "machine_id", "event_ts", "event_date", "broker_ts", "value", "is_anomaly", "n_copies")


def restore_missing(spark: SparkSession, readings: DataFrame, sensors: DataFrame, tables: ReadingTables, wave: int) -> DataFrame:
    """Append the readings that the clean table lacks, and correct the windows and states that they
    belong to; returns them with their number of copies.

    The clean table is compared as it was before `wave`. A run that stopped half-way is therefore
    repeated under the same number, and a later one finds nothing left to restore.
    """
    stored = lake.read_waves(spark, tables.clean, CLEAN_SCHEMA, before=wave)
    copies = readings.where(F.col("event_id").isNotNull()).join(stored.select("event_id"), "event_id", "left_anti")
    first = clean_ops.clean_readings(copies, sensors).join(copies.groupBy("event_id").agg(F.count("*").alias("n_copies")), "event_id")
    first.write.mode("overwrite").parquet(f"{tables.root}/restored/wave={wave}")
    restored = spark.read.parquet(f"{tables.root}/restored/wave={wave}")
    lake.write_wave(restored.select(*CLEAN_SCHEMA.fieldNames()), tables.clean, wave, ("event_date",))

    clean = lake.read_waves(spark, tables.clean, CLEAN_SCHEMA, before=wave + 1)
    windows = keyed.current(spark, tables.windows, WINDOW_SCHEMA, WINDOW_KEYS, before_batch=wave)
    right = lateness.corrected_windows(windows, clean, lateness.into_windows(restored)).select(*WINDOW_COLUMNS)
    keyed.merge_replace(spark, right, tables.windows, WINDOW_SCHEMA, WINDOW_KEYS, wave, span="window_start")
    touched = clean.join(restored.select("sensor_id").distinct(), "sensor_id", "left_semi")
    keyed.merge_replace(spark, sensor_state(touched), tables.states, STATE_SCHEMA, ["sensor_id"], wave)
    return restored.select(*RESTORED_COLUMNS)


def store_live_tables(spark: SparkSession, readings: DataFrame, sensors: DataFrame, tables: ReadingTables) -> None:
    """Write the clean readings, windows and states as the live stream leaves them, without the
    readings that it drops as late."""
    live = lateness.with_dropped(readings).where(~F.col("dropped")).drop("dropped")
    lake.write_wave(clean_ops.clean_readings(live, sensors), tables.clean, 0, ("event_date",))
    clean = lake.read_waves(spark, tables.clean, CLEAN_SCHEMA)
    keyed.write_batch(window_stats(clean), tables.windows, 0, "load")
    keyed.write_batch(sensor_state(clean), tables.states, 0, "load")


def restore_lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that the live stream lost because every copy came too late, now restored."""
    tables = ReadingTables(job_folder(spark, "restore_lost_readings"))
    sensors = read_input(spark, data_dir, "sensors")
    lake.write_partitioned(batch.readings(spark, data_dir), f"{tables.root}/readings")
    readings = lake.read_partitioned(spark, f"{tables.root}/readings", READINGS_SCHEMA)
    store_live_tables(spark, readings, sensors, tables)
    return restore_missing(spark, readings, sensors, tables, 1)


WITHDRAWN_FROM = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
WITHDRAWN_UNTIL = dt.datetime(2026, 3, 5, 18, tzinfo=dt.timezone.utc)


def written(rows: DataFrame, path: str) -> DataFrame:
    """The rows of a step, written once and read back, so that the steps after it don't repeat it. A
    run that is repeated replaces them."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def withdraw_period(spark: SparkSession, messages: DataFrame, sensors: DataFrame, tables: ReadingTables, since: dt.datetime, until: dt.datetime, wave: int) -> DataFrame:
    """Take the messages that the broker stored from `since` until before `until` out of all tables;
    returns the machine windows that this changed.

    The messages go to a side table first. The readings tables are switched last and only in the
    event dates concerned, so a run that stopped half-way finds the same changes when it is repeated
    under the same number, and a later one finds nothing to withdraw.
    """
    in_period = (F.col("broker_ts") >= F.lit(since)) & (F.col("broker_ts") < F.lit(until))
    lake.write_wave(messages.where(in_period), f"{tables.root}/withdrawn_messages", wave)
    readings = lake.read_current(spark, tables.readings, READINGS_SCHEMA)
    clean = lake.read_current(spark, tables.clean, CLEAN_SCHEMA)

    lost = written(clean.where(in_period), f"{tables.root}/withdrawn_readings/wave={wave}")
    next_copies = written(withdraw.next_copies(readings.where(~in_period), lost, sensors), f"{tables.root}/next_copies/wave={wave}")
    remaining = clean.where(~in_period).unionByName(next_copies)

    windows = keyed.current(spark, tables.windows, WINDOW_SCHEMA, WINDOW_KEYS, before_batch=wave)
    differing = written(withdraw.differing_windows(lost, next_copies), f"{tables.root}/differing_windows/wave={wave}")
    changes = written(withdraw.window_changes(windows, remaining, differing), f"{tables.root}/window_changes/wave={wave}")
    gone = F.col("change") == "removed"
    keyed.merge_replace(spark, changes.where(~gone), tables.windows, WINDOW_SCHEMA, WINDOW_KEYS, wave, removed=changes.where(gone))

    states = keyed.current(spark, tables.states, STATE_SCHEMA, ["sensor_id"], before_batch=wave)
    touched = written(withdraw.sensors_to_review(states, lost.unionByName(next_copies)), f"{tables.root}/reviewed_sensors/wave={wave}")
    newest = written(sensor_state(remaining.join(touched, "sensor_id", "left_semi")), f"{tables.root}/newest_states/wave={wave}")
    silent = touched.join(newest, "sensor_id", "left_anti")
    keyed.merge_replace(spark, newest, tables.states, STATE_SCHEMA, ["sensor_id"], wave, removed=silent)

    corrections = [
        (tables.clean, remaining, lost.unionByName(next_copies)),
        (tables.readings, readings.where(~in_period), readings.where(in_period)),
    ]
    for table, after, moved in corrections:
        dates = [r.event_date for r in moved.select("event_date").distinct().collect()]
        if dates:
            lake.commit_version(after.where(on_dates(dates)), table, ("event_date",), dates=dates)
    return changes.select("machine_id", "window_start", "change", *WINDOW_COLUMNS[3:])


def withdraw_deliveries(spark: SparkSession, data_dir: str, since: dt.datetime = WITHDRAWN_FROM, until: dt.datetime = WITHDRAWN_UNTIL) -> DataFrame:
    """Machine windows that change when the messages of a faulty delivery period are taken back."""
    tables = ReadingTables(job_folder(spark, "withdraw_deliveries"))
    lake.commit_version(batch.readings(spark, data_dir), tables.readings, ("event_date",))
    store_layers(spark, data_dir, tables)
    messages = read_input(spark, data_dir, "sensor_messages")
    return withdraw_period(spark, messages, read_input(spark, data_dir, "sensors"), tables, since, until, 1)


def publications(spark: SparkSession, name: str, sent: DataFrame, held: DataFrame, table: str, schema: StructType) -> DataFrame:
    """One row for each day that sent rows to a serving table: `version` (1, 2, ...), the day, and
    the rows inserted, updated and held back. The table's batches are numbered by day since 1970;
    `sent` has the rows sent with their `wave_date`, `held` those held back with their `wave`."""
    days = sent.select("wave_date").distinct().withColumn("wave", F.unix_date("wave_date").cast("long"))
    written = keyed.history(spark, table, schema).select(F.col(keyed.BATCH).alias("wave"), "n_inserted", "n_updated")
    held = held.groupBy("wave").agg(F.count("*").alias("n_held_back"))
    # One row per day: a small set to number.
    version = F.row_number().over(Window.orderBy("wave")).cast("long")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_inserted", "n_updated", "n_held_back")]
    found = days.join(written, "wave", "left").join(held, "wave", "left")
    return found.select(F.lit(name).alias("serving_table"), version.alias("version"), "wave_date", *counts)


def publish_history(spark: SparkSession, data_dir: str, replays: int = 0) -> DataFrame:
    """What each broker day's publication inserted, updated and held back in the serving tables.

    Every day is published `1 + replays` times, as restarts would; that changes no count.
    """
    root = job_folder(spark, "publish_history")
    windows, states = f"{root}/serving_machine_windows", f"{root}/serving_sensor_state"
    keyed.write_batch(batch.window_table_found(spark, data_dir), windows, 0, "load")
    keyed.write_batch(batch.state_table_found(spark, data_dir), states, 0, "load")
    sensors, machines, sites = (read_input(spark, data_dir, t) for t in ("sensors", "machines", "sites"))

    lake.write_partitioned(batch.clean(spark, data_dir).withColumn("wave_date", utc_date("broker_ts")), f"{root}/clean", ("wave_date",))
    clean = lake.read_partitioned(spark, f"{root}/clean", with_wave_date(CLEAN_SCHEMA))
    lake.write_partitioned(windows_by_wave(clean, "wave_date"), f"{root}/windows", ("wave_date",))
    changed = lake.read_partitioned(spark, f"{root}/windows", with_wave_date(WINDOW_SCHEMA))
    for day in broker_days(spark, data_dir):
        of_day, wave = F.col("wave_date") == F.lit(day), (day - dt.date(1970, 1, 1)).days
        for _ in range(1 + replays):
            ok, held = publish.split_windows(changed.where(of_day).drop("wave_date"), machines)
            keyed.merge_replace(spark, ok, windows, WINDOW_SCHEMA, WINDOW_KEYS, wave, span="window_start")
            lake.write_wave(held, f"{root}/held_back_windows", wave)
            ok, held = publish.split_state(sensor_state(clean.where(of_day)), sensors, machines, sites)
            keyed.merge_newer(spark, ok, states, STATE_SCHEMA, "sensor_id", "latest_ts", wave)
            lake.write_wave(held, f"{root}/held_back_states", wave)
    held_windows, held_states = (spark.read.schema("reason string, wave long").parquet(f"{root}/held_back_{t}") for t in ("windows", "states"))
    timed = clean.where(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull())
    return publications(spark, "machine_windows", changed, held_windows, windows, WINDOW_SCHEMA).unionByName(
        publications(spark, "sensor_state", timed, held_states, states, STATE_SCHEMA)
    )


def with_wave_date(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("wave_date", DateType(), True)])
