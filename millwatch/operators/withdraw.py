"""What changes when delivered messages are taken back, as if they had never arrived.

A clean reading is the first delivered copy of its event. When that copy is withdrawn, the next
remaining copy takes its place, which may name another machine, time or value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.operators.clean import clean_readings
from millwatch.operators.first_seen import on_dates
from millwatch.operators.joins import small_side
from millwatch.operators.lateness import into_windows
from millwatch.operators.windows import window_aggregates
from millwatch.functions.columns import utc_date
from millwatch.schemas import WINDOW_COLUMNS, WINDOW_KEYS


def next_copies(remaining: DataFrame, lost: DataFrame, sensors: DataFrame) -> DataFrame:
    """Clean readings, from the deliveries that remain, of the events whose kept copy is lost."""
    return clean_readings(remaining.join(small_side(lost.select("event_id")), "event_id", "left_semi"), sensors)


def differing_windows(lost: DataFrame, gained: DataFrame) -> DataFrame:
    """Keys of the windows where the two sets of clean readings differ in event, value or flag."""
    content = ("event_id", "value", "is_anomaly")
    sides = [into_windows(rows).select(*WINDOW_KEYS, *content, F.lit(sign).alias("sign")) for rows, sign in ((lost, -1), (gained, 1))]
    return sides[0].unionByName(sides[1]).groupBy(*WINDOW_KEYS, *content).agg(F.sum("sign").alias("net")).where("net <> 0").select(*WINDOW_KEYS).distinct()


def window_changes(stored: DataFrame, remaining: DataFrame, keys: DataFrame) -> DataFrame:
    """The windows with the given keys, whose readings changed, computed again from the clean readings
    that remain.

    `change` is `removed` for a window without readings, whose values are then NULL, `added` for one
    that was not stored before, and else `changed`. Only the event dates of such windows are read.
    """
    first, last = utc_date("window_start"), utc_date(F.col("window_start") + F.expr("INTERVAL 1 MINUTE"))
    dates = [r.date for r in keys.select(F.explode(F.array(first, last)).alias("date")).distinct().collect()]
    rows = into_windows(remaining.where(on_dates(dates))).join(small_side(keys), list(WINDOW_KEYS), "left_semi")
    now = rows.groupBy("machine_id", "window_start", "window_end").agg(*window_aggregates())
    before = stored.select(*WINDOW_KEYS, F.lit(True).alias("was_stored"))
    change = F.when(F.col("n_readings").isNull(), "removed").when(F.col("was_stored").isNull(), "added").otherwise("changed")
    found = keys.join(now, list(WINDOW_KEYS), "left").join(before, list(WINDOW_KEYS), "left")
    return found.select(*WINDOW_COLUMNS, change.alias("change"))


def sensors_to_review(states: DataFrame, moved: DataFrame) -> DataFrame:
    """Ids of sensors whose stored state may come from, or give way to, one of the moved readings.
    A reading older than the state can't change it."""
    newest = moved.where(F.col("sensor_id").isNotNull() & F.col("event_ts").isNotNull()).groupBy("sensor_id").agg(F.max("event_ts").alias("moved_ts"))
    older = F.coalesce(F.col("moved_ts") < F.col("latest_ts"), F.lit(False))
    return newest.join(states.select("sensor_id", "latest_ts"), "sensor_id", "left").where(~older).select("sensor_id")
