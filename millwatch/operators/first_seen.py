"""Event ids that were stored before, however long ago, without stream state.

Every wave of readings leaves a Bloom filter of its event ids for each event date: one 64-bit word
for all ids whose hashes begin alike, with up to four bits set for each id. New ids are looked up
in these words first. Only the event dates where one of them may be stored are searched for the
ids themselves, so new events, which are nearly all, cost no search of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.operators.joins import small_side

FILTER_SCHEMA = "word long, bits long, event_date date"
#: First bits of an id's hash that choose its word. A date fills its filter with some billions of
#: ids; from then on its ids are searched every time.
WORD_BITS = 30


def _place(event_id: str) -> list[Column]:
    """The word of an id and the bits it has there."""
    hashed = f"xxhash64({event_id})"
    bits = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned({hashed}, {6 * i}) & 63 as int))" for i in range(4))
    return [F.expr(f"shiftrightunsigned({hashed}, {64 - WORD_BITS})").alias("word"), F.expr(bits).alias("bits")]


def id_filter(readings: DataFrame) -> DataFrame:
    """Bloom filter of the event ids of each event date, one row for each word with a bit set."""
    return readings.select("event_date", *_place("event_id")).groupBy("event_date", "word").agg(F.bit_or("bits").alias("bits"))


def maybe_stored(arrivals: DataFrame, filters: DataFrame) -> DataFrame:
    """(event_id, event_date) wherever the filters can't rule out that an id is stored. Every id
    that is stored is among them."""
    ids = arrivals.select("event_id", *_place("event_id")).withColumnRenamed("bits", "wanted")
    hits = filters.join(small_side(ids), "word").where(F.col("bits").bitwiseAND(F.col("wanted")) == F.col("wanted"))
    return hits.select("event_id", "event_date").distinct()


def on_dates(dates: list) -> Column:
    """Whether a row's event date is one of the given ones, None standing for rows without."""
    known = [d for d in dates if d is not None]
    found = F.col("event_date").isin(*known) if known else F.lit(False)
    return found | F.col("event_date").isNull() if None in dates else found


def not_stored(arrivals: DataFrame, stored: DataFrame, filters: DataFrame, suspects: DataFrame | None = None) -> DataFrame:
    """The arrivals (one row per event id) whose id is on no stored reading.

    What `maybe_stored` finds for the arrivals is used twice, for the dates and for the ids. A
    caller that can cache it until the result is written passes it as `suspects`.
    """
    if suspects is None:
        suspects = maybe_stored(arrivals, filters)
    dates = [r.event_date for r in suspects.select("event_date").distinct().collect()]
    if not dates:
        return arrivals
    ids = stored.where(on_dates(dates)).select("event_id")
    seen = ids.join(small_side(suspects.select("event_id").distinct()), "event_id", "left_semi")
    return arrivals.join(seen, "event_id", "left_anti").select(*arrivals.columns)
