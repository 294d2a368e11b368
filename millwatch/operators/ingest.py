"""Ingest: broker records -> typed readings, and the reverse encoding for replays.

All steps are narrow projections over the broker records (no shuffle), so they run at scan
speed and stream as well as they batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwatch.functions.columns import (
    decode_payload,
    first_null_field,
    is_json_object,
    parse_event_time,
    utc_date,
)
from millwatch.schemas import FIELD_NAMES, MESSAGE_SCHEMA, POSITION_COLUMNS, READING_COLUMNS

_IS_OBJECT = "_is_object"
_RAW = "_raw_"


def _with_decoded(messages: DataFrame) -> DataFrame:
    """Parse each payload once into the ten raw fields, plus the is-an-object flag.

    The parsed struct is expanded by a generator (`inline` over a one-element array), so
    each payload is parsed exactly once: filters on the fields stay above the generator
    instead of being pushed below it with a copy of the parse in every predicate.
    """
    parsed = messages.select(*messages.columns, F.inline(F.array(decode_payload("payload"))))
    raw = parsed.select(*messages.columns, *[F.col(name).alias(_RAW + name) for name in FIELD_NAMES])
    return raw.withColumn(_IS_OBJECT, is_json_object("payload", [F.col(_RAW + name) for name in FIELD_NAMES]))


def _fields() -> list[Column]:
    return [F.when(F.col(_IS_OBJECT), F.col(_RAW + name)).alias(name) for name in FIELD_NAMES]


def with_event_time(df: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Add `event_ts` (UTC instant parsed from ISO-8601) and `event_date` (its UTC date)."""
    return df.withColumn("event_ts", parse_event_time(text_col)).withColumn("event_date", utc_date("event_ts"))


def decode_messages(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Broker records -> readings: the ten message fields, event time and date, log position.

    One output row per input row, repeats included. Works on a batch or a streaming frame.
    """
    extra = ["payload", _IS_OBJECT] if keep_payload else []
    decoded = _with_decoded(messages).select(*_fields(), *POSITION_COLUMNS, *extra)
    out = with_event_time(decoded)
    return out.select(*READING_COLUMNS, *[c for c in extra])


def checked_messages(messages: DataFrame) -> DataFrame:
    """Decoded records with their payload, and why they cannot make a complete reading.

    `reason` is NULL for complete readings, else the first that applies: `not_json` (NULL, empty
    or not one JSON object), `missing_field` (a field decodes to NULL; `field` names the first),
    `bad_timestamp` (text present but not a zoned ISO-8601 time).
    """
    readings = decode_messages(messages, keep_payload=True)
    missing = first_null_field(FIELD_NAMES)
    reason = (
        F.when(~F.col(_IS_OBJECT), F.lit("not_json"))
        .when(missing.isNotNull(), F.lit("missing_field"))
        .when(F.col("event_ts").isNull() & F.col("timestamp").isNotNull(), F.lit("bad_timestamp"))
    )
    field = F.when(F.col(_IS_OBJECT), missing)
    return readings.select(*READING_COLUMNS, "payload", reason.alias("reason"), field.alias("field"))


def complete_readings(checked: DataFrame) -> DataFrame:
    """The readings among checked messages."""
    return checked.where(F.col("reason").isNull()).select(*READING_COLUMNS)


def quarantined(checked: DataFrame) -> DataFrame:
    """The rejected ones among checked messages, with payload and log position for a resend."""
    return checked.where(F.col("reason").isNotNull()).select(*POSITION_COLUMNS, "payload", "reason", "field")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Records that cannot make a complete reading, with the first reason that applies."""
    return quarantined(checked_messages(messages))


def null_field_counts(messages: DataFrame) -> DataFrame:
    """Per message field, how many decoded JSON objects lack it; ten rows always.

    One pass: a single aggregate of ten conditional counts, then an unpivot of that one row.
    """
    readings = decode_messages(messages, keep_payload=True).where(F.col(_IS_OBJECT))
    counts = readings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in FIELD_NAMES],
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name in FIELD_NAMES)
    return counts.selectExpr(f"stack({len(FIELD_NAMES)}, {stacked}) AS (field, n_null)", "n_rows")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings -> (event_id, payload) JSON messages with exactly the ten fields.

    NULL fields are written as JSON null and NaN as the bare token NaN, which the decoder
    accepts, so decoding a payload gives back the same ten values.
    """
    measures = [f.name for f in MESSAGE_SCHEMA.fields if f.dataType == T.DoubleType()]
    others = F.to_json(F.struct(*[c for c in FIELD_NAMES if c not in measures]), {"ignoreNullFields": "false"})
    # The JSON writer puts NaN in quotes, which would make it a string.
    numbers = [F.concat(F.lit(f',"{c}":'), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in measures]
    payload = F.concat(F.expr("substring(_others, 1, length(_others) - 1)"), *numbers, F.lit("}"))
    return readings.withColumn("_others", others).select("event_id", payload.alias("payload"))
