"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen and
never leaves the JVM. Time arithmetic goes through epoch microseconds, which makes event
dates, hour buckets and window bounds independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwatch.schemas import FIELD_NAMES, MESSAGE_SCHEMA

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 event time accepted on the wire: date, 'T', time, optional fraction, then 'Z' or +hh:mm / -hh:mm.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# Text of a JSON number.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Put behind each payload to see whether the parser read all of it; messages don't hold it.
END_MARK = "end of payload"

STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# Unit implied by each measure type.
EXPECTED_UNITS: dict[str, str] = {"temperature": "celsius", "vibration": "mm/s", "pressure": "bar"}


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(payload: Column | str) -> Column:
    """Parse a message payload into the ten typed fields (a struct).

    A field of the wrong JSON type becomes NULL on its own; a payload that is NULL, empty or
    not one JSON object yields NULL in every field. Parsing is Jackson-based and JVM-side.

    The parser stops after the first value and would accept anything behind it, so the payload
    is read as the first of two elements of an array, the second of which must be the mark put there.
    """
    text = _with_end_mark(payload)
    values = F.from_json(text, T.ArrayType(MESSAGE_SCHEMA), STRICT_JSON)

    def checked(found: Column) -> Column:
        message = found[0]
        typed = F.when(_may_be_lenient(message), _of_declared_types(text, message)).otherwise(message)
        return F.when((F.size(found) == 2) & (found[1]["event_id"] == END_MARK), typed)

    # The lambda names the parsed value, so that it is parsed once however often it is used.
    return F.transform(F.array(values), checked)[0]


def _with_end_mark(payload: Column | str) -> Column:
    """An array of the payload and an object that holds the end mark."""
    return F.concat(F.lit("["), col_or_name(payload), F.lit(f',{{"event_id":"{END_MARK}"}}]'))


def _may_be_lenient(message: Column) -> Column:
    """Whether a field may come from another JSON type than its own: the parser turns booleans,
    objects and arrays into text, and quoted "NaN" and "Infinity" into numbers. A number read
    as text is among them, since the parser changes how it is written."""
    found = F.lit(False)
    for field in MESSAGE_SCHEMA.fields:
        value = message[field.name]
        if field.dataType == T.StringType():
            found = found | F.coalesce(value.isin("true", "false") | value.startswith("{") | value.startswith("[") | value.rlike(NUMBER_PATTERN), F.lit(False))
        elif field.dataType == T.DoubleType():
            found = found | F.coalesce(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(False))
    return found


def _of_declared_types(text: Column, message: Column) -> Column:
    """The message without the fields whose JSON type isn't the declared one, and with numbers in
    text fields as they are written in the payload."""
    untyped = T.StructType([T.StructField(name, T.VariantType()) for name in FIELD_NAMES])
    kinds = F.from_json(text, T.ArrayType(untyped), STRICT_JSON)[0]
    fields = []
    for field in MESSAGE_SCHEMA.fields:
        kind = F.schema_of_variant(kinds[field.name])
        wrong = kind.rlike("^(BOOLEAN|OBJECT|ARRAY)") if field.dataType == T.StringType() else kind == "STRING"
        value = message[field.name]
        if field.dataType == T.StringType():
            written = F.regexp_extract(text, rf'"{field.name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
            same = ~kind.startswith("STRING") & (written.try_cast("double") == value.try_cast("double"))
            value = F.when(same, written).otherwise(value)
        fields.append(F.when(~F.coalesce(wrong, F.lit(False)), value).alias(field.name))
    return F.struct(*fields)


def is_json_object(payload: Column | str, fields: list[Column]) -> Column:
    """True when the payload is one JSON object.

    Any non-NULL decoded field proves the payload is an object; only the rare all-NULL
    rows pay for a second, untyped parse (the CASE keeps it lazy).
    """
    p = col_or_name(payload)
    values = F.from_json(_with_end_mark(p), "array<map<string,string>>", STRICT_JSON)
    any_field = F.lit(False)
    for f in fields:
        any_field = any_field | f.isNotNull()
    return (
        F.when(p.isNull() | (p == ""), F.lit(False))
        .when(any_field, F.lit(True))
        .otherwise((F.size(values) == 2) & values[0].isNotNull() & F.coalesce(values[1]["event_id"] == END_MARK, F.lit(False)))
    )


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 text with an explicit zone -> UTC instant; anything else gives NULL."""
    t = col_or_name(text)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp")).otherwise(F.lit(None).cast("timestamp"))


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(col_or_name(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of an instant on the wall clock of an IANA time zone (a column), whatever
    the session time zone; NULL when the instant or the zone is NULL."""
    return utc_date(F.from_utc_timestamp(col_or_name(ts), col_or_name(zone)))


def floor_to(ts: Column | str, micros: int) -> Column:
    """Start of the epoch-aligned bucket of the given width that holds ts."""
    m = epoch_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def date_start(d: Column | str) -> Column:
    """00:00 UTC of a date as an instant."""
    return F.timestamp_micros(F.unix_date(col_or_name(d)).cast("long") * F.lit(MICROS_PER_DAY))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds as a double, microseconds kept."""
    return (epoch_micros(later) - epoch_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))


def out_of_range(value: Column | str, low: Column | str, high: Column | str) -> Column:
    """Range check of a reading against its sensor's nominal bounds.

    True only when the value and both bounds are known and the value lies strictly outside;
    a value on a bound is normal, one NULL bound makes the result false, and NaN compares
    above every bound (Spark orders NaN last).
    """
    v, lo, hi = col_or_name(value), col_or_name(low), col_or_name(high)
    return F.when(v.isNull() | lo.isNull() | hi.isNull(), F.lit(False)).otherwise((v < lo) | (v > hi))


def expected_unit(measure_type: Column | str) -> Column:
    m = col_or_name(measure_type)
    expr = F.lit(None).cast("string")
    for measure, unit in reversed(list(EXPECTED_UNITS.items())):
        expr = F.when(m == F.lit(measure), F.lit(unit)).otherwise(expr)
    return expr


def first_null_field(columns: list[str] | tuple[str, ...]) -> Column:
    """Name of the first column in the list that is NULL, else NULL."""
    expr = F.lit(None).cast("string")
    for name in reversed(list(columns)):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    return expr


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_or_name(numerator).cast("double"), col_or_name(denominator).cast("double"))
