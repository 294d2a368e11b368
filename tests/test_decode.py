"""Decoding of dirty payloads, rejected messages, and the encode/decode round trip."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from millwatch.functions.columns import decode_payload, parse_event_time
from millwatch.operators import clean as clean_ops
from millwatch.operators import ingest
from millwatch.schemas import BROKER_SCHEMA, FIELD_NAMES
from tests import scenario

GOOD = (
    '{"event_id": "evt-1", "sensor_id": "cpt-1", "machine_id": "m-1", "site_id": "x", '
    '"measure_type": "temperature", "value": 21.5, "unit": "celsius", "signal_quality": 0.9, '
    '"battery_pct": 80, "timestamp": "2024-01-01T00:30:00.104+02:00"}'
)

# Made-up broker records covering each kind of damage seen on the wire.
PAYLOADS = [
    GOOD,
    None,
    "",
    "ERR sensor timeout",
    GOOD[:60],
    GOOD.replace("21.5", '"hot"'),
    GOOD.replace("80", "3.5"),
    GOOD.replace('"unit": "celsius", ', ""),
    GOOD.replace("21.5", "NaN"),
    GOOD.replace("2024-01-01T00:30:00.104+02:00", "bad"),
    GOOD.replace('"sensor_id": "cpt-1"', '"sensor_id": 7'),
    GOOD.replace("}", ', "fw": "1.2", "gateway": {"id": 3}}'),
    "[1, 2]",
    GOOD.replace(", ", ",\n  "),
]


def records(spark):
    rows = [(0, i, dt.datetime(2024, 1, 1, 1, 0, i), p) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, BROKER_SCHEMA)


def decoded(spark):
    return {r.kafka_offset: r for r in ingest.decode_messages(records(spark)).collect()}


def test_one_reading_per_record(spark):
    assert ingest.decode_messages(records(spark)).count() == len(PAYLOADS)


def test_good_payload_and_zone_offset(spark):
    r = decoded(spark)[0]
    assert (r.event_id, r.value, r.battery_pct) == ("evt-1", 21.5, 80)
    assert r.event_ts == dt.datetime(2023, 12, 31, 22, 30, 0, 104000)
    assert r.event_date == dt.date(2023, 12, 31)


def test_unusable_payloads_give_all_null_fields(spark):
    rows = decoded(spark)
    for offset in (1, 2, 3, 4, 12):
        assert all(getattr(rows[offset], f) is None for f in FIELD_NAMES), offset


def test_wrong_types_null_only_that_field(spark):
    rows = decoded(spark)
    assert rows[5].value is None and rows[5].event_id == "evt-1"
    assert rows[6].battery_pct is None and rows[6].value == 21.5
    assert rows[7].unit is None and rows[7].value == 21.5
    assert math.isnan(rows[8].value)
    assert rows[9].event_ts is None and rows[9].timestamp == "bad"
    assert rows[10].sensor_id == "7"
    assert rows[11].event_id == "evt-1"
    assert rows[13].value == 21.5


def test_rejected_reasons(spark):
    got = {r.kafka_offset: (r.reason, r.field) for r in ingest.rejected_messages(records(spark)).collect()}
    assert got[1] == ("not_json", None)
    assert got[2] == ("not_json", None)
    assert got[3] == ("not_json", None)
    assert got[4][0] == "not_json"
    assert got[5] == ("missing_field", "value")
    assert got[6] == ("missing_field", "battery_pct")
    assert got[7] == ("missing_field", "unit")
    assert got[9] == ("bad_timestamp", None)
    assert got[12] == ("not_json", None)
    for ok in (0, 8, 10, 11, 13):
        assert ok not in got


def test_null_field_counts(spark):
    got = {r.field: (r.n_null, r.n_rows) for r in ingest.null_field_counts(records(spark)).collect()}
    assert len(got) == 10
    assert got["value"][0] == 1 and got["unit"][0] == 1 and got["battery_pct"][0] == 1
    assert got["event_id"] == (0, 9)


def test_encode_round_trip_is_lossless(spark):
    clean = clean_ops.clean_readings(ingest.decode_messages(scenario.messages(spark)), scenario.sensors(spark))
    weird = ingest.decode_messages(records(spark)).where(F.col("event_id").isNotNull())
    source = clean.select(*FIELD_NAMES).unionByName(weird.select(*FIELD_NAMES))
    encoded = ingest.encode_readings(source.withColumn("event_ts", F.lit(None)))
    back = ingest.decode_messages(
        encoded.select(F.lit(0).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
                       F.current_timestamp().alias("broker_ts"), "payload")
    ).select(*FIELD_NAMES)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_encoded_nan_is_a_number(spark):
    """NaN keeps its bare token and NULL its own, so neither becomes a string."""
    row = spark.createDataFrame([("evt-1", float("nan"), None)], "event_id string, value double, signal_quality double")
    others = [F.lit(None).cast("string").alias(c) for c in FIELD_NAMES if c not in row.columns]
    payload = ingest.encode_readings(row.select("*", *others)).first().payload
    assert payload.endswith(',"value":NaN,"signal_quality":null}')


def test_payload_must_be_exactly_one_object(spark):
    """Payloads made up for the test: one good object, then text that only begins like one."""
    good = '{"event_id":"evt-1","value":7.5}'
    rows = [good, f" {good}\n", f"{good} xyz", f"{good}{good}", f"{good},{good}", "{'event_id':'evt-1'}", f"[{good}]", '{"event_id":"evt-1","value":"hot"}', None, ""]
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, payload string")
    decoded = frame.select("i", decode_payload("payload").alias("m")).select("i", "m.event_id", "m.value").orderBy("i").collect()
    none = (None, None)
    assert [tuple(r)[1:] for r in decoded] == [("evt-1", 7.5), ("evt-1", 7.5), none, none, none, none, none, ("evt-1", None), none, none]


def test_fields_of_other_json_types_are_null(spark):
    """Payloads made up for the test: each has one field of a type the parser would convert."""
    cases = [
        ('{"event_id":true,"unit":"bar","value":1.5}', (None, "bar", 1.5)),
        ('{"event_id":{"a":1},"unit":"true","value":NaN}', (None, "true", "nan")),
        ('{"event_id":[1],"unit":"[1]","value":2}', (None, "[1]", 2.0)),
        ('{"event_id":"evt-1","unit":"bar","value":"NaN"}', ("evt-1", "bar", None)),
        ('{"event_id":"evt-1","unit":7,"value":"Infinity"}', ("evt-1", "7", None)),
        ('{"event_id":"{x","unit":null,"value":NaN}', ("{x", None, "nan")),
    ]
    frame = spark.createDataFrame([(i, payload) for i, (payload, _) in enumerate(cases)], "i int, payload string")
    rows = frame.select("i", decode_payload("payload").alias("m")).select("i", "m.event_id", "m.unit", "m.value").orderBy("i").collect()
    found = [(r.event_id, r.unit, "nan" if r.value is not None and math.isnan(r.value) else r.value) for r in rows]
    assert found == [want for _, want in cases]


def test_event_time_allows_nothing_after_it(spark):
    frame = spark.createDataFrame([("2026-03-02T00:00:00Z\n",), ("2026-03-02T00:00:00Z",)], "t string")
    assert frame.select(parse_event_time("t").isNull()).collect() == [(True,), (False,)]


def test_nothing_may_follow_the_object(spark):
    """Payloads made up for the test, with text behind what the parser reads."""
    good = '{"event_id":"a"}'
    payloads = [good, good + " \n", good + "] junk", good + '] {"b":1}', good + "}", good + ',{"event_id":"b"}', good + "]", "{}", "{}] junk"]
    messages = spark.createDataFrame([(0, i, None, p) for i, p in enumerate(payloads)], BROKER_SCHEMA)
    ids = [r.event_id for r in ingest.decode_messages(messages).orderBy("kafka_offset").collect()]
    assert ids == ["a", "a"] + [None] * 7
    reasons = {r.kafka_offset: r.reason for r in ingest.rejected_messages(messages).collect()}
    assert [reasons[i] for i in range(9)] == ["missing_field"] * 2 + ["not_json"] * 5 + ["missing_field", "not_json"]


def test_numbers_in_text_fields_keep_their_digits(spark):
    payload = '{"event_id": 7.50, "unit":"7.50", "site_id":1e3, "machine_id": -12, "sensor_id":"cpt-1", "value": 7.50}'
    row = ingest.decode_messages(spark.createDataFrame([(0, 0, None, payload)], BROKER_SCHEMA)).first()
    assert (row.event_id, row.unit, row.site_id, row.machine_id, row.sensor_id, row.value) == ("7.50", "7.50", "1e3", "-12", "cpt-1", 7.5)
