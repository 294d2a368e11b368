"""Keyed merges: whole-row replacement, the time guard, and idempotence."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.operators.upsert import changed_rows, upsert, upsert_newer

T0 = dt.datetime(2024, 1, 1, 10, 0)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, None)], "k string, v int, w string")
    source = spark.createDataFrame([("b", 3, "y"), ("c", 4, "z")], "k string, v int, w string")
    assert rows(upsert(target, source, ["k"])) == [("a", 1, "x"), ("b", 3, "y"), ("c", 4, "z")]


def test_guard_never_goes_back_in_time(spark):
    schema = "k string, v int, ts timestamp"
    target = spark.createDataFrame(
        [("a", 1, T0), ("b", 2, T0), ("c", 3, None), ("d", 4, T0)], schema
    )
    source = spark.createDataFrame(
        [("a", 10, T0 - dt.timedelta(minutes=1)), ("b", 20, T0), ("c", 30, T0), ("d", 40, None), ("e", 50, None)],
        schema,
    )
    assert rows(upsert_newer(target, source, "k", "ts")) == [
        ("a", 1, T0), ("b", 20, T0), ("c", 3, None), ("d", 4, T0), ("e", 50, None)
    ]


def test_changed_rows_lists_inserts_and_real_updates(spark):
    before = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    after = spark.createDataFrame([("a", 1), ("b", 5), ("c", 7)], "k string, v int")
    assert rows(changed_rows(before, after, ["k"])) == [("b", 5, "update"), ("c", 7, "insert")]


keys = st.sampled_from(["a", "b", "c", "d"])
vals = st.one_of(st.none(), st.integers(-5, 5))
minutes = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=15, deadline=None)
@given(
    target=st.dictionaries(keys, st.tuples(vals, minutes), max_size=4),
    source=st.dictionaries(keys, st.tuples(vals, minutes), max_size=4),
)
def test_merges_are_idempotent(spark, target, source):
    schema = "k string, v int, ts timestamp"

    def frame(d):
        return spark.createDataFrame(
            [(k, v, None if m is None else T0 + dt.timedelta(minutes=m)) for k, (v, m) in d.items()], schema
        )

    t, s = frame(target), frame(source)
    once = upsert(t, s, ["k"])
    assert rows(upsert(once, s, ["k"])) == rows(once)
    guarded = upsert_newer(t, s, "k", "ts")
    assert rows(upsert_newer(guarded, s, "k", "ts")) == rows(guarded)
