"""Plan checks: the jobs stay JVM-side, prune columns at the scan, broadcast only small
dimensions and read one date partition where asked to."""

from __future__ import annotations

import pytest

from millwatch.plans import batch
from tests.conftest import data_dir

DATA = data_dir("sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_readings", "machine_windows", "sensor_state", "state_star", "orphan_keys", "fleet_kpi_cards"])
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(batch, name)(spark, DATA))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_range_lookup_is_broadcast_and_pruned(spark):
    text = plan_text(batch.clean_readings(spark, DATA))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<sensor_id:string,nominal_min:double,nominal_max:double>" in text


def test_messages_scan_reads_only_needed_columns(spark):
    text = plan_text(batch.anomaly_summary(spark, DATA))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,broker_ts:timestamp,payload:string>" in text


def test_dedup_uses_group_limit(spark):
    text = plan_text(batch.clean_readings(spark, DATA))
    assert "WindowGroupLimit" in text


def test_broker_time_prefix_pushed_to_scan(spark):
    text = plan_text(batch.windows_as_of_day(spark, DATA))
    assert "PushedFilters: [IsNotNull(broker_ts), LessThan(broker_ts," in text


def test_day_read_prunes_partitions(spark):
    text = plan_text(batch.machine_readings_on_day(spark, DATA))
    assert "PartitionFilters: [isnotnull(event_date" in text and "(event_date" in text
    assert "PushedFilters: [IsNotNull(machine_id), EqualTo(machine_id,m-0000001)]" in text
