"""Ingest goes on after the broker has lost its log and started a new one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millwatch.streaming import log_reset
from tests import scenario


def test_retention_and_growth_are_no_reset(spark):
    messages = scenario.messages(spark)
    stored = messages.where("kafka_offset < 5")
    for now in (messages, messages.where("kafka_offset > 6"), messages.where("kafka_offset < 0")):
        assert log_reset.replaced_partitions(now, stored).isEmpty()
    other = messages.withColumn("broker_ts", F.col("broker_ts") + F.expr("INTERVAL 1 DAY"))
    assert log_reset.replaced_partitions(other, stored).count() == 1
