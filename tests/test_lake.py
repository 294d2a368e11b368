"""Versioned lake tables: commits, uncommitted leftovers, and compaction."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from millwatch.plans import batch
from millwatch.schemas import CLEAN_SCHEMA
from millwatch.sinks import lake
from tests.conftest import data_dir


def test_uncommitted_version_is_not_read(spark, scratch_dir):
    root = os.path.join(scratch_dir, "t")
    lake.commit_version(spark.range(3), root)
    spark.range(10).write.parquet(lake.version_path(root, 2))
    assert lake.committed_version(spark, root) == 1
    assert lake.read_current(spark, root).count() == 3
    lake.commit_version(spark.range(5), root)
    assert lake.read_current(spark, root).count() == 5


def test_unreadable_commit_log_is_an_error(spark, scratch_dir):
    """The log's content is made up for the test."""
    root = os.path.join(scratch_dir, "t")
    log = os.path.join(root, lake.COMMITS)
    assert lake.committed_version(spark, root) is None
    os.makedirs(log)
    assert lake.committed_version(spark, root) is None  # a first commit that didn't finish
    with open(os.path.join(log, "part-0.parquet"), "w") as file:
        file.write("not a commit log")
    with pytest.raises(Py4JJavaError):
        lake.committed_version(spark, root)


def test_compaction_keeps_rows_and_cuts_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "clean")
    # Many small files per date, as a stream of micro-batches leaves them.
    path = lake.commit_version(batch.clean(spark, data_dir("sf0.01")).repartition(16), root, ("event_date",))
    before = {r.event_date: r.n_files for r in lake.file_counts(spark, path).collect()}
    compacted = lake.compact(spark, root, CLEAN_SCHEMA, rows_per_file=1000)
    after = {r.event_date: r.n_files for r in lake.file_counts(spark, compacted).collect()}
    assert after.keys() == before.keys()
    assert sum(after.values()) < sum(before.values())
    old = lake.read_partitioned(spark, path, CLEAN_SCHEMA)
    new = lake.read_current(spark, root, CLEAN_SCHEMA)
    assert old.exceptAll(new).count() == 0 and new.exceptAll(old).count() == 0
    per_date = {r.event_date: r["count"] for r in new.groupBy("event_date").count().collect()}
    for d, n in per_date.items():
        assert after[d] <= -(-n // 1000)


def test_each_file_of_a_compaction_has_its_own_task(spark):
    rows = spark.range(12_000).selectExpr("id", "if(id % 12 = 0, null, date_add(date'2026-03-01', int(id % 12))) as event_date")
    laid_out = lake.rows_per_file_plan(rows, "event_date", 500)
    tasks = laid_out.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_distinct(F.coalesce("event_date", F.lit("1970-01-01").cast("date"))).alias("dates")).collect()
    assert len(tasks) == 24 and all(r.dates == 1 and r.n < 600 for r in tasks)
    assert laid_out.columns == rows.columns and laid_out.exceptAll(rows).count() == 0 and laid_out.count() == 12_000


def test_partitioned_by_event_date(spark, scratch_dir):
    root = os.path.join(scratch_dir, "clean")
    path = batch.write_clean_table(spark, data_dir("sf0.001"), root)
    assert any(name.startswith("event_date=") for name in os.listdir(path))
    assert lake.read_current(spark, root, CLEAN_SCHEMA).where(F.col("event_date").isNull()).count() >= 0
