"""Intermediate tables of the operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.workspace import job_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back, so that what follows neither
    repeats its work nor depends on the executors that did it."""
    path = job_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
