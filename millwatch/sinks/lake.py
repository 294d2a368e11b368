"""Lake tables written by the jobs: date-partitioned fact tables and versioned snapshots.

A fact table (readings, clean readings) is Parquet partitioned by `event_date`, so a reader
that filters on the date lists and scans only that partition.

A versioned table keeps each full rewrite (a compaction, a publication) in a folder of its
own, `v=<n>`, and records the version in the table's `commits` log only after the rewrite
has been written completely. Readers resolve the greatest committed version, so a failed
rewrite leaves the table as it was, and readers started after a commit see the new files.

A version may replace only some event dates of the table; readers take the other dates from the
versions before it. In the same way a version can hold one or several named tables, which then
change together or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

COMMITS = "commits"
#: `parts` names the event dates or tables that a version replaces, NULL standing for all;
#: `through` is the last change set that it holds, for tables with change sets.
COMMIT_SCHEMA = "version long, path string, parts array<string>, through long"
#: Name of the part with rows that have no event date.
NO_DATE = "none"


def write_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("event_date",), mode: str = "overwrite") -> None:
    """Write a fact table as Parquet partitioned by the given columns."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_wave(df: DataFrame, path: str, wave: int, partition_by: tuple[str, ...] = ()) -> None:
    """Add a wave of rows to a table, in partitions of its own. Writing the same wave again, as
    after a failure, replaces its files and adds nothing."""
    stamped = df.withColumn("wave", F.lit(wave).cast("long"))
    stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "wave").parquet(path)


def read_waves(spark: SparkSession, path: str, schema: StructType | str, before: int | None = None, since: int | None = None) -> DataFrame:
    """The rows of a table written in waves, optionally only of the waves before one or since one;
    empty before the first wave."""
    none = spark.createDataFrame([], schema)
    try:
        rows = spark.read.schema(StructType([*none.schema.fields, StructField("wave", LongType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return none
    if before is not None:
        rows = rows.where(F.col("wave") < F.lit(before))
    if since is not None:
        rows = rows.where(F.col("wave") >= F.lit(since))
    return rows.select(*none.columns)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a partitioned fact table; with a schema, partition values are parsed to its types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def commits(spark: SparkSession, root: str) -> list[Row]:
    """Committed versions, newest first; none before the first commit. A log that exists but
    can't be read is an error, so that no committed version is overwritten."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/{COMMITS}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(rows, key=lambda row: -row.version)


def committed_version(spark: SparkSession, root: str) -> int | None:
    """Greatest committed version of a versioned table, or None before the first commit."""
    found = commits(spark, root)
    return found[0].version if found else None


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def record_commit(spark: SparkSession, root: str, version: int, parts: list[str] | None = None, through: int | None = None) -> None:
    """Make a version that is written completely the one that readers see."""
    row = spark.createDataFrame([(version, version_path(root, version), parts, through)], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")


def commit_version(
    df: DataFrame,
    root: str,
    partition_by: tuple[str, ...] = (),
    dates: list[dt.date | None] | None = None,
    through: int | None = None,
) -> str:
    """Write `df` as the next version of a versioned table, then record the commit.

    With `dates`, `df` holds all rows of these event dates (None for rows without one), and the
    other dates stay as they were. A rerun after a failure overwrites the unfinished folder of
    the same version number, so partial files are never read.
    """
    spark = df.sparkSession
    version = (committed_version(spark, root) or 0) + 1
    path = version_path(root, version)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    record_commit(spark, root, version, None if dates is None else [str(d) if d else NO_DATE for d in dates], through)
    return path


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The committed current state of a versioned table: its newest full version, with the dates
    that later versions replaced taken from these."""
    table, replaced = None, set()
    for commit in commits(spark, root):
        rows = read_partitioned(spark, commit.path, schema)
        if replaced:
            rows = rows.where(~F.coalesce(F.col("event_date").cast("string"), F.lit(NO_DATE)).isin(*sorted(replaced)))
        table = rows if table is None else table.unionByName(rows)
        if commit.parts is None:
            return table
        replaced |= set(commit.parts)
    raise FileNotFoundError(f"no committed version under {root}")


def commit_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Write several tables as one version: readers see the new rows of all of them or of none."""
    spark = next(iter(tables.values())).sparkSession
    version = (committed_version(spark, root) or 0) + 1
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{version_path(root, version)}/{name}")
    record_commit(spark, root, version, sorted(tables))


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """A table as the newest version that holds it left it; empty before the first."""
    for commit in commits(spark, root):
        if name in commit.parts:
            return spark.read.schema(schema).parquet(f"{commit.path}/{name}")
    return spark.createDataFrame([], schema)


def file_counts(spark: SparkSession, path: str, partition_col: str = "event_date") -> DataFrame:
    """Number of data files per partition of a partitioned table, from the files the scan lists."""
    files = spark.read.parquet(path).select(F.col(partition_col), F.col("_metadata.file_path").alias("_file"))
    return files.groupBy(partition_col).agg(F.count_distinct("_file").alias("n_files"))


def rows_per_file_plan(df: DataFrame, partition_col: str, rows_per_file: int) -> DataFrame:
    """Spread each partition's rows over ceil(rows / rows_per_file) files, each written by a task of its own.

    Only the number of rows per partition value (one per date) is looked at first. A row's file
    follows from a hash of all its columns, and files are numbered through the whole table, so no
    task gets the rows of two large files.
    """
    sizes = df.groupBy(partition_col).agg(F.count("*").alias("n")).collect()
    places, n_files = [], 0
    for value, n in sizes:
        files = -(-n // rows_per_file)
        places.append((value, n_files, files))
        n_files += files
    value_type = df.schema[partition_col].dataType
    schema = StructType([StructField("_value", value_type), StructField("_first", LongType()), StructField("_files", LongType())])
    placed = df.join(F.broadcast(df.sparkSession.createDataFrame(places, schema)), F.col(partition_col).eqNullSafe(F.col("_value")))
    file = F.col("_first") + F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    return placed.withColumn("_file", file.cast("int")).repartitionById(max(n_files, 1), "_file").select(*df.columns)


def compact(spark: SparkSession, root: str, schema: StructType, rows_per_file: int = 2_000_000,
            partition_col: str = "event_date") -> str:
    """Rewrite the current version of a partitioned table into fewer, larger files.

    The rows are not changed; the result is committed as a new version, so readers switch
    to it at once and the old files stay intact for readers already running. A large date's
    files have about `rows_per_file` rows each.
    """
    current = read_current(spark, root, schema)
    laid_out = rows_per_file_plan(current, partition_col, rows_per_file)
    return commit_version(laid_out, root, (partition_col,))
