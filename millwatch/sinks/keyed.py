"""Keyed tables kept current by micro-batch merges, without a transaction log.

Each micro-batch writes only its changed rows into its own partition `batch_id=<n>`, with each
row marked as an insert, an update or a delete. From time to time these change sets are folded
into one base that holds each key once, in a folder of its own beside them; a single record
switches readers to it. The current table is the base, with the rows that later change sets replace. So:

* a write costs only what changed, and a read one scan of the base;
* a replay of a batch that is stored already changes nothing, and a failed write leaves no
  partial partition behind, since it is moved into place as a whole when its job commits;
* a fold that fails leaves the table as it was;
* the write history is a group-by over the change sets, which folding keeps.

One writer per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from millwatch.operators.joins import small_side
from millwatch.operators.upsert import upsert
from millwatch.sinks import lake

BATCH = "batch_id"
OP = "_op"
DELETE = "delete"
WRITTEN_AT = "_written_at"
# Partition that holds the empty file made when the table is created; it has no rows.
CREATED_BATCH = -1


def change_schema(schema: StructType) -> StructType:
    """The stored schema: the table's columns, the change marks, and the batch partition."""
    return StructType(
        list(schema.fields)
        + [
            StructField(OP, StringType(), True),
            StructField(WRITTEN_AT, TimestampType(), True),
            StructField(BATCH, LongType(), True),
        ]
    )


def ensure_table(spark: SparkSession, root: str, schema: StructType) -> None:
    """Create the table empty unless it exists, so that the first batch can be merged."""
    empty = spark.createDataFrame([], change_schema(schema))
    empty.write.mode("ignore").partitionBy(BATCH).parquet(root)


def changes(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every stored change row with its batch id and marks."""
    return spark.read.schema(change_schema(schema)).parquet(root)


def write_batch(changed: DataFrame, root: str, batch_id: int, op: F.Column | str = "upsert") -> None:
    """Store the changed rows of one batch as partition `batch_id`.

    `op` marks the rows: a constant, or a column of `changed` that holds each row's mark.
    """
    op_col = F.lit(op) if isinstance(op, str) else op
    cols = [c for c in changed.columns if c != OP]
    stamped = changed.select(
        *cols,
        op_col.alias(OP),
        F.current_timestamp().alias(WRITTEN_AT),
        F.lit(batch_id).cast(LongType()).alias(BATCH),
    )
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(root)
    )


def base_root(root: str) -> str:
    """Where the folded versions of a keyed table are."""
    return f"{root.rstrip('/')}-base"


def _layers(spark: SparkSession, root: str, schema: StructType, before_batch: int | None) -> tuple[DataFrame | None, DataFrame]:
    """The newest base without any batch from `before_batch` on, and the changes made after it."""
    rows = changes(spark, root, schema)
    if before_batch is not None:
        rows = rows.where(F.col(BATCH) < F.lit(before_batch))
    for commit in lake.commits(spark, base_root(root)):
        if before_batch is None or commit.through < before_batch:
            return spark.read.schema(schema).parquet(commit.path), rows.where(F.col(BATCH) > F.lit(commit.through))
    return None, rows


def current(
    spark: SparkSession,
    root: str,
    schema: StructType,
    keys: list[str] | tuple[str, ...],
    before_batch: int | None = None,
) -> DataFrame:
    """The table as of now (or as it stood before a batch): the newest row per key."""
    base, rows = _layers(spark, root, schema, before_batch)
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    top = rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).select(*schema.fieldNames(), OP)
    table = top if base is None else upsert(base.withColumn(OP, F.lit(None).cast("string")), top, keys)
    return table.where(~F.col(OP).eqNullSafe(DELETE)).drop(OP)


def fold(spark: SparkSession, root: str, schema: StructType, keys: list[str] | tuple[str, ...]) -> bool:
    """Fold all change sets into a new base, sorted by the last key; False if there are none since
    the last fold. Readers see the old table until the base is complete."""
    last = changes(spark, root, schema).agg(F.max(BATCH)).first()[0]
    done = lake.commits(spark, base_root(root))
    if last is None or (done and done[0].through >= last):
        return False
    table = current(spark, root, schema, keys, before_batch=last + 1)
    lake.commit_version(table.repartitionByRange(keys[-1]).sortWithinPartitions(keys[-1]), base_root(root), through=last)
    return True


def has_batch(spark: SparkSession, root: str, schema: StructType, batch_id: int) -> bool:
    """Whether a batch is stored; one that changed nothing never is."""
    return not changes(spark, root, schema).where(F.col(BATCH) == F.lit(batch_id)).isEmpty()


def with_ops(batch: DataFrame, table_keys: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Mark each batch row as an update (key present in the table) or an insert."""
    present = table_keys.select(*keys).distinct().withColumn("_present", F.lit(True))
    joined = batch.join(small_side(present), list(keys), "left")
    op = F.when(F.col("_present"), F.lit("update")).otherwise(F.lit("insert"))
    return joined.select(*batch.columns, op.alias(OP))


def merge_replace(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    schema: StructType,
    keys: list[str] | tuple[str, ...],
    batch_id: int,
    span: str | None = None,
    removed: DataFrame | None = None,
) -> None:
    """Upsert a batch whose rows replace matched rows whole (one row per key in the batch).

    The keys in `removed`, none of them in the batch, are deleted in the same write. `span` names a
    time column among the keys: then only the stored rows between the batch's first and last time
    are read. A batch that is stored already is left as it is.
    """
    if has_batch(spark, root, schema, batch_id):
        return
    base, rows = _layers(spark, root, schema, batch_id)
    earlier = rows.select(*keys, BATCH, OP)
    if base is not None:
        earlier = earlier.unionByName(base.select(*keys, F.lit(None).cast("long").alias(BATCH), F.lit(None).cast("string").alias(OP)))
    if span is not None:
        low, high = batch.agg(F.min(F.unix_micros(span)), F.max(F.unix_micros(span))).first()
        earlier = earlier.where(F.col(span).between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))))
    # The newest mark of each key; rows of the base come before all others.
    last = F.max_by(OP, F.coalesce(BATCH, F.lit(CREATED_BATCH - 1)))
    present = earlier.groupBy(*keys).agg(last.alias(OP)).where(~F.col(OP).eqNullSafe(DELETE))
    marked = with_ops(batch.select(*schema.fieldNames()), present, keys)
    if removed is not None:
        marked = marked.unionByName(removed.select(*keys, F.lit(DELETE).alias(OP)), allowMissingColumns=True)
    write_batch(marked, root, batch_id, F.col(OP))


def merge_newer(
    spark: SparkSession, batch: DataFrame, root: str, schema: StructType, key: str, newer_by: str, batch_id: int
) -> None:
    """Guarded upsert: a batch row is stored only where its key is new or its time is at
    least the stored time; a NULL time on either side keeps the stored row. A batch that is
    stored already is left as it is."""
    if has_batch(spark, root, schema, batch_id):
        return
    before = current(spark, root, schema, [key], before_batch=batch_id).select(
        F.col(key), F.col(newer_by).alias("_t_time"), F.lit(True).alias("_present")
    )
    joined = batch.select(*schema.fieldNames()).join(before, key, "left")
    wins = F.col("_present").isNull() | F.coalesce(F.col(newer_by) >= F.col("_t_time"), F.lit(False))
    op = F.when(F.col("_present"), F.lit("update")).otherwise(F.lit("insert"))
    marked = joined.where(wins).select(*schema.fieldNames(), op.alias(OP))
    write_batch(marked, root, batch_id, F.col(OP))


def history(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """One row per stored batch: version (1, 2, ... in batch order), batch id, operation,
    inserted and updated row counts, and the write time."""
    rows = changes(spark, root, schema).where(F.col(BATCH) > F.lit(CREATED_BATCH))
    per_batch = rows.groupBy(BATCH).agg(
        F.count_if(F.col(OP) == "insert").alias("n_inserted"),
        F.count_if(F.col(OP) == "update").alias("n_updated"),
        F.max(WRITTEN_AT).alias("written_at"),
    )
    version = F.row_number().over(Window.orderBy(BATCH)).cast(LongType())
    return per_batch.select(version.alias("version"), BATCH, F.lit("MERGE").alias("operation"), "n_inserted", "n_updated", "written_at")

