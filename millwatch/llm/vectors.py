"""Reading vectors from Arrow list columns, and which of them can be compared by direction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_rows(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values, as doubles, of the lists that hold exactly `width` finite numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.flatnonzero(pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False) == width)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), width)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], values[finite]


def padded(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of integers as one array, filled up with zeros, and which places are theirs."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    length = pc.list_value_length(column).to_numpy()
    used = np.arange(length.max(initial=0)) < length[:, None]
    values = np.zeros(used.shape, column.type.value_type.to_pandas_dtype())
    values[used] = column.flatten().to_numpy()
    return values, used


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, in two steps so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """`vec_id` and `embedding` of the vectors that have a direction: not null, not all zeros, and
    without null or non-finite components. Rows without an id are left out; of several rows
    with one id the smallest such vector counts."""
    sound = F.expr("exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = embeddings.select("vec_id", "embedding").filter("vec_id is not null").filter(F.coalesce(sound, F.lit(False)))
    return usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
