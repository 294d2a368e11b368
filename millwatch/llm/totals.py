"""Number arrays added up over all tasks: each task sends one array per part, parts are added where
the shuffle brings them together, and only the sums reach the driver."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = "part int, total binary"


def parts(arrays: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    """Arrays by part number as rows of the schema `PARTS`."""
    return pa.RecordBatch.from_arrays([pa.array(list(arrays), pa.int32()), pa.array([x.tobytes() for x in arrays.values()], pa.binary())], ["part", "total"])


def added(partial: DataFrame, kind: type) -> dict[int, np.ndarray]:
    """Sum of the arrays of each part, which hold numbers of the type `kind`."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, total in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(total.as_buffer(), kind)
        yield parts(sums)

    table = partial.repartition("part").mapInArrow(add, PARTS).toArrow()
    return {part: np.frombuffer(total.as_buffer(), kind) for part, total in zip(table["part"].to_pylist(), table["total"])}
