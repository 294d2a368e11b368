"""Near-duplicate embeddings by cosine, comparing every vector with every other.

Vectors are dealt into blocks of bounded size and each pair of blocks is one task. Within it,
products of vectors rounded to 8 bits give each cosine up to a proven error; only pairs that
may reach the threshold are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.graph import components
from millwatch.workspace import work_root

ROWS_AT_ONCE = 128
#: Pairs whose exact cosines are computed at once.
PAIRS_AT_ONCE = 1 << 16


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, the scale of each, and the length of its rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of all pairs of unit vectors with a cosine of at least `threshold`, a bounded number
    at a time, as near copies may make every pair of a tile a close one.

    With x = x' + e and y = y' + f, x' and y' being the rounded vectors, the cosine differs
    from x'y' by at most |x'||f| + |e||y|, and so by (1 + |e|)|f| + |e|.
    """
    a, a_scale, a_error = quantise(left)
    b, b_scale, b_error = quantise(right)
    # Sums of 8-bit products stay below 2**24 for up to 1040 components: exact in single precision.
    kind = np.float32 if left.shape[1] <= 1040 else np.float64
    a, b = a.astype(kind), b.astype(kind).T.copy()
    least = (threshold - a_error - (1 + a_error) * b_error.max(initial=0) - 1e-5) / a_scale
    for low in range(0, len(left), ROWS_AT_ONCE):
        part = slice(low, low + ROWS_AT_ONCE)
        product = a[part] @ b
        product *= b_scale.astype(kind)
        i, j = np.nonzero(product >= least[part, None].astype(kind))
        i += low
        for first in range(0, len(i), PAIRS_AT_ONCE):
            some_i, some_j = i[first : first + PAIRS_AT_ONCE], j[first : first + PAIRS_AT_ONCE]
            close = np.einsum("ij,ij->i", left[some_i], right[some_j]) >= threshold
            yield some_i[close], some_j[close]


def _smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest that it reaches over the links i-j."""
    label = np.arange(n)
    while len(i):
        before = label.copy()
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
        label = label[label]
        if (label == before).all():
            break
    return label


def link_vectors(embeddings: DataFrame, threshold: float = 0.95, block_rows: int = 8192) -> DataFrame:
    """Links and groups of the vectors whose cosine is at least `threshold`.

    `embeddings` needs `vec_id` (long) and `embedding`; other columns are ignored. Returns one
    row per `vec_id`: `n_links`, the number of other vectors it is linked with, and
    `component_id`, the smallest id it reaches over links. A vector that is null, empty, all
    zeros, or holds a null or a non-finite component is linked with none; neither are vectors
    of different lengths. Of rows with the same id the one with the smallest vector counts;
    rows without an id are left out. Equal vectors are compared once and counted each.
    """
    work_root(embeddings.sparkSession)
    vectors = embeddings.filter("vec_id is not null").groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
    sound = F.expr("exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    valid = vectors.filter(F.coalesce(sound, F.lit(False)))
    classes = valid.groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("size")).checkpoint()
    blocks = max(1, -(-classes.count() // block_rows))
    block = F.pmod(F.xxhash64("class_id"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = classes.withColumn("block", block).withColumn("other", other)
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")

    def compare(table: pa.Table) -> pa.Table:
        ids, size = table["class_id"].to_numpy(), table["size"].to_numpy()
        is_low = table["block"].to_numpy() == table["low"].to_numpy()
        same_block = is_low.all() and table["high"][0].as_py() == table["low"][0].as_py()
        lists = table["embedding"].combine_chunks()
        width, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        start = np.cumsum(width) - width
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for w in np.unique(width):
            at = np.flatnonzero(width == w)
            unit = flat[start[at][:, None] + np.arange(w)]
            unit /= np.abs(unit).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            a, b = (np.arange(len(at)),) * 2 if same_block else (np.flatnonzero(is_low[at]), np.flatnonzero(~is_low[at]))
            if not (len(a) and len(b)):
                continue
            for i, j in close_pairs(unit[a], unit[b], threshold):
                i, j = at[a[i]], at[b[j]]
                if same_block:  # each pair is found in both directions
                    i, j = i[i < j], j[i < j]
                np.add.at(links, i, size[j])
                np.add.at(links, j, size[i])
                apart = root[i] != root[j]
                if apart.any():
                    root = _smallest_linked(len(ids), root[i[apart]], root[j[apart]])[root]
        found = links > 0
        return pa.table({"class_id": ids[found], "links": links[found], "root": ids[root[found]]})

    found = dealt.groupBy("low", "high").applyInArrow(compare, "class_id long, links long, root long").checkpoint()
    groups = components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    linked = (
        classes.join(links, "class_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    )
    members = valid.join(linked, "embedding").select("vec_id", "n_links", "component_id")
    rest = vectors.filter(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(rest)
