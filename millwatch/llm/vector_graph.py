"""Approximate nearest neighbours by cosine, found by walking graphs of close vectors.

Distinct vectors are dealt into shards of bounded size, and each shard becomes one directed
graph: a greedy search of the graph so far proposes neighbours for each new vector, and of these
only the ones stay that no closer neighbour already leads to. The index is a table with one row
per distinct vector and its edges, so it can be saved and searched again. A search walks the
graph of every shard with a beam of candidates and scores what it meets in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.llm.tables import stored
from millwatch.llm.vectors import directions, finite_rows, padded, usable_vectors

ROWS_AT_ONCE = 512


@dataclass(frozen=True)
class GraphShape:
    """Edges per vector, candidates kept while building, and how much longer than the direct
    way a detour over another neighbour may be before an edge is kept beside it."""

    degree: int = 32
    beam: int = 64
    relax: float = 1.1


def walk(unit: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` vectors closest to each query that a search from `start` meets, closest first,
    with their cosines. Each step follows the edges of the closest vectors not yet followed and
    ends when all that are kept were. Places not filled hold -1."""
    row = np.arange(len(queries))[:, None]
    met = np.zeros((len(queries), len(unit)), np.int32)
    met[:, start] = 1
    nodes = np.full((len(queries), beam), -1, np.int32)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    waits = np.zeros((len(queries), beam), bool)
    nodes[:, 0], near[:, 0], waits[:, 0] = start, queries @ unit[start], True
    stamp = 2
    while waits.any():
        first = np.argsort(~waits, axis=1, kind="stable")[:, :at_once]
        following = edges[nodes[row, first]]
        following[~waits[row, first]] = -1
        waits[row, first] = False
        following = following.reshape(len(queries), -1)
        # A vector reached over two edges at once counts where its last stamp is.
        r, c = np.nonzero((following >= 0) & (met[row, following] == 0))
        met[r, following[r, c]] = stamp + c
        new = met[r, following[r, c]] == stamp + c
        r, c = r[new], c[new]
        stamp += following.shape[1]
        cosine = np.full(following.shape, -np.inf, np.float32)
        cosine[r, c] = np.einsum("ij,ij->i", unit[following[r, c]], queries[r])
        all_near = np.concatenate([near, cosine], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near = all_near[row, best]
        nodes = np.where(near > -np.inf, np.concatenate([nodes, following], axis=1)[row, best], -1)
        waits = np.concatenate([waits, cosine > -np.inf], axis=1)[row, best]
    return nodes, near


def diverse(unit: np.ndarray, nodes: np.ndarray, near: np.ndarray, shape: GraphShape) -> np.ndarray:
    """Of each row's candidates, closest first, those kept as edges: a candidate goes if an edge
    kept before it leads to a place `relax` times closer to it than the row's own vector is."""
    count = nodes.shape[1]
    between = unit[nodes]
    between = 1 - between @ between.transpose(0, 2, 1)
    away = 1 - near
    alive = nodes >= 0
    kept = np.zeros(len(nodes), np.int64)
    edges = np.full((len(nodes), shape.degree), -1, np.int32)
    for i in range(count):
        rows = np.flatnonzero(alive[:, i] & (kept < shape.degree))
        if not len(rows):
            continue
        edges[rows, kept[rows]] = nodes[rows, i]
        kept[rows] += 1
        alive[rows, i + 1 :] &= shape.relax**2 * between[rows, i, i + 1 :] > away[rows, i + 1 :]
    return edges


def _closest(unit: np.ndarray, of: np.ndarray, nodes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` closest of each row's nodes (-1 for none) to the vector `of` that row."""
    near = np.where(nodes >= 0, np.einsum("ijk,ik->ij", unit[nodes], unit[of]), -np.inf).astype(np.float32)
    best = np.argsort(-near, axis=1, kind="stable")[:, :count]
    row = np.arange(len(nodes))[:, None]
    return nodes[row, best], near[row, best]


def link_shard(unit: np.ndarray, shape: GraphShape) -> tuple[np.ndarray, int]:
    """Edges of a graph over unit vectors, and the vector where searches start.

    Vectors enter in a random order that is the same every time, in batches that at most double
    the graph; each batch searches the graph before it and is then linked in both directions."""
    n = len(unit)
    edges = np.full((n, shape.degree), -1, np.int32)
    start = int(np.argmax(unit @ unit.mean(axis=0)))
    order = np.random.default_rng(n).permutation(n)
    order = np.r_[start, order[order != start]].astype(np.int32)
    done = 1
    while done < n:
        batch = order[done : done + min(done, ROWS_AT_ONCE)]
        nodes, near = walk(unit, edges, start, unit[batch], shape.beam)
        edges[batch] = diverse(unit, nodes, near, shape)
        source, target = np.repeat(batch, shape.degree), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.lexsort((-np.einsum("ij,ij->i", unit[source], unit[target]), target))
        source, target = source[by_target], target[by_target]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        for low in range(0, len(ends), ROWS_AT_ONCE):
            part = slice(low, low + ROWS_AT_ONCE)
            inside = slice(first[part][0], first[part][-1] + count[part][-1])
            new = place[inside] < shape.beam
            back = np.full((len(ends[part]), shape.beam), -1, np.int32)
            back[np.searchsorted(ends[part], target[inside][new]), place[inside][new]] = source[inside][new]
            back = np.concatenate([edges[ends[part]], back[:, : count[part].max()]], axis=1)
            full = (back >= 0).sum(axis=1) > shape.degree
            nodes, near = _closest(unit, ends[part], back, shape.beam + shape.degree)
            edges[ends[part]] = nodes[:, : shape.degree]
            if full.any():
                edges[ends[part][full]] = diverse(unit, nodes[full], near[full], shape)
        done += len(batch)
    return edges, start


def _best_ids(nodes: np.ndarray, unit: np.ndarray, queries: np.ndarray, copies: tuple[np.ndarray, np.ndarray], query_ids: np.ndarray, neighbours: int) -> pa.Table:
    """The closest ids behind each query's nodes (-1 for none), scored in double precision."""
    query, place = np.nonzero(nodes >= 0)
    node = nodes[query, place]
    score = np.einsum("ij,ij->i", unit[node], queries[query])
    ids, used = copies
    at, copy = np.nonzero(used[node])
    query, vec_id, score = query_ids[query[at]], ids[node[at], copy], score[at]
    other = np.flatnonzero(vec_id != query)
    order = other[np.lexsort((vec_id[other], -score[other], query[other]))]
    _, first, count = np.unique(query[order], return_index=True, return_counts=True)
    order = order[np.arange(len(order)) - np.repeat(first, count) < neighbours]
    return pa.table({"query_id": query[order], "vec_id": vec_id[order], "score": score[order]})


def index_vectors(embeddings: DataFrame, neighbours: int = 5, shard_rows: int = 8192, shape: GraphShape = GraphShape()) -> DataFrame:
    """Graph index of all vectors, for searches of up to `neighbours` results.

    `embeddings` needs `vec_id` (long) and `embedding`; other columns are ignored, and
    `usable_vectors` says which rows take part. Returns one row per distinct vector: its `width`
    and `shard`, its `node` number there, the smallest `vec_ids` that have it (as many as a search
    can return, and one more), `embedding`, the nodes that its `edges` lead to, and whether
    searches start `here`. Vectors of different lengths are in different shards.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    copies = usable_vectors(embeddings).withColumn("place", F.row_number().over(same)).filter(F.col("place") <= neighbours + 1)
    distinct = stored(copies.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids")), "distinct-vectors")
    shards = max(1, -(-distinct.count() // shard_rows))
    dealt = distinct.select(F.size("embedding").alias("width"), F.pmod(F.xxhash64(F.col("vec_ids")[0]), F.lit(shards)).cast("int").alias("shard"), "vec_ids", "embedding")

    def link(table: pa.Table) -> pa.Table:
        _, vectors = finite_rows(table["embedding"], table["width"][0].as_py())
        edges, start = link_shard(directions(vectors).astype(np.float32), shape)
        node = np.arange(len(edges), dtype=np.int32)
        used = edges >= 0
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, used.sum(axis=1).cumsum()].astype(np.int32)), pa.array(edges[used]))
        return table.append_column("node", pa.array(node)).append_column("edges", lists).append_column("here", pa.array(node == start))

    schema = f"width int, shard int, vec_ids array<long>, embedding {distinct.schema['embedding'].dataType.simpleString()}, node int, edges array<int>, here boolean"
    return dealt.groupBy("width", "shard").applyInArrow(link, schema)


def search_index(index: DataFrame, queries: DataFrame, neighbours: int = 5, beam: int = 128, block_rows: int = 16384) -> DataFrame:
    """The vectors of a saved `index_vectors` table that are closest to each query by cosine.

    `queries` needs `vec_id` and `embedding`, under the same rules as the index. Returns up to
    `neighbours` rows per query: `query_id`, `rank` from 1, `vec_id` and `score`, the cosine in
    double precision; equal scores rank by `vec_id`. A row with the query's own id is never
    returned, and a query that has no direction gets no rows. Every shard is searched with a
    beam of `beam` candidates, so a wider beam finds more and takes longer. Queries meet a
    shard in blocks of about `block_rows`, which bounds a task's memory.
    """
    usable = usable_vectors(queries).select(F.col("vec_id").alias("query_id"), "embedding")
    blocks = max(1, -(-queries.count() // block_rows))
    met = index.select(F.col("width").alias("in_width"), F.col("shard").alias("in_shard")).distinct()
    asked = usable.join(met, F.size("embedding") == F.col("in_width")).withColumn("in_block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [pa.table({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(shard) and len(block):
            shard = shard.sort_by("node")
            width = shard["width"][0].as_py()
            unit, asked = (directions(finite_rows(t["embedding"], width)[1]) for t in (shard, block))
            single = unit.astype(np.float32)
            edges, linked = padded(shard["edges"])
            edges[~linked] = -1
            start = int(np.flatnonzero(shard["here"])[0])
            copies, query_ids = padded(shard["vec_ids"]), block["query_id"].to_numpy()
            for low in range(0, len(asked), ROWS_AT_ONCE):
                part = slice(low, low + ROWS_AT_ONCE)
                nodes, _ = walk(single, edges, start, asked[part].astype(np.float32), beam)
                found.append(_best_ids(nodes, unit, asked[part], copies, query_ids[part], neighbours))
        return pa.concat_tables(found)

    pairs = shards.groupBy("width", "shard", "block").cogroup(asked.groupBy("in_width", "in_shard", "in_block"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.applyInArrow(search, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
