"""Documents that share most of their word n-grams, found exactly.

Every document becomes the set of its word shingles. Two sets as similar as asked must share
a shingle among the first few of each, in any order that is the same for all documents; rare
shingles come first here, so that passages shared by many documents bring few of them
together. Pairs that meet are compared only within their size band, first by bitmaps whose
differing bits bound the overlap from above, then by intersecting the sorted sets.

Groups of near copies never cost all their pairs. Copies with equal sets are one node, nodes
are first linked with leaders chosen by min-hashes, and after that only pairs that are not
yet in one group are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.graph import components
from millwatch.llm.prefilter import likely_rows
from millwatch.llm.tables import stored
from millwatch.llm.text import find_words, mix, shingles, text_slices
from millwatch.workspace import work_root

FREQUENCY_BUCKETS = 1 << 20
_PART = 1 << 14
LEADERS = 8
#: Bytes of text looked at together; each takes some 60 bytes of memory.
TEXT_BYTES = 1 << 19
#: 64-bit words of the bitmap that goes with a set's shingles, and of the one that large sets
#: have besides, which would fill up the small one.
MARKS, WIDE_MARKS = 8, 64
LARGE_SET = 800


def frequency_levels(documents: DataFrame, width: int) -> np.ndarray:
    """How common each shingle is, by hash bucket: 0 up to the mean of all buckets, then one
    more for every half power of two. Its size is fixed; counts come from all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0), TEXT_BYTES):
                runs, _ = shingles(find_words(texts), width)
                total += np.bincount((runs % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64), minlength=FREQUENCY_BUCKETS)
        parts = np.flatnonzero(total.reshape(-1, _PART).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array([total[p * _PART : (p + 1) * _PART].tobytes() for p in parts], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    table = documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    total = np.zeros(FREQUENCY_BUCKETS)
    for part, counts in zip(table["part"].to_pylist(), table["counts"]):
        total[part * _PART : (part + 1) * _PART] = np.frombuffer(counts.as_buffer(), np.int64)
    return np.floor(2 * np.log2(np.maximum(total / max(total.mean(), 1), 1))).astype(np.uint8)


def bitmap(hashes: np.ndarray) -> bytes:
    """Parity of the set's hashes in each of as many bits as it has members, up to a power of two."""
    bits = 1 << max(6, int(len(hashes) - 1).bit_length())
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def marks(hashes: np.ndarray, words: int) -> np.ndarray:
    """The parity bitmap at a fixed size, as signed 64-bit words."""
    odd = np.bincount((hashes % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def most_shared(a: bytes, b: bytes, n_a: int, n_b: int) -> int:
    """Upper bound of two sets' overlap. Each member of only one of them turns one bit at most,
    so at least as many members differ as bits do."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return (n_a + n_b - int(np.bitwise_count(x ^ y).sum())) // 2


def _signatures(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document with words: set size and key, min-hashes, bitmaps and its first shingles in order, which
    only the first of a task's copies carries."""
    levels = documents.sparkSession.sparkContext.broadcast(frequency_levels(documents, width))
    seeds = mix(np.arange(1, LEADERS + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()
        for batch in batches:
            for texts in text_slices(batch.column(1), TEXT_BYTES):
                runs, owner = shingles(find_words(texts), width)
                level = levels.value[(runs % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)].astype(np.uint64)
                ranks = (level << np.uint64(56)) | (runs >> np.uint64(8))
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                rows = []
                for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
                    if low == high:
                        continue
                    members, at = np.unique(runs[low:high], return_index=True)
                    n = len(members)
                    key = int(mix(members + np.uint64(n)).sum(dtype=np.uint64).astype(np.int64))
                    first = n + (-percent * n // 100) + 1 if key not in signed else 0
                    signed.add(key)
                    order = ranks[low:high][at]
                    prefix = np.sort(order)[:first] if first else order[:0]
                    leaders = [int(mix(members ^ s).min().astype(np.int64)) for s in seeds]
                    wide = marks(members, WIDE_MARKS) if n >= LARGE_SET else None
                    rows.append((batch.column(0)[texts.first + i].as_py(), n, key, leaders, bitmap(members), marks(members, MARKS), wide, prefix.astype(np.int64)))
                columns = list(zip(*rows)) or [[]] * 8
                longs = pa.list_(pa.int64())
                kinds = [pa.int64(), pa.int64(), pa.int64(), longs, pa.binary(), longs, longs, longs]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n", "key", "leaders", "bits", "marks", "wide", "prefix"])

    schema = "doc_id long, n long, key long, leaders array<long>, bits binary, marks array<long>, wide array<long>, prefix array<long>"
    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def _first_shared(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the rows whose shingle may be the first that their set shares with a similar one.

    Two similar sets share even more of the smaller one than of the larger, so their first common
    shingle is an `early` one of the smaller set. Rows come by shingle, size (`n`) and key. One stays if
    an early row comes before it, or it is early itself and another comes after it, within the size band.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row of a batch waits for the next batch, behind the latest early row before it.
        held, done, waits = np.zeros((4, 0), np.int64), 0, False
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1).astype(np.int64)
            if not rows.shape[1]:
                continue
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
            rows = rows[:, new]
            shingle, n, key, early = rows
            place = np.arange(len(key))
            before = np.r_[-1, np.maximum.accumulate(np.where(early == 1, place, -1))[:-1]]
            kept = (before >= 0) & (shingle[before] == shingle) & (100 * n[before] >= percent * n)
            kept[:-1] |= (early[:-1] == 1) & (shingle[:-1] == shingle[1:]) & (100 * n[:-1] >= percent * n[1:])
            chosen = np.flatnonzero(kept[:-1])
            chosen = chosen[chosen >= done]
            yield pa.RecordBatch.from_arrays([pa.array(shingle[chosen]), pa.array(key[chosen])], ["shingle", "key"])
            behind = [before[-1]] if before[-1] >= 0 else []
            held, done, waits = rows[:, [*behind, -1]], len(behind), bool(kept[-1])
        if waits:
            yield pa.RecordBatch.from_arrays([pa.array(held[0, -1:]), pa.array(held[2, -1:])], ["shingle", "key"])

    return keep


def _may_link(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Of pairs of nodes (`a`, `b`), those whose bitmaps don't rule out a link, with the highest
    similarity that these allow (`bound`)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b, bits_a, bits_b = (batch.column(c).to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b"))
            most = np.array([most_shared(*x) for x in zip(bits_a, bits_b, n_a, n_b)], np.int64)
            union = np.array(n_a, np.int64) + np.array(n_b, np.int64) - most
            batch = batch.select(["a", "b"]).append_column("bound", pa.array(most / np.maximum(union, 1)))
            yield batch.filter(pa.array(100 * most >= percent * union))

    a, b = (nodes.select(F.col("node").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("n", "bits")]) for s in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(compare, "a long, b long, bound double")


def _links(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Of pairs of nodes (`a`, `b`), those whose sets are similar enough."""

    def members(column: pa.Array) -> list[np.ndarray]:
        sets = []
        for part in text_slices(column):
            runs, owner = shingles(find_words(part), width)
            sets += [np.unique(x) for x in np.split(runs, np.searchsorted(owner, np.arange(1, len(part))))]
        return sets

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 200):
                batch = whole.slice(low, 200)
                keep = []
                for x, y in zip(members(batch.column("text_a")), members(batch.column("text_b"))):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs.select("a", "b"), "near-pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id")))
    texts = stored(likely_rows(documents.select("doc_id", "text"), wanted, "doc_id"), "near-texts")
    a, b = (texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _leader_pairs(known: DataFrame, percent: int) -> DataFrame:
    """Each node (`a`) with the leaders (`b`) that share a min-hash with it and may link to it."""
    hashed = known.select("node", F.posexplode("leaders").alias("turn", "value"))
    # A new leader each turn: a copy too far from one may be close to another.
    leaders = hashed.groupBy("turn", "value").agg(F.min_by("node", F.xxhash64("node", "turn")).alias("leader"))
    led = hashed.join(leaders, ["turn", "value"]).filter("leader <> node").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    return _may_link(led, known, percent)


def _closest(pairs: DataFrame) -> DataFrame:
    """For each node `a` the one `b` that may be most similar to it."""
    return pairs.groupBy("a").agg(F.max_by("b", F.struct("bound", "b")).alias("b"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose ends are not in one group."""
    a, b = (groups.select(F.col("node").alias(s), F.col("component").alias(f"of_{s}")) for s in "ab")
    return pairs.join(a, "a", "left").join(b, "b", "left").filter("coalesce(of_a, a) <> coalesce(of_b, b)").drop("of_a", "of_b")


def _open_shingles(met: DataFrame, known: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes at each shingle that brings several groups together, with their `component`, that of the shingle's largest group (`main`) and one member of it (`leader`)."""
    grouped = known.select("node", "key", "n").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = met.join(grouped, "key").select("shingle", "node", "n", "component")
    counted = placed.groupBy("shingle", "component").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("nodes"), F.min_by("node", F.xxhash64("node", "shingle")).alias("leader")
    )
    largest = F.max_by(F.struct(F.col("component").alias("main"), "leader"), F.struct("size", "component")).alias("largest")
    main = counted.groupBy("shingle").agg(largest, F.count("*").alias("groups"), F.sum("size").alias("size"), F.bit_xor("nodes").alias("nodes"))
    # A passage brings the same nodes together once for each of its shingles; one of these is enough.
    single = main.filter("groups > 1").groupBy("nodes", "size").agg(F.min(F.struct("shingle", "largest")).alias("first"))
    return placed.join(single.select("first.shingle", "first.largest.*"), "shingle")


def _regrouped(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """The shingles that are still open after some of their groups have become one."""
    for column in ("component", "main"):
        now = groups.select(F.col("node").alias(column), F.col("component").alias("now"))
        placed = placed.join(now, column, "left").withColumn(column, F.coalesce("now", column)).drop("now")
    return placed.join(placed.filter("component <> main").select("shingle").distinct(), "shingle", "left_semi")


def _meeting(placed: DataFrame, others: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes (`a`, `b`) of different groups that meet at an open shingle, `b` among `others`,
    and whose sizes and bitmaps don't rule out a link."""

    def may_be_similar(column: str, words: int) -> str:
        differing = " + ".join(f"bit_count(a.{column}[{i}] ^ b.{column}[{i}])" for i in range(words))
        return f"{100 + percent} * ({differing}) <= {100 - percent} * (a.n + b.n)"

    # Every pair of two groups has a side outside the shingle's largest group.
    marked = known.select("node", "marks", "wide")
    pairs = placed.filter("component <> main").join(marked, "node").alias("a").join(
        others.join(marked, "node").alias("b"),
        F.expr(
            f"a.shingle = b.shingle and a.component <> b.component and (b.component = b.main or a.node < b.node) "
            f"and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n) "
            f"and {may_be_similar('marks', MARKS)} and (a.wide is null or b.wide is null or {may_be_similar('wide', WIDE_MARKS)})"
        ),
    )
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def group_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets of at least `percent` % Jaccard similarity.

    `documents` needs `doc_id` (long) and `text`; other columns are ignored. A set holds the
    different runs of `width` words (between white space, A-Z as a-z), or all words as one if
    there are fewer. Returns one row per `doc_id`: `n_shingles`, the size of its set, and
    `component_id`, the smallest `doc_id` that it reaches over links, itself included. A null
    or blank text has no shingles and no links. Repeated rows count once, rows without `doc_id`
    not at all. Shingles are compared by 64-bit hashes.
    """
    work_root(documents.sparkSession)
    documents = documents.filter("doc_id is not null")
    signed = stored(_signatures(documents, width, percent), "shingle-sets")
    nodes = stored(signed.groupBy("key", "n").agg(F.min("doc_id").alias("node")), "shingle-nodes")
    early = F.expr(f"{100 + percent} * place <= {100 - percent} * n").alias("early")
    first = signed.select(F.posexplode("prefix").alias("place", "shingle"), "n", "key").select("shingle", "n", "key", early)
    met = first.repartition("shingle").sortWithinPartitions("shingle", "n", "key")
    met = stored(met.mapInArrow(_first_shared(percent), "shingle long, key long"), "shared-shingles")
    met_nodes = nodes.join(met.select("key").distinct(), "key", "left_semi")
    # Only documents that met another one are looked at again.
    known = stored(
        signed.select("doc_id", "leaders", "bits", "marks", "wide")
        .join(met_nodes, F.col("doc_id") == F.col("node"))
        .select("node", "key", "n", "leaders", "bits", "marks", "wide"),
        "met-nodes",
    )
    led = stored(_leader_pairs(known, percent), "led-nodes")
    # The closest leader puts most copies into their group, so that few other pairs need their texts.
    closest = _closest(led)
    links = _links(closest, documents, width, percent).checkpoint()
    groups = components(links)
    rest = _apart(led.join(closest, ["a", "b"], "left_anti"), groups).select("a", "b")
    placed = stored(_open_shingles(met, known, groups), "open-shingles")
    # A copy far from its leaders still shares many shingles with their group. Each of these has
    # another member to choose from, so that few copies are left to meet the whole group.
    near = _closest(_may_link(_meeting(placed, placed.filter("node = leader"), known, percent), known, percent))
    links = links.unionByName(_links(rest.unionByName(near).distinct(), documents, width, percent)).checkpoint()

    groups = components(links)
    placed = stored(_regrouped(placed, groups), "still-open-shingles")
    open_pairs = _meeting(placed, placed, known, percent).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _links(_may_link(open_pairs, known, percent), documents, width, percent)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    labels = nodes.join(groups, "node", "left").select("key", "n", F.coalesce("component", "node").alias("component_id"))
    sized = signed.select("doc_id", "key", "n").join(labels, ["key", "n"]).groupBy("doc_id").agg(F.max("n").alias("n_shingles"), F.min("component_id").alias("component_id"))
    ids = documents.select("doc_id").distinct()
    return ids.join(sized, "doc_id", "left").select("doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
