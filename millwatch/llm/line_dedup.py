"""Lines that repeat an earlier line of the corpus, exactly or up to a few edits.

Two lines within `edits` edits of each other share one of any `edits` + 1 segments that the
shorter one is cut into, in nearly the same place. So every line is filed under its own
segments and looks for those of lines as long as itself or slightly shorter. Lines that meet
are verified with an edit distance that keeps a narrow band of its table in the bits of one
word, for many pairs at a time.

Groups of near copies never cost all their pairs. Lines that meet under a segment are first
compared with its most common line, and after that only lines that are not yet in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.llm.graph import components
from millwatch.llm.prefilter import in_map, map_of
from millwatch.llm.tables import stored
from millwatch.llm.text import EXACT_VALUES, RangeHashes, TextSlice, find_words, mix, text_slices
from millwatch.workspace import work_root

_IN_LINE = np.ones(256, bool)
_IN_LINE[10] = False
#: Widest band that fits a 64-bit word.
MAX_EDITS = 31
#: Lines that a task remembers to file each of them once.
LINES_REMEMBERED = 1 << 20


def _lines(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, RangeHashes]:
    """Start, end, text and number of every line with a character, and hashes of the bytes."""
    found = find_words(texts, _IN_LINE, hashed=False)
    owner = found.owners()
    breaks = np.concatenate([[0], np.cumsum(texts.data == 10)])
    number = breaks[found.start] - breaks[texts.starts[owner]]
    return found.start, found.end, owner, number, RangeHashes(texts.data, EXACT_VALUES)


def _marks(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Parity of each line's pairs of neighbouring bytes in 64 bits. An edit takes away or adds
    at most four pairs, so lines `edits` apart differ in at most four times as many bits."""
    if not len(start):
        return np.zeros(0, np.int64)
    pairs = np.zeros(len(data) + 1, np.uint64)
    bucket = (data[:-1].astype(np.uint32) * np.uint32(40503) + data[1:].astype(np.uint32) * np.uint32(30011)) >> np.uint32(7)
    pairs[: len(data) - 1] = np.uint64(1) << (bucket % np.uint32(64)).astype(np.uint64)
    # The pair that begins at a line's last byte reaches beyond it.
    bounds = np.stack([start, end - 1], axis=1).ravel()
    return np.where(end - start > 1, np.bitwise_xor.reduceat(pairs, bounds)[::2], np.uint64(0)).view(np.int64)


def probes(edits: int) -> list[tuple[int, int, int]]:
    """Where to look for the segments of a line up to `edits` shorter: difference in length,
    segment, and shift of its place. Only places that can lead to an alignment within the
    edits are needed; of lines of equal length one finds the other."""
    found = []
    for less in range(edits + 1):
        for segment in range(edits + 1):
            low = max(-segment, less - (edits - segment))
            high = min(segment, less + (edits - segment))
            found += [(less, segment, shift) for shift in range(low, high + 1) if less or shift <= 0]
    return found


def _segment(length: np.ndarray, segment: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of a segment of a line cut as evenly as possible, longer segments last."""
    size, longer = length // (edits + 1), length % (edits + 1)
    before = np.maximum(segment - (edits + 1 - longer), 0)
    return segment * size + before, size + (segment >= edits + 1 - longer)


def edit_distance_within(a: list[bytes], b: list[bytes], edits: int) -> np.ndarray:
    """Which pairs a[i], b[i] are at most `edits` byte edits apart.

    All pairs advance together, one byte of b at a time. The bits of a pair's words hold how
    the distance changes between neighbouring rows within `edits` rows of the diagonal.
    """
    n = len(a)
    size_a, size_b = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
    near = np.abs(size_a - size_b) <= edits
    longest = int(max(size_a.max(initial=0), size_b.max(initial=0)))
    pad = longest + 2 * edits + 2
    # Different bytes for "no character" on each side, so that they never match.
    rows = np.full((pad, n), 256, np.int16)
    columns = np.full((longest, n), 257, np.int16)
    for i, (x, y) in enumerate(zip(a, b)):
        rows[edits : edits + len(x), i] = np.frombuffer(x, np.uint8)
        columns[: len(y), i] = np.frombuffer(y, np.uint8)
    one = np.uint64(1)
    top = np.uint64(63)
    up = np.full(n, ((1 << (edits + 1)) - 1) << (63 - edits), np.uint64)
    down = np.zeros(n, np.uint64)
    distance = np.full(n, edits, np.int64)
    corner = np.full(n, 62, np.int64)
    for j in range(int(size_b.max(initial=0))):
        match = np.zeros(n, np.uint64)
        for k in range(2 * edits + 1):  # row j + k - edits of the table
            match |= (rows[j + k] == columns[j]).astype(np.uint64) << np.uint64(63 - 2 * edits + k)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up = down | ~(diagonal | up)
        right_down = diagonal & up
        active, along = j < size_b, j < size_a - edits
        bit = np.maximum(corner, 0).astype(np.uint64)
        bottom = ((right_up >> bit) & one).astype(np.int64) - ((right_down >> bit) & one).astype(np.int64)
        distance += np.where(active, np.where(along, 1 - ((diagonal >> top) & one).astype(np.int64), bottom), 0)
        corner -= active & ~along
        up = right_down | ~((diagonal >> one) | right_up)
        down = (diagonal >> one) & right_up
    # A line no longer than the band starts inside it, where the count above doesn't begin at the corner.
    short = np.flatnonzero(near & (size_a <= edits))
    distance[short] = [_plain_distance(a[i], b[i]) for i in short]
    return near & (distance <= edits)


def _plain_distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edits_allowed(length: np.ndarray, edits: int, bytes_per_edit: int) -> np.ndarray:
    """How far a line may be from another at least as long: one edit for each `bytes_per_edit`
    bytes, up to `edits`."""
    return np.minimum(length // bytes_per_edit, edits)


def _keys(documents: DataFrame, edits: int, bytes_per_edit: int) -> DataFrame:
    """Keys under which lines are filed (`filed`) or look for others, with the line's hash."""
    looks = [(allowed, *look) for allowed in range(1, edits + 1) for look in probes(allowed)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                start, end, _, _, hashes = _lines(texts)
                long = end - start >= bytes_per_edit
                start, end = start[long], end[long]
                line, first = np.unique(hashes.of(start, end), return_index=True)
                mark = _marks(texts.data, start, end)[first]
                start, length = start[first], (end - start)[first]
                # A task files each line once, so that common lines don't fill the shuffle.
                place = np.searchsorted(known, line)
                new = np.append(known, np.uint64(0))[place] != line
                line, mark, start, length = line[new], mark[new], start[new], length[new]
                if len(known) < LINES_REMEMBERED:
                    known = np.insert(known, place[new], line)
                found = []
                for allowed, less, segment, shift in looks:
                    of = np.flatnonzero(edits_allowed(length - less, edits, bytes_per_edit) == allowed)
                    other = length[of] - less
                    place, size = _segment(other, segment, allowed)
                    at = start[of] + place + shift
                    key = mix(hashes.of(at, at + size) + other.astype(np.uint64) * np.uint64(64) + np.uint64(segment))
                    found.append((key.view(np.int64), line[of].view(np.int64), mark[of], np.full(len(of), less == 0 and shift == 0)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "line", "mark", "filed"])

    return documents.select("text").mapInArrow(find, "key long, line long, mark long, filed boolean")


def _line_bytes(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """`line` and `bytes` of the lines whose hashes are in the column `line` of `wanted`."""
    # Few lines are wanted. The map keeps most others out of the shuffle, the join all.
    shared = documents.sparkSession.sparkContext.broadcast(map_of(wanted.select("line")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                start, end, _, _, hashes = _lines(texts)
                line, first = np.unique(hashes.of(start, end), return_index=True)
                met = in_map(shared.value, line)
                line, first = line[met], first[met]
                data = texts.data.tobytes()
                found = [data[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(line.view(np.int64)), pa.array(found, pa.binary())], ["line", "bytes"])

    lines = documents.select("text").mapInArrow(read, "line long, bytes binary").join(wanted, "line", "left_semi")
    return lines.groupBy("line").agg(F.first("bytes").alias("bytes"))


def _verified(pairs: DataFrame, lines: DataFrame, edits: int, bytes_per_edit: int) -> DataFrame:
    """Of pairs of lines (`a`, `b`), those within the edits that their shorter line allows."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("bytes_a").to_pylist(), batch.column("bytes_b").to_pylist()
            shorter = np.array([min(len(x), len(y)) for x, y in zip(a, b)], np.int64)
            allowed = edits_allowed(shorter, edits, bytes_per_edit)
            for most in np.unique(allowed).tolist():
                order = np.flatnonzero(allowed == most)
                order = order[np.argsort(shorter[order], kind="stable")].tolist()  # pairs that end together
                low = 0
                while low < len(order):
                    at = order[low : low + max(1, (1 << 22) // (len(b[order[low]]) + 1))][:4096]
                    while len(at) > 1 and len(at) * len(b[at[-1]]) > 1 << 23:
                        at = at[: len(at) // 2]
                    keep = edit_distance_within([a[i] for i in at], [b[i] for i in at], most)
                    yield batch.select(["a", "b"]).take(pa.array(np.array(at)[keep], pa.int64()))
                    low += len(at)

    a, b = (lines.select(F.col("line").alias(s), F.col("bytes").alias(f"bytes_{s}")) for s in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(verify, "a long, b long")


def similar_lines(documents: DataFrame, edits: int = 2, bytes_per_edit: int = 12) -> DataFrame:
    """Groups of different lines that are alike, as `node` (hash of a line's bytes) and `component`."""
    if not edits:
        return documents.sparkSession.createDataFrame([], "node long, component long")
    # A shuffle by key serves both the choice of leaders and the rows that follow them.
    keys = _keys(documents, edits, bytes_per_edit).repartition("key").groupBy("key", "line").agg(F.max("filed").alias("filed"), F.max("mark").alias("mark"), F.count("*").alias("n"))
    # One number, as it takes a hash aggregate: filed lines first, then those found by most tasks.
    turn = F.expr("if(filed, 1L << 62, 0L) + (least(n, 1L << 20) << 41) + shiftrightunsigned(xxhash64(line, key), 23)")
    leaders = keys.groupBy("key").agg(F.count("*").alias("lines"), F.max("filed").alias("found"), F.max_by("line", turn).alias("leader"), F.max_by("mark", turn).alias("leader_mark"))
    met = stored(keys.drop("n").join(leaders.filter("lines > 1 and found").drop("lines", "found"), "key"), "met-lines")
    lines = stored(_line_bytes(documents, met.select("line").distinct()), "line-bytes")

    near = F.expr(f"line <> leader and bit_count(mark ^ leader_mark) <= {4 * edits}")
    led = met.filter(near).select(F.least("line", "leader").alias("a"), F.greatest("line", "leader").alias("b")).distinct()
    links = _verified(led, lines, edits, bytes_per_edit).checkpoint()

    placed = met.select("key", "line", "filed", "mark").join(components(links).withColumnRenamed("node", "line"), "line", "left")
    placed = placed.withColumn("component", F.coalesce("component", "line"))
    counted = placed.groupBy("key", "component").agg(F.count("*").alias("size"))
    main = counted.groupBy("key").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("groups"))
    placed = stored(placed.join(main.filter("groups > 1").drop("groups"), "key"), "open-lines")
    # Every pair of two groups has a side outside the key's largest group.
    a, b = placed.filter("component <> main").alias("a"), placed.alias("b")
    pairs = a.join(
        b,
        F.expr(
            "a.key = b.key and a.component <> b.component and (b.component = b.main or a.line < b.line) "
            f"and (a.filed or b.filed) and bit_count(a.mark ^ b.mark) <= {4 * edits}"
        ),
    ).select(F.least("a.line", "b.line").alias("a"), F.greatest("a.line", "b.line").alias("b"))
    more = _verified(stored(pairs.distinct(), "line-pairs"), lines, edits, bytes_per_edit)
    return components(links.unionByName(more))


def find_repeated_lines(documents: DataFrame, edits: int = 2, bytes_per_edit: int = 12, min_count: int = 2) -> DataFrame:
    """Lines to drop from each document because they repeat an earlier one.

    `documents` needs `doc_id` and `text`; other columns are ignored. Lines end at line feeds;
    empty ones are never dropped. Lines are alike if equal, or if a chain of lines joins them,
    each at most `edits` byte edits from the next and at most one for every `bytes_per_edit`
    UTF-8 bytes of the shorter one. Of alike lines that occur at least `min_count` times in all only the first
    stays, by document id and place. Returns one row per document: `n_lines` that aren't empty,
    `n_repeated` and `repeated`, the numbers of the lines to drop, from 0. A null or empty
    text has none.
    """
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"edits must be from 0 to {MAX_EDITS}")
    if bytes_per_edit < 2:
        raise ValueError("bytes_per_edit must be 2 or more, for every segment to hold a byte")
    work_root(documents.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                start, end, owner, number, hashes = _lines(texts)
                ids = batch.column(0).take(pa.array(owner + texts.first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(number), pa.array(hashes.of(start, end).view(np.int64))], ["doc_id", "number", "line"])

    lines = stored(documents.select("doc_id", "text").mapInArrow(read, "doc_id long, number long, line long"), "lines")
    groups = similar_lines(documents, edits, bytes_per_edit)
    kinds = lines.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n"))
    kinds = kinds.join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn("kind", F.coalesce("component", "line"))
    whole = kinds.groupBy("kind").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    repeated = kinds.select("line", "kind").join(whole.filter(F.col("n") >= max(min_count, 2)), "kind").select("line", "first")
    drop = lines.join(repeated, "line").filter(F.struct("doc_id", "number") != F.col("first")).groupBy("doc_id").agg(F.sort_array(F.collect_list("number")).alias("repeated"))
    sizes = lines.groupBy("doc_id").agg(F.count("*").alias("n_lines"))
    found = documents.select("doc_id").join(sizes, "doc_id", "left").join(drop, "doc_id", "left")
    none = F.array().cast("array<long>")
    return found.select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"), F.coalesce("repeated", none).alias("repeated"))


def without_repeated_lines(documents: DataFrame, min_count: int = 2, min_alone: int = 0, **options: int) -> DataFrame:
    """The documents without the lines that `find_repeated_lines` finds, with all their columns.

    A repeated line of fewer than `min_alone` characters, such as a heading or a closing brace, goes
    only beside another one that goes. A document whose lines are all repeated is left out; one
    without any to begin with stays.
    """
    found = find_repeated_lines(documents, min_count=min_count, **options).filter("n_repeated > 0")
    found = found.select(F.col("doc_id").alias("_id"), F.col("n_repeated").alias("_n"), (F.col("n_lines") == F.col("n_repeated")).alias("_all"), F.col("repeated").alias("_drop"))
    joined = documents.join(found, F.col("doc_id") == F.col("_id"), "left").filter("_all is null or not _all")

    def goes(i: Column) -> Column:
        return F.array_contains("_drop", i.cast("long"))

    def stays(line: Column, i: Column) -> Column:
        return ~goes(i) | ((F.length(line) < min_alone) & ~goes(i - 1) & ~goes(i + 1))

    kept = F.filter(F.split("text", "\n", -1), stays)
    text = F.when(F.col("_n").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("text", text).select(documents.columns)
