"""Finding passages of evaluation questions and answers in training documents.

The words of every evaluation item are cut into windows of consecutive words. Hashes of all
windows travel to the documents, which are never shuffled, and tell which pieces of the items
may occur in a few documents at hand. Only the windows of these pieces go into Aho-Corasick
automata, which find the exact places. So no automaton grows with the benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.phrases import PhraseIndex, split_words, word_spans
from millwatch.llm.text import ALPHANUMERIC, TextSlice, find_words, shingles, text_slices

#: Windows that begin in one piece of an item.
PIECE_WINDOWS = 50
#: Pieces whose windows share an automaton; it takes some 130 KB of memory for each.
AUTOMATON_PIECES = 1000

_SCHEMA = "doc_id long, n_words long, n_hit long, spans array<struct<start: int, end: int>>, item_ids array<string>"


@dataclass
class _Benchmark:
    """Pieces of all items, and the piece of each window by the window's hash, in order of hashes."""

    ids: pa.Array
    texts: pa.Array
    hashes: np.ndarray
    pieces: np.ndarray
    lengths: list[int]

    def look_up(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which runs of words may be windows, and the pieces that these are from."""
        wanted, back = np.unique(runs, return_inverse=True)
        low, high = np.searchsorted(self.hashes, wanted), np.searchsorted(self.hashes, wanted, "right")
        found = np.flatnonzero(high > low)
        pieces = [self.pieces[a:b] for a, b in zip(low[found], high[found])]
        return (high > low)[back], np.concatenate([np.zeros(0, np.int64), *pieces])


def _cut(items: pa.Table, width: int) -> _Benchmark:
    ids, texts = [], []
    for item_id, text in zip(items["item_id"], items["text"]):
        words = split_words(text.as_py())
        for start in range(0, max(1, len(words) - width + 1), PIECE_WINDOWS):
            if words:
                ids.append(item_id.as_py())
                texts.append(b" ".join(words[start : start + PIECE_WINDOWS + width - 1]).decode())
    column = pa.array(texts, pa.large_string())
    hashes, pieces, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], set()
    for part in text_slices(column):
        words = find_words(part, ALPHANUMERIC)
        window = np.minimum(words.counts(), width)
        for length in np.unique(window).tolist():
            runs, owner = shingles(words, length)
            own = window[owner] == length
            hashes.append(runs[own])
            pieces.append(owner[own] + part.first)
            lengths.add(length)
    hashes, pieces = np.concatenate(hashes), np.concatenate(pieces)
    order = np.argsort(hashes)
    return _Benchmark(pa.array(ids, pa.string()), column, hashes[order], pieces[order], sorted(lengths))


def _windows(items: list, width: int) -> dict[tuple[bytes, ...], set[str]]:
    """Items' ids by each window of `width` words, or by all words of an item with fewer."""
    owners = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - width + 1)):
            if words:
                owners[tuple(words[start : start + width])].update([] if item_id is None else [item_id])
    return owners


def _search(texts: TextSlice, benchmark: _Benchmark, width: int) -> tuple[np.ndarray, dict[int, tuple[list, set]]]:
    """Number of words of each text, and by text the ranges of words found and their items' ids."""
    words = find_words(texts, ALPHANUMERIC)
    rows, pieces = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in benchmark.lengths:
        runs, owner = shingles(words, length)
        hit, of = benchmark.look_up(runs)
        rows.append(owner[hit])
        pieces.append(of)
    rows, pieces = np.unique(np.concatenate(rows)).tolist(), np.unique(np.concatenate(pieces))
    found = {}
    for low in range(0, len(pieces), AUTOMATON_PIECES):
        some = pa.array(pieces[low : low + AUTOMATON_PIECES])
        items = zip(benchmark.ids.take(some).to_pylist(), benchmark.texts.take(some).to_pylist())
        index = PhraseIndex((window, tuple(ids)) for window, ids in _windows(items, width).items())
        for row in rows:
            text = texts.data[texts.starts[row] : texts.ends[row]].tobytes().decode()
            for first, last, owners in index.find(split_words(text)):
                ranges, ids = found.setdefault(row, ([], set()))
                ids.update(owners)
                if ranges and ranges[-1][0] <= first <= ranges[-1][1]:
                    first, last = ranges[-1][0], max(ranges.pop()[1], last)
                ranges.append((first, last))
    return words.counts(), found


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that overlap or touch as one."""
    out = []
    for first, last in sorted(ranges):
        if out and out[-1][1] >= first:
            first, last = out[-1][0], max(out.pop()[1], last)
        out.append((first, last))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Benchmark passages in documents.

    `documents` needs `doc_id` and `text`, `benchmark` needs `item_id` and `text`; other
    columns are ignored. Returns one row per document: number of words, words inside any
    window found, the character ranges these cover in the original text, and the ids of the
    items whose windows occur, as sorted text. A null or empty document has no words; a null
    or empty item has no window; an item without an id marks words but is not listed. Items
    repeated under several ids are all listed. An empty benchmark finds nothing.

    The benchmark is sent to every task, where it takes about four times the size of its text.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").toArrow()
    shared = documents.sparkSession.sparkContext.broadcast(_cut(items, width))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                counts, found = _search(texts, shared.value, width)
                rows = []
                for row in range(len(texts)):
                    ranges, ids = found.get(row, ((), ()))
                    ranges = _joined(ranges)
                    spans = word_spans(batch.column(1)[texts.first + row].as_py(), ranges) if ranges else []
                    rows.append((sum(b - a for a, b in ranges), [{"start": a, "end": b} for a, b in spans], sorted(ids)))
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), span, pa.list_(pa.string())))]
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int64()), *columns], ["doc_id", "n_words", "n_hit", "spans", "item_ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _SCHEMA)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents in which no passage of the benchmark was found, with all their columns."""
    found = find_passages(documents, benchmark, width).filter("n_hit > 0").select(F.col("doc_id").alias("_found"))
    return documents.join(found, documents["doc_id"].eqNullSafe(found["_found"]), "left_anti")
