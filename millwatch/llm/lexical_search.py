"""Ranked search of documents by the words they share with short texts.

A document's share in a score is the sum, over the words that both have, of the word's weight
times its impact in the document. Each document folds its impacts into a sketch of fixed width
that keeps the largest impact per slot, so a product of sketches and weights gives, for many
documents and items at once, bounds that no score exceeds. Documents are then scored exactly from
the highest bound down, until no bound left reaches the worst of the best scores found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.llm.text import ALPHANUMERIC, TextSlice, find_words, text_slices
from millwatch.llm.totals import PARTS, added, parts

SLOTS = 2048
DOCUMENTS_AT_ONCE = 1024
#: Single-precision sums of `SLOTS` products are off by less than this share.
BOUND_SLACK = 1 + 2.0**-12


@dataclass(frozen=True)
class Items:
    """Texts to search for: their ids, all their different words (`terms`, as sorted hashes), and
    the positions there of each item's words, item i having term[first[i]:first[i + 1]]."""

    ids: pa.Array
    terms: np.ndarray
    term: np.ndarray
    first: np.ndarray


@dataclass(frozen=True)
class TermCounts:
    """Per different known word of each text of a slice, ordered by text and word: the text, the
    word's position among the terms and its occurrences; and each text's number of words."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    words: np.ndarray


def read_items(items: DataFrame) -> Items:
    """Rows with the same `item_id` are one item with the words of all its texts."""
    table = items.select("item_id", "text").toArrow().combine_chunks()
    codes = table["item_id"].combine_chunks().dictionary_encode("encode")
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for texts in text_slices(table["text"]):
        words = find_words(texts, ALPHANUMERIC)
        hashes.append(words.hash)
        owners.append(codes.indices.to_numpy()[texts.first + words.owners()])
    terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.unique(np.concatenate(owners) * max(1, len(terms)) + term)
    first = np.searchsorted(pairs, np.arange(len(codes.dictionary) + 1) * max(1, len(terms)))
    return Items(codes.dictionary, terms, pairs % max(1, len(terms)), first)


def count_terms(texts: TextSlice, terms: np.ndarray) -> TermCounts:
    words = find_words(texts, ALPHANUMERIC)
    at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    known = terms[at] == words.hash
    pairs, count = np.unique(words.owners()[known] * len(terms) + at[known], return_counts=True)
    return TermCounts(pairs // len(terms), pairs % len(terms), count, words.counts())


def _corpus_counts(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of documents with words, of all words, and of the documents with each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + len(terms), np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                found = count_terms(texts, terms)
                total[:2] += np.count_nonzero(found.words), found.words.sum()
                total[2:] += np.bincount(found.term, minlength=len(terms))
        yield parts({0: total})

    total = added(documents.select("text").mapInArrow(count, PARTS), np.int64).get(0, np.zeros(2 + len(terms), np.int64))
    return int(total[0]), int(total[1]), total[2:]


class BestDocuments:
    """The `most` best documents of each item among those shown so far, equal scores by id."""

    def __init__(self, items: Items, weights: np.ndarray, most: int):
        self.items, self.weights, self.most = items, weights, most
        self.item, self.score, self.doc_id = (np.zeros(0, np.int64) for _ in range(3))
        #: No document with a lower score can enter an item's list any more.
        self.least = np.ones(len(items.ids), np.int64)
        sketch = np.zeros((SLOTS, len(items.ids)))
        item = np.repeat(np.arange(len(items.ids)), np.diff(items.first))
        np.add.at(sketch, (items.terms[items.term] % SLOTS, item), weights[items.term])
        self._sketch = sketch.astype(np.float32)

    def show(self, doc_ids: np.ndarray, text: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Take in documents, given the impact of each term that they hold, by text and term."""
        sketch = np.zeros((len(doc_ids), SLOTS), np.float32)
        np.maximum.at(sketch, (text, self.items.terms[term] % SLOTS), impact.astype(np.float32))
        bound = sketch @ self._sketch * BOUND_SLACK
        doc, item = np.nonzero(bound >= self.least)
        bound = bound[doc, item]
        order = np.lexsort((-bound, item))
        doc, item, bound = doc[order], item[order], bound[order]
        turn = np.arange(len(item)) - np.searchsorted(item, item)
        keys = text * len(self.weights) + term
        while len(item):
            now = turn < self.most
            self._keep(item[now], self._scores(doc[now], item[now], keys, impact), doc_ids[doc[now]])
            later = ~now & (bound >= self.least[item])
            doc, item, bound, turn = doc[later], item[later], bound[later], turn[later] - self.most

    def _scores(self, doc: np.ndarray, item: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        length = np.diff(self.items.first)[item]
        start = np.cumsum(length) - length
        at = np.arange(length.sum()) + np.repeat(self.items.first[item] - start, length)
        term = self.items.term[at]
        wanted = np.repeat(doc, length) * len(self.weights) + term
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.add.reduceat(np.where(keys[place] == wanted, self.weights[term] * impact[place], 0), start)

    def _keep(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        item, score, doc_id = np.r_[self.item, item[score > 0]], np.r_[self.score, score[score > 0]], np.r_[self.doc_id, doc_id[score > 0]]
        order = np.lexsort((doc_id, -score, item))
        item, score, doc_id = item[order], score[order], doc_id[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.most - 1
        self.least[item[last]] = score[last]
        kept = place < self.most
        self.item, self.score, self.doc_id = item[kept], score[kept], doc_id[kept]


def _search(documents: DataFrame, items: Items, id_type: str, most: int) -> DataFrame:
    """The best documents of each task for each item."""
    n_docs, n_words, holders = _corpus_counts(documents, items.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(items, weights, most)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                found = count_terms(texts, items.terms)
                length = 50 + 50 * found.words[found.text] * n_docs // max(1, n_words)
                impact = 1_000_000_000 * found.count // (1000 * found.count + 20 * length)
                doc_ids = batch.column(0)[texts.first : texts.first + len(texts)].to_numpy()
                having = np.unique(found.text)
                for low in range(0, len(having), DOCUMENTS_AT_ONCE):
                    some = having[low : low + DOCUMENTS_AT_ONCE]
                    part = slice(*np.searchsorted(found.text, [some[0], some[-1] + 1]))
                    best.show(doc_ids[some], np.searchsorted(some, found.text[part]), found.term[part], impact[part])
        yield pa.RecordBatch.from_arrays([items.ids.take(pa.array(best.item)), pa.array(best.doc_id), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return documents.mapInArrow(search, f"item_id {id_type}, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, most: int = 50, items_at_once: int = 2000, bytes_at_once: int = 1 << 24) -> DataFrame:
    """The `most` best documents for each item, best first.

    `documents` needs `doc_id` (long) and `text`, `items` needs `item_id` and `text`; other columns
    are ignored. Words are runs of ASCII letters, digits and characters beyond ASCII, without
    ASCII case. Returns `item_id`, `rank` from 1, `doc_id` and `score`; only scores above 0 count,
    and equal ones rank by `doc_id`. Null and empty texts have no words and are never found.
    Repeated document rows count and rank one by one; rows without `doc_id` are left out. Rows
    with the same `item_id`, null included, are one item. Items go to the tasks in groups of about
    `items_at_once` and `bytes_at_once`, and the documents are read twice for each group.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-size[0] // items_at_once), -(-size[1] // bytes_at_once))
    kind = items.schema["item_id"].dataType.simpleString()
    found = None
    for i in range(groups):
        group = read_items(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == i))
        if len(group.terms):
            best = _search(documents, group, kind, most)
            found = best if found is None else found.unionByName(best)
    if found is None:
        return items.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
