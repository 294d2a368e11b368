"""Mixing documents so that each domain's share of tokens meets a target.

A classifier trained on labelled documents says how far each document belongs to each domain.
Document rates, how often a document should be seen, are then fitted by projected-gradient
least squares, so that the expected tokens of every domain match their targets.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.llm.text import TextSlice, find_words, text_slices
from millwatch.workspace import work_root

log = logging.getLogger(__name__)

#: Buckets of hashed words, followed by buckets of the last two bytes of words.
WORD_BUCKETS = 1 << 14
END_BUCKETS = 1 << 12
#: Standard errors by which a feature's frequencies must differ to be used.
BEYOND_CHANCE = 4.0


def _features(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and feature of every different feature in each text, and the texts' word counts."""
    words = find_words(texts)
    last = texts.data[words.end - 1].astype(np.int64)
    ends = np.where(words.end - words.start > 1, texts.data[words.end - 2], 0) * np.int64(256) + last
    owner = words.owners()
    buckets = np.r_[(words.hash % np.uint64(WORD_BUCKETS)).astype(np.int64), WORD_BUCKETS + ends * 40503 % END_BUCKETS]
    both = np.unique(np.r_[owner, owner] * (WORD_BUCKETS + END_BUCKETS) + buckets)
    return both // (WORD_BUCKETS + END_BUCKETS), both % (WORD_BUCKETS + END_BUCKETS), words.counts()


class DomainClassifier:
    """Softmax regression over the features present in a text."""

    def __init__(self, domains: list[str]):
        self.domains = domains
        self.weights = np.zeros((WORD_BUCKETS + END_BUCKETS, len(domains)))
        self.bias = np.zeros(len(domains))

    def posteriors(self, n: int, text: np.ndarray, feature: np.ndarray) -> np.ndarray:
        logits = np.stack([np.bincount(text, self.weights[feature, k], n) for k in range(len(self.domains))], axis=1) + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def train(self, text: np.ndarray, feature: np.ndarray, labels: np.ndarray, shares: np.ndarray, steps: int = 200, rate: float = 0.1) -> None:
        """Full-batch gradient descent with a step size for each weight.

        Only features whose frequency in a domain differs from the rest beyond chance are
        used: most words are rare and say nothing. `shares` are the domains' frequencies
        outside the sample, to which the bias is set.
        """
        n, sizes = len(labels), np.bincount(labels, minlength=len(self.domains))
        present = np.stack([np.bincount(feature[labels[text] == k], minlength=len(self.weights)) for k in range(len(self.domains))], axis=1)
        frequency = present.sum(axis=1, keepdims=True) / n
        spread = np.sqrt(np.maximum(frequency * (1 - frequency), 1 / n) * n / np.maximum(sizes * (n - sizes), 1))
        rest = (present.sum(axis=1, keepdims=True) - present) / np.maximum(n - sizes, 1)
        telling = (np.abs(present / np.maximum(sizes, 1) - rest) / spread).max(axis=1) >= BEYOND_CHANCE
        text, feature = text[telling[feature]], feature[telling[feature]]
        truth = np.eye(len(self.domains))[labels]
        seen = np.full_like(self.weights, 1e-8)
        for _ in range(steps):
            error = (self.posteriors(n, text, feature) - truth) / n
            change = np.stack([np.bincount(feature, error[text, k], len(self.weights)) for k in range(len(self.domains))], axis=1)
            change = change + 1e-4 * self.weights  # whole numbers without any telling feature
            seen += change**2
            self.weights -= rate * change / np.sqrt(seen)
            self.bias -= error.sum(axis=0)
        self.bias += np.log(np.maximum(shares, 1e-6)) - np.log(np.maximum(sizes / n, 1e-6))


def train_domains(documents: DataFrame, labelled: DataFrame, domains: list[str], documents_each: int = 1000) -> DomainClassifier:
    """A classifier trained on at most `documents_each` labelled documents of each domain,
    chosen by a hash of their ids."""
    turn = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.filter(F.col("domain").isin(domains)).select("doc_id", "domain").withColumn("_turn", turn)
    chosen = chosen.filter(F.col("_turn") <= documents_each).drop("_turn")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                text, feature, _ = _features(texts)
                parts = np.split(feature.astype(np.int32), np.searchsorted(text, np.arange(1, len(texts))))
                names = batch.column(1).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.list_(pa.int32())), names], ["features", "domain"])

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain")
    table = sample.mapInArrow(read, "features array<int>, domain string").toArrow()
    model = DomainClassifier(domains)
    if len(table):
        lists = table["features"].combine_chunks()
        text = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
        sizes = dict(labelled.filter(F.col("domain").isin(domains)).groupBy("domain").count().collect())
        shares = np.array([sizes.get(d, 0) for d in domains]) / sum(sizes.values())
        model.train(text, lists.flatten().to_numpy(), np.array([domains.index(x) for x in table["domain"].to_pylist()]), shares)
    return model


def fit_rates(
    documents: DataFrame, labelled: DataFrame, targets: dict[str, float], documents_each: int = 1000, tolerance: float = 1e-3, max_steps: int = 60
) -> DataFrame:
    """How often each document should be seen for the domains to meet their target shares.

    `documents` needs `doc_id` and `text`, `labelled` needs `doc_id` and `domain`; other
    columns are ignored, as are labels outside `targets`. `targets` gives each domain's share
    of the tokens (words) now in the documents; shares may add up to more or less than 1.
    Returns one row per document: `n_tokens`, `domains` (probability of each target domain in
    their sorted order) and `rate`, 0 or more. Rates start from 1 and move only as far as the
    targets ask; if they have not met them after `max_steps` steps, a warning is logged. Without labels all domains are equally likely. Without tokens all rates are 1.
    """
    spark = documents.sparkSession
    work_root(spark)
    domains = sorted(targets)
    model = spark.sparkContext.broadcast(train_domains(documents, labelled, domains, documents_each))
    wanted = np.array([targets[d] for d in domains])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                text, feature, counts = _features(texts)
                found = model.value.posteriors(len(texts), text, feature)
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts), pa.array(list(found), pa.list_(pa.float64()))], ["doc_id", "n_tokens", "domains"])

    members = documents.select("doc_id", "text").mapInArrow(classify, "doc_id long, n_tokens long, domains array<double>").checkpoint()
    n = range(len(domains))
    total, *products = members.agg(
        F.sum("n_tokens"), *[F.sum(F.col("n_tokens") * F.col("domains")[i] * F.col("domains")[j]) for i in n for j in n]
    ).first()
    steps: list[tuple[np.ndarray, float]] = []

    def rates(belongs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rates after all steps so far, and the point ahead of them from which the next step
        starts. They depend only on a document's domains, so no state is kept between steps
        and a lost executor loses nothing."""
        rate = ahead = np.ones(len(belongs))
        for step, momentum in steps:
            last, rate = rate, np.maximum(ahead - belongs @ step, 0)
            ahead = rate + momentum * (rate - last)
        return rate, ahead

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("domains").flatten().to_numpy().reshape(-1, len(domains))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            belongs = matrix(batch)
            expected = (rates(belongs)[1] * batch.column("n_tokens").to_numpy()) @ belongs
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in expected], [f"d{i}" for i in n])

    if total:
        # Errors count relative to the target, so that small domains are met as well as large ones.
        weight = 1 / np.maximum(wanted, 0.01)
        shape = np.array(products, float).reshape(len(domains), -1) / total
        length = 1 / np.linalg.eigvalsh(np.sqrt(np.outer(weight, weight)) * shape)[-1]
        pace, last_error = 1.0, np.inf
        for _ in range(max_steps):
            sums = members.mapInArrow(totals, ", ".join(f"d{i} double" for i in n)).agg(*[F.sum(f"d{i}") for i in n]).first()
            error = np.array(sums) / total - wanted
            if np.abs(error).max() <= tolerance:
                break
            # Momentum grows with each step and starts anew when an error grows.
            size = float(weight @ error**2)
            pace = 1.0 if size > last_error else pace
            next_pace, last_error = (1 + np.sqrt(1 + 4 * pace**2)) / 2, size
            steps.append((length * weight * error, (pace - 1) / next_pace))
            pace = next_pace
        else:
            log.warning("after %s steps the domains %s are off their target shares by up to %.4f", max_steps, domains, np.abs(error).max())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates(matrix(batch))[0])], [*batch.schema.names, "rate"])

    return members.mapInArrow(finish, "doc_id long, n_tokens long, domains array<double>, rate double")
