"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes; the strongest
answer of each filter in a window feeds a softmax over the languages. The network is trained
with numpy on the driver from a bounded sample of labelled windows and sent to the tasks,
which apply it to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.llm.text import TextSlice, text_slices

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16

#: Classes of bytes: 0 for all that are not letters, 1 to 26 for a to z, one for each byte beyond ASCII.
_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
CLASSES = 155


def windows_of(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all windows, one column each, and the text that each is from. The last
    window of a text is filled up with class 0; an empty text has no window."""
    counts = -(-(texts.ends - texts.starts) // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = texts.starts[owner] + order * WINDOW
    at = start[None, :] + np.arange(WINDOW)[:, None]
    codes = np.append(_CLASS[texts.data], 0).astype(np.int32)
    return codes[np.where(at < texts.ends[owner][None, :], at, len(codes) - 1)], owner


@dataclass
class ByteNetwork:
    """`filters[w]` holds, for each position of a filter of width w, its weight for every byte
    class and filter; `out` and `out_bias` map pooled answers to languages."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: dict[int, np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray
    _pairs: dict = field(default_factory=dict, repr=False)

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        filters = {w: draw.normal(0, 0.3 / w**0.5, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS}
        out = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        return cls(languages, filters, {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}, out, np.zeros(len(languages), np.float32))

    def _answers(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Filter answers at every position: position x window x filter."""
        table, n = self.filters[width], WINDOW - width + 1
        total = table[0][codes[:n]]
        for i in range(1, width):
            total += table[i][codes[i : i + n]]
        return total

    def _pair_tables(self) -> dict:
        """Summed weights of two neighbouring bytes, which halve the look-ups of `predict`."""
        if not self._pairs:
            for w, table in self.filters.items():
                for i in range(0, w - 1, 2):
                    self._pairs[w, i] = (table[i][:, None] + table[i + 1][None]).reshape(CLASSES**2, FILTERS)
        return self._pairs

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages for each window."""
        tables = self._pair_tables()
        pairs = codes[:-1] * CLASSES + codes[1:]
        pooled = []
        for w in WIDTHS:
            n = WINDOW - w + 1
            total = np.take(tables[w, 0], pairs[:n], axis=0)
            for i in range(2, w - 1, 2):
                total += np.take(tables[w, i], pairs[i : i + n], axis=0)
            if w % 2:
                total += np.take(self.filters[w][w - 1], codes[w - 1 : w - 1 + n], axis=0)
            pooled.append(np.maximum(total.max(axis=0) + self.bias[w], 0))
        return _log_softmax(np.concatenate(pooled, axis=1) @ self.out + self.out_bias)

    def train(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 5, batch: int = 64, rate: float = 0.01, seed: int = 7) -> None:
        """Minimise cross-entropy with Adam. Only the strongest position of each filter in a
        window has a gradient."""
        draw = np.random.default_rng(seed)
        weights = [*self.filters.values(), *self.bias.values(), self.out, self.out_bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step, each = 0, np.arange(FILTERS)[None]
        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for low in range(0, len(order), batch):
                rows = order[low : low + batch]
                x, y = codes[:, rows], labels[rows]
                best, pooled = {}, []
                for w in WIDTHS:
                    answers = self._answers(x, w)
                    best[w] = answers.argmax(axis=0)
                    pooled.append(np.maximum(answers.max(axis=0) + self.bias[w], 0))
                hidden = np.concatenate(pooled, axis=1)
                error = np.exp(_log_softmax(hidden @ self.out + self.out_bias))
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.out.T) * (hidden > 0)
                filters, bias = [], []
                for k, w in enumerate(WIDTHS):
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    change = np.zeros_like(self.filters[w])
                    for i in range(w):
                        np.add.at(change[i], (x[best[w] + i, np.arange(len(y))[:, None]], each), part)
                    filters.append(change)
                    bias.append(part.sum(axis=0))
                step += 1
                for value, change, (first, second) in zip(weights, [*filters, *bias, hidden.T @ error, error.sum(axis=0)], moments):
                    first += 0.1 * (change - first)
                    second += 0.001 * (change**2 - second)
                    value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        self._pairs.clear()


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train_language_model(labelled: DataFrame, documents_each: int = 500) -> ByteNetwork | None:
    """A network for the languages in `labelled` (`doc_id`, `text`, `lang`; rows with a null
    are left out), or None without any.

    It learns from one window of each of `documents_each` documents of every language, taken
    at a place in the text that the document's id decides.
    """
    length = F.length("text")
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(length - WINDOW // 2, F.lit(1))) + 1
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    sample = (
        labelled.filter("lang is not null and length(text) > 0")
        .select("doc_id", "lang", F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("text"))
        .withColumn("_turn", turn)
        .filter(F.col("_turn") <= documents_each)
        .orderBy("lang", "_turn")
        .select("lang", "text")
        .toArrow()
    )
    if not len(sample):
        return None
    names = sample["lang"].to_pylist()
    languages = sorted(set(names))
    codes, labels = [], []
    for texts in text_slices(sample["text"]):
        found, owner = windows_of(texts)
        codes.append(found)
        labels.append(np.array([languages.index(names[texts.first + i]) for i in owner], np.int64))
    network = ByteNetwork.fresh(languages)
    network.train(np.concatenate(codes, axis=1), np.concatenate(labels))
    return network


def detect_language(documents: DataFrame, network: ByteNetwork | None, at_once: int = 64) -> DataFrame:
    """Predicted language of each document (`doc_id`, `text`; other columns are ignored).

    Returns `doc_id`, `lang_pred` and `score`, the mean probability of that language over the
    windows of the whole text. A text that is null or has no letter, and every text if there
    is no network, gets `und` and score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def has_letter(text: str | None) -> bool:
        return any(c.isalpha() for c in text or "")

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for texts in text_slices(batch.column(1)) if model else ():
                codes, owner = windows_of(texts)
                logs = [model.predict(codes[:, i : i + at_once]) for i in range(0, len(owner), at_once)]
                logs = np.concatenate(logs) if logs else np.zeros((0, len(model.languages)))
                filled = (codes > 0).sum(axis=0)
                first = np.searchsorted(owner, np.arange(len(texts) + 1))
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    if not filled[a:b].any() or not has_letter(batch.column(1)[texts.first + i].as_py()):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    share = filled[a:b] / filled[a:b].sum()
                    mean = share @ np.exp(logs[a:b])
                    names.append(model.languages[int(mean.argmax())])
                    scores.append(float(min(mean.max(), 1.0)))
            if not model:
                names, scores = [UNKNOWN] * len(batch), [0.0] * len(batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(detect, "doc_id long, lang_pred string, score double")
