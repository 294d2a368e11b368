"""Probability of whole texts under a lattice of subwords and words.

An existing subword vocabulary gives every string a probability: the sum over all ways to cut
it into pieces, found by a forward recursion in log space. Words counted in the training
documents are further pieces of that lattice, weighted by their counts, so that known words
take their observed frequency and new ones are spelt out. A text may be in any of the
languages seen in training; the commonest words have a frequency for each, and the text's
probability is the sum over languages.

Only the commonest words, a fixed number, travel to the tasks. All others are joined with
their counts by a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.tables import stored

COMMON_WORDS = 1 << 16
#: Languages with frequencies of their own. A text in any other one follows those of all text.
LANGUAGES = 8
#: Least probability that a text follows the frequencies of all training text, not of one of them.
ANY_LANGUAGE = 0.05
#: Weight of a language's own frequencies against those of all training text.
OWN_WEIGHT = 0.95
#: How many pieces the vocabulary's own scores count for beside those of the training words.
PRIOR_PIECES = 1000
_FLUSH_WORDS = 500_000


class SubwordLattice:
    """Pieces of a vocabulary as bytes, with natural log-probabilities. A piece that begins a
    word begins with a space; every single byte is a piece."""

    def __init__(self, pieces: dict[bytes, float]):
        self.pieces = pieces
        self._table: dict[bytes, float | None] = {}
        for piece in pieces:
            for end in range(1, len(piece)):
                self._table.setdefault(piece[:end], None)
        self._table.update(pieces)

    @classmethod
    def load(cls, model_file: str) -> SubwordLattice:
        """Read a SentencePiece model. Its scores order the pieces; piece of rank r has a weight
        of 1 / (r + 2.7), as word frequencies fall with rank."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = {}
        for i in range(model.get_piece_size()):
            text = model.id_to_piece(i).replace("▁", " ")
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or " " in text[1:]):
                scores[text.encode()] = model.get_score(i)
        ranked = sorted(scores, key=lambda p: -scores[p]) + [bytes([b]) for b in range(256) if bytes([b]) not in scores]
        weights = 1 / (np.arange(len(ranked)) + 2.7)
        return cls(dict(zip(ranked, np.log(weights / weights.sum()).tolist())))

    def adjusted(self, counts: dict[bytes, int]) -> SubwordLattice:
        """The same pieces, weighted by counts on top of PRIOR_PIECES dealt out by the old weights."""
        total = sum(counts.values()) + PRIOR_PIECES
        return SubwordLattice({p: math.log((counts.get(p, 0) + PRIOR_PIECES * math.exp(x)) / total) for p, x in self.pieces.items()})

    def best_cut(self, word: bytes) -> list[bytes]:
        """The pieces of the likeliest way to cut the word, last first."""
        text = b" " + word
        best, came_from = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                piece = self._table.get(text[start:end], False)
                if piece is False:
                    break
                if piece is not None and best[start] + piece > best[end]:
                    best[end], came_from[end] = best[start] + piece, start
        cut, end = [], len(text)
        while end:
            cut.append(text[came_from[end] : end])
            end = came_from[end]
        return cut

    def log_probability(self, word: bytes) -> float:
        """Natural logarithm of the summed probability of all ways to cut the word into pieces."""
        text = b" " + word
        reached: list[list[float]] = [[] for _ in range(len(text) + 1)]
        reached[0].append(0.0)
        total = 0.0
        for start in range(len(text) + 1):
            terms = reached[start]
            if not terms:
                total = -math.inf
                continue
            total = max(terms)
            if len(terms) > 1:
                total += math.log(sum([math.exp(x - total) for x in terms]))
            end = start + 1
            while end <= len(text):
                piece = self._table.get(text[start:end], False)
                if piece is False:
                    break
                if piece is not None:
                    reached[end].append(total + piece)
                end += 1
            reached[start] = []
        return total


def text_tokens(text: str | None) -> Counter:
    """Counts of the text's words between white space, A-Z as a-z, and of its end, an empty word."""
    counts = Counter((text or "").encode("utf-8", "replace").lower().split())
    counts[b""] = 1
    return counts


def _count_words(documents: DataFrame) -> DataFrame:
    """Training occurrences of every word of all documents by language (`language`, `word`, `n`)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
            found.clear()
            columns = list(zip(*rows)) or [[]] * 3
            kinds = (pa.string(), pa.binary(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["language", "word", "n"])

        found: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang, held_out in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = text_tokens(text.as_py())
                if held_out:
                    words = dict.fromkeys(words, 0)
                found[lang].update(words)
                if sum(map(len, found.values())) > _FLUSH_WORDS:
                    yield flush()
        yield flush()

    rows = documents.select("text", F.coalesce("lang", F.lit("")).alias("language"), "held_out")
    return rows.mapInArrow(count, "language string, word binary, n long").groupBy("language", "word").agg(F.sum("n").alias("n"))


def score_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """Log10-probability of each whole text, and that of a plain word-count model beside it.

    `documents` needs `doc_id`, `text`, `lang` and `held_out`, true for those not to learn
    from; other columns are ignored. Tokens are the text's words and one end. Returns
    `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (word counts plus 0.1 each) and `score`. A null text is empty and scores its
    end. Without training documents every text is spelt out from the vocabulary. Repeated rows
    count once in the result, but each time in training.
    """
    spark = documents.sparkSession
    vocabulary = SubwordLattice.load(model_file)
    first_weights = spark.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                found.update(first_weights.value.best_cut(word))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["piece", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [lattice.value.log_probability(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.float64())], ["word", "n", "spelt"])

    counts = stored(_count_words(documents), "language-words")
    by_word = counts.groupBy("word").agg(F.sum("n").alias("n"))
    pieces = by_word.filter("n = 1").select("word").mapInArrow(cut, "piece binary, n long").groupBy("piece").agg(F.sum("n")).collect()
    lattice = spark.sparkContext.broadcast(vocabulary.adjusted({bytes(p): n for p, n in pieces}))
    words = stored(by_word.mapInArrow(spell, "word binary, n long, spelt double"), "words")
    total, different, once = (x or 0 for x in words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first())
    # As much weight goes to spelling as there are words seen once: the usual estimate of how many are new.
    new = max(once, 1)
    size = total + 0.1 * (different + 1)

    top = words.filter("n > 0").orderBy(F.desc("n"), "word").limit(COMMON_WORDS)
    common = top.toArrow()
    ids = {w: i for i, w in enumerate(common["word"].to_pylist())}
    n = common["n"].to_numpy().astype(float)
    of_all = (n + new * np.exp(common["spelt"].to_numpy())) / (total + new)
    sizes = counts.groupBy("language").agg(F.sum("n").alias("size")).filter("size > 0").orderBy(F.desc("size"), "language").limit(LANGUAGES).collect()
    own = np.zeros((len(ids) + 1, max(len(sizes), 1)))
    names = [r["language"] for r in sizes]
    for row in counts.filter(F.col("language").isin(names) & (F.col("n") > 0)).join(F.broadcast(top.select("word")), "word", "left_semi").toLocalIterator():
        own[ids[bytes(row["word"])], names.index(row["language"])] = row["n"]
    own /= np.array([r["size"] for r in sizes] or [1.0])
    # The last row is for words that aren't common: how much likelier they are in a language than in all text.
    own[-1] = (1 - own[:-1].sum(axis=0)) / max(1 - of_all.sum(), 1e-12)
    by_language = np.log10(np.maximum(OWN_WEIGHT * own + (1 - OWN_WEIGHT) * np.append(of_all, 1)[:, None], 1e-300))
    by_language = np.column_stack([by_language, np.log10(np.maximum(np.append(of_all, 1), 1e-300))])
    named = sum(r["size"] for r in sizes)
    other = max(ANY_LANGUAGE, 1 - named / max(total, 1))
    share = np.log10(np.maximum([*([(1 - other) * r["size"] / named for r in sizes] or [1 - other]), other], 1e-300))
    shared = spark.sparkContext.broadcast((ids, by_language, np.log10((n + 0.1) / size), share))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, by_language, base, share = shared.value
        rare = len(ids)
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch = whole.slice(low, 500)
                texts, keys, repeats, owner = [], [], [], []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    tokens = text_tokens(text.as_py())
                    at = np.fromiter((ids.get(w, rare) for w in tokens), np.int64, len(tokens))
                    times = np.fromiter(tokens.values(), np.int64, len(tokens))
                    is_rare = at == rare
                    logs = share + times @ by_language[at]
                    best = logs.max()
                    score = best + math.log10((10 ** (logs - best)).sum())
                    known = ~is_rare
                    texts.append((doc, None, 0, int(times.sum()), int(times[known].sum()), float(times[known] @ base[at[known]]), score))
                    if is_rare.any():
                        rest = [w for w, r in zip(tokens, is_rare.tolist()) if r]
                        keys += rest
                        repeats.append(times[is_rare])
                        owner += [doc] * len(rest)
                columns = list(zip(*texts))
                m = len(keys)
                zero = np.zeros(m, np.int64)
                tail = [owner, keys, np.concatenate(repeats) if m else zero, zero, zero, zero.astype(float), zero.astype(float)]
                kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
                for part in (columns, tail):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(part, kinds)], names_out)

    names_out = ["doc_id", "word", "times", "n_tokens", "n_known", "base_score", "score"]
    parts = documents.select("doc_id", "text").mapInArrow(
        read, "doc_id long, word binary, times long, n_tokens long, n_known long, base_score double, score double"
    )
    # A text's own row has no word; a hash of its id spreads these rows, and 0 times adds nothing.
    parts = parts.withColumn("key", F.xxhash64(F.coalesce("word", F.col("doc_id").cast("string").cast("binary")))).drop("word")
    likely = F.log10((F.col("n") + new * F.exp("spelt")) / (total + new))
    table = words.select(
        F.xxhash64("word").alias("key"), (F.col("n") > 0).cast("long").alias("known"), F.log10((F.col("n") + 0.1) / size).alias("base"), likely.alias("log")
    )
    # A repeated row brings all its parts again, so the sums are shared out among the repeats.
    own_rows = F.count_if(F.col("times") == 0)
    scored = (
        parts.join(table, "key", "left")
        .groupBy("doc_id")
        .agg(
            own_rows.alias("repeats"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.coalesce(F.col("times") * F.col("known"), F.lit(0))).alias("n_known"),
            F.sum(F.col("base_score") + F.coalesce(F.col("times") * F.col("base"), F.lit(0.0))).alias("base_score"),
            F.sum(F.col("score") + F.coalesce(F.col("times") * F.col("log"), F.lit(0.0))).alias("score"),
        )
    )
    once_each = {c: (F.col(c) / F.col("repeats")).cast("long") for c in ("n_tokens", "n_known")} | {c: F.col(c) / F.col("repeats") for c in ("base_score", "score")}
    return scored.withColumns(once_each).drop("repeats").withColumn("train_tokens", F.lit(total).cast("long"))
