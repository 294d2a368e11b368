"""Vector search, whitening and ranked text search against brute force, on small made-up rows
with odd ones among them."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from millwatch.llm import lexical_search, vector_graph, whitening
from millwatch.llm.tables import stored

VECTORS = "vec_id long, embedding array<double>, rank string, node int, score string"


def vector_rows(vectors, first_id=0):
    return [(first_id + i, None if v is None else [None if x is None else float(x) for x in v], "kept aside", 0, None) for i, v in enumerate(vectors)]


def brute_neighbours(rows, query_id, count):
    """Ids and cosines of the closest vectors of the query's length."""
    usable = {r[0]: np.array(r[1], float) / np.abs(r[1]).max() for r in rows if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])}
    if query_id not in usable:
        return []
    q = usable[query_id]
    scored = [(-round(float(v @ q / np.linalg.norm(v) / np.linalg.norm(q)), 12), i) for i, v in usable.items() if i != query_id and len(v) == len(q)]
    return [(i, -s) for s, i in sorted(scored)[:count]]


def test_search_finds_the_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = list(draw.normal(size=(900, 12)))
    vectors += [vectors[0]] * 40 + list(vectors[1] + draw.normal(size=(300, 12)) * 0.01)
    odd = [None, [], [0.0] * 12, [None] * 12, [math.nan] * 12, [math.inf] * 12, [1.0, 2.0], [2.0, 1.0], [1e300] * 12, [1e-300] * 12]
    rows = vector_rows([*vectors, *odd])
    rows += [rows[5], rows[5], (None, rows[5][1], None, 1, None)]
    table = spark.createDataFrame(rows, VECTORS)
    index = stored(vector_graph.index_vectors(table, shard_rows=300), "vector-index")
    queries = {i for i in range(0, len(vectors), 7)} | set(range(len(vectors), len(vectors) + len(odd)))
    found = {}
    for r in vector_graph.search_index(index, table.filter(table.vec_id.isin(list(queries))), block_rows=50).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = total = 0
    for query in queries:
        want = brute_neighbours(rows, query, 5)
        got = sorted(found.get(query, []))
        assert [r for r, _, _ in got] == list(range(1, len(got) + 1))
        assert len(got) == len(want)
        hits += len({i for _, i, _ in got} & {i for i, _ in want})
        total += len(want)
        for _, i, score in got:
            a, b = (np.array(rows[x][1]) / np.abs(rows[x][1]).max() for x in (i, query))
            assert score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
    assert hits >= 0.98 * total
    # Forty equal vectors: the smallest ids come first, and a copy never finds itself.
    assert [i for _, i, _ in sorted(found[0])] == [900, 901, 902, 903, 904]
    assert [i for _, i, _ in sorted(found[903])] == [0, 900, 901, 902, 904]


def test_search_of_tiny_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    one = spark.createDataFrame(vector_rows([[1.0, 2.0]]), VECTORS)
    assert vector_graph.search_index(stored(vector_graph.index_vectors(none), "vector-index"), one).count() == 0
    index = stored(vector_graph.index_vectors(one), "vector-index")
    assert vector_graph.search_index(index, none).count() == 0
    assert vector_graph.search_index(index, one).count() == 0


@pytest.mark.parametrize("values", [np.linspace(9, 1, 30), np.r_[10, 5 + 1e-6 * np.arange(4)[::-1], np.linspace(2, 1, 9)], 10.0 ** np.arange(5, -6, -1.0), np.r_[3.0, 2, 2, 2, 0, 0]])
def test_refined_eigenvectors(values):
    draw = np.random.default_rng(5)
    turn, _ = np.linalg.qr(draw.normal(size=(len(values), len(values))))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    rough = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1]
    value, vectors = whitening.refine_eigenvectors(matrix, rough)
    assert np.abs(matrix @ vectors - vectors * value).max() < 1e-14 * values[0] * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.allclose(value, values, rtol=0, atol=1e-13 * values[0])
    apart = np.flatnonzero(np.r_[True, -np.diff(values) > 1e-7 * values[0]] & np.r_[-np.diff(values) > 1e-7 * values[0], True])
    assert np.abs(np.abs((vectors * turn).sum(axis=0)[apart]) - 1).max(initial=0) < 1e-9


def test_whitening_against_numpy(spark):
    draw = np.random.default_rng(8)
    good = draw.normal(size=(400, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + 2
    good[7] = good[8]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf, 1, 1, 1, 1, 1], [1.0, 2.0], [1e300] * 6]
    rows = vector_rows([*good, *odd])
    rows += [rows[3], (None, list(map(float, good[9])), None, 1, None)]
    table = spark.createDataFrame(rows, VECTORS)
    fitted = whitening.fit_whitening(table, components=4)
    whole = np.floor(np.r_[good, good[3:4], good[9:10]] * 1024) + 100_000
    value, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - whole.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    found = whitening.whiten(table, fitted).collect()
    assert fitted.count == len(found) == 402
    assert sorted(r.vec_id for r in found if r.vec_id is not None) == sorted([*range(400), 3])
    by_id = {r.vec_id: r for r in found}
    got = np.array([by_id[i].whitened for i in range(400)])
    assert np.abs(got * np.sign((got * want[:400]).sum(axis=0)) - want[:400]).max() < 1e-9
    exact = whole.astype(int).astype(object)
    for i in (0, 7, 399):
        assert by_id[i].deviation == ((exact[i] * 402 - exact.sum(axis=0)) ** 2).sum()
    assert np.allclose(fitted.explained, value[::-1][:4] / value.sum())
    assert 0 < fitted.identity_error < 1e-9


def test_whitening_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        table = spark.createDataFrame(vector_rows(vectors), VECTORS)
        assert whitening.whiten(table, whitening.fit_whitening(table)).count() == 0
    flat = spark.createDataFrame(vector_rows([[1.0, 5.0], [2.0, 5.0], [4.0, 5.0]]), VECTORS)
    assert {len(r.whitened) for r in whitening.whiten(flat, whitening.fit_whitening(flat)).collect()} == {1}


def test_deviations_beyond_64_bits_are_null():
    values = np.array([[1 << 40, 5], [3, 5]])
    away, squares = whitening.centred(values, 2, values.sum(axis=0))
    assert squares.to_pylist() == [None, None] and away[0, 0] == ((1 << 40) - 3) / 2


WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def plain_words(text):
    return [w.lower() for w in WORD.findall((text or "").encode())]


def plain_ranking(documents, items, most):
    counts = [(i, Counter(plain_words(t))) for i, t in documents if i is not None]
    filled = [(i, c, c.total()) for i, c in counts if c]
    total, holders = sum(n for _, _, n in filled), Counter(w for _, c, _ in filled for w in c)
    words_of = {}
    for item, text in items:
        words_of.setdefault(item, set()).update(plain_words(text))
    ranking = {}
    for item, words in words_of.items():
        scores = []
        for i, c, n in filled:
            length = 50 + 50 * n * len(filled) // total
            weigh = lambda w: math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holders[w] + 1)))
            score = sum(weigh(w) * (10**9 * c[w] // (1000 * c[w] + 20 * length)) for w in words if w in c)
            scores += [(-score, i)] if score > 0 else []
        ranking[item] = [(i, -s) for s, i in sorted(scores)[:most]]
    return ranking


@pytest.mark.parametrize("items_at_once", [2000, 5])
def test_ranked_search_against_plain_scores(spark, items_at_once):
    draw = np.random.default_rng(2)
    word = lambda: f"W{int(draw.zipf(1.3)) % 500}"
    texts = [" ".join(word() for _ in range(draw.choice([1, 5, 40, 300]))) for _ in range(1500)]
    texts += [texts[4]] * 60 + [None, "", " .,;\n", "Größe w1 W1,w1", "größe", "x" * 70_000, "w3 " * 50_000]
    documents = [*enumerate(texts), (4, texts[4]), (None, texts[4])]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(20)]
    items += [(3, "w7 unseen"), (3, "w7 unseen"), (None, "w9"), (30, None), (31, "unseen"), (32, "Größe!"), (33, texts[4])]
    found = {}
    result = lexical_search.search_documents(
        spark.createDataFrame([(i, t, "kept aside") for i, t in documents], "doc_id long, text string, item_id string"),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"),
        most=15,
        items_at_once=items_at_once,
    )
    for r in result.collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    want = plain_ranking(documents, items, 15)
    assert {i: [(d, s) for _, d, s in sorted(rows)] for i, rows in found.items()} == {i: rows for i, rows in want.items() if rows}
    assert all([r for r, _, _ in sorted(rows)] == list(range(1, len(rows) + 1)) for rows in found.values())


def test_ranked_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_documents(documents.limit(0), items).count() == 0
    assert lexical_search.search_documents(documents, items.limit(0)).count() == 0
