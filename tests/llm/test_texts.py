"""Operators on single texts and conversations, on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millwatch.llm import byte_language, decontaminate, jobs, lattice_score, licenses, mixing, preferences

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall((text or "").encode().lower())


def test_benchmark_passages(spark):
    draw = random.Random(1)
    items = [" ".join(f"q{draw.randrange(60)}" for _ in range(n)) for n in (30, 12, 10, 9, 2)] + [None, "", "--", "É à"]
    texts = [None, "", "...", "x É, à y"]
    for _ in range(60):
        item = draw.choice(items[:5]).split(" ")
        start = draw.randrange(len(item))
        texts.append(" ".join([*(f"Q{draw.randrange(60)}" for _ in range(draw.randrange(20))), *item[start : start + 14], "tail;"]))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame([*enumerate(items), (100, items[0]), (None, items[1])], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(documents, benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, ids = plain_words(text), set(), set()
        for item_id, item in [*enumerate(items), (100, items[0])]:
            w = plain_words(item)
            for k in range(max(1, len(w) - 9)):
                window = w[k : k + 10]
                for at in range(len(words) - len(window) + 1):
                    if window and words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        ids.add(str(item_id))
        row = found[i]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(ids))
        assert sum(len(plain_words(text[s.start : s.end])) for s in row.spans) == len(hit)
    clean = decontaminate.without_contaminated(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.n_hit}


def test_benchmark_of_many_megabytes(spark):
    draw = random.Random(3)
    items = [(i, " ".join(f"{draw.getrandbits(40):x}" for _ in range(100_000))) for i in range(9)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sum(len(text) for _, text in items) > 8 << 20
    texts = ["x " + " ".join(text.split()[k : k + 12]) for _, text in items for k in (0, 50_045, 99_988)] + ["x " * 20]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_passages(documents, benchmark).orderBy("doc_id").collect()
    assert [(r.n_hit, r.item_ids) for r in found] == [(12, [str(i)]) for i in range(9) for _ in range(3)] + [(0, [])]


def test_passages_across_automata(spark, monkeypatch):
    words = [f"w{i}" for i in range(400)]
    rows = spark.createDataFrame([("1", " ".join(words))], "item_id string, text string")
    monkeypatch.setattr(decontaminate, "AUTOMATON_PIECES", 1)
    benchmark = decontaminate._cut(rows.toArrow(), 10)
    text = next(decontaminate.text_slices(decontaminate.pa.array(["a " + " ".join(words[20:380]) + " b"])))
    counts, found = decontaminate._search(text, benchmark, 10)
    assert (counts.tolist(), decontaminate._joined(found[0][0]), found[0][1]) == ([362], [(1, 361)], {"1"})


def test_overlapping_items_in_different_automata(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    rows = spark.createDataFrame([("1", " ".join(words)), ("2", " ".join(words[5:20]))], "item_id string, text string")
    monkeypatch.setattr(decontaminate, "AUTOMATON_PIECES", 1)
    text = next(decontaminate.text_slices(decontaminate.pa.array([" ".join(words)])))
    _, found = decontaminate._search(text, decontaminate._cut(rows.toArrow(), 10), 10)
    assert (decontaminate._joined(found[0][0]), found[0][1]) == ([(0, 40)], {"1", "2"})


def test_licences(spark):
    texts = [
        None, "", "Under the MIT License. Under the  mit-license!", "Apache License, Version 2.0 and CC BY-NC 4.0",
        "# SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND BSD-3-Clause */\nother", "SPDX-License-Identifier: AND", "GPL",
    ]
    found = [r[1:] for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert found[0] == found[1] == (0, 0, None, None, [], [], 0.0)
    assert found[2] == (8, 2, 0, 4, ["mit"], ["mit"], 0.9)
    assert found[3][1:] == (2, 0, 6, ["apache-2", "cc-by-nc"], ["apache-2", "cc-by-nc"], 0.1)
    assert found[4][4:] == ([], ["bsd", "gpl-3", "mit"], 0.9)
    assert found[5][5] == [] and found[6][5] == []


@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("mit or gpl-3.0 and cc-by-nc-4.0", ({"mit", "gpl-3", "cc-by-nc"}, 0.9)),
        ("(mit or gpl-3.0) and cc-by-nc-4.0", ({"mit", "gpl-3", "cc-by-nc"}, 0.1)),
        ("gpl-2.0 with classpath-exception-2.0 or mit", ({"gpl-2", "mit"}, 0.9)),
        ("see license file", None), ("mitre-1.0", None), ("mit or foo-1.0", ({"mit"}, 0.9)), ("gpl-2.0+ and zlib", ({"gpl-2", "zlib"}, 0.4)),
        ("(mit", None), ("or mit", None), ("mit and", None), ("", None),
    ],
)
def test_licence_expressions(text, want):
    assert licenses.parse_expression(text) == want


def test_preferences(spark):
    # Chat turns made up for the test.
    rows = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "good"), (1, "chosen", 2, "user", "ok"),
        (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "bad"), (1, "rejected", 1, "assistant", "bad"),
        (2, "chosen", 0, None, None), (3, "rejected", 5, "user", "a"), (4, "chosen", 0, "user", "x"), (4, "rejected", 0, "user", "x"),
        (4, "rejected", 1, "assistant", "more"), (None, "chosen", 0, "user", "x"), (5, None, 0, "user", "x"), (6, "chosen", None, "user", "x"),
    ]
    turns = spark.createDataFrame([(*r, "odd") for r in rows], "pair_id long, side string, turn long, role string, text string, prompt string")
    found = {r.pair_id: r for r in preferences.format_preferences(turns).collect()}
    assert set(found) == {1, 2, 3, 4}
    one = found[1]
    assert (one.n_common, one.prompt) == (1, "<|user|>\nhi<|end|>\n")
    assert [tuple(x) for x in one.chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True), ("<|user|>\n", False), ("ok<|end|>\n", False)]
    assert [tuple(x) for x in one.rejected] == [("<|assistant|>\n", False), ("bad<|end|>\n", True)]
    assert (found[2].n_common, found[2].rejected, len(found[2].chosen)) == (0, [], 2)
    assert (found[4].n_common, found[4].chosen, len(found[4].rejected)) == (1, [], 2)


def test_likelihood(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["the", "of", "Of", "cat", f"new{draw.randrange(99)}"]) for _ in range(30)) for _ in range(40)] + [None, "", "ÄÖ \x1c ä"]
    rows = [(i, t, draw.choice(["en", None]), i % 10 == 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean")
    found = {r.doc_id: r for r in lattice_score.score_texts(documents, vocabulary).collect()}
    counts = Counter()
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, *_ in rows}
    for i, _, _, held_out in rows:
        counts.update([] if held_out else tokens[i])
    total, different = counts.total(), len(counts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (different + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert found[i].base_score == pytest.approx(base)
        assert -math.inf < found[i].score < 0


def test_a_ninth_language_scores_like_the_others(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Made-up languages without common words; the last has the fewest texts.
    rows = [(100 * lang + i, " ".join(f"w{lang}x{(i + k) % 20}" for k in range(60)), f"l{lang}", i == 0) for lang in range(9) for i in range(12 - (lang == 8))]
    rows += [rows[0], (None, "rarely seen", "l0", True)]
    found = lattice_score.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean"), vocabulary).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(by_id) == len(rows) - 1 and by_id[0].n_tokens == 61 and by_id[None].n_tokens == 3
    # Texts of a small language have all frequencies at about a ninth, one digit a word less at most.
    assert by_id[800].score > by_id[800].base_score - 2
    assert by_id[800].score / 61 > by_id[0].score / 61 - 1


def test_lattice_sums_all_cuts():
    pieces = {b" a": 0.2, b"b": 0.1, b" ab": 0.3, b" ": 0.1, b"a": 0.3}
    lattice = lattice_score.SubwordLattice({p: math.log(x) for p, x in pieces.items()})
    # " ab", " a" + "b", and " " + "a" + "b"
    assert lattice.log_probability(b"ab") == pytest.approx(math.log(0.3 + 0.2 * 0.1 + 0.1 * 0.3 * 0.1))
    assert lattice.best_cut(b"ab") == [b" ab"]


def labelled_texts(seed: int, n: int) -> list[tuple[int, str, str]]:
    """Made-up texts in two languages of random syllables."""
    draw = random.Random(seed)
    parts = {"aa": ["the", "ing", "sh", "er"], "bb": ["ück", "sch", "ung", "ö"]}
    return [(i, " ".join("".join(draw.choices(parts[k], k=3)) for _ in range(draw.choice([3, 60, 400]))), k) for i in range(n) for k in [draw.choice(["aa", "bb"])]]


def test_language(spark):
    rows = labelled_texts(1, 300)
    labelled = spark.createDataFrame([*rows[:200], (900, None, "aa"), (901, "the", None)], "doc_id long, text string, lang string")
    network = byte_language.train_language_model(labelled)
    odd = [(1000, None), (1001, ""), (1002, "12 34 !?"), (1003, "“…”")]
    documents = spark.createDataFrame([*((i, t) for i, t, _ in rows[200:]), *odd], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in byte_language.detect_language(documents, network).collect()}
    assert sum(found[i][0] == k for i, _, k in rows[200:]) >= 97
    assert all(found[i] == ("und", 0.0) for i, _ in odd)
    assert byte_language.train_language_model(labelled.filter("false")) is None
    assert {r.lang_pred for r in byte_language.detect_language(documents, None).collect()} == {"und"}


def test_mixing(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice([f"w{i % 3}", "common"]) + str(draw.randrange(9)) for _ in range(50)), "x") for i in range(300)]
    documents = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x")], "doc_id long, text string, rate string")
    labels = spark.createDataFrame([(i, f"d{i % 3}") for i in range(0, 300, 2)] + [(1, "other"), (2000, "d0")], "doc_id long, domain string")
    targets = {"d0": 0.6, "d1": 0.3, "d2": 0.1}
    found = mixing.fit_rates(documents, labels, targets).toPandas()
    belongs = np.stack(found.domains)
    shares = (found.rate * found.n_tokens).to_numpy() @ belongs / found.n_tokens.sum()
    assert np.allclose(shares, [0.6, 0.3, 0.1], atol=0.01) and (found.rate >= 0).all() and len(found) == 302
    empty = mixing.fit_rates(documents.filter(F.col("doc_id") >= 900), labels, targets).collect()
    assert [r.rate for r in empty] == [1.0, 1.0]


def test_mixing_with_two_labels(spark):
    documents = spark.createDataFrame([(i, f"a few words {i}") for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, "a"), (1, "b")], "doc_id long, domain string")
    found = mixing.fit_rates(documents, labels, {"a": 0.5, "b": 0.5}).collect()
    assert [round(r.rate, 2) for r in found] == [1.0] * 6


def test_mixing_stage_replaces_a_column_named_rate(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = jobs.table(spark, data, "documents").withColumn("rate", F.lit("mine"))
    mixed = corpus_pipeline.mix_domains(spark, documents, data)
    assert mixed.columns == [*documents.columns[:-1], "rate", "copies"] and mixed.filter("rate < 0 or copies < 1").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_jobs_return_a_row_for_each_document(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    n = jobs.table(spark, data, "documents").count()
    for job in (jobs.document_licenses, jobs.document_languages, jobs.contaminated_documents, jobs.document_quality):
        assert job(spark, data).count() == n
