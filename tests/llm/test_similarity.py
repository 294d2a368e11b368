"""Near-duplicate operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from millwatch.llm import line_dedup, ngram_join, vector_join
from millwatch.llm.graph import components
from millwatch.llm.prefilter import likely_rows


def grouped(links, nodes):
    """Smallest node reachable from each."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def varied_texts(seed: int, n: int) -> list[str]:
    """Made-up texts: some fresh, some copies of earlier ones with a few words changed."""
    draw, texts = random.Random(seed), []
    for _ in range(n):
        if texts and draw.random() < 0.6:
            words = draw.choice(texts).split(" ")
            for _ in range(draw.randint(0, 4)):
                words[draw.randrange(len(words))] = f"w{draw.randint(0, 300)}"
        else:
            words = [f"w{draw.randint(0, 300)}" for _ in range(draw.choice([1, 3, 5, 40, 120, 200]))]
        texts.append(" ".join(words))
    return texts


def plain_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (7, 8), (5, 5), (30, 20), (20, 10), (10, 40)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = grouped(links, {x for link in links for x in link})
    assert {r.node: r.component for r in found} == {n: c for n, c in want.items() if n != 5}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_complete_groups_take_no_pass(spark, monkeypatch):
    """Nodes that are linked with the smallest of their group already are not linked anew."""
    links = spark.createDataFrame([(node, node % 3) for node in range(3, 40)], "a long, b long")
    kept, checkpoint = [], type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda table, *rest: kept.append(1) or checkpoint(table, *rest))
    assert {(r.node, r.component) for r in components(links).collect()} == {(node, node % 3) for node in range(40)}
    assert len(kept) == 1


def test_shingle_groups(spark):
    texts = [*varied_texts(1, 150), None, "", " \t\n", "Ünï cödé", "ünï cödé", "A b\x0bC", "a B c", "x " * 9000]
    rows = [(i, t, "kept aside", 0) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_similar(documents).collect()}
    sets = [plain_shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    label = grouped(links, range(len(texts)))
    assert len(links) > 20
    assert found == {i: (len(sets[i]), label[i]) for i in range(len(texts))}


def test_far_copies_do_not_meet_their_whole_group(spark, monkeypatch):
    """Most copies are just too far from each other, and many from all leaders of their min-hashes."""
    draw, copies = random.Random(7), []
    for i in range(300):
        words = [f"w{at}" for at in range(400)]
        for at in draw.sample(range(400), 5):
            words[at] = f"x{i}-{at}"
        copies.append((i, " ".join(words)))
    compared, links = [], ngram_join._links
    monkeypatch.setattr(ngram_join, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    found = ngram_join.group_similar(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(compared) < 40 * len(copies)


def test_shingle_groups_of_many_near_copies(spark):
    """One group holds half of all texts; its members differ from each other."""
    draw = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for _ in range(120):
        words = list(base)
        words[draw.randrange(100)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"y{draw.randrange(10**6)}" for _ in range(60)) for _ in range(120)]
    found = ngram_join.group_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in found) == [0] * 120 + list(range(120, 240))


@pytest.mark.parametrize("step", [1, 7, 10**6])
def test_only_shingles_that_may_be_the_first_common_one_are_kept(step):
    """Made-up sets of numbers, the rarest first, some of them copies of others with a few members changed."""
    draw, sets = random.Random(11), []
    for _ in range(150):
        new = set(draw.choice(sets)) if sets and draw.random() < 0.7 else set(draw.sample(range(400), draw.choice([1, 2, 9, 40, 60])))
        sets.append((new - set(draw.sample(sorted(new), min(len(new) - 1, draw.randint(0, 3))))) | set(draw.sample(range(400), draw.randint(0, 3))))
    rows = []
    for key, members in enumerate(sets):
        n = len(members)
        first = sorted(members)[: n - -(-80 * n // 100) + 1]
        rows += [(shingle, n, key, 180 * place <= 20 * n) for place, shingle in enumerate(first)] * draw.choice([1, 2])
    rows.sort()
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i : i + step])], ["shingle", "n", "key", "early"]) for i in range(0, len(rows), step)]
    found = [r for b in ngram_join._first_shared(80)(iter(batches)) for r in zip(*(c.to_pylist() for c in b.columns))]
    similar = [(a, b) for a in range(150) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(similar) > 50 and all({(min(sets[a] & sets[b]), a), (min(sets[a] & sets[b]), b)} <= set(found) for a, b in similar)
    at = {shingle: {r[2] for r in rows if r[0] == shingle} for shingle, *_ in rows}
    shared = {(shingle, key) for shingle, keys in at.items() if len(keys) > 1 for key in keys}
    assert set(found) < shared and len(found) == len(set(found)) < 0.8 * len(shared)


def test_bitmaps_never_understate_the_overlap():
    draw = np.random.default_rng(2)
    for n in (1, 60, 64, 65, 700):
        a = np.unique(draw.integers(0, 2**63, n).astype(np.uint64))
        b = np.unique(np.r_[a[: n // 2], draw.integers(0, 2**63, 2 * n).astype(np.uint64)])
        assert ngram_join.most_shared(ngram_join.bitmap(a), ngram_join.bitmap(b), len(a), len(b)) >= len(np.intersect1d(a, b))


def edited(draw: random.Random, line: bytes, times: int) -> bytes:
    line = bytearray(line)
    for _ in range(times):
        at, what = draw.randint(0, len(line)), draw.random()
        if what < 0.4 or not line:
            line.insert(at, draw.choice(b"abc"))
        elif what < 0.7:
            del line[min(at, len(line) - 1)]
        else:
            line[min(at, len(line) - 1)] = draw.choice(b"abc")
    return bytes(line)


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_distance(edits):
    draw = random.Random(edits)
    a = [bytes(draw.choices(b"abc", k=draw.choice([0, 1, 4, 30, 90]))) for _ in range(600)]
    b = [edited(draw, x, draw.randint(0, edits + 2)) for x in a]
    want = [line_dedup._plain_distance(x, y) <= edits for x, y in zip(a, b)]
    assert line_dedup.edit_distance_within(a, b, edits).tolist() == want


def test_repeated_lines(spark):
    draw, lines = random.Random(5), []
    for _ in range(220):
        fresh = bytes(draw.choices(b"abc ", k=draw.choice([10, 13, 24, 35, 40, 60, 80])))
        lines.append(edited(draw, draw.choice(lines), draw.randint(0, 3)) if lines and draw.random() < 0.5 else fresh)
    texts = ["\n".join(x.decode() for x in lines[i : i + 4]) for i in range(0, 220, 4)] + [None, "", "\n\n", "ß" * 30 + "\n" + "ß" * 29 + "s"]
    documents = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, number int")
    found = {r.doc_id: (r.n_lines, r.repeated) for r in line_dedup.find_repeated_lines(documents).collect()}

    places = [(d, i, x.encode()) for d, t in enumerate(texts) for i, x in enumerate((t or "").split("\n")) if x]
    kinds = sorted({x for *_, x in places})
    near = [(x, y, min(2, len(x) // 12, len(y) // 12)) for i, x in enumerate(kinds) for y in kinds[:i] if abs(len(x) - len(y)) <= 2]
    links = [(x, y) for x, y, edits in near if edits and line_dedup._plain_distance(x, y) <= edits]
    label, seen, drop = grouped(links, kinds), set(), {d: [] for d in range(len(texts))}
    for d, i, x in places:
        if label[x] in seen:
            drop[d].append(i)
        seen.add(label[x])
    assert len(links) > 10 and any(len(x) < 36 for x, _ in links)
    assert found == {d: (sum(p[0] == d for p in places), drop[d]) for d in drop}

    left = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents).collect()}
    for d, text in enumerate(texts):
        kept = [x for i, x in enumerate((text or "").split("\n")) if i not in drop[d]]
        if drop[d] and not any(kept):
            assert d not in left
        else:
            assert left[d].text == (text if not drop[d] else "\n".join(kept)) and left[d].number == 7


def test_many_near_copies_of_a_line_cost_few_pairs(spark, monkeypatch):
    draw, compared = random.Random(8), []
    base = bytes(draw.choices(b"abcdefgh ", k=70))
    lines = [base] * 3 + [edited(draw, base, draw.randint(1, 2)) for _ in range(400)]
    documents = spark.createDataFrame([(i, x.decode()) for i, x in enumerate(lines)], "doc_id long, text string")
    verified = line_dedup._verified
    monkeypatch.setattr(line_dedup, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    assert sorted(r.n_repeated for r in line_dedup.find_repeated_lines(documents).collect()) == [0] + [1] * 402
    assert sum(compared) < 20 * len(lines)


def test_pipeline_keeps_a_shared_passage_once(spark):
    shared = "this passage stands in two documents that differ otherwise"
    own = ["the first document goes on about rivers and their fish", "while the second one tells of mountains, snow and sledges"]
    documents = spark.createDataFrame([(i, f"{text}\n{shared}") for i, text in enumerate(own)], "doc_id long, text string")
    left = dict(map(tuple, dict(corpus_pipeline.STAGES)["line dedup"](spark, documents, "").collect()))
    assert left == {0: f"{own[0]}\n{shared}", 1: own[1]}


def test_short_lines_go_only_with_their_passage(spark):
    passage = "Contact\nwrite to the office by the old harbour, or call before noon"
    texts = [f"Summary\n{'all about rivers ' * 4}\n{passage}", f"Summary\n{'all about snow ' * 4}\n{passage}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = dict(map(tuple, line_dedup.without_repeated_lines(documents, min_alone=40).collect()))
    assert left == {0: texts[0], 1: texts[1].removesuffix("\n" + passage)}


def test_repeated_document_rows_count_once(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, text), (2, text + " more"), (3, None), (3, None), (None, text)]
    found = ngram_join.group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.n_shingles) for r in found) == [(1, 1, 36), (2, 1, 37), (3, 3, 0)]


def test_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(30, 16))
    vectors = (base[draw.integers(0, 30, 300)] + draw.normal(scale=0.22, size=(300, 16))).astype(np.float32).tolist()
    vectors += [vectors[0]] * 40
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, vectors[0][:8]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)] + [(3, vectors[3], 1)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_join.link_vectors(embeddings, block_rows=100).collect()}
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    label = grouped(list(zip(*np.nonzero(close))), range(len(vectors)))
    want = {i: (int(close[i].sum()), int(label[i])) for i in range(len(vectors))}
    assert found == want | {i: (0, i) for i in range(len(vectors), len(vectors) + len(odd))}
    assert close.sum() > 100


def test_a_tile_of_near_copies_takes_bounded_memory():
    draw = np.random.default_rng(6)
    unit = draw.normal(size=64) + draw.normal(scale=0.01, size=(4096, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    tracemalloc.start()
    found = sum(len(i) for i, _ in vector_join.close_pairs(unit, unit, 0.95))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 4096**2 and peak < 150e6


def test_prefilter_keeps_all_wanted_rows(spark):
    table = spark.range(20000).selectExpr("id", "cast(id as string) as word")
    wanted = spark.createDataFrame([(i,) for i in range(0, 20000, 40)] * 2, "id long")
    found = [r.id for r in likely_rows(table, wanted, "id").collect()]
    assert len(found) == len(set(found)) < 600 and set(found) >= set(range(0, 20000, 40))
    assert likely_rows(table, wanted.limit(0), "id").count() == 0
