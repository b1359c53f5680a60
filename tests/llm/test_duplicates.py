"""Exact and near duplicates, and near embeddings, against brute force on small invented rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from edittally.llm import minhash
from edittally.llm.embeddings import near_embeddings
from edittally.llm.hnsw import Graph
from edittally.llm.minhash import drop_near_duplicates, near_duplicates
from edittally.llm.recipes import exact_duplicates

# "kept" and "component_id" clash with columns of the results on purpose.
DOCS = "doc_id long, text string, kept string, component_id long"


def groups(ids: list[int], linked) -> dict[int, int]:
    """The smallest id that each one reaches over links."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[a] < root[b] and linked(a, b):
                    root[b], changed = root[a], True
    return root


def test_exact_duplicates(spark):
    long = " ".join(str(i * i) for i in range(40_000))  # many chunks
    texts = [(1, long), (2, long), (3, long + "x"), (4, "a"), (5, None), (6, ""), (7, "a"), (7, "a"), (None, "a"), (8, "x" * 200_000)]
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in texts], DOCS)
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        same = [i for i, t in texts if hashlib.sha256((t or "").encode()).hexdigest() == row.text_sha256]
        assert row.doc_id in same and row.group_size == len(same)
        assert row.keep_id == max(i for i in same if i is not None)
    assert sorted(r.doc_id for r in rows if r.kept) == [2, 3, 6, 7, 8]
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(spark, words):
    rng = random.Random(words)
    texts = {}
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(50)) for _ in range(120)]
        for edits in [0, 0, 1, 2, 3, 8, 40]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(120)] = f"new{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(copy).upper() if edits == 1 else "\n".join(copy)
    texts |= {900: None, 901: "", 902: " \t", 903: "One", 904: "one", 905: "one two", 906: "two one"}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    want = groups(list(texts), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = near_duplicates(spark.createDataFrame([(i, t, "k", 0) for i, t in texts.items()], DOCS), words).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_compare_leftovers_of_large_groups(spark):
    # Copies of one text with up to 30 changes each: many lie within 80 % of few others.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(60):
        copy = list(base)
        for at in rng.sample(range(200), i // 2):
            copy[at] = f"n{i}x{at}"
        texts[i] = " ".join(copy)
    sets = {i: {tuple(t.split()[k : k + 2]) for k in range(199)} for i, t in texts.items()}
    want = groups(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = near_duplicates(spark.createDataFrame([(i, t, "", 0) for i, t in texts.items()], DOCS), 2).collect()
    assert {r.doc_id: r.component_id for r in rows} == want


def test_near_duplicates_compare_few_pairs_of_a_large_group(spark, monkeypatch):
    # Made-up copies of one text with ten changes each; any two share most of their words.
    rng = random.Random(4)
    texts = []
    for i in range(300):
        copy = [f"w{k}" for k in range(300)]
        for at in rng.sample(range(300), 10):
            copy[at] = f"n{i}x{at}"
        texts.append(" ".join(copy))
    confirmed, compared = minhash._confirmed, []

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    rows = near_duplicates(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS), 1).collect()
    assert {r.component_id for r in rows} == {0}
    assert sum(compared) <= 2 * len(texts)


def test_near_duplicates_find_pairs_at_the_threshold(spark):
    # 4,000 pairs of 90 words, each with 80 words in common: a similarity of 0.8.
    texts = []
    for pair in range(4000):
        for side in "ab":
            texts.append(" ".join([f"{pair}w{i}" for i in range(80)] + [f"{pair}{side}{i}" for i in range(10)]))
    rows = near_duplicates(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS), 1).collect()
    # Tables are drawn by hashing; about one pair in a million shares none.
    assert all(r.component_id == r.doc_id // 2 * 2 for r in rows)


def test_near_duplicates_by_row(spark):
    # Made-up texts: two of each pair share nine tenths of their words.
    words = [[f"{k}w{i}" for i in range(200)] for k in range(4)]
    a, b, c, d = (" ".join(w) for w in words)
    near = [" ".join([*w[:-10], *"abcdefghij"]) for w in words]
    rows = [(None, a), (None, near[0]), (3, b), (7, near[1]), (7, c), (8, near[2]), (8, near[2]), (9, d), (None, near[3]), (10, None), (11, "")]
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in rows], DOCS)
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs, 1).collect()}
    assert found == {(None, None, True), (3, 3, True), (7, 3, False), (7, 7, True), (8, 7, False), (9, 9, True), (None, 9, False), (10, 10, True), (11, 11, True)}
    kept = sorted((r.doc_id or 0, r.text or "") for r in drop_near_duplicates(docs, 1).collect())
    assert kept[1:] == sorted([(3, b), (7, c), (9, d), (10, ""), (11, "")]) and kept[0] in [(0, a), (0, near[0])]
    assert drop_near_duplicates(docs, 1).columns == docs.columns


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_near_embeddings(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base + rng.normal(size=base.shape) * 0.07 * k for k in range(6)])
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(vectors)]
    odd = [(500, None, 0, ""), (501, [0.0] * 16, 0, ""), (502, [float("nan")] + [1.0] * 15, 0, ""), (503, [None] + [1.0] * 15, 0, ""), (504, rows[0][1], None, ""), (505, [], 0, "")]
    copy = (600, rows[0][1], 0, "")  # identical to vector 0
    df = spark.createDataFrame(rows + odd + [copy], "vec_id long, embedding array<double>, label int, n_links string")
    sound = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label, _ in [*rows, copy]}

    def linked(a, b):
        return a != b and a in sound and b in sound and sound[a][1] == sound[b][1] and float(sound[a][0] @ sound[b][0]) >= 0.98

    ids = [r[0] for r in [*rows, *odd, copy]]
    for shard_rows in (8192, 20):
        got = {r.vec_id: r for r in near_embeddings(df, shard_rows=shard_rows).collect()}
        assert {i: r.component_id for i, r in got.items()} == groups(ids, linked)
        assert {i: r.n_links for i, r in got.items()} == {i: sum(linked(i, j) for j in ids) for i in ids}
    assert near_embeddings(df.limit(0)).count() == 0


def test_near_embeddings_of_many_shards(spark):
    # Made-up vectors: a third in one dense group, pairs among the others; graphs of several layers.
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 24))
    vectors[:1000] = vectors[0] + rng.normal(size=(1000, 24)) * 0.1
    vectors[2000:] = vectors[1000:2000] + rng.normal(size=(1000, 24)) * 0.12
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    rows = near_embeddings(df, shard_rows=1000).collect()
    links = np.zeros(3000, int)
    links[[r.vec_id for r in rows]] = [r.n_links for r in rows]
    assert (links <= want).all() and links.sum() >= 0.999 * want.sum()
    assert {r.recall for r in rows} == {rows[0].recall} and rows[0].recall >= 0.99


def crowd(rng, size, dense):
    """Unit vectors, ``dense`` of them in one group, and half of the others close to one each."""
    vectors = rng.normal(size=(size, 32))
    vectors[size // 2 :] = vectors[: size // 2] + rng.normal(size=(size // 2, 32)) * 0.1
    vectors[:dense] = vectors[0] + rng.normal(size=(dense, 32)) * 0.08
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def test_graph_finds_links_without_exact_comparison():
    vectors = crowd(np.random.default_rng(1), 6000, 200)
    blocks = list(Graph.build(vectors).audited(vectors, 0.98))
    assert sum(len(b.query) for b in blocks) >= 0.99 * (vectors @ vectors.T >= 0.98).sum()
    assert not any(b.exact for b in blocks)
    assert all(b.found >= 0.99 * b.wanted for b in blocks)


def test_audit_compares_exactly_what_no_link_leads_to():
    vectors = crowd(np.random.default_rng(2), 1000, 300)
    graph = Graph.build(vectors)
    for links in graph.layers:
        links[links >= 700] = -1  # nothing leads to these any more
    blocks = list(graph.audited(vectors, 0.98))
    assert all(b.exact and b.found < b.wanted for b in blocks)
    found = {pair for b in blocks for pair in zip(b.query.tolist(), b.node.tolist())}
    assert found >= set(zip(*(x.tolist() for x in np.nonzero(vectors @ vectors.T >= 0.98 + 1e-6))))
