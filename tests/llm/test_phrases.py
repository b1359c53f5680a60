"""Phrase mining against a count of all phrases, on small invented rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from edittally.llm.phrases import _mine, find_phrases


def brute_force(rows, support, longest, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= support}
    found = []
    for (lang, words), a in frequent.items():
        inside = any(
            b >= a and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (other, longer), b in frequent.items()
            if other == lang
        )
        if not inside:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = ["New", "york", "the", "état", "мир", "a\xa0b", "x|y", "of", "in", "war", "and", "peace"]
    fixed = ["New York City", "war and peace", "The state of\tthe art", "a a a a a a a"]
    rows = [(None, "en"), ("", None), (" \t\n..", "en"), ("one", "xx"), ("New york\nnew\x0byork new, york", None)]
    for i in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(rng.randrange(40))]
        rows.append((" ".join(words), rng.choice(["en", "en", "fr", None])))
    return rows + rows[50:60] + [("long words of peace " * 5000, "en")]


@pytest.mark.parametrize("support,top,partitions", [(20, 2000, 1), (5, 7, 5), (3, 2000, 3)])
def test_phrases_equal_brute_force(spark, monkeypatch, rows, support, top, partitions):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, a int, phrase string")
    got = find_phrases(docs.repartition(partitions), support=support, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, support, 5, top))


@pytest.mark.parametrize("shard_bytes", [1000, 20_000])
def test_phrases_in_many_shards(spark, rows, shard_bytes):
    # With 1,000 bytes a single occurrence is a shard's share; with 20,000 it takes a few.
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(8)
    got = find_phrases(docs, support=20, longest=3, shard_bytes=shard_bytes)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 20, 3, 2000))


def test_phrases_of_nothing(spark):
    assert find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert find_phrases(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_a_shard_is_mined_in_little_memory():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(20_000)]
    texts = pa.array([" ".join(rng.choices(words, k=50_000)) for _ in range(20)])
    batch = pa.RecordBatch.from_arrays([texts, pa.array(["en"] * 20)], ["text", "lang"])
    every = SimpleNamespace(value=np.full(1 << 12, 255, np.uint8))
    tracemalloc.start()
    for _ in _mine(iter([batch]), 32 << 20, [2, 3], every, 100, 1 << 30):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 85 * 1_000_000  # bytes for each of a million words
