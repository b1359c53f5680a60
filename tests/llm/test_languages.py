"""Language identification on held-out invented texts, and the models against a plain computation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edittally.llm.languages import ORDER, Models, _runs, identify_languages

COLUMNS = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["the", "ing", "er", "on", "wh"], "bb": ["le", "eau", "oi", "é", "qu"], "cc": ["ст", "ов", "на", "ие", "пр"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, lang := rng.choice(["aa", "aa", "bb", "cc"]), rng.randrange(4, 200)), lang, "") for i in range(600)]
    odd = [(None, None), ("", None), ("12 + 3!\n", "aa"), ("Theing ERON", None), ("zzz xxyy kkjj vvbb " * 20, None), ("the " * 100_000, None)]
    table = spark.createDataFrame(rows + [(1000 + i, *row, "") for i, row in enumerate(odd)] + rows[:1], COLUMNS)
    got = identify_languages(table, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(rows) + len(odd) + 1
    truth = {row[0]: row[2] for row in rows}
    unseen = [r for r in got if r.doc_id < 1000 and r.doc_id % 5 == 0]
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.99 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r for r in got}
    assert [found[1000 + i].lang_pred for i in (0, 1, 2, 3, 5)] == ["und", "und", "und", "aa", "aa"]
    assert found[1000].score == 0 and found[1004].foreign and not found[1003].foreign
    again = {r.doc_id: r.bits for r in identify_languages(table.repartition(7), F.col("doc_id") % 5 != 0).collect()}
    assert all(r.bits == pytest.approx(again[r.doc_id]) for r in got)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "some text", None, ""), (2, None, "aa", "")], COLUMNS)
    assert [(r.lang_pred, r.score) for r in identify_languages(table, F.lit(True)).collect()] == [("und", 0.0)] * 2
    assert identify_languages(table.limit(0), F.lit(True)).count() == 0


def test_models_equal_a_plain_computation():
    def letters(t):
        words = "".join(c.lower() if c.isalpha() else " " for c in t)
        return [" "] * ORDER, [c for i, c in enumerate(words) if c != " " or (i and words[i - 1] != " ")]

    def runs(t):
        room, own = letters(t)
        own = room + own
        return [tuple(own[i - ORDER + 1 : i + 1]) for i in range(ORDER, len(own))]

    samples = {"x": ["Banana, bandana!", "cab  ban"], "y": ["dada cada", "ééa"]}
    counts = {lang: Counter(r for t in texts for r in runs(t)) for lang, texts in samples.items()}
    of, keys, n = [], [], []
    for lang, texts in samples.items():
        found, times = np.unique(np.concatenate([_runs(pa.array([t]))[0] for t in texts]), return_counts=True)
        of, keys, n = of + [lang] * len(found), np.append(keys, found), np.append(n, times)
        assert sorted(times) == sorted(counts[lang].values())
    model = Models.fit(of, keys.astype(np.int64), n)
    alphabet = len({r[-1] for c in counts.values() for r in c})

    def chance(counts, run):
        if not run:
            return 1 / (alphabet + 1)
        once, twice = (sum(c == k for c in counts.values()) for k in (1, 2))
        discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
        shorter = defaultdict(int)
        for r in counts:
            shorter[r[1:]] += 1
        after = [c for r, c in counts.items() if r[:-1] == run[:-1]]
        if not after:
            return chance(shorter, run[1:])
        return max(counts.get(run, 0) - discount, 0) / sum(after) + discount * len(after) / sum(after) * chance(shorter, run[1:])

    texts = ["banana cab", "a éz dad", "q", "Ban?"]
    for t, got in zip(texts, model.bits(pa.array(texts)).to_pylist()):
        want = [-np.mean([math.log2(chance(counts[lang], r)) for r in runs(t)]) for lang in "xy"]
        assert got == pytest.approx(want, rel=1e-5)
