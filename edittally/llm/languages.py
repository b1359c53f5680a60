"""The language of texts, by one character model per language.

Each language has an interpolated Kneser-Ney model of runs of up to four characters.  All models
share sorted arrays: one of hashed runs for each length, with the log probability of the last
character in every language beside each run.  A text gets the language in which it needs the fewest
bits per character, and is marked as foreign when even that language needs more than its own texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edittally.llm.frequent import frequent
from edittally.llm.words import expand, slices, text_bytes
from edittally.session import Scratch, share_library

#: Characters of the longest runs, and bits of each character in a hashed run.
ORDER, _BITS = 4, 12
#: How sharply a difference in bits per character tells languages apart; the best one is chosen.
_SHARPNESS = [2.0**k for k in range(9)]


def identify_languages(docs: DataFrame, training: Column, sample_chars: int = 4_000_000, most_runs: int = 1 << 20) -> DataFrame:
    """The language of every whole ``text``, learnt from ``text`` and ``lang`` where ``training`` holds.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without a language teach nothing.  The models
    learn from about ``sample_chars`` characters of each language, in whole texts drawn by a hash, and
    keep the ``most_runs`` most frequent runs of all languages.  A fifth of the sample sets how
    differences turn into scores, and how many bits a language's own texts need at most.

    Returns one row per input row: ``doc_id``; ``lang_pred``, a learnt language, or ``und`` if the
    text is null or has no letter or nothing was learnt; ``score``, how likely that language is
    among the learnt ones (0 for ``und``); ``bits`` per character in it; and ``foreign``, whether
    999 of 1,000 texts of that language need fewer.  Equally good languages go to the first by name.
    """
    spark = docs.sparkSession
    share_library(spark)
    scratch = Scratch(spark, "languages")
    learnt = docs.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = learnt.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    drawn = learnt.join(F.broadcast(sizes), "lang").withColumn("place", place * F.col("chars") / sample_chars).where("place < 1")
    tuning = F.pmod(F.xxhash64("text", "doc_id"), F.lit(5)) == 0
    sample = scratch.save("sample", drawn.select("lang", "text", tuning.alias("tuning")))

    counts = sample.where("not tuning").mapInArrow(_count_runs, "lang string, run long, n long")
    counts = scratch.save("runs", counts.groupBy("lang", "run").agg(F.sum("n").alias("n")))
    rows = frequent(counts, most_runs).toArrow()
    model = spark.sparkContext.broadcast(Models.fit(rows["lang"].to_pylist(), rows["run"].to_numpy(), rows["n"].to_numpy()))
    langs = model.value.langs
    if not langs:
        none = [F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits"), F.lit(False).alias("foreign")]
        return docs.select("doc_id", *none)

    sharpness, limits = _tuned(sample.where("tuning").select("lang", _bits(model)("text").alias("bits")), langs)
    bits = F.col("bits")
    least = F.array_min(bits)
    at = (F.array_position(bits, least) - 1).cast("int")
    others = F.aggregate(bits, F.lit(0.0), lambda total, b: total + F.exp((least - b) * sharpness))
    # Marked so that Spark runs it once, however often the column is used.
    measured = docs.select("doc_id", _bits(model).asNondeterministic()("text").alias("bits"))
    return measured.select(
        "doc_id",
        F.coalesce(F.get(F.array(*map(F.lit, langs)), at), F.lit("und")).alias("lang_pred"),
        F.coalesce(1 / others, F.lit(0.0)).alias("score"),
        least.alias("bits"),
        F.coalesce(least > F.get(F.array(*map(F.lit, limits)), at), F.lit(False)).alias("foreign"),
    )


def _tuned(measured: DataFrame, langs: list[str]) -> tuple[float, list[float]]:
    """The sharpness that fits the true languages best, and the most bits per character of each language."""
    own = F.get("bits", F.array_position(F.array(*map(F.lit, langs)), F.col("lang")).cast("int") - 1)
    measured = measured.select("lang", "bits", own.alias("own")).where("own is not null")

    def loss(sharpness: float) -> Column:
        odds = F.aggregate("bits", F.lit(0.0), lambda total, b: total + F.exp(F.least((F.col("own") - b) * sharpness, F.lit(300.0))))
        return F.avg(F.log(odds)).alias(str(sharpness))

    losses = measured.agg(*map(loss, _SHARPNESS)).first()
    best = min(zip(losses, _SHARPNESS))[1] if losses[0] is not None else 1.0
    limits = dict(measured.groupBy("lang").agg(F.percentile_approx("own", 0.999, 10_000)).collect())
    return best, [float(limits.get(lang, np.inf)) for lang in langs]


def _bits(model: Broadcast):
    """The bits per character of whole texts in each language; null for texts without letters."""

    @F.arrow_udf("array<double>")
    def bits(texts: pa.Array) -> pa.Array:
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 1 << 19)
        return pa.chunked_array([model.value.bits(part.column("text")) for part in parts], pa.list_(pa.float64())).combine_chunks()

    return bits


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter in 12 bits, never 0, or 0 if it is no letter.

    Letters of the alphabets up to U+0FFF keep their own number; others share numbers.
    """
    out = np.zeros(0x110000, np.int16)
    for first, last in ((0, 0xD800), (0xE000, 0x40000)):
        for point in range(first, last):
            letter = chr(point)
            if letter.isalpha():
                out[point] = ord(letter.lower()[0]) % 4095 + 1
    return out


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run that ends at each character, how many characters each text has, and whether it has letters.

    Whatever stands between words counts as one character, before the first word too.
    """
    data, offsets = text_bytes(texts)
    letters = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    ends = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]  # in characters instead of bytes
    # Room before each text, so that no run reaches into another one.
    at = np.repeat(ends[:-1], ORDER)
    letters = np.insert(letters, at, 0).astype(np.int64)
    starts = ends[:-1] + ORDER * np.arange(len(ends) - 1)
    keep = np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))[: len(letters)]
    room = expand(starts, np.full(len(starts), ORDER))
    keep[room] = True
    counted = keep.copy()
    counted[room] = False
    stops = np.append(starts[1:], len(letters))
    total = np.append(0, np.cumsum(counted))
    spelt = np.append(0, np.cumsum(letters != 0))
    letters, counted = letters[keep], counted[keep]
    runs = letters.copy()
    for k in range(1, ORDER):
        runs[k:] |= letters[:-k] << _BITS * k
    return runs[counted], total[stops] - total[starts], spelt[stops] > spelt[starts]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        langs = batch.column("lang")
        for lang in pc.unique(langs):
            found, n = np.unique(_runs(batch.column("text").filter(pc.equal(langs, lang)))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(n), pa.string()), pa.array(found), pa.array(n)], ["lang", "run", "n"])


class Models:
    """The models of all languages, in sorted arrays.

    ``tables`` holds, from single characters to the longest runs: the runs, the log2 probability of
    their last character in each language, the contexts (runs without their last character), and
    the log2 weight that each context leaves to shorter runs.
    """

    def __init__(self, langs: list[str], tables: list[tuple[np.ndarray, ...]]) -> None:
        self.langs, self.tables = langs, tables

    @classmethod
    def fit(cls, of: list[str], runs: np.ndarray, n: np.ndarray) -> Models:
        langs = sorted(set(of))
        column = np.searchsorted(np.array(langs, object), np.array(of, object)) if of else np.zeros(0, np.int64)
        keys, place = np.unique(runs, return_inverse=True)
        counts = np.zeros((len(keys), len(langs)))
        counts[place, column] = n
        levels = [(keys, counts)]
        for size in range(ORDER - 1, 0, -1):
            # Shorter runs count in how many different characters can stand before them.
            keys, place = np.unique(keys & (1 << _BITS * size) - 1, return_inverse=True)
            seen = (counts > 0).astype(float)
            counts = np.zeros((len(keys), len(langs)))
            np.add.at(counts, place, seen)
            levels.append((keys, counts))
        tables = []
        shorter = np.zeros(0, np.int64), np.full((1, len(langs)), 1 / (len(levels[-1][0]) + 1))
        for size, (keys, counts) in enumerate(reversed(levels), 1):
            once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            context, first, owner = np.unique(keys >> _BITS, return_index=True, return_inverse=True)
            total = np.add.reduceat(counts, first) if len(keys) else counts
            kinds = np.add.reduceat(counts > 0, first, dtype=float) if len(keys) else counts
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            below = np.searchsorted(shorter[0], keys & (1 << _BITS * (size - 1)) - 1) if size > 1 else np.zeros(len(keys), np.int64)
            chance = np.maximum(counts - discount, 0) / np.maximum(total, 1)[owner] + left[owner] * shorter[1][below]
            tables.append((keys, np.log2(chance).astype(np.float32), context, np.log2(left).astype(np.float32)))
            shorter = keys, chance
        return cls(langs, tables)

    def bits(self, texts: pa.Array) -> pa.Array:
        """The bits per character of each text in each language, as lists; null for texts without letters."""
        runs, sizes, spelt = _runs(texts)
        logs = np.zeros((len(runs), len(self.langs)), np.float32)
        left = np.arange(len(runs))
        for size in range(ORDER, 0, -1):
            keys, chances, contexts, weights = self.tables[size - 1]
            run = runs[left] & (1 << _BITS * size) - 1
            at = np.minimum(np.searchsorted(keys, run), len(keys) - 1)
            known = keys[at] == run
            logs[left[known]] += chances[at[known]]
            left, run = left[~known], run[~known] >> _BITS
            at = np.minimum(np.searchsorted(contexts, run), len(contexts) - 1)
            known = contexts[at] == run
            logs[left[known]] += weights[at[known]]
        logs[left] -= np.log2(len(self.tables[0][0]) + 1)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        totals = np.stack([np.bincount(owner, weights=column, minlength=len(sizes)) for column in logs.T], axis=1)
        bits = -totals / np.maximum(sizes, 1)[:, None]
        ends = np.arange(0, bits.size + 1, len(self.langs), dtype=np.int32)
        return pc.if_else(pa.array(spelt), pa.ListArray.from_arrays(pa.array(ends), pa.array(bits.ravel())), None)
