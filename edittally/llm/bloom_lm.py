"""Language-model scores from a log-frequency Bloom filter.

The filter holds the counts of single words and word pairs, rounded to powers of two: a pair seen
``c`` times is entered once for each level up to ``1 + floor(log2(c))``.  A count is read back by
probing level after level until one is missing.  The filter grows with what it holds, so about one
lookup in 8,000 for something absent errs, whatever the corpus.

Counts of pairs are rounded down and those of the words before them up, so the probabilities of all
words that can follow a word add up to one at most, but for the few errors of the filter.

The filter is built in parts, by the first bits of each hash.  While it is small enough, every machine
gets it as one file, which all its workers map into memory.  A larger one stays spread: each slice of
texts sends its distinct words and pairs to the parts that hold them, and the counts come back.

The exact score of single words, which the model improves on, needs exact counts.  Those of the most
frequent words are broadcast, up to a bound; rarer words join the count table.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edittally.llm.frequent import frequent
from edittally.llm.words import mix, slices, word_hashes
from edittally.session import Scratch, share_library

#: Words whose exact counts are broadcast, at 16 bytes each.
FREQUENT_WORDS = 1 << 18
#: Weight of the single-word estimate against the count of the word before.
SMOOTHING = 5.0
_U = np.uint64
_END = _U(0x2545F4914F6CDD1D)
#: Bits of the filter for each level of each count, and how many of them are set.
_ENTRY_BITS, _PROBES = 24, 6
#: Training tokens for each part of the filter, about.
_PART_TOKENS = 1 << 14
#: Bytes of a spread filter that one task holds at a time, about.
_GROUP_BYTES = 16 << 20
_SCORED = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"


def score_texts(docs: DataFrame, training: Column, filter_mib: int = 512) -> DataFrame:
    """Log10 probabilities of every whole ``text``, learnt from the rows where ``training`` holds.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); ``training`` is a condition on its
    columns, and null counts as false.  Tokens are the words, A-Z as a-z, and one end per text.
    Returns one row per input row:

    * ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``;
    * ``base_score``: the exact add-one score of single tokens, the sum of
      ``log10((c + 1) / (N + V + 1))`` with ``N`` training tokens, ``V`` of them distinct;
    * ``score``: the model's, which also looks at the word before.

    A filter of more than ``filter_mib`` MiB is not sent to every machine; the scores are the same either way.
    """
    spark = docs.sparkSession
    share_library(spark)
    scratch = Scratch(spark, "language-model")
    learnt = docs.where(training).select("text")
    words = scratch.save("words", learnt.mapInArrow(_count_words, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    space = total.n + total.v + 1

    grams = learnt.mapInArrow(_count_pairs, "gram long, n long").union(words)
    depth = max(6, (total.n // _PART_TOKENS).bit_length())
    part = F.shiftrightunsigned("gram", 64 - depth).cast("int")
    counted = grams.withColumn("part", part).repartition("part").groupBy("part", "gram").agg(F.sum("n").alias("n"))
    filled = scratch.save("filter", counted.sortWithinPartitions("part").mapInArrow(_fill, "part int, bits binary"))
    n_bytes = filled.agg(F.coalesce(F.sum(F.octet_length("bits")), F.lit(0))).first()[0]
    top = frequent(words, FREQUENT_WORDS).toPandas().sort_values("gram")
    known = np.stack([top["gram"].to_numpy(np.int64), top["n"].to_numpy(np.int64)])
    texts = docs.select("doc_id", "text")
    if n_bytes <= filter_mib << 20:
        model = spark.sparkContext.broadcast((_shared(filled, depth), known, space))
        scratch.drop("filter")
        scored = texts.mapInArrow(lambda batches: _score(batches, model), _SCORED)
    else:
        model = spark.sparkContext.broadcast((None, known, space))
        scored = _score_spread(scratch, texts, filled, depth, min(depth, 1 + (n_bytes // _GROUP_BYTES).bit_length()), model)
    scored = scratch.save("scored", scored)
    # Words outside the broadcast table meet their exact counts in a join.
    rare = (
        scored.select("row", F.explode("rare").alias("gram"))
        .join(words, "gram", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(space)))).alias("rest"))
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        "score",
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts in a row, each text followed by an end, and the offsets of each text."""
    hashes, first = word_hashes(texts)
    return np.insert(hashes, first[1:], _END), first + np.arange(len(first))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it; the first of a text follows the end of another text."""
    return mix(np.append(_END, tokens[:-1]) * _U(3) + tokens)


def _counted(grams: np.ndarray) -> pa.RecordBatch:
    grams, n = np.unique(grams, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 16 << 20):
        yield _counted(_tokens(batch.column("text"))[0])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 16 << 20):
        yield _counted(_pairs(_tokens(batch.column("text"))[0]))


def _shared(filled: DataFrame, depth: int) -> tuple[str, int, np.ndarray, np.ndarray]:
    """Send the filter to every machine as one file; returns its name and where each part is."""
    path = os.path.join(tempfile.mkdtemp(prefix="edittally-filter-"), uuid.uuid4().hex)
    starts, sizes = np.zeros(1 << depth, np.int64), np.ones(1 << depth, np.int64)
    with open(path, "wb") as file:
        file.write(b"\0")  # parts without entries share an empty byte
        for row in filled.toLocalIterator():
            starts[row.part], sizes[row.part] = file.tell(), len(row.bits)
            file.write(row.bits)
    filled.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path), depth, starts, sizes


def _place(spread: np.ndarray, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    """One of the bits, within a part of ``size`` bits, that stand for a level of each count."""
    low, high = spread & _U(0xFFFFFFFF), spread >> _U(32) | _U(1)
    return ((low + _U(probe) * high & _U(0xFFFFFFFF)) * size >> _U(32)).astype(np.int64)


def _spread(grams: np.ndarray, level: int) -> np.ndarray:
    return mix(grams + _U(level) * _U(0x9E3779B97F4A7C15))


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filled parts of the filter, from counts in the order of their parts."""
    current, held = -1, []
    for batch in batches:
        part, grams, n = (batch.column(c).to_numpy() for c in ("part", "gram", "n"))
        levels = np.frexp(n.astype(np.float64))[1]
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
        for a, b in zip(starts, np.append(starts[1:], len(part))):
            if part[a] != current and held:
                yield _filled(current, held)
                held = []
            current = int(part[a])
            held.append((grams[a:b].view(_U), levels[a:b]))
    if held:
        yield _filled(current, held)


def _filled(part: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    grams, levels = (np.concatenate(column) for column in zip(*held))
    bits = np.zeros(-(-int(levels.sum()) * _ENTRY_BITS // 64) * 64, bool)
    for level in range(1, levels.max() + 1):
        spread = _spread(grams[levels >= level], level)
        for probe in range(_PROBES):
            bits[_place(spread, probe, _U(len(bits)))] = True
    return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})


class Filter:
    """Some neighbouring parts, from ``first`` on, of a filter of ``2 ** depth`` parts."""

    def __init__(self, depth: int, first: int, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> None:
        self._shift, self._first = _U(64 - depth), first
        self._starts, self._sizes, self._bits = starts, (sizes * 8).astype(_U), data

    @classmethod
    def mapped(cls, name: str, depth: int, starts: np.ndarray, sizes: np.ndarray) -> Filter:
        """The whole filter, from the file that :func:`_shared` sent."""
        return cls(depth, 0, starts, sizes, np.memmap(SparkFiles.get(name), np.uint8, "r"))

    @classmethod
    def group(cls, depth: int, group: int, own: int, parts: list[tuple[int, bytes]]) -> Filter:
        """One group of ``2 ** own`` neighbouring parts."""
        found, first = dict(parts), group << own
        rows = [found.get(part, b"\0") for part in range(first, first + (1 << own))]
        sizes = np.array([len(row) for row in rows])
        return cls(depth, first, np.cumsum(sizes) - sizes, sizes, np.frombuffer(b"".join(rows), np.uint8))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each gram's count: probes one level after another until one is missing."""
        part = (grams >> self._shift).astype(np.int64) - self._first
        base, size = self._starts[part], self._sizes[part]
        levels = np.zeros(len(grams), np.uint8)
        left = np.arange(len(grams))
        level = 0
        while len(left):
            level += 1
            spread = _spread(grams[left], level)
            for probe in range(_PROBES):
                place = _place(spread, probe, size[left])
                found = self._bits[base[left] + (place >> 3)] >> (place & 7).astype(np.uint8) & 1 == 1
                left, spread = left[found], spread[found]
            levels[left] = level
        return levels


#: The smallest and the largest count of each level.
_LEAST = np.append(0.0, 2.0 ** np.arange(255))
_MOST = np.append(0.0, 2.0 ** np.arange(1, 256) - 1)


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    shared, known, space = model.value
    bloom = Filter.mapped(*shared)
    row = TaskContext.get().partitionId() << 40
    for batch in slices(batches, "text"):
        yield _scores(batch.column("doc_id"), batch.column("text"), row, bloom.levels, known, space)
        row += batch.num_rows


def _scores(
    ids: pa.Array, texts: pa.Array, row: int, levels: Callable[[np.ndarray], np.ndarray], exact_counts: np.ndarray, space: int
) -> pa.RecordBatch:
    """The scores of some texts, numbered from ``row``; ``levels`` looks up words and pairs in the filter."""
    known, counts = exact_counts
    tokens, first = _tokens(texts)
    distinct, place = np.unique(np.append(tokens, _END), return_inverse=True)
    words = distinct.view(np.int64)
    at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
    exact = known[at] == words if len(known) else np.zeros(len(words), bool)
    n = counts[at] if len(known) else np.zeros(len(words))

    # Counts of words are exact where they are known, or else bounds.
    level = levels(distinct)
    least, most = np.where(exact, n, _LEAST[level]), np.where(exact, n, _MOST[level])
    end, place = place[-1], place[:-1]
    word, before = least[place], most[np.append(end, place[:-1])[: len(place)]]
    pair = np.minimum(_LEAST[levels(_pairs(tokens))], np.minimum(word, before))
    logs = np.log10((pair + SMOOTHING * (word + 1) / space) / (before + SMOOTHING))
    base = np.where(exact, np.log10((n + 1) / space), 0.0)
    is_rare = ~exact[place]
    rare = tokens[is_rare].view(np.int64)
    ends = np.append(0, np.cumsum(is_rare))[first]
    sizes = np.diff(first)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(row + np.arange(len(sizes))),
            ids,
            pa.array(sizes),
            pa.array(sizes - np.diff(ends)),
            pa.array(np.add.reduceat(base[place], first[:-1])),
            pa.array(np.add.reduceat(logs, first[:-1])),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(rare)),
        ],
        ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
    )


def _score_spread(scratch: Scratch, texts: DataFrame, filled: DataFrame, depth: int, groups: int, model: Broadcast) -> DataFrame:
    """The scores by a filter that stays spread over ``2 ** groups`` groups of parts."""
    cut = scratch.save("slices", texts.mapInArrow(_cut, "slice long, ids array<long>, texts array<string>"))
    asked = cut.select("slice", "texts").mapInArrow(lambda batches: _ask(batches, groups), "group int, slice long, part int, bytes binary")
    parts = filled.select(
        F.shiftright("part", depth - groups).alias("group"), F.lit(None).cast("long").alias("slice"), "part", F.col("bits").alias("bytes")
    )
    # The parts of each group come first, then what is asked of them.
    dealt = parts.union(asked).repartition("group").sortWithinPartitions("group", F.asc_nulls_first("slice"))
    answers = dealt.mapInArrow(lambda batches: _answer(batches, depth, groups), "slice long, group int, levels binary")

    def score(cut: pa.Table, answers: pa.Table) -> pa.Table:
        _, known, space = model.value
        ids, texts = (cut[c].combine_chunks().flatten() for c in ("ids", "texts"))
        grams = _distinct(texts)
        levels = np.frombuffer(b"".join(answers.sort_by("group")["levels"].to_pylist()), np.uint8)
        return pa.Table.from_batches([_scores(ids, texts, cut["slice"][0].as_py(), lambda g: levels[np.searchsorted(grams, g)], known, space)])

    return cut.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(score, _SCORED)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts in slices, each named by the number of its first row."""
    row = TaskContext.get().partitionId() << 40
    for batch in slices(batches, "text"):
        ends = pa.array([0, batch.num_rows], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, batch.column(c)) for c in ("doc_id", "text")]
        yield pa.RecordBatch.from_arrays([pa.array([row]), *lists], ["slice", "ids", "texts"])
        row += batch.num_rows


def _distinct(texts: pa.Array) -> np.ndarray:
    """All words and pairs to look up for some texts, in order."""
    tokens, _ = _tokens(texts)
    return np.unique(np.concatenate([[_END], tokens, _pairs(tokens)]))


def _ask(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """What each slice asks of each group of parts."""
    for batch in batches:
        for name, texts in zip(batch.column("slice"), batch.column("texts")):
            grams = _distinct(texts.values)
            group = (grams >> _U(64 - groups)).astype(np.int32)
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            asked = [grams[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(grams)))]
            columns = [pa.array(group[starts]), pa.array([name.as_py()] * len(asked)), pa.nulls(len(asked), pa.int32()), pa.array(asked, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["group", "slice", "part", "bytes"])


def _answer(batches: Iterator[pa.RecordBatch], depth: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The levels of all that is asked, in the order asked; holds one group of parts at a time."""
    current, parts, bloom = None, [], None
    for batch in batches:
        answers = []
        for group, name, part, data in zip(*(batch.column(c) for c in ("group", "slice", "part", "bytes"))):
            if group.as_py() != current:
                current, parts, bloom = group.as_py(), [], None
            if not name.is_valid:
                parts.append((part.as_py(), data.as_py()))
                continue
            if bloom is None:
                bloom, parts = Filter.group(depth, current, depth - groups, parts), []
            answers.append((name.as_py(), current, bloom.levels(np.frombuffer(data.as_buffer(), _U)).tobytes()))
        if answers:
            names, numbers, levels = zip(*answers)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(numbers, pa.int32()), pa.array(levels, pa.binary())], ["slice", "group", "levels"])
