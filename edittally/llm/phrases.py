"""Phrases whose words belong together, mined shard by shard.

A phrase that occurs ``support`` times in a corpus occurs at least its proportional share of times
in one shard of it.  So every shard is searched completely for phrases that reach its share, the
finds of all shards are united, those that can't add up to the support are dropped, and the other
candidates are counted exactly over the whole corpus.  Where a shard's share is large, phrases are
reported from a few occurrences on, which tells more precisely what they can add up to.

Candidates reach the tasks as bitmaps of hashes, whose size is bounded.  A bitmap may let other
phrases pass, which are then counted and dropped, but never loses one.  In a corpus of more than
``support`` shards a single occurrence is a shard's share, and a search would keep everything.
Phrases are then counted one length after another instead, each length only where the phrases one
word shorter are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edittally.llm.words import hash_spans, mix, slices, text_bytes
from edittally.session import Scratch, share_library

#: Each bitmap that is broadcast has at most two to this power of bits: 32 MiB.
_BITMAP_DEPTH = 28
_U = np.uint64
_LETTER, _GAP, _END = 0, 1, 2
_KIND = np.full(256, _LETTER, np.uint8)
_KIND[[9, 32]] = _GAP
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Occurrences in a shard from which on a phrase is reported at the latest.
_REPORTED = 4
#: Bytes of text that are cut into words at a time.
_SLICE = 1 << 20
#: Hashes that are looked up in a bitmap at a time.
_BLOCK = 1 << 16
#: Parts in which a shard's phrases are counted.
_PARTS = 8


def find_phrases(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000, shard_bytes: int = 16 << 20) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more often than apart.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A-Z count as a-z.  Texts are cut
    at ``. , ; : ! ?`` and line ends, and the pieces at spaces and tabs.  Candidates are the phrases
    of 2 to ``longest`` words with ``a >= support`` occurrences within pieces.  A cut into two parts
    with ``l`` and ``r`` occurrences scores ``floor(1000 * a * n / (l * r))``, ``n`` being the words
    of the language; a phrase has the score of its weakest cut, the first of equal ones.  Phrases
    that only occur inside one longer candidate are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, best first; ties go to the larger ``a``, then
    to the phrase that is smaller by bytes.  A null language counts as ``und``; null and empty texts
    have no words; repeated rows count each.  Counts and scores are exact.
    """
    spark = docs.sparkSession
    share_library(spark)
    scratch = Scratch(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    texts = texts.coalesce(max(1, total // shard_bytes))  # small partitions would make small shards

    def counted(sizes: list[int], shorter: Broadcast | None, candidates: Broadcast | None) -> DataFrame:
        found = texts.mapInArrow(lambda batches: _count(batches, sizes, shorter, candidates), "lang string, phrase string, hash long, n long")
        return found.groupBy("lang", "phrase").agg(F.min("hash").alias("hash"), F.sum("n").alias("a"))

    words = scratch.save("words", counted([1], None, None))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    levels = [words.where(F.col("a") >= support)]
    lengths = list(range(2, longest + 1))
    mines = support * shard_bytes > total
    for sizes in [lengths] if mines else [[size] for size in lengths]:
        shorter, candidates = spark.sparkContext.broadcast(_bitmap(levels[-1])), None
        if mines:
            mined = texts.mapInArrow(lambda batches: _mine(batches, 2 * shard_bytes, sizes, shorter, support, total), "hash long, more long")
            mined = scratch.save("mined", mined.groupBy("hash").agg(F.sum("more").alias("more")))
            # A shard that doesn't report a phrase can hold one occurrence less than its share.
            silent = mined.where("hash is null").agg(F.coalesce(F.sum("more"), F.lit(0))).first()[0]
            candidates = spark.sparkContext.broadcast(_bitmap(mined.where(F.col("hash").isNotNull() & (F.col("more") + silent >= support))))
        found = counted(sizes, shorter, candidates).where(F.col("a") >= support)
        levels.append(scratch.save(f"phrases-{sizes[0]}", found))
    frequent = reduce(DataFrame.union, levels).select("lang", "phrase", "a")
    return _best(_scored(frequent, totals), top)


def _scored(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases that no longer one covers; all their parts are in ``frequent``."""
    words = F.split("phrase", " ")
    phrases = frequent.select("lang", "phrase", "a", words.alias("words")).where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    # A phrase inside a longer one as frequent is also inside one that has just one word more.
    inner = F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words") - 1)))
    covers = phrases.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    free = phrases.join(covers, ["lang", "phrase"], "left").where("covered is null or covered < a").drop("covered")

    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
    # Decimals hold the products, which can pass 64 bits.
    score = F.expr(
        "1000 * cast(a as decimal(15, 0)) * cast(n as decimal(16, 0)) div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"
    )
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language; parts of a large language are cut first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    heads = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = heads.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _bitmap(rows: DataFrame) -> np.ndarray:
    """A bitmap of the ``hash`` of all rows, with two bits for each and 16 to spare until it is at its largest."""
    depth = min(_BITMAP_DEPTH, max(15, (16 * rows.count()).bit_length()))
    places = F.array(F.shiftrightunsigned("hash", 64 - depth) + 1, F.col("hash").bitwiseAND((1 << depth) - 1) + 1)
    places = rows.select(F.explode(places).alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros((1 << depth - 15, 4096), np.uint8)
    for row in parts.toLocalIterator():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a bitmap may hold; asked in blocks, so that it takes little memory."""
    depth = len(bitmap).bit_length() + 2
    held = np.empty(len(hashes), bool)
    for i in range(0, len(hashes), _BLOCK):
        block = hashes[i : i + _BLOCK]
        first, second = block >> _U(64 - depth), block & _U((1 << depth) - 1)
        bits = bitmap[first >> _U(3)] >> (first & _U(7)).astype(np.uint8) & bitmap[second >> _U(3)] >> (second & _U(7)).astype(np.uint8)
        held[i : i + _BLOCK] = bits & 1
    return held


class _Words:
    """All words of some texts in a row, as numbers."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = text_bytes(batch.column("text"))
        data = np.insert(data, offsets[1:], 10)  # every text ends with a line end
        kind = _KIND[data]
        letter = kind == _LETTER
        edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        edges = np.append(0, edges) if len(data) and letter[0] else edges
        starts, stops = edges[::2], edges[1::2]
        spans = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
        spelt = pa.StringArray.from_buffers(len(starts), pa.py_buffer(spans), pa.py_buffer(_LOWER[data[letter]])).dictionary_encode()
        self.word, self.spelling = spelt.indices.to_numpy(), spelt.dictionary
        piece = np.searchsorted(np.flatnonzero(kind == _END), starts)
        #: Whether the next word follows in the same piece.
        self.joined = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
        langs = batch.column("lang").dictionary_encode()
        first = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        self.lang, self.langs = np.repeat(langs.indices.to_numpy(), np.diff(first)), langs.dictionary
        #: A hash of each word and its language, the same in all tasks.
        self.hashes = mix(_hashed(self.spelling)[self.word] + _hashed(self.langs)[self.lang] * _U(3))

    def counted(self, places: np.ndarray, hashes: np.ndarray, size: int) -> pa.RecordBatch:
        """The distinct phrases of ``size`` words at ``places``, compared word by word, and how often each stands there."""
        phrase = self.lang[places].astype(np.int64)
        for k in range(size):
            phrase = pa.array(phrase * len(self.spelling) + self.word[places + k]).dictionary_encode().indices.to_numpy().astype(np.int64)
        # Numbers follow the phrases' first places.
        at = np.flatnonzero(np.diff(np.maximum.accumulate(phrase), prepend=-1)) if len(phrase) else phrase
        first = places[at]
        texts = pc.binary_join_element_wise(*(self.spelling.take(pa.array(self.word[first + k])) for k in range(size)), " ")
        columns = [self.langs.take(pa.array(self.lang[first])), texts, pa.array(hashes[at].view(np.int64)), pa.array(np.bincount(phrase))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "hash", "n"])


def _hashed(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return hash_spans(data, offsets[:-1], offsets[1:], fold=False)


def _longer(places: np.ndarray, hashes: np.ndarray, size: int, words: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``size`` words that begin with the given ones, which are one word shorter."""
    more = joined[places + size - 2]
    places = places[more]
    return places, mix(hashes[more] * _U(3) + words[places + size - 1])


def _begin(size: int, shorter: np.ndarray, words: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases one word shorter than ``size``, where both they and the ones a word further on may be frequent."""
    places, hashes = np.arange(len(words), dtype=np.int32), words
    for k in range(2, size):
        places, hashes = _longer(places, hashes, k, words, joined)
    known = np.zeros(len(words) + 1, bool)
    known[places] = _held(shorter, hashes)
    keep = known[places] & known[places + 1]
    return places[keep], hashes[keep]


def _mine(
    batches: Iterator[pa.RecordBatch], shard_bytes: int, sizes: list[int], shorter: Broadcast, support: int, total: int
) -> Iterator[pa.RecordBatch]:
    """The phrases that reach a shard's share of ``support``, by its share of the ``total`` bytes.

    ``more`` is by how much each exceeds what a shard can hold without reporting it; a row without
    hash says how much that is.  The texts of a task make as few shards of ``shard_bytes`` as hold them.
    """

    def mined() -> Iterator[pa.RecordBatch]:
        words, joined = (np.concatenate(column) for column in zip(*held))
        held.clear()  # the parts take as much memory as the whole
        silent = min(_REPORTED, -(-support * n_bytes // total)) - 1
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([silent])], ["hash", "more"])
        places, hashes = _begin(sizes[0], shorter.value, words, joined)
        for size in sizes:
            places, hashes = _longer(places, hashes, size, words, joined)
            keep = np.zeros(len(hashes), bool)
            # Counted in parts by hash, as the table of all distinct phrases takes most memory.
            part = (hashes >> _U(32)).astype(np.uint8) % _PARTS
            for k in range(_PARTS):
                at = np.flatnonzero(part == k)
                found = pa.array(hashes[at].view(np.int64)).dictionary_encode()
                number = found.indices.to_numpy()
                more = np.bincount(number, minlength=len(found.dictionary)) - silent
                enough = more > 0
                yield pa.RecordBatch.from_arrays([found.dictionary.filter(pa.array(enough)), pa.array(more[enough])], ["hash", "more"])
                if len(at):
                    keep[at] = enough[number]
            places, hashes = places[keep], hashes[keep]

    held, n_bytes = [], 0
    for batch in slices(batches, "text", _SLICE):
        more = len(text_bytes(batch.column("text"))[0])
        if held and n_bytes + more > shard_bytes:
            yield from mined()
            held, n_bytes = [], 0
        words = _Words(batch)
        held.append((words.hashes, words.joined))
        n_bytes += more
    if held:
        yield from mined()


def _count(
    batches: Iterator[pa.RecordBatch], sizes: list[int], shorter: Broadcast | None, candidates: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """How often each phrase occurs in each slice of texts, of those that ``shorter`` and ``candidates`` let pass."""
    for batch in slices(batches, "text", _SLICE):
        words = _Words(batch)
        if shorter is None:
            yield words.counted(np.arange(len(words.word)), words.hashes, 1)
            continue
        places, hashes = _begin(sizes[0], shorter.value, words.hashes, words.joined)
        for size in sizes:
            places, hashes = _longer(places, hashes, size, words.hashes, words.joined)
            if candidates is not None:
                keep = _held(candidates.value, hashes)
                places, hashes = places[keep], hashes[keep]
            yield words.counted(places, hashes, size)
