"""Exact duplicates by chunk recipes.

Each text is cut where its own content says so, so equal passages give equal chunks wherever they
stand.  A chunk is named by its digest, and the names are verified: the bytes of each chunk meet
once, after Spark has combined equal chunks within every task.  From there on a text is only its
recipe, the ordered list of its chunk names, and two texts are equal exactly when their recipes
are.  Long texts are never moved again, however often they are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edittally.llm.words import mix, slices, text_bytes
from edittally.session import Scratch, share_library

#: Chunks hold 2 KiB on average and 64 KiB at most; a cut depends on the 32 bytes before it.
_MASK = np.uint32(2047 << 20)
_MOST = 1 << 16
_WINDOW = 32
_GEAR = mix(np.arange(256, dtype=np.uint64) + np.uint64(1)).astype(np.uint32)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of rows with identical ``text``; null counts as empty.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id``, ``keep_id`` (the largest doc_id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` (lowercase hex of the UTF-8 text).  One row of each group is kept: that of
    ``keep_id``, or just one of its copies when the row itself is repeated.  A null doc_id never
    names a group that has another one.

    Raises an error if two different chunks ever share a digest.
    """
    share_library(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    texts = docs.select("doc_id", "text")
    chunks = texts.mapInArrow(_chunks, "name binary, chunk binary")
    names = chunks.groupBy("name").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
    if not names.where("a <> b").isEmpty():
        raise ValueError("two different chunks share a digest")

    recipes = texts.mapInArrow(_recipes, "doc_id long, text_sha256 string, recipe array<binary>")
    rows = scratch.save("rows", recipes.groupBy("recipe", "text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("copies")))
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (
        rows.join(groups, "recipe")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ends of all chunks of some texts in a row.

    A cut lies where a rolling sum of the last 32 bytes has given bits zero, never within the first
    32 bytes of a text, so it depends on the text alone.
    """
    rolled = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        rolled[shift:] += rolled[:-shift] << np.uint32(shift)
    ends = np.flatnonzero((rolled & _MASK) == 0) + 1
    text = np.searchsorted(offsets, ends - 1, "right") - 1
    ends = np.union1d(ends[ends - offsets[text] >= _WINDOW], offsets[1:])
    starts = np.append(0, ends[:-1])
    long = np.flatnonzero(ends - starts > _MOST)
    extra = [np.arange(starts[i] + _MOST, ends[i], _MOST) for i in long]
    return np.union1d(ends, np.concatenate(extra)) if extra else ends


def _pieces(batch: pa.RecordBatch) -> tuple[memoryview, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(batch.column("text"))
    ends = cut(data, offsets) if len(data) else np.zeros(0, np.int64)
    return memoryview(data), offsets, ends[ends > 0]


def _name(chunk: memoryview) -> bytes:
    return hashlib.blake2b(chunk, digest_size=20).digest()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, _, ends = _pieces(batch)
        found = [data[a:b] for a, b in zip(np.append(0, ends[:-1]), ends)]
        yield pa.RecordBatch.from_arrays([pa.array(map(_name, found), pa.binary()), pa.array(map(bytes, found), pa.binary())], ["name", "chunk"])


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets, ends = _pieces(batch)
        names = pa.array((_name(data[a:b]) for a, b in zip(np.append(0, ends[:-1]), ends)), pa.binary())
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(ends, offsets, "right").astype(np.int32)), names)
        digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string()), lists], ["doc_id", "text_sha256", "recipe"])
