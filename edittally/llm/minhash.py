"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles.  Instead of computing a fresh run of minhashes for
every hash table, a small collection of band keys is computed per document, and each pair of them is the
key of one table: ``BANDS * (BANDS - 1) / 2`` tables from ``BANDS`` band keys, so the number of
minhashes grows with the square root of the number of tables.  Band keys that no other document
has are left out before the pairs are made.

Documents that share a table key are candidates, and every link is confirmed on the full shingle
sets.  Only the connected groups are asked for, so not every pair of a large group is compared:

* documents with equal sets form one class, and only classes are compared;
* every bucket has a leader, and a class is first compared with the one leader that it shares most buckets
  with; this is done twice, with different leaders;
* buckets that still hold several groups are gathered around their largest group.  Whatever lies
  outside it is compared with everything there: small gatherings as pairs of rows, large ones in
  blocks, each of which is one task's work and returns links between groups only.

Two documents share no table if they share fewer than two band keys.  With similarity ``s`` and
``p = s ** ROWS`` the chance is ``(1 - p) ** BANDS + BANDS * p * (1 - p) ** (BANDS - 1)``: under one in
a million from 0.8 on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edittally.llm.words import expand, mix, shingle_sets, slices
from edittally.operators.components import connected_components
from edittally.session import Scratch, share_library

BANDS = 24
ROWS = 3
#: Classes around one group that are compared as pairs of rows.
_SMALL = 16
#: Classes on each side of a block, and shingles that they hold, about.
_BLOCK, _BLOCK_SHINGLES = 1024, 1 << 20
_U = np.uint64


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word sets are linked by ``percent`` similarity or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  Two documents are
    linked when ``100 * |both| >= percent * |either|`` over their distinct shingles of
    ``shingle_words`` words (A-Z as a-z).  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links, itself included)
    and ``kept`` (``doc_id = component_id``).

    A text with fewer words is one shingle; null, empty and blank texts have none and link with
    nothing.  Rows that repeat a doc_id are separate documents.  A null doc_id takes part in
    its group but never names it, and is kept only when no row of its group has a doc_id.
    """
    groups = near_groups(docs, shingle_words, percent)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group that :func:`near_duplicates` finds: the one with the smallest doc_id.

    Rows count by doc_id and text, so of different texts under one doc_id each is judged by itself;
    rows that repeat both come once.  A row without doc_id stays only if its group has no other.
    Texts without words all stay.  All columns are returned as they are.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_groups(docs, shingle_words, percent)
    first = F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("key")
    kept = groups.where("root is not null").groupBy("root").agg(first).select("key").union(groups.where("root is null").select("key"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, key, n_shingles, root, component_id`` for every row of ``docs``.

    ``key`` hashes doc_id and text; ``root`` is the same for all rows of a group, and null for texts
    without words.
    """
    share_library(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    key = F.xxhash64("doc_id", "text")
    signatures = scratch.save(
        "signatures",
        docs.select("doc_id", key.alias("key"), "text").mapInArrow(
            partial(_signatures, words=shingle_words),
            "doc_id long, key long, n_shingles long, class binary, bands array<long>",
        ),
    )
    full = signatures.where("n_shingles > 0")
    # Numbers take the place of the classes' digests, so that the many rows of the tables stay short.
    members = full.groupBy("class").agg(F.first("bands").alias("bands"), F.min("key").alias("key"), F.min("doc_id").alias("doc_id"))
    classes = scratch.save("classes", members.withColumn("id", F.monotonically_increasing_id()))
    found = _linked(scratch, docs.select(key.alias("key"), "text"), classes, shingle_words, percent)

    groups = classes.select("id", "class", "doc_id").join(found, "id", "left").select("class", "doc_id", F.coalesce("root", "id").alias("root"))
    names = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = groups.select("class", "root").join(names, "root")
    return signatures.select("doc_id", "key", "n_shingles", "class").join(named, "class", "left").select(
        "doc_id", "key", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _table_keys(classes: DataFrame) -> DataFrame:
    """``key, id``: the tables' keys of every class, of band keys that another class has too."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    met = bands.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("band")
    held = bands.join(met, "band").groupBy("id").agg(F.array_sort(F.collect_set("band")).alias("bands"))
    tables = F.transform("bands", lambda x, i: F.transform(F.slice("bands", i + 2, F.size("bands")), lambda y: F.xxhash64(x, y)))
    return held.where(F.size("bands") > 1).select(F.explode(F.flatten(tables)).alias("key"), "id")


def _mixed(members: DataFrame, order: Column) -> DataFrame:
    """``key, id, leader`` of the buckets that hold several groups; ``leader`` is null for classes of its own group.

    ``members`` has ``key, id, root``; the leader of a bucket is the class that comes first in ``order``.
    """
    members = members.repartition("key")
    buckets = members.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.min_by("id", order).alias("leader"), F.min_by("root", order).alias("leads")
    )
    other = F.when(F.col("root") != F.col("leads"), F.col("leader"))
    return members.join(buckets.where("low < high"), "key").select("key", "id", other.alias("leader"))


def _linked(scratch: Scratch, texts: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, root`` of every class that is linked with another one."""
    buckets = scratch.save("buckets", _mixed(_table_keys(classes).withColumn("root", F.col("id")), F.col("id")))
    asked = classes.select("id", "class", "key").join(buckets.select("id").distinct(), "id")
    sets = scratch.save(
        "sets",
        texts.join(asked, "key").mapInArrow(partial(_sets, words=words), "id long, size int, shingles array<long>").dropDuplicates(["id"]),
    )
    links = scratch.save("links", _confirmed(_likeliest(buckets), sets, percent))
    groups = _groups(scratch, links)
    buckets = scratch.save("buckets", _mixed(_rooted(buckets, groups), F.xxhash64("key", "id")))
    links = scratch.save("links", links.union(_confirmed(_likeliest(buckets), sets, percent)))
    groups = _groups(scratch, links)

    members = _rooted(buckets, groups)
    sizes = members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("groups"))
    gathered = members.join(mixed.where("groups > 1"), "key").select("main", "id", "root").distinct()
    gathered = scratch.save("gathered", gathered.join(sets.select("id", "size"), "id"))
    outside = F.col("root") != F.col("main")
    counts = gathered.groupBy("main").agg(
        F.count(F.lit(1)).alias("n"),
        _blocks(F.lit(True)).alias("blocks"),
        _blocks(outside).alias("outside_blocks"),
    )
    small = gathered.join(counts.where(F.col("n") <= _SMALL), "main")
    other = small.select("main", F.col("id").alias("other"), F.col("root").alias("other_root"))
    pairs = small.join(other, "main").where("id < other and root <> other_root").select("id", "other")

    large = gathered.join(counts.where(F.col("n") > _SMALL), "main").join(sets.drop("size"), "id")
    blocks, outside_blocks = F.col("blocks"), F.col("outside_blocks")
    here = F.pmod(F.xxhash64("id"), blocks), F.pmod(F.xxhash64("id"), outside_blocks)
    columns = ["main", "id", "root", "shingles"]
    inner = large.select(*columns, F.lit(False).alias("asks"), here[0].alias("i"), F.explode(F.sequence(F.lit(0), outside_blocks - 1)).alias("j"))
    asking = large.where("root <> main").select(*columns, F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("i"), here[1].alias("j"))
    asking = asking.select(inner.columns)
    within = inner.unionByName(asking).groupBy("main", "i", "j").applyInArrow(lambda block: _compare(block, percent), "src long, dst long")
    return _groups(scratch, links.union(_confirmed(pairs, sets, percent)).union(within))


def _groups(scratch: Scratch, links: DataFrame) -> DataFrame:
    found = connected_components(links).select(F.col("vertex").alias("id"), F.col("component").alias("root"))
    return scratch.save("groups", found)


def _rooted(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    return buckets.select("key", "id").join(groups, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))


def _likeliest(buckets: DataFrame) -> DataFrame:
    """Each class with the one leader that it shares most buckets with, so there are never more pairs than classes."""
    shared = buckets.where("leader is not null").groupBy("id", "leader").agg(F.count(F.lit(1)).alias("n"))
    return shared.groupBy("id").agg(F.max_by("leader", "n").alias("other"))


def _blocks(counted: Column) -> Column:
    """Into how many blocks the classes for which ``counted`` holds are cut, by their number and their shingles."""
    most = F.greatest(F.count_if(counted) / _BLOCK, F.sum(F.when(counted, F.col("size")).otherwise(0)) / _BLOCK_SHINGLES)
    return F.greatest(F.ceil(most), F.lit(1)).cast("int")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes whose full sets are similar enough, as ``src, dst``."""
    pairs = pairs.select(F.least("id", "other").alias("src"), F.greatest("id", "other").alias("dst")).distinct()
    a = sets.select(F.col("id").alias("src"), F.col("shingles").alias("a"))
    b = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b"))
    both, total = F.size(F.array_intersect("a", "b")), F.size("a") + F.size("b")
    measured = pairs.join(a, "src").join(b, "dst").select("src", "dst", both.alias("both"), total.alias("total"))
    return measured.where(F.col("both") * 100 >= (F.col("total") - F.col("both")) * percent).select("src", "dst")


def _compare(block: pa.Table, percent: int) -> pa.Table:
    """Links from asking classes to others of a block, one for each group that a class reaches."""
    block = block.combine_chunks()
    asks = block["asks"].to_numpy()
    lists = block["shingles"].combine_chunks()
    shingles = [row.values.to_numpy() for row in lists]
    classes, roots = block["id"].to_pylist(), block["root"].to_pylist()
    inner = np.flatnonzero(~asks)
    sizes = np.array([len(shingles[i]) for i in inner])
    flat = np.concatenate([shingles[i] for i in inner]) if len(inner) else np.zeros(0, np.int64)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], np.repeat(np.arange(len(inner)), sizes)[order]
    links = {}
    for i in np.flatnonzero(asks):
        low, high = np.searchsorted(flat, shingles[i], "left"), np.searchsorted(flat, shingles[i], "right")
        both = np.bincount(owner[expand(low, high - low)], minlength=len(inner))
        for j in inner[both * 100 >= (sizes + len(shingles[i]) - both) * percent]:
            if roots[j] != roots[i]:
                links[classes[i], roots[j]] = classes[j]
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array(links.values(), pa.int64())})


def _classes(sets: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A 128-bit digest of each set."""
    total = np.zeros((2, len(sets) + 1), _U)
    np.cumsum(mix(sets + _U(1)), out=total[0, 1:])
    np.cumsum(mix(sets ^ _U(0x6A09E667F3BCC909)), out=total[1, 1:])
    digests = np.ascontiguousarray((total[:, offsets[1:]] - total[:, offsets[:-1]]).T)
    digests += np.diff(offsets).astype(_U)[:, None]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(digests), [None, pa.py_buffer(digests.tobytes())]).cast(pa.binary())


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=_U) * _U(0x9E3779B97F4A7C15)) | _U(1)
    for batch in slices(batches, "text"):
        sets, offsets = shingle_sets(batch.column("text"), words)
        sizes = np.diff(offsets)
        full = sizes > 0
        keys = np.zeros((BANDS, len(sizes)), _U)
        for k, seed in enumerate(seeds):
            if full.any():
                hashed = sets * seed
                hashed ^= hashed >> _U(29)
                keys[k // ROWS, full] = mix(keys[k // ROWS, full] * _U(3) + np.minimum.reduceat(hashed, offsets[:-1][full]))
        ends = pa.array(np.arange(0, len(sizes) * BANDS + 1, BANDS, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("key"), pa.array(sizes), _classes(sets, offsets), pa.ListArray.from_arrays(ends, pa.array(keys.T.ravel().view(np.int64)))],
            ["doc_id", "key", "n_shingles", "class", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each text whose set is the one asked for."""
    for batch in slices(batches, "text"):
        sets, offsets = shingle_sets(batch.column("text"), words)
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(sets.view(np.int64)))
        out = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets).astype(np.int32)), lists], ["id", "size", "shingles"])
        yield out.filter(pa.compute.equal(_classes(sets, offsets), batch.column("class")))
