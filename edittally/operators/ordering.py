"""Sorting and ranking count tables.

Global sorts use Spark's range exchange and sort in parallel.  Ranks over a whole
table are computed without a single-partition window over all keys: the ranks
depend only on the count value, so they are computed on the histogram of count
values (at most ``sqrt(2 * total)`` distinct values) and joined back on ``cnt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_by_count_desc(counts: DataFrame, key: str, count: str = "cnt") -> DataFrame:
    """``count, key`` rows, largest count first; ties by key bytes ascending."""
    return counts.select(count, key).orderBy(F.col(count).desc(), F.col(key).asc())


def order_by_key(counts: DataFrame, key: str) -> DataFrame:
    """Rows in ascending order of the key's UTF-8 bytes (``10`` before ``2``)."""
    return counts.orderBy(F.col(key).cast("string").asc())


def ranked_counts(df: DataFrame, key: str) -> DataFrame:
    """Count rows per ``key`` and order the counts, largest first, in one plan."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    return order_by_count_desc(counts, key)


def count_histogram(counts: DataFrame, count: str = "cnt", name: str = "n") -> DataFrame:
    """Number of keys per count value."""
    return counts.groupBy(count).agg(F.count(F.lit(1)).alias(name))


def top_k_with_ties(counts: DataFrame, key: str, k: int, count: str = "cnt") -> DataFrame:
    """Keys whose rank is at most ``k``; rank = 1 + number of keys with a larger count.

    Every key tied at the boundary is kept, so there may be more than ``k`` rows.
    At most ``k`` distinct count values can have a rank of ``k`` or better, so the
    ranks are computed on the ``k`` largest values of the count histogram (a
    distributed top-k), and that table of at most ``k`` rows is broadcast to
    select the keys.
    """
    hist = count_histogram(counts, count)
    top = hist.orderBy(F.col(count).desc()).limit(k)
    above = Window.orderBy(F.col(count).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top.select(
        count,
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + F.lit(1)).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)
    return counts.join(F.broadcast(ranks), count).select("rank", key, count)


def rank_all(counts: DataFrame, key: str, count: str = "cnt") -> DataFrame:
    """Every key with ``rank``, ``dense_rank`` and ``share`` of the count total.

    rank = 1 + keys with a larger count; dense_rank = 1 + distinct larger counts.
    Both come from a window over the histogram of count values, which is joined
    back on ``cnt``; Spark broadcasts it when it is small at run time.
    """
    hist = count_histogram(counts, count)
    by_value = Window.orderBy(F.col(count).desc())
    above = by_value.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    ranks = hist.select(
        count,
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + F.lit(1)).cast("int").alias("rank"),
        F.dense_rank().over(by_value).cast("int").alias("dense_rank"),
        F.sum(F.col(count) * F.col("n")).over(everything).alias("_total"),
    )
    return counts.join(ranks, count).select(
        key,
        count,
        "rank",
        "dense_rank",
        (F.col(count) / F.col("_total")).cast("double").alias("share"),
    )


def top_k_per_group(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """The rows of each ``group`` whose ``rank`` is at most ``k``; rank = 1 + rows with a larger ``value``.

    Rows tied at the boundary all stay.  Spark cuts every group to its best rows within each task
    before it moves them, so a large group is never brought together or sorted as a whole.
    """
    rank = F.rank().over(Window.partitionBy(group).orderBy(F.col(value).desc()))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)
