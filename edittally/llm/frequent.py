"""The most frequent keys of a count table, up to a bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``, as many as fit into ``most`` rows.

    Keys with equal counts come in or stay out together, so the rows never depend on chance.  The
    cut is found on the number of keys per count, and no task sorts all keys.
    """
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("keys")).orderBy(F.desc("n")).limit(most).collect()
    total, least = 0, None
    for row in sizes:
        total += row["keys"]
        if total > most:
            break
        least = row["n"]
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)
