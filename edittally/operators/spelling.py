"""Words that are probably misspelt: rare ones that differ by one character from a frequent one.

Two words are neighbours if one character added, removed or replaced turns one into the other.  Cut
at the right place, and with at most one character left out there, neighbours have the same two
parts.  So every word is filed under all its pairs of parts, and all words filed under one pair are
neighbours of each other.  Only the most frequent word of each pair can be a suggestion, which makes
the search a grouped minimum and an equality join; no words are compared with each other.

The work for a word grows with the square of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def misspellings(counts: DataFrame, times: int = 10, min_length: int = 4) -> DataFrame:
    """``word, cnt, suggestion, suggestion_cnt`` for words with a neighbour at least ``times`` as frequent.

    ``counts`` has ``word, cnt``, one row per word.  Words shorter than ``min_length`` characters are
    only suggested.  The most frequent neighbour is the suggestion, the smallest by bytes among equals.
    """
    frequent = _filed(counts.where(F.col("cnt") >= times))
    best = frequent.groupBy("parts").agg(F.min(F.struct((-F.col("cnt")).alias("minus_cnt"), "word")).alias("best"))
    rare = _filed(counts.where(F.length("word") >= min_length)).join(best, "parts")
    found = rare.where(-F.col("best.minus_cnt") >= F.col("cnt") * times).groupBy("word", "cnt").agg(F.min("best").alias("best"))
    return found.select("word", "cnt", F.col("best.word").alias("suggestion"), (-F.col("best.minus_cnt")).alias("suggestion_cnt"))


def _filed(counts: DataFrame) -> DataFrame:
    """``parts, word, cnt``: each word under the hashes of its two parts, cut anywhere."""
    word = F.col("word")

    def parts(at: Column, left_out: int) -> Column:
        return F.struct(F.xxhash64(F.substr(word, F.lit(1), at)), F.xxhash64(F.substr(word, at + 1 + left_out)))

    cuts = F.transform(F.sequence(F.lit(0), F.length(word)), lambda at: F.array(parts(at, 0), parts(at, 1)))
    return counts.select(F.explode(F.flatten(cuts)).alias("parts"), "word", "cnt")
