"""Named queries over the ``corpus_lines`` table of a table directory.

``corpus_lines`` holds lines of plain-text documents (``file_name``,
``byte_offset``, ``line``) under ``corpus/<language folder>/<document>.txt``.
Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.functions.text import words
from edittally.operators import spelling
from edittally.operators import words as w
from edittally.operators.ordering import order_by_count_desc, top_k_with_ties
from edittally.sources.lines import read_table


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line."""
    return read_table(spark, tables_dir, "corpus_lines")


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, byte_offset, pos, word``: one row per word occurrence."""
    return w.tokenize(corpus(spark, tables_dir), keep=["file_name", "byte_offset"], with_pos=True)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: occurrences of every distinct word."""
    return w.word_counts(corpus(spark, tables_dir))


def word_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cnt, word``: largest count first, ties by word bytes."""
    return order_by_count_desc(word_counts(spark, tables_dir), "word")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``rank, word, cnt`` of words ranked at most ``k``, boundary ties kept."""
    return top_k_with_ties(word_counts(spark, tables_dir), "word", k)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, files, cnt``: corpus files containing each word, and its occurrences."""
    return w.word_document_frequency(corpus(spark, tables_dir))


def word_counts_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``folder, word, cnt``: word occurrences per language folder."""
    lines = corpus(spark, tables_dir).withColumn("folder", F.get(F.split("file_name", "/"), 1))
    return w.word_counts_per_group(lines, "folder")


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``first_word, second_word, cnt``: adjacent word pairs within lines."""
    return w.bigram_counts(corpus(spark, tables_dir))


def normalized_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt`` ignoring case and edge punctuation."""
    return w.normalized_word_counts(corpus(spark, tables_dir))


def misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt, suggestion, suggestion_cnt``: rare words one character away from a much more frequent one."""
    return spelling.misspellings(normalized_word_counts(spark, tables_dir))


def corpus_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, lines, blank_lines, words, bytes`` per corpus file."""
    return w.file_stats(corpus(spark, tables_dir))


def repeated_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line, files, occurrences`` for lines found verbatim in two or more files."""
    return w.repeated_lines(corpus(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``words, distinct_words``: word occurrences and an estimate of the vocabulary.

    One pass over the corpus with a HyperLogLog sketch (standard error about 0.6 %).
    """
    return w.approx_distinct_count(w.tokenize(corpus(spark, tables_dir)), "word").select(
        F.col("rows").alias("words"), F.col("distinct").alias("distinct_words")
    )


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """``word, est_cnt`` for words making up at least ``support`` of all occurrences.

    The counts are exact: the word count is one partially aggregated shuffle, and
    the threshold ``support * total`` comes from a scalar subquery (computed once
    and inlined, not a join).  Exact counts satisfy any error bound a sketch would.
    """
    lines = corpus(spark, tables_dir)
    counts = w.word_counts(lines)
    total = counts.agg(F.sum("cnt").alias("n"))
    return counts.where(F.col("cnt") >= total.scalar() * F.lit(support)).select(
        "word", F.col("cnt").cast("double").alias("est_cnt")
    )


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, file_name, cnt, offsets``: the files and lines that hold each word."""
    return w.search_index(corpus(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, rank, word, cnt, score``: the ten words that set each file apart."""
    return w.keywords(corpus(spark, tables_dir))
