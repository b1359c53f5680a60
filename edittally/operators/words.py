"""Word counting over text lines.

Words are maximal runs of characters other than space, tab, LF, CR and FF; case,
punctuation and Unicode are kept exactly, so ``The``, ``the`` and ``the,`` are three
words.  Tokens are produced by a generator inside the scan stage and counted with a
partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edittally.functions.text import normalize_word, words
from edittally.operators.ordering import top_k_per_group


def tokenize(df: DataFrame, col: str = "line", keep: list[str] | None = None, with_pos: bool = False) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns carried along.

    ``with_pos`` adds ``pos``, the 0-based index of the word within its line.
    """
    carried = [F.col(c) for c in (keep or [])]
    if with_pos:
        return df.select(*carried, F.posexplode(words(F.col(col))).alias("pos", "word")).withColumn(
            "pos", F.col("pos").cast("int")
        )
    return df.select(*carried, F.explode(words(F.col(col))).alias("word"))


def word_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, cnt``: occurrences of every distinct word."""
    return tokenize(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_total(df: DataFrame, col: str = "line") -> DataFrame:
    """One row ``words``: the total number of word occurrences."""
    return df.select(F.sum(F.size(words(F.col(col)))).alias("words"))


def bigram_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """``first_word, second_word, cnt``: adjacent word pairs within a line.

    The word array is computed once in a projection; the pair generator then only
    slices it (a generator shares no subexpressions, so inlining the tokenizer
    there would run it once per reference).
    """
    w = F.col("_words")
    n = F.greatest(F.size(w) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(w, 1, n), F.slice(w, 2, n))
    return (
        df.select(words(F.col(col)).alias("_words"))
        .select(F.inline(pairs).alias("first_word", "second_word"))
        .groupBy("first_word", "second_word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def normalized_word_counts(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, cnt`` after lower-casing and stripping edge punctuation."""
    norm = tokenize(df, col).select(normalize_word(F.col("word")).alias("word")).where(F.col("word") != "")
    return norm.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_document_frequency(df: DataFrame, col: str = "line", doc: str = "file_name") -> DataFrame:
    """``word, files, cnt``: documents containing each word and its occurrences.

    Counts are first aggregated per (word, document), so the distinct-document
    count needs no per-word set of documents.
    """
    per_doc = tokenize(df, col, keep=[doc]).groupBy("word", doc).agg(F.count(F.lit(1)).alias("cnt"))
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt"))


def word_counts_per_group(df: DataFrame, group: str, col: str = "line") -> DataFrame:
    """``<group>, word, cnt``: word occurrences within each group."""
    return tokenize(df, col, keep=[group]).groupBy(group, "word").agg(F.count(F.lit(1)).alias("cnt"))


def file_stats(df: DataFrame, col: str = "line", file: str = "file_name") -> DataFrame:
    """Per file: ``lines``, ``blank_lines`` (no word), ``words`` and ``bytes``.

    ``bytes`` is the UTF-8 length of every line plus one line break each.
    """
    per_line = df.select(
        file, F.size(words(F.col(col))).alias("_n"), (F.octet_length(F.col(col)) + F.lit(1)).alias("_bytes")
    )
    return per_line.groupBy(file).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_n") == 0, 1)).alias("blank_lines"),
        F.sum("_n").cast("bigint").alias("words"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
    )


def repeated_lines(df: DataFrame, col: str = "line", file: str = "file_name", min_files: int = 2) -> DataFrame:
    """``line, files, occurrences`` for lines with a word found in ``min_files`` files.

    Aggregated first per (line, file) so that boilerplate repeated thousands of
    times is collapsed before the per-line count of distinct files.
    """
    with_words = df.where(F.col(col).rlike(r"[^ \t\n\r\f]"))
    per_file = with_words.groupBy(col, file).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy(col)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("occurrences"))
        .where(F.col("files") >= min_files)
        .withColumnRenamed(col, "line")
    )


def approx_distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row ``rows, distinct``: row count and estimated distinct values of ``col``.

    One pass with a HyperLogLog sketch of 2**15 registers, whose standard error is
    about 0.6 %.  An empty table gives zeros.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(col, 15))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(estimate, F.lit(0)).cast("double").alias("distinct"))


def search_index(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, file_name, cnt, offsets``: where every word stands.

    One row per word and file: its occurrences, and the ``byte_offset`` of each line that holds it,
    once and in order.

    Hardly any word repeats within a line, so grouping before the shuffle would only fill the memory
    of the tasks that read the lines.  The words are dealt out first and grouped where they arrive.
    """
    found = tokenize(df, col, keep=["file_name", "byte_offset"]).repartition("word", "file_name")
    offsets = F.array_sort(F.collect_set("byte_offset"))
    entries = found.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("cnt"), offsets.alias("offsets"))
    return entries.select("word", "file_name", "cnt", "offsets")


def keywords(df: DataFrame, k: int = 10, col: str = "line", doc: str = "file_name") -> DataFrame:
    """``<doc>, rank, word, cnt, score``: the ``k`` words that set each document apart from the others.

    ``score = cnt * ln(documents / documents with the word)``, rounded to six decimals; a word found
    in every document scores 0 and is left out.  Boundary ties stay.
    """
    per_doc = tokenize(df, col, keep=[doc]).groupBy(doc, "word").agg(F.count(F.lit(1)).alias("cnt"))
    spread = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    total = df.select(doc).distinct().agg(F.count(F.lit(1)).alias("n"))
    rarity = F.ln(total.scalar() / F.col("docs"))
    # Words without a score leave before the join, the most frequent ones among them.
    rare = spread.withColumn("rarity", rarity).where("rarity > 0").select("word", "rarity")
    scored = per_doc.join(rare, "word").withColumn("score", F.round(F.col("cnt") * F.col("rarity"), 6)).where("score > 0")
    return top_k_per_group(scored, doc, "score", k).select(doc, "rank", "word", "cnt", "score")
