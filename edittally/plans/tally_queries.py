"""Named queries over the ``tally_lines`` table of a table directory.

``tally_lines`` holds ``key<TAB>count`` lines written by earlier count jobs.  Each
function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.sources.lines import read_table
from edittally.sources.tally import parse_count_lines, tally_status


def tally_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tally line."""
    return read_table(spark, tables_dir, "tally_lines")


def parsed_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, byte_offset, key, cnt, valid`` for every line."""
    return parse_count_lines(tally_lines(spark, tables_dir))


def tally_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cnt, key`` of every valid line (keys not merged), largest count first."""
    valid = parsed_count_lines(spark, tables_dir).where(F.col("valid"))
    return valid.select("cnt", "key").orderBy(F.col("cnt").desc(), F.col("key").asc())


def wide_tally_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`tally_ranking`, with counts of up to 64 bits, so that the busiest keys stay in."""
    valid = parse_count_lines(tally_lines(spark, tables_dir), wide=True).where(F.col("valid"))
    return valid.select("cnt", "key").orderBy(F.col("cnt").desc(), F.col("key").asc())


def tally_key_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, total, lines`` summed over valid lines, largest total first."""
    valid = parsed_count_lines(spark, tables_dir).where(F.col("valid"))
    totals = valid.groupBy("key").agg(F.sum("cnt").alias("total"), F.count(F.lit(1)).alias("lines"))
    return totals.orderBy(F.col("total").desc(), F.col("key").asc())


def tally_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, byte_offset, line, reason`` of every malformed line."""
    lines = tally_lines(spark, tables_dir)
    return lines.select("file_name", "byte_offset", "line", tally_status(F.col("line")).alias("reason")).where(
        F.col("reason") != "ok"
    )
