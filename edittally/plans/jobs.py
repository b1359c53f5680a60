"""The batch jobs: raw text in, ordered tab-separated counts out.

Each job reads every line of its input (a directory of text files, or a Parquet
table with a ``line`` column), counts, and writes ``key<TAB>count`` text to a new
output location; the write fails if that location exists.  Lines a job cannot use
go to a quarantine location with ``file_name, byte_offset, line, reason``.

Every unusable line is kept, repeated ones too, so counts and quarantine add up to
the lines read.

Run as::

    python -m edittally.plans.jobs user-edits INPUT OUTPUT [--quarantine PATH]

See ``python -m edittally.plans.jobs --help`` for every job.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.functions.numbers import INT32_MAX, INT32_MIN
from edittally.operators.counts import weekday_key
from edittally.operators.editlog import clean_edits, line_status, parse_edit_log
from edittally.operators.words import search_index, tokenize
from edittally.session import get_session, refuse_existing
from edittally.sources.lines import read_lines, read_lines_with_offsets
from edittally.sources.tally import parse_count_lines, tally_status
from edittally.sources.tsv import write_tsv

QUARANTINE_COLUMNS = ["file_name", "byte_offset", "line", "reason"]


@dataclass
class CountResult:
    """A count table and the lines that could not be counted."""

    counts: DataFrame
    quarantine: DataFrame


def _tagged_count(rows: DataFrame, key: Column, key_name: str, usable: Column, reason: Column) -> CountResult:
    return CountResult(
        counts=rows.where(usable).groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("cnt")),
        quarantine=rows.where(~usable).select("file_name", "byte_offset", "line", reason.alias("reason")),
    )


def user_counts_with_quarantine(lines: DataFrame) -> CountResult:
    """Lines per user (field 0); lines with no field are quarantined."""
    edits = parse_edit_log(lines, keep_line=True)
    return _tagged_count(edits, F.col("user_id"), "user_id", F.col("n_fields") >= 1, F.lit("no_fields"))


def article_counts_with_quarantine(lines: DataFrame) -> CountResult:
    """Lines per article (field 1); lines with fewer than two fields are quarantined."""
    edits = parse_edit_log(lines, keep_line=True)
    reason = F.when(F.col("n_fields") == 0, F.lit("no_fields")).otherwise(F.lit("no_article"))
    return _tagged_count(edits, F.col("article_id"), "article_id", F.col("n_fields") >= 2, reason)


def weekday_counts_with_quarantine(lines: DataFrame, int32_wrap: bool = False, tz: str = "UTC") -> CountResult:
    """Timestamped lines per weekday; lines with fewer than four fields are skipped.

    Lines with four or more fields and an unusable time field are quarantined:
    not epoch seconds, or (with ``int32_wrap``) not a 32-bit integer.
    """
    edits = parse_edit_log(lines, keep_line=True).where(F.col("n_fields") >= 4)
    usable = F.col("epoch_s").isNotNull()
    reason = F.lit("invalid_timestamp")
    if int32_wrap:
        usable = usable & F.col("epoch_s").between(INT32_MIN, INT32_MAX)
        reason = F.lit("not_int32")
    return _tagged_count(edits, weekday_key(int32_wrap, tz), "weekday", usable, reason)


def word_counts_result(lines: DataFrame) -> CountResult:
    """Occurrences per word; no line is rejected."""
    counts = tokenize(lines, "line").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    empty = lines.where(F.lit(False)).select(*QUARANTINE_COLUMNS[:3], F.lit(None).cast("string").alias("reason"))
    return CountResult(counts=counts, quarantine=empty)


def tally_rows_with_quarantine(lines: DataFrame, wide: bool = False) -> CountResult:
    """Valid ``key<TAB>count`` lines as ``cnt, key``; malformed lines quarantined.

    Counts have 32 bits, or 64 with ``wide``.
    """
    parsed = parse_count_lines(lines.withColumn("_line", F.col("line")), "line", wide)
    status = tally_status(F.col("_line"), wide)
    return CountResult(
        counts=parsed.where(F.col("valid")).select("cnt", "key"),
        quarantine=parsed.where(~F.col("valid")).select(
            "file_name", "byte_offset", F.col("_line").alias("line"), status.alias("reason")
        ),
    )


def edit_table_with_quarantine(lines: DataFrame) -> CountResult:
    """Typed edit table, one row per line; bad time fields also quarantined."""
    edits = parse_edit_log(lines, keep_line=True)
    table = edits.select("file_name", "byte_offset", "user_id", "article_id", "epoch_s", "n_fields")
    quarantine = edits.where((F.col("n_fields") >= 4) & F.col("epoch_s").isNull()).select(
        "file_name", "byte_offset", "line", F.lit("invalid_timestamp").alias("reason")
    )
    return CountResult(counts=table, quarantine=quarantine)


def clean_edits_with_quarantine(lines: DataFrame) -> CountResult:
    """Every edit once; all lines that are no timestamped edit are quarantined with their status."""
    edits = parse_edit_log(lines, keep_line=True, with_weight=True)
    unusable = edits.where((F.col("n_fields") < 4) | F.col("epoch_s").isNull())
    return CountResult(counts=clean_edits(edits), quarantine=unusable.select("file_name", "byte_offset", "line", line_status().alias("reason")))


def search_index_result(lines: DataFrame) -> CountResult:
    """The search index of the lines; no line is rejected."""
    return CountResult(counts=search_index(lines), quarantine=word_counts_result(lines).quarantine)


@dataclass(frozen=True)
class JobSpec:
    key: str
    build: object
    ranking: bool = False
    #: Columns by which a table (Parquet) is ordered; the first one divides it into folders if ``folders`` is set.
    table: tuple[str, ...] = ()
    folders: bool = False
    #: Whether the result itself needs the place of each line in its file.
    places: bool = False
    help: str = ""


JOBS: dict[str, JobSpec] = {
    "user-edits": JobSpec("user_id", user_counts_with_quarantine, help="edits per user, user<TAB>count in key order"),
    "article-edits": JobSpec(
        "article_id", article_counts_with_quarantine, help="edits per article, article<TAB>count in key order"
    ),
    "weekday-edits": JobSpec("weekday", weekday_counts_with_quarantine, help="edits per true UTC weekday"),
    "weekday-edits-as-written": JobSpec(
        "weekday",
        lambda lines: weekday_counts_with_quarantine(lines, int32_wrap=True),
        help="edits per weekday as counted with 32-bit milliseconds (the legacy overflowing output)",
    ),
    "word-count": JobSpec("word", word_counts_result, help="occurrences per word, word<TAB>count in key order"),
    "user-ranking": JobSpec(
        "user_id", user_counts_with_quarantine, ranking=True, help="one file of count<TAB>user, largest first"
    ),
    "article-ranking": JobSpec(
        "article_id", article_counts_with_quarantine, ranking=True, help="one file of count<TAB>article, largest first"
    ),
    "word-ranking": JobSpec("word", word_counts_result, ranking=True, help="one file of count<TAB>word, largest first"),
    "tally-ranking": JobSpec(
        "key",
        tally_rows_with_quarantine,
        ranking=True,
        help="key<TAB>count lines rewritten as one file of count<TAB>key, largest first",
    ),
    "wide-tally-ranking": JobSpec(
        "key", lambda lines: tally_rows_with_quarantine(lines, wide=True), ranking=True, help="as tally-ranking, with counts of up to 64 bits"
    ),
    "edit-table": JobSpec(
        "", edit_table_with_quarantine, table=("file_name", "byte_offset"), places=True, help="typed edit table (Parquet), one row per line"
    ),
    "clean-edits": JobSpec(
        "", clean_edits_with_quarantine, table=("edit_date", "user_id"), folders=True,
        help="every edit once (Parquet), one folder per edit date",
    ),
    "search-index": JobSpec(
        "", search_index_result, table=("word", "file_name"), places=True, help="the files and lines that hold each word (Parquet), by word"
    ),
}


def load_lines(spark: SparkSession, path: str, input_format: str = "text", places: bool = True) -> DataFrame:
    """Input lines as ``file_name, byte_offset, line``.

    ``text`` reads text files; without ``places``, ``byte_offset`` is null and reading is cheaper.
    ``parquet`` reads a table that has a ``line`` column and, optionally, ``file_name`` and
    ``byte_offset``.
    """
    if input_format == "text":
        if places:
            return read_lines_with_offsets(spark, path)
        df = read_lines(spark, path, with_file=True)
        return df.select("file_name", F.lit(None).cast("bigint").alias("byte_offset"), "line")
    if input_format == "parquet":
        df = spark.read.parquet(path)
        cols = set(df.columns)
        return df.select(
            F.col("file_name") if "file_name" in cols else F.lit(None).cast("string").alias("file_name"),
            F.col("byte_offset") if "byte_offset" in cols else F.lit(None).cast("bigint").alias("byte_offset"),
            "line",
        )
    raise ValueError(f"unknown input format {input_format!r}")


def run_job(
    spark: SparkSession,
    job: str,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    input_format: str = "text",
) -> None:
    """Run ``job`` from ``input_path`` to the new location ``output_path``."""
    spec = JOBS[job]
    # Fail before any work when the output exists, as the write itself would.
    q_path = quarantine_path or output_path.rstrip("/") + "-quarantine"
    refuse_existing(spark, output_path)
    refuse_existing(spark, q_path)
    # Only the lines set aside need their places, so the count itself reads plain lines.
    counts = spec.build(load_lines(spark, input_path, input_format, places=spec.places)).counts
    quarantine = spec.build(load_lines(spark, input_path, input_format)).quarantine
    if spec.table:
        writer = counts.repartitionByRange(*spec.table).sortWithinPartitions(*spec.table).write.mode("errorifexists")
        (writer.partitionBy(spec.table[0]) if spec.folders else writer).parquet(output_path)
    elif spec.ranking:
        write_tsv(
            counts.select("cnt", spec.key),
            output_path,
            order_by=[F.col("cnt").desc(), F.col(spec.key).asc()],
            single_file=True,
        )
    else:
        write_tsv(counts.select(spec.key, "cnt"), output_path, order_by=[F.col(spec.key).asc()])
    quarantine.write.mode("errorifexists").parquet(q_path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m edittally.plans.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS), help="; ".join(f"{k}: {v.help}" for k, v in sorted(JOBS.items())))
    parser.add_argument("input", help="input text files (file, directory or glob) or Parquet table")
    parser.add_argument("output", help="new output location")
    parser.add_argument("--quarantine", help="where unusable lines go (default: OUTPUT-quarantine)")
    parser.add_argument("--input-format", choices=["text", "parquet"], default="text")
    args = parser.parse_args(argv)
    spark = get_session(f"edittally {args.job}")
    try:
        run_job(spark, args.job, args.input, args.output, args.quarantine, args.input_format)
    except FileExistsError as exc:
        print(str(exc), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
