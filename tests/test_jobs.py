"""The runnable jobs, end to end: text or table in, ordered tab-separated text out.

The small edit-log lines below are made up for the test.
"""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from edittally.plans import edit_log_queries, corpus_queries, tally_queries
from edittally.plans.jobs import run_job

LINES = ["1 10 1 1704067200", "  ", "01 30 1", "", "10 10 5 1234567890 extra", "2 20 1 1.5", "1 10 1 1704067200"]


def read_parts(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    # Lines end in LF only; words may hold other line-break characters such as VT.
    lines = [x for p in parts for x in open(os.path.join(path, p), encoding="utf-8", newline="").read().split("\n")[:-1]]
    return lines, len(parts)


@pytest.fixture
def text_input(scratch):
    d = os.path.join(scratch, "edits")
    os.makedirs(d)
    with open(os.path.join(d, "a.log"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    return d


def test_user_job_from_text(spark, scratch, text_input):
    out = os.path.join(scratch, "users")
    run_job(spark, "user-edits", text_input, out)
    lines, _ = read_parts(out)
    assert lines == ["\t1", "01\t1", "1\t2", "10\t1", "2\t1"]
    q = spark.read.parquet(out + "-quarantine").collect()
    assert [(r.line, r.reason) for r in q] == [("  ", "no_fields")]
    with pytest.raises(FileExistsError):
        run_job(spark, "user-edits", text_input, out)


def test_article_and_weekday_jobs(spark, scratch, text_input):
    run_job(spark, "article-edits", text_input, os.path.join(scratch, "a"))
    assert read_parts(os.path.join(scratch, "a"))[0] == ["10\t3", "20\t1", "30\t1"]
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(scratch, "a-quarantine")).collect())
    assert reasons == ["no_article", "no_fields"]
    run_job(spark, "weekday-edits", text_input, os.path.join(scratch, "w"))
    assert read_parts(os.path.join(scratch, "w"))[0] == ["Friday\t1", "Monday\t2"]
    q = spark.read.parquet(os.path.join(scratch, "w-quarantine")).collect()
    assert [(r.line, r.reason) for r in q] == [("2 20 1 1.5", "invalid_timestamp")]
    run_job(spark, "weekday-edits-as-written", text_input, os.path.join(scratch, "w32"))
    assert read_parts(os.path.join(scratch, "w32"))[0] == ["Friday\t1", "Saturday\t2"]


def test_user_ranking_job_is_one_file(spark, scratch, text_input):
    out = os.path.join(scratch, "rank")
    run_job(spark, "user-ranking", text_input, out)
    lines, n_parts = read_parts(out)
    assert n_parts == 1
    assert lines == ["2\t1", "1\t", "1\t01", "1\t10", "1\t2"]


def test_jobs_on_tables_match_queries(spark, scratch, data_root):
    tables = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "u")
    run_job(spark, "user-edits", f"{tables}/edit_log.parquet", out, input_format="parquet")
    lines, _ = read_parts(out)
    want = [f"{r.user_id}\t{r.cnt}" for r in edit_log_queries.user_counts_in_key_order(spark, tables).collect()]
    assert lines == want
    total = spark.read.parquet(f"{tables}/edit_log.parquet").count()
    quarantined = spark.read.parquet(out + "-quarantine").count()
    assert sum(int(x.split("\t")[1]) for x in lines) + quarantined == total

    out = os.path.join(scratch, "words")
    run_job(spark, "word-ranking", f"{tables}/corpus_lines.parquet", out, input_format="parquet")
    lines, n_parts = read_parts(out)
    assert n_parts == 1
    want = [f"{r.cnt}\t{r.word}" for r in corpus_queries.word_ranking(spark, tables).collect()]
    assert lines == want

    out = os.path.join(scratch, "tally")
    run_job(spark, "tally-ranking", f"{tables}/tally_lines.parquet", out, input_format="parquet")
    lines, n_parts = read_parts(out)
    assert n_parts == 1
    want = [f"{r.cnt}\t{r.key}" for r in tally_queries.tally_ranking(spark, tables).collect()]
    assert lines == want
    bad = spark.read.parquet(out + "-quarantine")
    report = tally_queries.tally_validation_report(spark, tables)
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, report.collect()))


def test_edit_table_job(spark, scratch, data_root):
    tables = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "table")
    run_job(spark, "edit-table", f"{tables}/edit_log.parquet", out, input_format="parquet")
    got = spark.read.parquet(out)
    want = edit_log_queries.parsed_edit_log(spark, tables)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    q = spark.read.parquet(out + "-quarantine")
    assert q.count() == want.where((F.col("n_fields") >= 4) & F.col("epoch_s").isNull()).count()


def test_command_line(scratch, text_input):
    out = os.path.join(scratch, "cli")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    cmd = [sys.executable, "-m", "edittally.plans.jobs", "user-edits", text_input, out]
    subprocess.run(cmd, check=True, env=env, capture_output=True, timeout=300)
    assert read_parts(out)[0][0] == "\t1"
    again = subprocess.run(cmd, env=env, capture_output=True, timeout=300)
    assert again.returncode != 0


def test_repeated_bad_lines_all_reach_the_quarantine(spark, scratch):
    d, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(d)
    with open(os.path.join(d, "a.log"), "w", encoding="utf-8") as f:
        f.write("7 1 1\n" + " \n" * 3 + "7\n" * 2)
    run_job(spark, "article-edits", d, out)
    assert read_parts(out)[0] == ["1\t1"]
    assert spark.read.parquet(out + "-quarantine").count() == 5
    other = os.path.join(scratch, "other")
    with pytest.raises(FileExistsError):
        run_job(spark, "article-edits", d, other, quarantine_path=out + "-quarantine")
    assert not os.path.exists(other)
