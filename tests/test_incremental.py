"""Incremental stored tables: same result as the one-shot queries, resumable, idempotent.

The log lines and edits that the tests write are made up.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edittally.operators.editlog import arrival_date
from edittally.plans import edit_log_queries, feed_queries
from edittally.plans.incremental import (
    incremental_edit_table,
    incremental_user_counts,
    incremental_user_counts_from_directory,
    merged_days,
)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def cut_off(store: str) -> None:
    """Leave the newest commit as a stop in the middle of its write would: without its marker."""
    os.remove(os.path.join(store, max(os.listdir(store)), "_SUCCESS"))


def test_user_counts_resume_after_stop(spark, scratch, data_root):
    tables = f"{data_root}/sf0.001"
    lines = edit_log_queries.edit_lines(spark, tables)
    store = os.path.join(scratch, "counts")
    early = arrival_date(F.col("file_name")) < "2023-03-01"
    incremental_user_counts(spark, lines.where(early), store)
    before = merged_days(spark, store)
    assert before and before[-1] < "2023-03-01"
    incremental_user_counts(spark, lines, store)
    cut_off(store)
    assert merged_days(spark, store) == before
    final = incremental_user_counts(spark, lines, store)
    assert same_rows(final.select("user_id", "cnt"), edit_log_queries.user_counts(spark, tables))
    commits = os.listdir(store)
    assert same_rows(incremental_user_counts(spark, lines, store), final)
    assert os.listdir(store) == commits


def test_user_counts_last_date(spark, scratch, data_root):
    tables = f"{data_root}/odd"
    final = edit_log_queries.incremental_daily_user_counts(spark, tables, os.path.join(scratch, "c"))
    lines = edit_log_queries.edits(spark, tables).where("n_fields >= 1")
    want = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.max(arrival_date(F.col("file_name"))).alias("last_date")
    )
    assert same_rows(final, want)


def test_edit_table_merge_matches_dedup(spark, scratch, data_root):
    tables = f"{data_root}/odd"
    events = feed_queries.events(spark, tables)
    store = os.path.join(scratch, "edits")
    # The later days first: what a late day brings must not replace newer deliveries.
    incremental_edit_table(spark, events.where("ingest_ts >= timestamp'2023-03-01 00:00:00Z'"), store)
    incremental_edit_table(spark, events, store)
    cut_off(store)
    final = incremental_edit_table(spark, events, store)
    want = feed_queries.dedup_edit_events(spark, tables)
    assert same_rows(final, want)
    assert same_rows(incremental_edit_table(spark, events, store), want)


def test_redelivery_on_a_later_day_replaces_the_edit(spark, scratch):
    def at(day, hour):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    rows = [(1, 1, at(1, 9)), (1, -1, at(2, 9)), (1, 2, at(2, 8)), (2, 1, at(1, 9)), (3, 5, None)]
    events = spark.createDataFrame(rows, "edit_id long, weight int, ingest_ts timestamp")
    store = os.path.join(scratch, "edits")
    incremental_edit_table(spark, events.where("ingest_ts is null or day(ingest_ts) = 1"), store)
    table = incremental_edit_table(spark, events, store)
    assert sorted((r.edit_id, r.weight) for r in table.collect()) == [(1, -1), (2, 1), (3, 5)]
    assert merged_days(spark, store) == ["2024-01-01", "2024-01-02", "undated"]


def test_empty_input(spark, scratch):
    lines = spark.createDataFrame([], "file_name string, line string")
    assert incremental_user_counts(spark, lines, os.path.join(scratch, "none")).collect() == []


def test_user_counts_from_date_directories(spark, scratch):
    root = os.path.join(scratch, "edits")
    files = {
        "2024-01-01/a.log": "1 10 1 1704067200\n2 10 1 1704067300\n",
        "2024-01-03/d.log": "2 10 1 1704240000\n\n",
        "notes/skip.log": "9 9 9 9\n",
    }
    late = {"2024-01-02/b.log": "1 11 1 1704153600\n  \n", "2024-01-02/c.log": "01 12 1\n", "2024-01-04/e.log": "  \n"}
    store = os.path.join(scratch, "store")
    for arrived in (files, late):
        for name, text in arrived.items():
            os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
            with open(os.path.join(root, name), "w", encoding="utf-8") as f:
                f.write(text)
        final = incremental_user_counts_from_directory(spark, root, store)
    got = {(r.user_id, r.cnt, str(r.last_date)) for r in final.collect()}
    assert got == {("1", 2, "2024-01-02"), ("2", 2, "2024-01-03"), ("01", 1, "2024-01-02"), ("", 1, "2024-01-03")}
    assert merged_days(spark, store) == ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]


def test_late_arrival_date_is_merged(spark, scratch):
    def lines(*days):
        return spark.createDataFrame([(f"edits/2024-01-0{d}/a.log", "7 1 1 1700000000") for d in days], "file_name string, line string")

    store = os.path.join(scratch, "late")
    incremental_user_counts(spark, lines(1, 3), store)
    rows = incremental_user_counts(spark, lines(1, 2, 3), store).collect()
    assert [(r.user_id, r.cnt, str(r.last_date)) for r in rows] == [("7", 3, "2024-01-03")]
    assert incremental_user_counts(spark, lines(1, 2, 3, 4), store).first().cnt == 4
