"""Streaming queries on small feeds and text files written by the test.

The edit rows and lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from edittally.streaming import feed_streams

UTC = dt.timezone.utc


def ts(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def row(edit_id, user, weight, edit_ts, ingest_ts, comment=None):
    return (edit_id, user, 100 + edit_id, weight, edit_ts, ingest_ts, "web", comment, [])


def write_feed_file(spark, directory, rows):
    # One Parquet file per call; files arrive in the order they are written.
    df = spark.createDataFrame(rows, feed_streams.FEED_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(directory)


def read_firsts(spark, out):
    return spark.read.schema(feed_streams.FEED_SCHEMA + ", batch_id int").parquet(f"{out}/firsts").drop("batch_id")


def test_first_delivery_with_bounded_state(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    write_feed_file(spark, src, [row(1, 7, 1, ts(1, 10), ts(1, 10, 1), "first"), row(2, 8, 1, ts(1, 11), ts(1, 11))])
    write_feed_file(spark, src, [row(1, 7, 1, ts(1, 10), ts(2, 9), "again"), row(3, 7, 1, ts(2, 8), ts(2, 9, 5))])
    q = feed_streams.start_first_delivery_dedup(spark, src, out, ckpt, forget_after="30 days")
    q.awaitTermination()
    assert q.exception() is None
    firsts = {(r.edit_id, r.comment) for r in read_firsts(spark, out).collect()}
    assert firsts == {(1, "first"), (2, None), (3, None)}


def test_first_delivery_keeps_the_hour_that_clocks_repeat(spark, scratch):
    # The session runs in New York, where 05:30 and 06:30 UTC on this day have the same local time.
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    times = [dt.datetime(2023, 11, 5, hour, 30, tzinfo=UTC) for hour in (5, 6)]
    write_feed_file(spark, src, [row(i, 7, 1, at, at) for i, at in enumerate(times)] + [row(9, 7, 1, None, times[0])])
    feed_streams.start_user_edit_counts(spark, src, out, ckpt).awaitTermination()
    got = read_firsts(spark, out).select("edit_id", F.unix_seconds("edit_ts").alias("s"), F.unix_seconds("ingest_ts").alias("i")).collect()
    want = [int(at.timestamp()) for at in times]
    assert sorted((r.edit_id, r.s, r.i) for r in got) == [(0, want[0], want[0]), (1, want[1], want[1]), (9, None, want[0])]
