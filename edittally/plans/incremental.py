"""Stored tables kept up to date one day of input at a time.

A store is a directory of commits, ``<store>/commit-<n>-<id>``.  One commit holds all days that were
new when it was written, each reduced on its own: counts per user, or the latest delivery of each
edit, with a column ``day``.  The days found in finished commits (those with Spark's ``_SUCCESS``
marker) are the record of what has been merged.  That makes an update safe to stop and repeat:

* nothing stored is ever rewritten or deleted, so a stop can't lose a merged day;
* a commit that was cut off doesn't count, and its days are merged again by the next run;
* a day that turns up late is merged like any other, whatever was merged before it.

An update costs one scan and one shuffle of the new days, however long the history is.  Readers get
the cumulative table: one aggregation puts the days together.  One run may write to a store at a
time, and a day should be complete when it is merged, since a merged day isn't looked at again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edittally.operators.editlog import arrival_date, parse_edit_log
from edittally.operators.feed import current_edits, edit_date
from edittally.session import file_system
from edittally.sources.lines import read_lines

#: The day of rows whose date can't be read; they are merged together, once.
UNDATED = "undated"
DAY_COUNTS = StructType().add("user_id", "string").add("cnt", "long").add("day", "string")


def _folders(spark: SparkSession, path: str) -> list[str]:
    fs, location = file_system(spark, path)
    if not fs.exists(location):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(location) if status.isDirectory())


def _commits(spark: SparkSession, store: str) -> list[str]:
    """Paths of the finished commits of ``store``, oldest first."""
    paths = [f"{store}/{name}" for name in _folders(spark, store) if name.startswith("commit-")]
    finished = [(path, *file_system(spark, f"{path}/_SUCCESS")) for path in paths]
    return [path for path, fs, marker in finished if fs.exists(marker)]


def _stored(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The rows of all finished commits; ``schema`` includes ``day``."""
    commits = _commits(spark, store)
    return spark.read.schema(schema).parquet(*commits) if commits else spark.createDataFrame([], schema)


def merged_days(spark: SparkSession, store: str) -> list[str]:
    """The days that ``store`` holds, in order: one value per day, read from a single narrow column."""
    days = _stored(spark, store, StructType().add("day", "string")).distinct()
    return sorted(row.day for row in days.collect())


def _day(date: Column) -> Column:
    return F.coalesce(date.cast("string"), F.lit(UNDATED))


def _not_merged(spark: SparkSession, rows: DataFrame, store: str) -> DataFrame:
    """The rows of days that ``store`` doesn't hold; ``rows`` has ``day``."""
    days = merged_days(spark, store)
    return rows.where(~F.col("day").isin(days)) if days else rows


def _commit(spark: SparkSession, store: str, rows: DataFrame, key: str) -> None:
    """Add ``rows`` as one commit, in order of ``day``.  Large days are split by ``key`` over several tasks."""
    path = f"{store}/commit-{len(_commits(spark, store)):08d}-{uuid.uuid4().hex}"
    rows.repartitionByRange("day", key).sortWithinPartitions("day").write.parquet(path)


# -- cumulative counts per user, by arrival date of the edit-log files --------------


def stored_user_counts(spark: SparkSession, store: str) -> DataFrame:
    """``user_id, cnt, last_date`` over all merged days; ``last_date`` is the user's latest day."""
    counts = _stored(spark, store, DAY_COUNTS).where(F.col("user_id").isNotNull())
    last = F.max(F.when(F.col("day") != UNDATED, F.col("day"))).cast("date")
    return counts.groupBy("user_id").agg(F.sum("cnt").alias("cnt"), last.alias("last_date"))


def _commit_user_lines(spark: SparkSession, store: str, lines: DataFrame) -> None:
    """Count the ``lines`` of each ``day`` per user and add them to ``store``."""
    if lines.isEmpty():
        return
    # Lines without a field are counted under a null user, so that a day of nothing else is recorded too.
    counts = parse_edit_log(lines).groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("cnt"))
    _commit(spark, store, counts, "user_id")


def incremental_user_counts(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Merge the arrival dates of ``lines`` that ``store`` doesn't hold yet; return the cumulative counts.

    ``lines`` are edit-log lines with ``file_name`` paths ``edits/YYYY-MM-DD/...``.  Counts follow
    ``user_edit_counts``: lines without fields are left out.  For log files with one directory per
    date, :func:`incremental_user_counts_from_directory` reads only the new directories.
    """
    dated = lines.withColumn("day", _day(arrival_date(F.col("file_name"))))
    _commit_user_lines(spark, store, _not_merged(spark, dated, store))
    return stored_user_counts(spark, store)


def incremental_user_counts_from_directory(spark: SparkSession, root: str, store: str) -> DataFrame:
    """As :func:`incremental_user_counts`, for text files under ``<root>/<YYYY-MM-DD>/``."""
    done = set(merged_days(spark, store))
    new = [day for day in _folders(spark, root) if _is_iso_date(day) and day not in done]
    if new:
        lines = read_lines(spark, [f"{root.rstrip('/')}/{day}" for day in new], with_file=True)
        # The day is the name of the directory just above each file.
        lines = lines.withColumn("day", F.element_at(F.split("file_name", "/"), -2))
        _commit_user_lines(spark, store, lines)
    return stored_user_counts(spark, store)


def _is_iso_date(name: str) -> bool:
    try:
        return dt.date.fromisoformat(name).isoformat() == name
    except ValueError:
        return False


# -- the edit table, by ingest day of the feed --------------------------------------


def incremental_edit_table(spark: SparkSession, events: DataFrame, store: str) -> DataFrame:
    """Merge the ingest days (UTC) of ``events`` that ``store`` doesn't hold yet; return the edit table.

    The table has one row per ``edit_id``, its latest delivery, with ties resolved as in
    :func:`edittally.operators.feed.current_edits`.  Each day is stored with one row per edit.
    """
    new = _not_merged(spark, events.withColumn("day", _day(edit_date(F.col("ingest_ts")))), store)
    if not new.isEmpty():
        _commit(spark, store, current_edits(new, "day"), "edit_id")
    stored = _stored(spark, store, new.schema)
    return current_edits(stored.select(*events.columns))
