"""Named queries over the ``edit_events`` feed of a table directory.

``edit_events`` is a typed feed of edits in delivery order; an edit may be
delivered several times (its latest delivery is its current version).  Each
function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.operators import feed
from edittally.operators.activity import peak_rates
from edittally.operators.counts import count_by
from edittally.operators.words import word_counts
from edittally.plans.incremental import incremental_edit_table
from edittally.session import scratch_path
from edittally.sources.lines import read_table


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row of the feed."""
    return read_table(spark, tables_dir, "edit_events")


def current(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current version (latest delivery) of every edit.

    ``columns`` limits the columns carried through the shuffle (``edit_id`` and
    ``ingest_ts`` are always kept), so a query that needs two columns does not move
    every comment across the network.
    """
    ev = events(spark, tables_dir)
    if columns is not None:
        keep = ["edit_id", "ingest_ts"] + [c for c in columns if c not in ("edit_id", "ingest_ts")]
        ev = ev.select(*keep)
    return feed.current_edits(ev)


def dedup_edit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per edit id: its latest delivery, all columns."""
    return current(spark, tables_dir)


def edit_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edit_id, version``, the edit as delivered, ``valid_from, valid_to``: how every edit stood at any moment."""
    return feed.version_history(events(spark, tables_dir))[0]


def editor_peak_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, peak_edits, peak_start``: the busiest 60 minutes of every editor."""
    return peak_rates(current(spark, tables_dir, ["user_id", "edit_ts"]))


def event_user_edit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, edits, net_weight`` over current edits; anonymous edits as one row."""
    return feed.per_user(current(spark, tables_dir, ["user_id", "weight"]))


def event_article_net_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``article_id, edits, reverts, net_weight`` over current edits."""
    return feed.per_article(current(spark, tables_dir, ["article_id", "weight"]))


def event_weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weekday, cnt``: current edits per UTC weekday of their edit time."""
    cur = current(spark, tables_dir, ["edit_ts"]).where(F.col("edit_ts").isNotNull())
    return count_by(cur, feed.edit_weekday(F.col("edit_ts")).alias("weekday"))


def event_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, edits``: current edits per UTC hour of edit time."""
    cur = current(spark, tables_dir, ["edit_ts"]).where(F.col("edit_ts").isNotNull())
    return count_by(cur, feed.hour_start(F.col("edit_ts")).alias("window_start"), name="edits")


def late_edit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits first delivered more than an hour after they happened."""
    return feed.late_first_deliveries(events(spark, tables_dir))


def redelivered_edit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edit_id, deliveries, changed`` for edits delivered more than once."""
    return feed.redeliveries(events(spark, tables_dir))


def origin_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edit_date, origin, edits``: current edits per UTC edit date and origin."""
    cur = current(spark, tables_dir, ["edit_ts", "origin"]).where(F.col("edit_ts").isNotNull())
    return count_by(cur, feed.edit_date(F.col("edit_ts")).alias("edit_date"), "origin", name="edits")


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``tag, edits``: current edits per tag."""
    return feed.tag_counts(current(spark, tables_dir, ["tags"]))


def comment_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: word frequencies over the comments of current edits."""
    cur = current(spark, tables_dir, ["comment"]).where(F.col("comment").isNotNull())
    return word_counts(cur, "comment")


def edit_counts_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``origin, cnt``: delivered rows per origin (the generic grouped count)."""
    return count_by(events(spark, tables_dir), "origin")


def merge_edit_events_into_table(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The stored edit table after merging every ingest day of the feed that it doesn't hold yet.

    The table lives in ``store`` (default: a fresh directory under the shared checkpoint directory).
    """
    return incremental_edit_table(spark, events(spark, tables_dir), store or scratch_path(spark, "edit-table"))
