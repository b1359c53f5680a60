"""Named queries over the ``edit_log`` table of a table directory.

``edit_log`` holds raw lines of edit-log text files: ``file_name``, ``byte_offset``
and ``line``.  Every query here parses the lines with
:func:`edittally.operators.editlog.parse_edit_log` and reads the whole table.
Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.functions.time import epoch_day, utc_hour, weekday_name
from edittally.operators import activity
from edittally.operators.archive import archive_catalogue
from edittally.operators.counts import (
    article_edit_counts,
    count_by,
    distinct_per_key,
    user_article_edit_counts,
    user_edit_counts,
    weekday_edit_counts,
    weekday_key,
)
from edittally.operators.editlog import arrival_date, clean_edits, keep_timestamped, line_status, parse_edit_log, timestamped
from edittally.operators.ordering import count_histogram, order_by_count_desc, order_by_key, rank_all, top_k_with_ties
from edittally.operators.pseudonyms import pseudonymise
from edittally.operators.recommend import recommend_articles
from edittally.plans.incremental import incremental_user_counts
from edittally.session import scratch_path
from edittally.sources.lines import read_table
from edittally.sources.tsv import write_tsv

EDIT_TABLE_COLUMNS = ["file_name", "byte_offset", "user_id", "article_id", "epoch_s", "n_fields"]


def edit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``edit_log`` lines."""
    return read_table(spark, tables_dir, "edit_log")


def edits(spark: SparkSession, tables_dir: str, keep_line: bool = False) -> DataFrame:
    """The parsed edit log (see ``parse_edit_log``)."""
    return parse_edit_log(edit_lines(spark, tables_dir), keep_line=keep_line)


# -- parsing ------------------------------------------------------------------


def parsed_edit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as ``file_name, byte_offset, user_id, article_id, epoch_s, n_fields``."""
    return edits(spark, tables_dir).select(*EDIT_TABLE_COLUMNS)


def timestamped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines with at least four fields (epoch may still be null)."""
    return keep_timestamped(edits(spark, tables_dir)).select(*EDIT_TABLE_COLUMNS)


def edit_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, byte_offset, epoch_s, weekday`` of every line with a valid epoch."""
    return timestamped(edits(spark, tables_dir)).select(
        "file_name", "byte_offset", "epoch_s", weekday_name(F.col("epoch_s")).alias("weekday")
    )


# -- the count jobs' tables ---------------------------------------------------


def user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, cnt``: lines per user; lines without fields are left out."""
    return user_edit_counts(edits(spark, tables_dir))


def article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``article_id, cnt``: lines per article; lines with fewer than two fields left out."""
    return article_edit_counts(edits(spark, tables_dir))


def strict_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article counts that fail the whole job on a line without an article field."""
    return article_edit_counts(edits(spark, tables_dir), on_malformed="fail")


def weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weekday, cnt`` by the true UTC weekday of valid epochs."""
    return weekday_edit_counts(edits(spark, tables_dir))


def weekday_counts_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weekday, cnt`` as counted with 32-bit milliseconds (the legacy overflowing output)."""
    return weekday_edit_counts(edits(spark, tables_dir), int32_wrap=True)


def weekday_counts_in_zone(spark: SparkSession, tables_dir: str, tz: str = "America/Los_Angeles") -> DataFrame:
    """``weekday, cnt`` by the local weekday in ``tz``."""
    return weekday_edit_counts(edits(spark, tables_dir), tz=tz)


def user_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cnt, user_id`` largest count first, ties by user bytes."""
    return order_by_count_desc(user_counts(spark, tables_dir), "user_id")


def article_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cnt, article_id`` largest count first, ties by article bytes."""
    return order_by_count_desc(article_counts(spark, tables_dir), "article_id")


def user_counts_in_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, cnt`` in ascending byte order of ``user_id``."""
    return order_by_key(user_counts(spark, tables_dir), "user_id")


# -- rankings and distributions -----------------------------------------------


def top_editors(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``rank, user_id, cnt`` of users ranked at most ``k``, boundary ties kept."""
    return top_k_with_ties(user_counts(spark, tables_dir), "user_id", k)


def top_articles(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``rank, article_id, cnt`` of articles ranked at most ``k``, boundary ties kept."""
    return top_k_with_ties(article_counts(spark, tables_dir), "article_id", k)


def user_edit_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, cnt, rank, dense_rank, share`` for every user."""
    return rank_all(user_counts(spark, tables_dir), "user_id")


def edit_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edits, users``: how many users made exactly ``edits`` edits."""
    return count_histogram(user_counts(spark, tables_dir), "cnt", "users").withColumnRenamed("cnt", "edits")


def approx_user_edit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``q, edits`` for the median, 90th and 99th percentile and maximum of edits per user.

    Percentiles come from Spark's mergeable quantile summary (rank error 1e-4);
    the maximum is exact.
    """
    counts = user_counts(spark, tables_dir)
    qs = [0.5, 0.9, 0.99]
    summary = counts.agg(
        F.percentile_approx("cnt", qs, 10000).alias("p"),
        F.max("cnt").alias("mx"),
    )
    values = F.array(*[F.struct(F.lit(q).alias("q"), F.get("p", i).cast("double").alias("edits")) for i, q in enumerate(qs)],
                     F.struct(F.lit(1.0).alias("q"), F.col("mx").cast("double").alias("edits")))
    return summary.select(F.inline(values))


# -- pairs and distinct counts ------------------------------------------------


def user_article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, article_id, cnt`` over lines with at least two fields."""
    return user_article_edit_counts(edits(spark, tables_dir))


def distinct_editors_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``article_id, editors, edits``: distinct users and lines per article."""
    return distinct_per_key(edits(spark, tables_dir), "article_id", "user_id", "editors", "edits")


def distinct_articles_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, articles, edits``: distinct articles and lines per user."""
    return distinct_per_key(edits(spark, tables_dir), "user_id", "article_id", "articles", "edits")


def approx_distinct_editors_per_article(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``article_id, editors, edits`` with the number of distinct editors as a double.

    The count is exact, from the (user, article) pair table that is aggregated
    partially before its shuffle.  Spark's HyperLogLog++ keeps a dense register
    array for every group, so per-article sketches would ship kilobytes for each
    of the many articles with a handful of editors; the pair table is smaller and
    meets any error bound.
    """
    exact = distinct_per_key(edits(spark, tables_dir), "article_id", "user_id", "editors", "edits")
    return exact.select("article_id", F.col("editors").cast("double").alias("editors"), "edits")


# -- time ---------------------------------------------------------------------


def daily_edit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edit_date, cnt``: timestamped lines per UTC calendar date."""
    day = epoch_day(F.col("epoch_s"))
    per_day = count_by(timestamped(edits(spark, tables_dir)), day.alias("day"))
    return per_day.select(F.date_from_unix_date(F.col("day")).alias("edit_date"), "cnt")


def weekday_hour_edit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weekday, hour, cnt``: the weekly activity grid in UTC."""
    t = timestamped(edits(spark, tables_dir))
    return count_by(t, weekday_name(F.col("epoch_s")).alias("weekday"), utc_hour(F.col("epoch_s")).alias("hour"))


def user_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, weekday, cnt``: each user's timestamped lines per UTC weekday."""
    t = timestamped(edits(spark, tables_dir))
    return count_by(t, "user_id", weekday_key().alias("weekday"))


def user_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, first_edit, last_edit, active_days, edits`` per timestamped user."""
    return activity.activity_span(timestamped(edits(spark, tables_dir)))


def edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, session_start, session_end, edits`` with a 30-minute inactivity gap."""
    return activity.sessions(timestamped(edits(spark, tables_dir)))


def weekly_active_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``week_start, editors, edits`` per UTC week starting Monday."""
    return activity.weekly_active(timestamped(edits(spark, tables_dir)))


def new_editors_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``month, new_editors``: users by the UTC month of their first edit."""
    return activity.new_per_month(timestamped(edits(spark, tables_dir)))


def late_edit_lines(spark: SparkSession, tables_dir: str, max_lag_days: int = 1) -> DataFrame:
    """Lines whose file arrived more than ``max_lag_days`` after the edit's UTC date."""
    t = timestamped(edits(spark, tables_dir))
    arrived = arrival_date(F.col("file_name"))
    lag = F.date_diff(arrived, F.date_from_unix_date(epoch_day(F.col("epoch_s"))))
    return (
        t.select("file_name", "byte_offset", "epoch_s", arrived.alias("arrival_date"), lag.cast("int").alias("lag_days"))
        .where(F.col("lag_days") > max_lag_days)
    )


def trending_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``week_start, rank, article_id, edits, gain``: the ten articles that gained most edits each week."""
    return activity.trending(timestamped(edits(spark, tables_dir)))


def editor_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cohort_month, months_since, users``: users of each first month still editing in later months."""
    return activity.retention_cohorts(timestamped(edits(spark, tables_dir)))


def user_article_first_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, article_id, first_edit, last_edit`` of every pair with a timestamped line."""
    times = timestamped(edits(spark, tables_dir)).groupBy("user_id", "article_id").agg(F.min("epoch_s").alias("lo"), F.max("epoch_s").alias("hi"))
    return times.select("user_id", "article_id", F.timestamp_seconds("lo").alias("first_edit"), F.timestamp_seconds("hi").alias("last_edit"))


def article_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, rank, article_id, score``: ten articles for every editor that they haven't edited."""
    return recommend_articles(edits(spark, tables_dir).where("n_fields >= 2"))


def clean_edit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, article_id, weight, epoch_s, edit_date, copies``: every edit of the log once."""
    return clean_edits(parse_edit_log(edit_lines(spark, tables_dir), with_weight=True))


def article_edit_wars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edit_date, article_id, reverts, users, switches``: articles on which users revert in turn."""
    return activity.edit_wars(read_table(spark, tables_dir, "article_history"))


# -- passing the log on -------------------------------------------------------


def edit_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, archive_name, start_byte, bytes, lines``: each source file's place in its monthly archive."""
    return archive_catalogue(edit_lines(spark, tables_dir))


def pseudonymous_edit_log(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """``file_name, byte_offset, line`` with a pseudonym for every user.

    Without a ``secret`` a new random one is used once, so nobody can link the copy to another.
    """
    return pseudonymise(edit_lines(spark, tables_dir).select("file_name", "byte_offset", "line"), secret or secrets.token_bytes(32))


# -- line quality -------------------------------------------------------------


def duplicate_edit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line, occurrences`` for line texts (with at least one field) seen twice or more."""
    lines = edit_lines(spark, tables_dir)
    # A line has at least one field unless it is non-empty and all separators.
    has_field = (F.length("line") == 0) | F.col("line").rlike(r"[^ \t\n\x0B\f\r]")
    return (
        lines.where(has_field)
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, byte_offset, line, status`` of every line some count job cannot use."""
    e = edits(spark, tables_dir, keep_line=True)
    return e.select("file_name", "byte_offset", "line", line_status().alias("status")).where(F.col("status") != "ok")


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``status, lines``: lines per validation status, good ones included."""
    return count_by(edits(spark, tables_dir), line_status().alias("status"), name="lines")


# -- sampling -----------------------------------------------------------------


def sample_edit_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each line kept independently with probability ``fraction``, reproducibly.

    The decision is a hash of ``(seed, file_name, byte_offset)`` mapped to [0, 1),
    so the same seed and input give the same rows however the table is split into
    partitions or tasks are retried.
    """
    lines = edit_lines(spark, tables_dir)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("file_name"), F.col("byte_offset")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return lines.where(u < F.lit(fraction))



# -- the tab-separated sink, round trip ---------------------------------------


def user_counts_tsv(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write user counts as ``user<TAB>count`` text to a new location; read the lines back.

    ``location`` defaults to a fresh directory under the session's shared
    checkpoint directory.  The write happens when this function is called.
    """
    target = location or scratch_path(spark, "user-counts-tsv")
    write_tsv(user_counts(spark, tables_dir), target, columns=["user_id", "cnt"], order_by=["user_id"])
    return spark.read.text(target).withColumnRenamed("value", "line")


def incremental_daily_user_counts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """``user_id, cnt, last_date`` kept up to date by arrival date.

    The stored table lives in ``store`` (default: a fresh directory under the shared checkpoint
    directory); only arrival dates that it doesn't hold yet are counted.
    """
    target = store or scratch_path(spark, "daily-user-counts")
    return incremental_user_counts(spark, edit_lines(spark, tables_dir), target)
