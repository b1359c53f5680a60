"""Per-user activity over time: spans, sessions, weekly and monthly activity.

Inputs are timestamped edits (``user_id``, ``epoch_s``).  Each operator first
aggregates (partially, before the shuffle), so a hot account is collapsed per task,
and only then uses a window on a table whose size per user is bounded by the time
span, never by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edittally.functions.time import epoch_day, epoch_to_date, epoch_to_timestamp
from edittally.operators.ordering import top_k_per_group

SESSION_GAP_S = 1800


def _week(seconds: Column) -> Column:
    """The day number of the Monday on or before ``seconds``, in UTC."""
    day = epoch_day(seconds)
    # Day 4 (1970-01-05) is a Monday: weeks are [4 + 7k, 11 + 7k).
    return (day - F.pmod(day - F.lit(4), F.lit(7))).cast("int")


def activity_span(edits: DataFrame) -> DataFrame:
    """``user_id, first_edit, last_edit, active_days, edits`` per user."""
    per_day = edits.groupBy("user_id", epoch_day(F.col("epoch_s")).alias("day")).agg(
        F.min("epoch_s").alias("lo"), F.max("epoch_s").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy("user_id").agg(
        epoch_to_timestamp(F.min("lo")).alias("first_edit"),
        epoch_to_timestamp(F.max("hi")).alias("last_edit"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").alias("edits"),
    )


def sessions(edits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Split each user's edits into sessions separated by more than ``gap_s`` seconds.

    Step 1 aggregates edits into ``gap_s``-wide time buckets per user (min, max,
    count); a bucket that narrow can never contain a gap larger than ``gap_s``, so
    it lies within one session.  Step 2 orders each user's buckets and starts a new
    session where the gap from the previous bucket's last edit exceeds ``gap_s``.
    A user has at most one bucket per ``gap_s`` seconds of time span, however many
    lines they wrote.
    """
    buckets = edits.groupBy("user_id", F.floor(F.col("epoch_s") / F.lit(gap_s)).alias("bucket")).agg(
        F.min("epoch_s").alias("lo"), F.max("epoch_s").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    by_time = Window.partitionBy("user_id").orderBy("bucket")
    starts = buckets.withColumn(
        "new_session",
        F.when(F.col("lo") - F.lag("hi").over(by_time) <= F.lit(gap_s), 0).otherwise(1),
    )
    numbered = starts.withColumn(
        "session",
        F.sum("new_session").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return numbered.groupBy("user_id", "session").agg(
        epoch_to_timestamp(F.min("lo")).alias("session_start"),
        epoch_to_timestamp(F.max("hi")).alias("session_end"),
        F.sum("n").alias("edits"),
    ).drop("session")


def peak_rates(edits: DataFrame, span_s: int = 3600) -> DataFrame:
    """``user_id, peak_edits, peak_start``: the most edits of each user in any stretch of ``span_s`` seconds.

    ``edits`` has ``user_id, edit_ts``; rows without either are left out.  A stretch starts at an edit
    and ends just before ``span_s`` seconds later; of equally busy ones the earliest is given.

    Time is cut into pieces of that length, and a stretch reaches into the next piece at most.  Every
    edit therefore goes to its own piece and, as a follower only, to the one before: a busy account is
    spread over many small windows instead of one.
    """
    span = span_s * 1_000_000
    known = edits.where("user_id is not null and edit_ts is not null")
    times = known.groupBy("user_id", F.unix_micros("edit_ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    own = F.col("at") - F.pmod(F.col("at"), F.lit(span))
    pieces = times.select("user_id", "at", "n", F.explode(F.array(own, own - span)).alias("piece"))
    ahead = Window.partitionBy("user_id", "piece").orderBy("at").rangeBetween(Window.currentRow, span - 1)
    starts = pieces.withColumn("edits", F.sum("n").over(ahead)).where(F.col("at") < F.col("piece") + span)
    best = starts.groupBy("user_id").agg(F.max(F.struct("edits", (-F.col("at")).alias("minus_at"))).alias("best"))
    return best.select("user_id", F.col("best.edits").alias("peak_edits"), F.timestamp_micros(-F.col("best.minus_at")).alias("peak_start"))


def weekly_active(edits: DataFrame) -> DataFrame:
    """``week_start, editors, edits`` for UTC weeks starting on Monday."""
    per_user = edits.groupBy(_week(F.col("epoch_s")).alias("week"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("week").agg(
        F.count(F.lit(1)).alias("editors"), F.sum("n").alias("edits")
    ).select(F.date_from_unix_date(F.col("week")).alias("week_start"), "editors", "edits")


def new_per_month(edits: DataFrame) -> DataFrame:
    """``month, new_editors``: users whose first edit falls in each UTC month."""
    first = edits.groupBy("user_id").agg(F.min("epoch_s").alias("first"))
    month = F.trunc(F.date_from_unix_date(epoch_day(F.col("first"))), "month")
    return first.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("new_editors"))


def retention_cohorts(edits: DataFrame) -> DataFrame:
    """``cohort_month, months_since, users``: how many users of each first month edit in each later month.

    A user is reduced to the set of months with edits, within each task first.  The sets are no longer
    than the time span in months, however much a user edits.
    """
    date = epoch_to_date(F.col("epoch_s"))
    months = edits.groupBy("user_id").agg(F.collect_set((F.year(date) * 12 + F.month(date) - 1).cast("int")).alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counts.select(cohort.alias("cohort_month"), "months_since", "users")


def trending(edits: DataFrame, k: int = 10) -> DataFrame:
    """``week_start, rank, article_id, edits, gain``: per week, the ``k`` articles that gained most edits.

    ``gain`` is the number of edits more than in the calendar week before, weeks starting on Monday.
    Only gains count, and boundary ties stay.  Each weekly count also enters the next week with a
    minus sign, so gains are one more sum and not a join of weeks.
    """
    weekly = edits.groupBy(_week(F.col("epoch_s")).alias("week"), "article_id").agg(F.count(F.lit(1)).alias("edits"))
    here = weekly.select("week", "article_id", "edits", F.col("edits").alias("gain"))
    later = weekly.select(F.col("week") + 7, "article_id", F.lit(0).cast("long"), -F.col("edits"))
    gains = here.union(later).groupBy("week", "article_id").agg(F.sum("edits").alias("edits"), F.sum("gain").alias("gain"))
    best = top_k_per_group(gains.where("gain > 0"), "week", "gain", k)
    return best.select(F.date_from_unix_date("week").alias("week_start"), "rank", "article_id", "edits", "gain")


def edit_wars(history: DataFrame, least: int = 2) -> DataFrame:
    """``edit_date, article_id, reverts, users, switches``: articles on which users revert in turn within a day.

    ``history`` has ``edit_id, user_id, article_id, weight, edit_ts``.  Reverts (weight -1) with a user
    and a time are taken by article and UTC date, in order of time, then edit_id.  A switch is a revert
    by another user than the revert before it; articles with ``least`` switches on a date are returned.
    """
    reverts = history.where("weight = -1 and user_id is not null and edit_ts is not null")
    day = epoch_day(F.floor(F.unix_micros("edit_ts") / 1_000_000))
    reverts = reverts.select("edit_id", "user_id", "article_id", "edit_ts", day.alias("day"))
    before = F.lag("user_id").over(Window.partitionBy("article_id", "day").orderBy("edit_ts", "edit_id"))
    turns = reverts.withColumn("switch", (F.col("user_id") != before).cast("int"))
    # Per user first, so that no set of users is needed.
    per_user = turns.groupBy("day", "article_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("switch").alias("switches"))
    found = per_user.groupBy("day", "article_id").agg(
        F.sum("n").alias("reverts"), F.count(F.lit(1)).alias("users"), F.sum("switches").alias("switches")
    )
    return found.where(F.col("switches") >= least).select(
        F.date_from_unix_date("day").alias("edit_date"), "article_id", "reverts", "users", "switches"
    )
