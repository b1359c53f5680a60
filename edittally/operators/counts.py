"""Grouped counts over parsed edit logs.

Every count is ``groupBy(key).agg(count)``: Spark aggregates partially inside each
scan task before the shuffle, so a hot key (a bot account holding a tenth of all
lines) is collapsed to one row per task and never skews the exchange.

Lines a count cannot use are handled by ``on_malformed``:

* ``"quarantine"`` / ``"drop"``  leave them out of the counts (the jobs in
  :mod:`edittally.plans.jobs` write them to a quarantine with a reason);
* ``"fail"``  fail the job on the first such line, naming it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edittally.functions.numbers import INT32_MAX, INT32_MIN
from edittally.functions.time import local_epoch_day, weekday_name, weekday_of_day, wrap_int32_millis

MALFORMED_MODES = ("quarantine", "drop", "fail")


def count_by(df: DataFrame, *keys: str | Column, name: str = "cnt") -> DataFrame:
    """Number of rows per distinct key; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _line_ref() -> Column:
    """``file_name:byte_offset`` of the current line, for error messages."""
    return F.concat(
        F.coalesce(F.col("file_name"), F.lit("?")),
        F.lit(":"),
        F.coalesce(F.col("byte_offset").cast("string"), F.lit("?")),
    )


def _failing(key: Column, bad: Column, message: str, has_location: bool) -> Column:
    where = _line_ref() if has_location else F.lit("(line)")
    return F.when(bad, F.raise_error(F.concat(F.lit(message + ": "), where)).cast("string")).otherwise(key)


def _checked_count(
    edits: DataFrame,
    key: Column,
    name: str,
    usable: Column,
    on_malformed: str,
    message: str,
) -> DataFrame:
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, not {on_malformed!r}")
    if on_malformed == "fail":
        has_location = {"file_name", "byte_offset"} <= set(edits.columns)
        # The check sits inside the grouping key so that Catalyst cannot prune it.
        return count_by(edits.select(_failing(key, ~usable, message, has_location).alias(name)), name)
    return count_by(edits.where(usable).select(key.alias(name)), name)


# Which lines each count can use.
def user_usable() -> Column:
    """Lines with at least one field have a user."""
    return F.col("n_fields") >= 1


def article_usable() -> Column:
    """Lines with at least two fields have an article."""
    return F.col("n_fields") >= 2


def user_edit_counts(edits: DataFrame, on_malformed: str = "quarantine") -> DataFrame:
    """``user_id, cnt``: lines per user (field 0), repeated lines counted each time."""
    return _checked_count(edits, F.col("user_id"), "user_id", user_usable(), on_malformed, "line without a user field")


def article_edit_counts(edits: DataFrame, on_malformed: str = "quarantine") -> DataFrame:
    """``article_id, cnt``: lines per article (field 1); edits, not editors."""
    return _checked_count(
        edits, F.col("article_id"), "article_id", article_usable(), on_malformed, "line without an article field"
    )


def weekday_key(int32_wrap: bool = False, tz: str = "UTC") -> Column:
    """Weekday of ``epoch_s``: true weekday in ``tz``, or the 32-bit wrapped one."""
    e = F.col("epoch_s")
    if int32_wrap:
        # Milliseconds wrapped to 32 bits, then the UTC date of that instant.
        millis = wrap_int32_millis(e)
        return weekday_of_day(F.floor(millis / F.lit(86_400_000)).cast("int"))
    if tz == "UTC":
        return weekday_name(e)
    return weekday_of_day(local_epoch_day(e, tz))


def weekday_usable(int32_wrap: bool = False) -> Column:
    """Timestamped lines whose field 3 is valid for the chosen weekday mode."""
    e = F.col("epoch_s")
    valid = e.isNotNull()
    if int32_wrap:
        valid = valid & e.between(INT32_MIN, INT32_MAX)
    return valid


def weekday_edit_counts(
    edits: DataFrame, tz: str = "UTC", int32_wrap: bool = False, on_malformed: str = "quarantine"
) -> DataFrame:
    """``weekday, cnt``: timestamped lines per day of the week (at most seven rows).

    Lines with fewer than four fields are skipped silently.  Lines with four or more
    fields whose field 3 is not valid epoch seconds (not a 32-bit integer with
    ``int32_wrap``) are malformed.  ``int32_wrap`` reproduces the overflow of
    computing milliseconds as a 32-bit product.
    """
    stamped = edits.where(F.col("n_fields") >= 4)
    return _checked_count(
        stamped, weekday_key(int32_wrap, tz), "weekday", weekday_usable(int32_wrap), on_malformed, "invalid timestamp"
    )


def with_weekday(edits: DataFrame, tz: str = "UTC", int32_wrap: bool = False) -> DataFrame:
    """Add ``weekday`` (full English name) of ``epoch_s``; null where ``epoch_s`` is."""
    return edits.withColumn("weekday", weekday_key(int32_wrap, tz))


def user_article_edit_counts(edits: DataFrame) -> DataFrame:
    """``user_id, article_id, cnt`` over lines with at least two fields."""
    return count_by(edits.where(article_usable()), "user_id", "article_id")


def distinct_per_key(edits: DataFrame, key: str, other: str, distinct_name: str, total_name: str) -> DataFrame:
    """Per ``key``: number of distinct ``other`` values and number of lines.

    Computed as two aggregations over the (key, other) pair counts rather than one
    ``count(distinct)``: the pair table is pre-aggregated before its shuffle, so a
    hot key or hot pair never lands whole on one task.
    """
    pairs = count_by(edits.where(article_usable()), key, other)
    return pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias(distinct_name),
        F.sum("cnt").alias(total_name),
    )
