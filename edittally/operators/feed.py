"""The edit feed: typed edit rows delivered, and sometimes redelivered, over time.

An edit may be delivered several times; its *current version* is the delivery with
the greatest ``ingest_ts`` and its *first delivery* the one with the smallest.
Both are chosen with a ``max``/``min`` aggregate of the row as a struct led by
``ingest_ts``, keyed by ``edit_id``: Spark aggregates partially before the shuffle,
so even an edit id repeated across a large share of the feed is reduced per task
instead of landing whole on one task.  Rows that tie on ``ingest_ts`` are ordered
by their other columns (nulls lowest), so the choice is deterministic and a
retried task picks the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edittally.functions.time import weekday_name

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _pick(events: DataFrame, latest: bool, within: Sequence[str] = ()) -> DataFrame:
    cols, keys = events.columns, [*within, "edit_id"]
    ordered = ["ingest_ts"] + [c for c in cols if c not in (*keys, "ingest_ts")]
    row = F.struct(*[F.col(c) for c in ordered])
    chooser = F.max if latest else F.min
    return events.groupBy(*keys).agg(chooser(row).alias("_row")).select(
        *[F.col(c) if c in keys else F.col("_row." + c).alias(c) for c in cols]
    )


def current_edits(events: DataFrame, *within: str) -> DataFrame:
    """One row per ``edit_id`` (in each group of ``within``): its latest delivery, all columns unchanged."""
    return _pick(events, latest=True, within=within)


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``edit_id``: its first delivery, all columns unchanged."""
    return _pick(events, latest=False)


def version_history(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How every edit stood at any moment, and the deliveries that contradict each other.

    The first table has one row per version: ``edit_id, version``, the other columns as delivered,
    ``valid_from`` and ``valid_to`` (null for the last).  A delivery that differs from the one before it
    starts a version; nulls equal each other.  If an edit has different deliveries with one
    ``ingest_ts``, their order is unknown, and all its rows go to the second table instead.

    Deliveries written twice are collapsed before an edit's deliveries are brought together.
    """
    columns = [c for c in events.columns if c not in ("edit_id", "ingest_ts")]
    state = F.struct(*columns)
    moments = events.groupBy("edit_id", "ingest_ts").agg(F.min(state).alias("state"), F.max(state).alias("other"))
    moments = moments.select("edit_id", "ingest_ts", "state", (~F.col("state").eqNullSafe(F.col("other"))).alias("unclear"))
    edit = Window.partitionBy("edit_id")
    by_time = edit.orderBy("ingest_ts")
    marked = moments.select(
        "*",
        (~F.col("state").eqNullSafe(F.lag("state").over(by_time))).alias("changed"),
        F.max("unclear").over(edit).alias("quarantined"),
    )
    versions = marked.where("changed and not quarantined").select(
        "edit_id",
        F.row_number().over(by_time).alias("version"),
        "state.*",
        F.col("ingest_ts").alias("valid_from"),
        F.lead("ingest_ts").over(by_time).alias("valid_to"),
    )
    return versions, events.join(moments.where("unclear").select("edit_id").distinct(), "edit_id", "left_semi")


def edit_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounding toward minus infinity."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND))


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def edit_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def edit_weekday(ts: Column) -> Column:
    """English weekday of the UTC date of ``ts``."""
    return weekday_name(edit_seconds(ts))


def per_user(edits: DataFrame) -> DataFrame:
    """``user_id, edits, net_weight``; anonymous (null) users form one group."""
    return edits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("edits"), F.sum("weight").cast("bigint").alias("net_weight")
    )


def per_article(edits: DataFrame) -> DataFrame:
    """``article_id, edits, reverts, net_weight``; a revert has negative weight."""
    return edits.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count(F.when(F.col("weight") < 0, 1)).alias("reverts"),
        F.sum("weight").cast("bigint").alias("net_weight"),
    )


def late_first_deliveries(events: DataFrame, max_delay_s: int = 3600) -> DataFrame:
    """``edit_id, edit_ts, ingest_ts, delay_s`` of edits first delivered too late.

    ``delay_s`` is whole seconds from edit to delivery, truncated toward zero.
    """
    firsts = first_deliveries(events.select("edit_id", "edit_ts", "ingest_ts")).where(F.col("edit_ts").isNotNull())
    delay = F.expr(f"(unix_micros(ingest_ts) - unix_micros(edit_ts)) div {MICROS_PER_SECOND}")
    return firsts.select("edit_id", "edit_ts", "ingest_ts", delay.alias("delay_s")).where(F.col("delay_s") > max_delay_s)


def redeliveries(events: DataFrame) -> DataFrame:
    """``edit_id, deliveries, changed`` for edits delivered more than once.

    ``changed`` tells whether the deliveries differ in any column but ``ingest_ts``
    (nulls equal, lists compared element by element).  Rows are first grouped by
    edit and content, so identical redeliveries collapse before the shuffle.
    """
    content = F.struct(*[F.col(c) for c in events.columns if c not in ("edit_id", "ingest_ts")])
    versions = events.groupBy("edit_id", content.alias("_content")).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("edit_id")
        .agg(F.sum("n").alias("deliveries"), (F.count(F.lit(1)) > 1).alias("changed"))
        .where(F.col("deliveries") >= 2)
    )


def tag_counts(edits: DataFrame) -> DataFrame:
    """``tag, edits``: each element of ``tags`` counts once; null elements skipped."""
    return (
        edits.select(F.explode("tags").alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("edits"))
    )
