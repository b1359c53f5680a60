"""Streaming queries over the edit feed, read as Parquet files arriving in a directory.

The feed arrives in delivery (``ingest_ts``) order.  An edit's *first delivery*
is its row with the smallest ``ingest_ts``.

1. :func:`deliveries_and_new_ids` passes every row on, together with the ids of
   edits that no earlier micro-batch held.  Spark's streaming deduplication
   remembers the ids, and nothing else, in its state store.
2. In ``foreachBatch`` the rows of each edit are reduced to the earliest, which is
   kept if the edit is new.  These first deliveries are written to the sink's
   ``batch_id=<id>`` partition with dynamic partition overwrite, so a replayed
   batch replaces its own partition (the state store is versioned per batch
   too).
3. Derived tables (counts per user, per hour, the leaderboard) are updated from
   exactly the rows committed in step 2.

The state keeps every edit id ever seen.  ``forget_after`` bounds it: an id is
dropped at the earliest that long after its first delivery, on the feed's own
clock, after which a (very late) redelivery would count as new.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edittally.operators.feed import hour_start
from edittally.operators.ordering import top_k_with_ties
from edittally.streaming.tables import add_into, version_before, write_version

FEED_SCHEMA = (
    "edit_id bigint, user_id bigint, article_id bigint, weight int, edit_ts timestamp, "
    "ingest_ts timestamp, origin string, comment string, tags array<string>"
)

BatchHandler = Callable[[DataFrame, int], None]


def read_feed(spark: SparkSession, source_dir: str, files_per_trigger: int = 1, schema: str = FEED_SCHEMA) -> DataFrame:
    """The feed as a stream of Parquet files, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.partitionBy("batch_id")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def deliveries_and_new_ids(stream: DataFrame, forget_after: str | None = None) -> DataFrame:
    """``edit_id, delivery``: every row of the feed, and a row without delivery for each new edit.

    An edit is new in the first micro-batch that holds it.  ``delivery`` has the feed's columns, led
    by ``ingest_ts``.  ``forget_after`` (for example ``"30 days"``) lets old ids go; by default every
    id is remembered.
    """
    if forget_after is None:
        new = stream.select("edit_id").dropDuplicates(["edit_id"])
    else:
        timed = stream.select("edit_id", "ingest_ts").withWatermark("ingest_ts", forget_after)
        new = timed.dropDuplicatesWithinWatermark(["edit_id"]).select("edit_id")
    columns = ["ingest_ts", *(c for c in stream.columns if c != "ingest_ts")]
    rows = stream.select("edit_id", F.struct(*columns).alias("delivery"))
    return rows.unionByName(new, allowMissingColumns=True)


def first_delivery_handler(sink: str, downstream: Sequence[BatchHandler] = ()) -> BatchHandler:
    """``foreachBatch`` function that writes the first deliveries of new edits to ``sink``.

    It takes batches of :func:`deliveries_and_new_ids`; ``downstream`` gets the rows written.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        edits = batch.groupBy("edit_id").agg(
            F.min("delivery").alias("first"), F.bool_or(F.col("delivery").isNull()).alias("is_new")
        )
        firsts = edits.where("is_new").select("first.*")
        stored = firsts.schema.add("batch_id", "integer")
        _write_batch_partition(firsts, sink, batch_id)
        committed = spark.read.schema(stored).parquet(sink).where(F.col("batch_id") == batch_id).drop("batch_id")
        for h in downstream:
            h(committed, batch_id)

    return handle


def counts_handler(store: str, keys: Sequence[str | F.Column], names: Sequence[str], where=None) -> BatchHandler:
    """Add each batch's row counts per key into the versioned table ``store``."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        selected = rows if where is None else rows.where(where)
        delta = selected.groupBy(*keys).agg(F.count(F.lit(1)).alias("edits"))
        previous = version_before(rows.sparkSession, store, batch_id)
        write_version(add_into(previous, delta, names, ["edits"]), store, batch_id)

    return handle


def leaderboard_handler(counts_store: str, board_store: str, k: int = 10) -> BatchHandler:
    """Rewrite the top-``k`` leaderboard from the counts committed for this batch."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        counts = version_before(spark, counts_store, batch_id + 1)
        if counts is None:
            return
        board = top_k_with_ties(counts.withColumnRenamed("edits", "cnt"), "user_id", k, count="cnt")
        write_version(board.withColumnRenamed("cnt", "edits"), board_store, batch_id)

    return handle


def _start(stream: DataFrame, handler: BatchHandler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("append").foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_first_delivery_dedup(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Append each edit's first delivery, once, to ``<out_dir>/firsts``."""
    handler = first_delivery_handler(f"{out_dir}/firsts")
    deliveries = deliveries_and_new_ids(read_feed(spark, source_dir, files_per_trigger), forget_after)
    return _start(deliveries, handler, checkpoint, available_now)


def start_user_edit_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Running edits per user over first deliveries, in ``<out_dir>/user_counts``."""
    counts = counts_handler(f"{out_dir}/user_counts", ["user_id"], ["user_id"])
    handler = first_delivery_handler(f"{out_dir}/firsts", [counts])
    deliveries = deliveries_and_new_ids(read_feed(spark, source_dir, files_per_trigger), forget_after)
    return _start(deliveries, handler, checkpoint, available_now)


def start_hourly_edits(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    forget_after: str | None = None,
) -> StreamingQuery:
    """First deliveries per UTC hour of edit time, in ``<out_dir>/hourly``; late edits update their hour."""
    counts = counts_handler(
        f"{out_dir}/hourly",
        [hour_start(F.col("edit_ts")).alias("window_start")],
        ["window_start"],
        where=F.col("edit_ts").isNotNull(),
    )
    handler = first_delivery_handler(f"{out_dir}/firsts", [counts])
    deliveries = deliveries_and_new_ids(read_feed(spark, source_dir, files_per_trigger), forget_after)
    return _start(deliveries, handler, checkpoint, available_now)


def start_top_editors(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    k: int = 10,
    files_per_trigger: int = 1,
    available_now: bool = True,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Leaderboard of the ``k`` most active editors, rewritten to ``<out_dir>/leaderboard`` every batch."""
    counts = counts_handler(f"{out_dir}/user_counts", ["user_id"], ["user_id"], where=F.col("user_id").isNotNull())
    board = leaderboard_handler(f"{out_dir}/user_counts", f"{out_dir}/leaderboard", k)
    handler = first_delivery_handler(f"{out_dir}/firsts", [counts, board])
    deliveries = deliveries_and_new_ids(read_feed(spark, source_dir, files_per_trigger), forget_after)
    return _start(deliveries, handler, checkpoint, available_now)


def late_route(max_delay_s: int = 3600) -> F.Column:
    """'late' when edit_ts is null or delivery came more than ``max_delay_s`` after it."""
    delay = F.unix_micros("ingest_ts") - F.unix_micros("edit_ts")
    return F.when(F.col("edit_ts").isNull() | (delay > F.lit(max_delay_s * 1_000_000)), F.lit("late")).otherwise(
        F.lit("on_time")
    )


def start_late_event_split(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    max_delay_s: int = 3600,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Route every row to ``<out_dir>/main`` (on time) or ``<out_dir>/quarantine`` (late)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn("route", late_route(max_delay_s)).persist()
        try:
            _write_batch_partition(routed.where(F.col("route") == "on_time"), f"{out_dir}/main", batch_id)
            _write_batch_partition(routed.where(F.col("route") == "late"), f"{out_dir}/quarantine", batch_id)
        finally:
            routed.unpersist()

    return _start(read_feed(spark, source_dir, files_per_trigger), handle, checkpoint, available_now)


def start_hourly_edits_watermark(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    delay: str = "2 hours",
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Edits per hour of edit time, each hour emitted once the watermark passes it.

    The watermark trails the newest edit time seen by ``delay``; an hour is closed
    (written once to ``<out_dir>/closed_hours``) when the watermark passes its end,
    and edits arriving after their hour closed are dropped.  Redeliveries of an
    edit within the watermark are counted once.
    """
    stream = (
        read_feed(spark, source_dir, files_per_trigger)
        .where(F.col("edit_ts").isNotNull())
        .withWatermark("edit_ts", delay)
        .dropDuplicatesWithinWatermark(["edit_id"])
        .groupBy(F.window("edit_ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("edits"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "edits")
    )
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/closed_hours")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
