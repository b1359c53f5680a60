"""Models fitted on edit-log activity with Spark ML.

Both models are fitted on small, derived tables that Spark aggregates from the
whole log (one row per day; one row per user), with Spark ML's distributed
estimators.  Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.functions.time import WEEKDAY_NAMES, epoch_day, utc_hour, weekday_of_day
from edittally.operators.editlog import arrival_date, timestamped
from edittally.plans.edit_log_queries import edits
from edittally.session import Scratch

FORECAST_DAYS = 28


def daily_series(edit_rows: DataFrame) -> DataFrame:
    """``day, cnt`` for every day of the log's arrival period, zero-filled.

    The period runs from the first to the last arrival date in the file names;
    edits whose epoch lies outside it (bad clocks, far-future stamps) are left
    out, and days inside it without edits count zero.
    """
    t = timestamped(edit_rows)
    span = edit_rows.select(F.unix_date(arrival_date(F.col("file_name"))).alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    counts = t.groupBy(epoch_day(F.col("epoch_s")).alias("day")).agg(F.count(F.lit(1)).alias("cnt"))
    return days.join(counts, "day", "left").select("day", F.coalesce(F.col("cnt"), F.lit(0)).cast("double").alias("cnt"))


def _features(days: DataFrame) -> DataFrame:
    return days.withColumn("dow", F.pmod(F.col("day") + F.lit(4), F.lit(7)).cast("double")).withColumn(
        "t", F.col("day").cast("double")
    )


def daily_edit_forecast(spark: SparkSession, tables_dir: str, horizon: int = FORECAST_DAYS) -> DataFrame:
    """``forecast_date, weekday, predicted_edits`` for the ``horizon`` days after the log ends.

    Model: daily edits = level + linear trend + one offset per weekday, fitted by
    least squares (Spark ML ``LinearRegression``) on the zero-filled daily series
    of the log's arrival period.  Predictions are clipped at zero.
    """
    series = _features(daily_series(edits(spark, tables_dir)))
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
            VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="cnt", regParam=0.0, solver="normal"),
        ]
    )
    model = pipeline.fit(series)
    last = series.agg(F.max("day").alias("hi"))
    future = _features(
        last.select(F.explode(F.sequence(F.col("hi") + 1, F.col("hi") + horizon)).alias("day"))
    ).withColumn("cnt", F.lit(0.0))
    predicted = model.transform(future)
    return predicted.select(
        F.date_from_unix_date("day").alias("forecast_date"),
        weekday_of_day(F.col("day")).alias("weekday"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_edits"),
    )


def activity_profiles(edit_rows: DataFrame) -> DataFrame:
    """``user_id, edits, profile``: each user's share of edits in each of the 168 weekday-hours.

    The profile is a fixed-length array (slot = weekday * 24 + hour, Sunday first).  Edits are counted
    per slot first, so a user has at most 168 entries to bring together, and most users few.
    """
    t = timestamped(edit_rows)
    slot = (F.pmod(epoch_day(F.col("epoch_s")) + F.lit(4), F.lit(7)) * 24 + utc_hour(F.col("epoch_s"))).cast("int").alias("slot")
    per_slot = t.groupBy("user_id", slot).agg(F.count(F.lit(1)).alias("n"))
    used = per_slot.groupBy("user_id").agg(
        F.sum("n").alias("edits"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("used")
    )
    share = F.transform(
        F.sequence(F.lit(0), F.lit(167)), lambda i: F.coalesce(F.try_element_at("used", i), F.lit(0)) / F.col("edits")
    )
    return used.select("user_id", "edits", share.alias("profile"))


def editor_activity_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """``user_id, cluster, edits, peak_weekday, peak_hour`` grouping editors by when they edit.

    K-means (Spark ML) on each user's normalised weekday-by-hour activity profile;
    ``peak_weekday`` and ``peak_hour`` describe the busiest slot of the user's
    cluster centre.
    """
    dense = activity_profiles(edits(spark, tables_dir)).select("user_id", "edits", array_to_vector("profile").alias("dense"))
    # The assembler stores a vector of mostly zeros as its other entries only.
    sparse = VectorAssembler(inputCols=["dense"], outputCol="features").transform(dense).drop("dense")
    profiles = Scratch(spark, "activity-profiles").save("profiles", sparse)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    centres = spark.createDataFrame(
        [(i, int(max(range(168), key=lambda j: c[j]))) for i, c in enumerate(model.clusterCenters())],
        "cluster int, peak_slot int",
    )
    assigned = model.transform(profiles).select("user_id", F.col("cluster").cast("int"), "edits")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return assigned.join(F.broadcast(centres), "cluster").select(
        "user_id",
        "cluster",
        "edits",
        F.element_at(names, (F.col("peak_slot") / 24).cast("int") + 1).alias("peak_weekday"),
        (F.col("peak_slot") % 24).cast("int").alias("peak_hour"),
    )
