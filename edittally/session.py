"""Spark session and shared-storage helpers.

Lineage is cut with reliable ``checkpoint()`` into the directory the cluster names
in ``spark.checkpoint.dir``.  Only a local session without that setting gets a
directory of its own, under the system temporary folder; a cluster session must
name a shared location.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: How many bytes of rows a Python worker gets at a time, where the session doesn't say.
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def get_session(app_name: str = "edittally") -> SparkSession:
    """The active session, or a new one with adaptive execution enabled."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of this session, set up for ``checkpoint()``.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the context).
    A local session without one gets a fresh temporary directory; any other
    session without one is an error, because a machine-local folder is not shared
    between executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared directory (for example on HDFS or object storage)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="edittally-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the shared checkpoint directory for ``name``."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def share_library(spark: SparkSession) -> None:
    """Let the executors' Python workers import this library, wherever the driver found it.

    Unless the session sets another size, they then get rows in batches of 4 MiB: by default a batch
    has 10,000 rows, however long their texts are.
    """
    if BATCH_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)
    _add_library(spark.sparkContext.applicationId)


@lru_cache(maxsize=None)
def _add_library(application_id: str) -> None:
    package = Path(__file__).resolve().parent
    archive = f"{tempfile.mkdtemp(prefix='edittally-library-')}/{package.name}"
    shutil.make_archive(archive, "zip", package.parent, package.name)
    SparkSession.getActiveSession().sparkContext.addPyFile(f"{archive}.zip")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` exists, before any work is done for it."""
    fs, location = file_system(spark, path)
    if fs.exists(location):
        raise FileExistsError(f"output location already exists: {path}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete ``path``, which the caller made itself in this run."""
    fs, location = file_system(spark, path)
    fs.delete(location, True)


class Scratch:
    """Tables that a job writes between its steps, under the shared checkpoint directory.

    A saved table cuts the lineage, survives the loss of any executor and is stored once.
    Saving another table under the same name deletes the earlier one, so a loop keeps one
    version of its state however long it runs.  Spark deletes shuffle files of finished steps only
    when the driver's JVM collects their plans as garbage, so replacing a table also asks for that.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._root = scratch_path(spark, name)
        self._paths: dict[str, str] = {}
        self._saved = 0

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df``, delete the earlier table called ``name``, and return the written rows."""
        self._saved += 1
        path = f"{self._root}/{name}-{self._saved}"
        df.write.parquet(path)
        self.drop(name)
        self._paths[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete the table called ``name``, if there is one; nothing may read it any more."""
        if name in self._paths:
            delete_path(self._spark, self._paths.pop(name))
            self._spark.sparkContext._jvm.System.gc()
