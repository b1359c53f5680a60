"""Reading lines of text files and stored tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edittally.session import share_library


def read_lines(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """One row per line of the text files at ``path`` (files, directories or globs).

    Spark's line reader ends lines at LF, CR LF or CR, drops a leading UTF-8
    byte-order mark, decompresses ``.gz`` (and other Hadoop codecs) by extension
    and skips files whose names start with ``_`` or ``.``.  The result has column
    ``line`` and, with ``with_file``, the source ``file_name``.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_file:
        return df.select(F.col("_metadata.file_path").alias("file_name"), "line")
    return df


def read_lines_with_offsets(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """``file_name, byte_offset, line`` for every line that :func:`read_lines` gives.

    ``byte_offset`` is the number of bytes before the line in the uncompressed file, however Spark
    divides the file.  Line ends of two bytes count as two, and a leading byte-order mark shifts all
    lines but the first by three.  In compressed files such a mark can't be seen and counts nothing.

    Each task adds up the lengths of its own lines, without moving them.  Where files are divided, the
    bytes of all earlier parts come in through a table with one row per part, which Spark broadcasts
    while it is small.
    """
    share_library(spark)
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive).text(path)
    part = [F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("part")]
    sized = files.select(*part, F.col("_metadata.file_size").alias("size"), (F.octet_length("value") + 1).cast("long").alias("n"))
    parts = sized.groupBy("file_name", "part", "size").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("file_name")
    earlier = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # The reader drops a byte-order mark, so the file is larger than its lines.
    marked = ~F.col("file_name").rlike(r"\.(gz|bz2|deflate|lz4|snappy|zst)$") & (F.col("size") - F.sum("n").over(whole) >= 2)
    mark = F.when(marked, 3).otherwise(0)
    shifts = parts.select("file_name", "part", F.coalesce(earlier, F.lit(0)).alias("earlier"), mark.alias("mark")).where("earlier + mark > 0")

    lines = files.select(*part, "value").mapInArrow(_running_offsets, "file_name string, part long, byte_offset long, line string")
    shift = F.when((F.col("part") == 0) & (F.col("byte_offset") == 0), 0).otherwise(F.coalesce(F.col("earlier") + F.col("mark"), F.lit(0)))
    return lines.join(shifts, ["file_name", "part"], "left").select("file_name", (F.col("byte_offset") + shift).alias("byte_offset"), "line")


def _running_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with the number of bytes before each in its part of the file.

    The input is cut at LF only.  A remaining CR ends a line as well, or belongs to the line end.
    """
    current, before = None, 0
    for batch in batches:
        cut = pc.split_pattern(batch.column("value"), "\r")
        pieces, owner = cut.flatten(), pc.list_parent_indices(cut).to_numpy()
        ends = np.cumsum(pc.binary_length(pieces).to_numpy().astype(np.int64) + 1)
        starts = np.append(0, ends[:-1])
        names, parts = batch.column("file_name").dictionary_encode(), batch.column("part").to_numpy()
        key = names.indices.to_numpy()
        new = np.append(True, (key[1:] != key[:-1]) | (parts[1:] != parts[:-1]))
        first = np.searchsorted(owner, np.flatnonzero(new))  # the first piece of each part
        if batch.num_rows and (batch.column("file_name")[0].as_py(), parts[0]) != current:
            before = 0
        base = -starts[first]
        base[:1] += before
        offsets = starts + np.repeat(base, np.diff(np.append(first, len(pieces))))
        if batch.num_rows:
            current, before = (batch.column("file_name")[-1].as_py(), parts[-1]), int(ends[-1] + base[-1])
        last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
        alone = last & np.append(True, owner[1:] != owner[:-1])[: len(owner)]
        keep = ~last | alone | (pc.binary_length(pieces).to_numpy() > 0)
        owner, keep = pa.array(owner[keep]), pa.array(keep)
        columns = [batch.column("file_name").take(owner), batch.column("part").take(owner), pa.array(offsets).filter(keep), pieces.filter(keep)]
        yield pa.RecordBatch.from_arrays(columns, ["file_name", "part", "byte_offset", "line"])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
