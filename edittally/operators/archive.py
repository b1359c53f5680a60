"""Packing the many small files of an edit log into one text file per month.

The source files of a month are put one after another in the order of their names.  A catalogue says
where each begins and how long it is, so every one can be cut out again, byte for byte.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edittally.session import delete_path, file_system
from edittally.sources.tsv import join_files

#: The folder and date in a file name, such as ``edits/2024-05-17``; the first group names its month.
_DAY = r"([^/]+/\d{4}-\d{2})-\d{2}"


def _placed(lines: DataFrame) -> DataFrame:
    month, day = (F.regexp_extract("file_name", _DAY, group) for group in (1, 0))
    return lines.withColumns({"archive_name": F.concat(F.when(month == "", "undated").otherwise(month), F.lit(".log")), "day": day})


def archive_catalogue(lines: DataFrame) -> DataFrame:
    """``file_name, archive_name, start_byte, bytes, lines``: where each source file stands in its archive.

    ``lines`` has ``file_name, line``.  Files without a date in their name go to ``undated.log``.
    Start bytes add up the days of a month and then the files of a day, so no task sees all files.
    """
    sizes = lines.groupBy("file_name").agg(F.sum(F.octet_length("line") + F.lit(1)).alias("bytes"), F.count(F.lit(1)).alias("lines"))
    files = _placed(sizes)
    before = Window.unboundedPreceding, -1
    earlier_days = Window.partitionBy("archive_name").orderBy("day").rowsBetween(*before)
    earlier_files = Window.partitionBy("archive_name", "day").orderBy("file_name").rowsBetween(*before)
    days = files.groupBy("archive_name", "day").agg(F.sum("bytes").alias("bytes"))
    days = days.select("archive_name", "day", F.coalesce(F.sum("bytes").over(earlier_days), F.lit(0)).alias("day_start"))
    start = F.col("day_start") + F.coalesce(F.sum("bytes").over(earlier_files), F.lit(0))
    return files.join(days, ["archive_name", "day"]).select("file_name", "archive_name", start.alias("start_byte"), "bytes", "lines")


def write_archives(lines: DataFrame, path: str) -> None:
    """Write the archives of ``lines`` (``file_name, byte_offset, line``) below the new location ``path``.

    Lines are sorted and written in parallel; the parts of each month are then joined in order.
    """
    spark, order = lines.sparkSession, ["archive_name", "day", "file_name", "byte_offset"]
    parts = f"{path.rstrip('/')}/_parts"
    placed = _placed(lines).repartitionByRange(*order).sortWithinPartitions(*order)
    placed.select("archive_name", "line").write.partitionBy("archive_name").text(parts)
    fs, location = file_system(spark, parts)
    for folder in fs.listStatus(location):
        if folder.isDirectory():
            name = unquote(folder.getPath().getName().split("=", 1)[1])
            join_files(spark, folder.getPath().toString(), f"{path.rstrip('/')}/{name}", keep_suffix=False)
    delete_path(spark, parts)
