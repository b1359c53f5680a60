"""The tab-separated text sink.

Lines are written unquoted and unescaped, without header, one ``<col1>TAB<col2>...``
line per row.  Spark's CSV writer is deliberately not used: it quotes empty
strings and escapes quotation marks.  A value that is null or holds a tab or a
line break could not be read back, so it fails the write instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.session import delete_path, file_system, refuse_existing

_UNWRITABLE = r"[\t\n\r]"


def _checked(value: Column, name: str) -> Column:
    text = value.cast("string")
    return F.when(
        text.isNull() | text.rlike(_UNWRITABLE),
        F.raise_error(F.concat(F.lit(f"value of {name} cannot be written as tab-separated text: "), F.coalesce(text, F.lit("null")))),
    ).otherwise(text)


def tsv_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Render ``columns`` of ``df`` as one ``line`` column of tab-joined text."""
    cols = list(columns or df.columns)
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("\t"))
        parts.append(_checked(F.col(c), c))
    return df.select(F.concat(*parts).alias("line"))


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    order_by: Sequence[Column | str] | None = None,
    single_file: bool = False,
    compression: str | None = None,
) -> None:
    """Write ``df`` as tab-separated text to the new location ``path``.

    ``order_by`` sorts the rows globally: Spark range-partitions and sorts in
    parallel, and the part files, read in name order, hold the rows in that order.
    ``single_file`` joins the part files, in that order, into one.  The write fails if
    ``path`` already exists, leaving it untouched.
    """
    if single_file:  # elsewhere Spark's writer refuses
        refuse_existing(df.sparkSession, path)
    rows = df.orderBy(*order_by) if order_by else df
    writer = tsv_lines(rows, columns).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if not single_file:
        writer.text(path)
        return
    parts = f"{path.rstrip('/')}/_parts"  # hidden from readers until the one file is complete
    writer.text(parts)
    join_files(df.sparkSession, parts, f"{path.rstrip('/')}/part-00000")
    delete_path(df.sparkSession, parts)
    fs, done = file_system(df.sparkSession, f"{path.rstrip('/')}/_SUCCESS")
    fs.create(done, False).close()


def join_files(spark: SparkSession, parts: str, target: str, keep_suffix: bool = True) -> None:
    """Put the part files of ``parts``, in name order, one after another into the single file ``target``.

    With ``keep_suffix`` the file's name ends like those of its parts.

    Nothing is sorted or parsed again.  File systems that can join files, such as HDFS, do it without
    moving data; elsewhere the bytes are copied through a small buffer.  Compressed parts join too.
    """
    jvm = spark.sparkContext._jvm
    fs, folder = file_system(spark, parts)
    files = sorted((s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    first = files[0].getName() if files else "part-00000.txt"
    location = jvm.org.apache.hadoop.fs.Path(target + (first[first.index(".") :] if keep_suffix else ""))
    hidden = jvm.org.apache.hadoop.fs.Path(f"{parts}/_joined")
    out = fs.create(hidden, False)
    try:
        if fs.getScheme() != "hdfs":
            for file in files:
                source = fs.open(file)
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
                source.close()
    finally:
        out.close()
    if fs.getScheme() == "hdfs" and files:
        sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(files))
        for i, file in enumerate(files):
            sources[i] = file
        fs.concat(hidden, sources)
    fs.mkdirs(location.getParent())
    fs.rename(hidden, location)
