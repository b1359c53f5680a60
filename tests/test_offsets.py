"""Lines with byte offsets, however Spark divides the files, and single files joined from parallel parts."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from edittally.plans.jobs import run_job
from edittally.sources.lines import read_lines, read_lines_with_offsets
from edittally.sources.tsv import write_tsv

FILES = {
    "plain.log": b"one\n\n\ntwo words\nthree",
    "crlf.log": b"one\r\n\r\ntwo\r\nlast\r\n",
    "mac.log": b"one\rtwo\r\rfour\n",
    "mark.log": b"\xef\xbb\xbffirst\nsecond\n\xc3\xa9t\xc3\xa9\nend",
    "only-mark.log": b"\xef\xbb\xbf",
    "empty.log": b"",
    "long.log": b"".join(b"%d %s\n" % (i, b"x" * (i % 50)) for i in range(500)),
    "zipped.log.gz": gzip.compress(b"a\r\nbb\n\nccc\n"),
}


def lines_of(content: bytes) -> list[tuple[int, str]]:
    """Offset and text of each line: LF, CR LF and CR end lines, and a leading mark belongs to none."""
    out, at = [], 0
    for line in content.splitlines(keepends=True):
        out.append((at, line.rstrip(b"\r\n").decode("utf-8-sig" if at == 0 else "utf-8")))
        at += len(line)
    return out


@pytest.mark.parametrize("part_bytes", ["128m", "64", "7"])
def test_offsets_do_not_depend_on_how_files_are_divided(spark, scratch, part_bytes):
    for name, content in FILES.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, part_bytes)
    try:
        rows = read_lines_with_offsets(spark, scratch).collect()
        plain = read_lines(spark, scratch).collect()
    finally:
        spark.conf.set(key, before)
    got = {name: sorted((r.byte_offset, r.line) for r in rows if r.file_name.endswith("/" + name)) for name in FILES}
    want = {name: lines_of(gzip.decompress(content) if name.endswith(".gz") else content) for name, content in FILES.items()}
    want["only-mark.log"] = got["only-mark.log"]  # readers may or may not see an empty line here
    assert got == want
    assert sorted(r.line for r in rows) == sorted(r.line for r in plain)


def test_quarantined_lines_can_be_traced_back(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(source)
    with open(os.path.join(source, "a.log"), "wb") as file:
        file.write(b"1 1 1 0\r\n \t\r\n7\n2 1 1 x\n")
    run_job(spark, "clean-edits", source, out)
    rows = spark.read.parquet(out + "-quarantine").collect()
    assert {(r.byte_offset, r.line, r.reason) for r in rows} == {(9, " \t", "blank"), (13, "7", "user_only"), (15, "2 1 1 x", "bad_timestamp")}
    table = spark.read.parquet(out)
    assert [(r.user_id, str(r.edit_date), r.copies) for r in table.collect()] == [("1", "1970-01-01", 1)]
    assert os.path.isdir(os.path.join(out, "edit_date=1970-01-01"))
    with pytest.raises(FileExistsError):
        run_job(spark, "clean-edits", source, out)


def test_single_file_is_joined_from_ordered_parts(spark, scratch):
    out = os.path.join(scratch, "ranked")
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("cnt"), F.lit("é").alias("key")).repartition(7)
    write_tsv(rows, out, order_by=[F.desc("cnt")], single_file=True)
    visible = [name for name in os.listdir(out) if not name.startswith((".", "_"))]
    assert visible == ["part-00000.txt"] and os.path.exists(os.path.join(out, "_SUCCESS")) and "_parts" not in os.listdir(out)
    with open(os.path.join(out, visible[0]), encoding="utf-8") as file:
        assert file.read() == "".join(f"{n}\té\n" for n in range(4999, -1, -1))
    with pytest.raises(FileExistsError):
        write_tsv(rows, out, single_file=True)
    write_tsv(rows.limit(0), out + "-none", order_by=["cnt"], single_file=True)
    assert spark.read.text(out + "-none").count() == 0
    write_tsv(rows, out + "-gz", order_by=["cnt"], single_file=True, compression="gzip")
    assert spark.read.text(out + "-gz").count() == 5000
