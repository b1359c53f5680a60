"""Hand-derived cases for field splitting, weekdays, words, ranking and the sink.

All inputs below are small made-up lines built for the test.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from edittally.operators.counts import article_edit_counts, user_edit_counts, weekday_edit_counts, with_weekday
from edittally.operators.editlog import parse_edit_log
from edittally.operators.ordering import order_by_count_desc
from edittally.operators.words import word_counts
from edittally.sources.lines import read_lines
from edittally.sources.tally import read_counts
from edittally.sources.tsv import write_tsv

F1_LINES = [
    "1 10 1 1704067200",
    "1\t20\t1\t1704153600",
    "2  10 1 1000000000",
    "10 10 5 1234567890 extra",
    "1 10 1 1704067200",
    "01 30 1",
]


def lines_df(spark, lines):
    rows = [(f"f{i // 3}.log", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_log_counts(spark):
    edits = parse_edit_log(lines_df(spark, F1_LINES))
    assert sorted_rows(user_edit_counts(edits)) == [("01", 1), ("1", 3), ("10", 1), ("2", 1)]
    assert sorted_rows(article_edit_counts(edits)) == [("10", 4), ("20", 1), ("30", 1)]
    assert sorted_rows(weekday_edit_counts(edits)) == [("Friday", 1), ("Monday", 2), ("Sunday", 1), ("Tuesday", 1)]
    assert sorted_rows(weekday_edit_counts(edits, int32_wrap=True)) == [
        ("Friday", 1),
        ("Saturday", 2),
        ("Sunday", 1),
        ("Tuesday", 1),
    ]
    ranked = [tuple(r) for r in order_by_count_desc(user_edit_counts(edits), "user_id").collect()]
    assert ranked == [(3, "1"), (1, "01"), (1, "10"), (1, "2")]


# line, fields, user, article, weekday ("fail" = the strict job fails, None = skipped)
IRREGULAR = [
    ("", [""], "", "fail", None),
    ("  ", [], "fail", "fail", None),
    ("7", ["7"], "7", "fail", None),
    ("7 off\f", ["7", "off"], "7", "off", None),
    ("7 8 1 ", ["7", "8", "1"], "7", "8", None),
    (" 7 8 1 86400", ["", "7", "8", "1", "86400"], "", "7", "Thursday"),
    ("7 8 1 +086400", ["7", "8", "1", "+086400"], "7", "8", "Friday"),
    ("7 8 1 -1", ["7", "8", "1", "-1"], "7", "8", "Wednesday"),
    ("7 8 1 abc", ["7", "8", "1", "abc"], "7", "8", "fail"),
    ("7 8 1 1.5", ["7", "8", "1", "1.5"], "7", "8", "fail"),
    ("7 8 1 2147483648", ["7", "8", "1", "2147483648"], "7", "8", "Tuesday"),
    ("% a comment", ["%", "a", "comment"], "%", "a", None),
    ("% 6 4 3", ["%", "6", "4", "3"], "%", "6", "Thursday"),
    ("a\u000bz", ["a", "z"], "a", "z", None),
    ("a z", ["a z"], "a z", "fail", None),
]


@pytest.mark.parametrize("line,fields,user,article,weekday", IRREGULAR)
def test_irregular_line(spark, line, fields, user, article, weekday):
    edits = parse_edit_log(lines_df(spark, [line]))
    row = edits.collect()[0]
    assert row.n_fields == len(fields)
    assert row.user_id == (fields[0] if fields else None)
    assert row.article_id == (fields[1] if len(fields) > 1 else None)
    users = sorted_rows(user_edit_counts(edits))
    assert users == ([] if user == "fail" else [(user, 1)])
    if user == "fail":
        with pytest.raises(Exception, match="without a user field"):
            user_edit_counts(edits, on_malformed="fail").collect()
    articles = sorted_rows(article_edit_counts(edits))
    assert articles == ([] if article == "fail" else [(article, 1)])
    if article == "fail":
        with pytest.raises(Exception, match="without an article field: f0.log:0"):
            article_edit_counts(edits, on_malformed="fail").collect()
    days = sorted_rows(weekday_edit_counts(edits))
    if weekday in (None, "fail"):
        assert days == []
    else:
        assert days == [(weekday, 1)]
    if weekday == "fail":
        with pytest.raises(Exception, match="invalid timestamp"):
            weekday_edit_counts(edits, on_malformed="fail").collect()


# epoch_s, true weekday UTC, true weekday Los Angeles, weekday with the 32-bit overflow
EPOCHS = [
    (0, "Thursday", "Wednesday", "Thursday"),
    (-1, "Wednesday", "Wednesday", "Wednesday"),
    (86400, "Friday", "Thursday", "Friday"),
    (2147483, "Sunday", "Sunday", "Sunday"),
    (2147484, "Sunday", "Sunday", "Sunday"),
    (-2147484, "Sunday", "Saturday", "Sunday"),
    (1000000000, "Sunday", "Saturday", "Tuesday"),
    (1234567890, "Friday", "Friday", "Friday"),
    (1704067200, "Monday", "Sunday", "Saturday"),
    (1704153600, "Tuesday", "Monday", "Sunday"),
    (2147483647, "Tuesday", "Monday", "Wednesday"),
]


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_weekdays_ignore_session_zone(spark, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(e,) for e, *_ in EPOCHS], "epoch_s bigint")
        utc = with_weekday(df).withColumnRenamed("weekday", "utc")
        la = with_weekday(utc, tz="America/Los_Angeles").withColumnRenamed("weekday", "la")
        labelled = with_weekday(la, int32_wrap=True).withColumnRenamed("weekday", "wrapped")
        got = {r.epoch_s: (r.utc, r.la, r.wrapped) for r in labelled.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {e: (u, la, w) for e, u, la, w in EPOCHS}


def test_words(spark):
    lines = ["the The the,", "", "  the\tcat\fcat  ", "a\u000bz a z", '"q"']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    assert sorted_rows(word_counts(df)) == [
        ('"q"', 1),
        ("The", 1),
        ("a\u000bz", 1),
        ("a z", 1),
        ("cat", 2),
        ("the", 2),
        ("the,", 1),
    ]


def test_count_lines_to_ranking(spark):
    lines = ["b\t9", "a\t9", "two words\t10", "a\t+02", "\t0", "neg\t-3"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    ranked = [tuple(r) for r in order_by_count_desc(read_counts(df), "key").collect()]
    assert ranked == [(10, "two words"), (9, "a"), (9, "b"), (2, "a"), (0, ""), (-3, "neg")]


@pytest.mark.parametrize("bad", ["", "no tab", "a\t", "a\t 3", "a\t3 ", "a\t1.5", "a\tb\t3", "a\t2147483648"])
def test_malformed_count_line_fails(spark, bad):
    df = spark.createDataFrame([("ok\t1",), (bad,)], "line string")
    with pytest.raises(Exception, match="malformed count line"):
        read_counts(df).collect()
    assert [tuple(r) for r in read_counts(df, on_malformed="drop").collect()] == [("ok", 1)]


def test_sink_bytes_and_refusal(spark, scratch):
    rows = [("a", 1), ("2", 3), ("é", 4), ("Z", 1), ("10", 3), ('"q"', 1), ("", 2)]
    df = spark.createDataFrame(rows, "key string, cnt bigint")
    out = os.path.join(scratch, "out")
    write_tsv(df, out, order_by=["key"])
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    data = b"".join(open(os.path.join(out, p), "rb").read() for p in parts)
    assert data == '\t2\n"q"\t1\n10\t3\n2\t3\nZ\t1\na\t1\né\t4\n'.encode()
    with pytest.raises(AnalysisException):
        write_tsv(df, out)
    assert b"".join(open(os.path.join(out, p), "rb").read() for p in parts) == data


def test_sink_rejects_unwritable_values(spark, scratch):
    df = spark.createDataFrame([("a\tb", 1)], "key string, cnt bigint")
    with pytest.raises(Exception, match="cannot be written"):
        write_tsv(df, os.path.join(scratch, "bad"))


def test_single_ordered_file(spark, scratch):
    rows = [(f"k{i % 97}", i % 13) for i in range(5000)]
    df = spark.createDataFrame(rows, "key string, cnt bigint").repartition(7)
    out = os.path.join(scratch, "one")
    write_tsv(df.select("cnt", "key"), out, order_by=[F.col("cnt").desc(), F.col("key").asc()], single_file=True)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(out, parts[0]), encoding="utf-8", newline="").read()
    got = [tuple(x.split("\t")) for x in text.split("\n")[:-1]]
    want = sorted(((str(c), k) for k, c in rows), key=lambda r: (-int(r[0]), r[1].encode()))
    assert got == want


def test_input_directory(spark, scratch):
    d = os.path.join(scratch, "in")
    os.makedirs(d)
    with open(os.path.join(d, "a.txt"), "wb") as f:
        f.write(b"\xef\xbb\xbf" + b"a\r\nb\rc\nd")
    with gzip.open(os.path.join(d, "z.txt.gz"), "wb") as f:
        f.write(b"e\n")
    for hidden in ("_x", ".y"):
        with open(os.path.join(d, hidden), "wb") as f:
            f.write(b"no\n")
    got = sorted(r.line for r in read_lines(spark, d).collect())
    assert got == ["a", "b", "c", "d", "e"]
