"""Property tests: column expressions against plain-Python statements of the same rules.

Lines are random strings over a small alphabet of separators, no-break spaces and
ordinary characters, made up for the test.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edittally.functions.numbers import epoch_seconds
from edittally.functions.text import fields, words

ALPHABET = ["a", "1", "%", " ", "  ", "\t", "\n", "\x0b", "\x0c", "\r", "\xa0", "é", "+", "-"]


def expected_fields(s: str) -> list[str]:
    """Split at runs of space, tab, LF, VT, FF, CR; drop trailing empty fields."""
    if s == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\x0c\r]+", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected_words(s: str) -> list[str]:
    return [w for w in re.split(r"[ \t\n\r\x0c]+", s) if w]


def expected_epoch(s: str):
    if re.fullmatch(r"[+-]?[0-9]+", s) and abs(int(s)) <= 9_999_999_999:
        return int(s)
    return None


lines = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(lines)
def test_fields_and_words(spark, batch):
    df = spark.createDataFrame([(s,) for s in batch], "line string")
    rows = df.select("line", fields(F.col("line")).alias("f"), words(F.col("line")).alias("w")).collect()
    for r in rows:
        assert r.f == expected_fields(r.line), repr(r.line)
        assert r.w == expected_words(r.line), repr(r.line)


numbers = st.lists(
    st.one_of(
        st.integers(-(10**11), 10**11).map(str),
        st.integers(0, 10**6).map(lambda n: "+" + str(n).zfill(9)),
        st.lists(st.sampled_from(["1", "0", "+", "-", ".", " ", "e", "9"]), max_size=8).map("".join),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=10, deadline=None)
@given(numbers)
def test_epoch_seconds(spark, batch):
    df = spark.createDataFrame([(s,) for s in batch], "t string")
    for r in df.select("t", epoch_seconds(F.col("t")).alias("e")).collect():
        assert r.e == expected_epoch(r.t), repr(r.t)
