"""``key<TAB>count`` lines, as written by the count jobs.

A line is valid when it contains a tab and the text after the first tab is an
optional sign and ASCII digits within the 32-bit range, or within 64 bits where
``wide`` is set, so that the busiest keys of a large input stay in.  The key is everything
before the first tab and may be empty or contain spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edittally.functions.numbers import INT32_MAX, INT32_MIN, SIGNED_DIGITS, int32_value, strict_int

TAB = "\t"


def _tab_pos(line: Column) -> Column:
    return F.instr(line, TAB)


def tally_key(line: Column) -> Column:
    """Text before the first tab; null when the line has no tab."""
    pos = _tab_pos(line)
    return F.when(pos > 0, F.substring(line, F.lit(1), pos - F.lit(1)))


def tally_count_text(line: Column) -> Column:
    """Text after the first tab; null when the line has no tab."""
    pos = _tab_pos(line)
    return F.when(pos > 0, F.substring(line, pos + F.lit(1), F.lit(2**31 - 1)))


def tally_status(line: Column, wide: bool = False) -> Column:
    """'ok', or why the line cannot be ranked: 'no_tab', 'out_of_range', 'bad_number'."""
    text = tally_count_text(line)
    digits = text.rlike(SIGNED_DIGITS)
    value = text.try_cast("bigint")
    in_range = value.isNotNull() if wide else value.between(INT32_MIN, INT32_MAX)
    return (
        F.when(text.isNull(), F.lit("no_tab"))
        .when(digits & in_range.eqNullSafe(True), F.lit("ok"))
        .when(digits, F.lit("out_of_range"))
        .otherwise(F.lit("bad_number"))
    )


def parse_count_lines(lines: DataFrame, col: str = "line", wide: bool = False) -> DataFrame:
    """Split each line into ``key`` and a strictly checked ``cnt`` plus ``valid``.

    Other columns of ``lines`` (for example ``file_name`` and ``byte_offset``) are
    carried along; the raw line column is dropped.  Never fails.
    """
    line = F.col(col)
    cnt = (strict_int if wide else int32_value)(tally_count_text(line))
    keep = [c for c in lines.columns if c != col]
    return lines.select(
        *keep,
        tally_key(line).alias("key"),
        cnt.alias("cnt"),
        cnt.isNotNull().alias("valid"),
    )


def read_counts(lines: DataFrame, col: str = "line", on_malformed: str = "fail") -> DataFrame:
    """Valid ``(key, cnt)`` rows of count lines.

    ``on_malformed`` is ``"fail"`` (the first malformed line fails the job, naming
    it) or ``"drop"`` (malformed lines are left out; see ``tally_status`` for a
    report of them).
    """
    line = F.col(col)
    cnt = int32_value(tally_count_text(line))
    key = tally_key(line)
    if on_malformed == "fail":
        cnt = F.when(
            cnt.isNull(),
            F.raise_error(F.concat(F.lit("malformed count line: "), line)).cast("bigint"),
        ).otherwise(cnt)
        return lines.select(key.alias("key"), cnt.alias("cnt"))
    if on_malformed == "drop":
        return lines.select(key.alias("key"), cnt.alias("cnt")).where(F.col("cnt").isNotNull())
    raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
