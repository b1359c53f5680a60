"""Edit-log lines to a typed edit table, and line validation.

An edit-log line is ``user article weight epoch_seconds [extra ...]`` separated by
whitespace (see :func:`edittally.functions.fields`).  Users and articles are opaque
strings: ``1`` and ``01`` are different users.  Field 2 and fields after 3 are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edittally.functions.numbers import EPOCH_LIMIT, INT32_MAX, INT32_MIN, strict_int
from edittally.functions.text import fields
from edittally.functions.time import epoch_to_date

PARSED_COLUMNS = ["user_id", "article_id", "epoch_s", "n_fields"]

# Validation statuses of an edit-log line, from worst to best.
STATUS_BLANK = "blank"  # no field at all: a non-empty line of whitespace
STATUS_USER_ONLY = "user_only"  # one field, including the empty line
STATUS_NO_TIMESTAMP = "no_timestamp"  # two or three fields
STATUS_BAD_TIMESTAMP = "bad_timestamp"  # four or more fields, field 3 not epoch seconds
STATUS_BEYOND_INT32 = "beyond_int32"  # valid epoch outside the 32-bit range
STATUS_OK = "ok"


def parse_edit_log(lines: DataFrame, col: str = "line", keep_line: bool = False, with_weight: bool = False) -> DataFrame:
    """Parse each line into ``user_id, article_id, epoch_s, n_fields``; never fails.

    ``user_id`` is field 0 (null when the line has no field), ``article_id`` field 1
    (null with fewer than two fields), ``epoch_s`` field 3 when it is an optional
    sign and ASCII digits within +-9,999,999,999 (else null) and ``n_fields`` the
    number of fields.  Other input columns are carried along; the raw line is kept
    only with ``keep_line``, and ``weight`` (field 2, as text) is added only with ``with_weight``.

    Plan shape: the field array and the integer value of field 3 are computed once
    per line in projections, and the typed columns come out of a one-row
    ``inline`` generator.  Filters on the typed columns (``n_fields >= 4``, a valid
    epoch) then stay above the generator instead of being pushed into the scan
    stage with the regular-expression split inlined once per use: a filter
    does not share common subexpressions, a projection does.
    """
    carried = [c for c in lines.columns if c != col or keep_line]
    f = F.col("_fields")
    split = lines.select(*carried, fields(F.col(col)).alias("_fields"))
    valued = split.select(*carried, "_fields", strict_int(F.get(f, 3)).alias("_value"))
    value = F.col("_value")
    row = F.struct(
        F.get(f, 0).alias("user_id"),
        F.get(f, 1).alias("article_id"),
        F.when(value.between(-EPOCH_LIMIT, EPOCH_LIMIT), value).alias("epoch_s"),
        F.size(f).cast("int").alias("n_fields"),
        *([F.get(f, 2).alias("weight")] if with_weight else []),
    )
    return valued.select(*carried, F.inline(F.array(row)))


def keep_timestamped(edits: DataFrame) -> DataFrame:
    """Rows with at least four fields, as the weekday count requires."""
    return edits.where(F.col("n_fields") >= 4)


def timestamped(edits: DataFrame) -> DataFrame:
    """Rows with at least four fields and valid epoch seconds."""
    return edits.where((F.col("n_fields") >= 4) & F.col("epoch_s").isNotNull())


def line_status(n_fields: Column | None = None, epoch_s: Column | None = None) -> Column:
    """Validation status of a parsed line (see the ``STATUS_*`` constants)."""
    n = F.col("n_fields") if n_fields is None else n_fields
    e = F.col("epoch_s") if epoch_s is None else epoch_s
    return (
        F.when(n == 0, F.lit(STATUS_BLANK))
        .when(n == 1, F.lit(STATUS_USER_ONLY))
        .when(n < 4, F.lit(STATUS_NO_TIMESTAMP))
        .when(e.isNull(), F.lit(STATUS_BAD_TIMESTAMP))
        .when(~e.between(INT32_MIN, INT32_MAX), F.lit(STATUS_BEYOND_INT32))
        .otherwise(F.lit(STATUS_OK))
    )


def with_status(edits: DataFrame) -> DataFrame:
    """Add the ``status`` column to parsed edits."""
    return edits.withColumn("status", line_status())


def arrival_date(file_name: Column) -> Column:
    """Arrival date from a path ``edits/YYYY-MM-DD/...`` (second path segment)."""
    return F.try_to_date(F.get(F.split(file_name, "/"), 1), "yyyy-MM-dd")


def clean_edits(edits: DataFrame) -> DataFrame:
    """Every edit once: ``user_id, article_id, weight, epoch_s, edit_date, copies``.

    ``edits`` are parsed with ``with_weight``.  Timestamped lines that agree in user, article and
    weight (exact text) and in the number of epoch seconds are copies of one edit, however their
    fields are separated and whatever follows them.
    """
    key = ["user_id", "article_id", "weight", "epoch_s"]
    counted = timestamped(edits).groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(*key, epoch_to_date(F.col("epoch_s")).alias("edit_date"), "copies")
