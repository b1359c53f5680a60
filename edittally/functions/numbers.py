"""Strict integer parsing.

Spark's casts trim blanks and accept decimals in some modes; the jobs here accept
exactly an optional sign followed by ASCII digits, so the shape is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Largest magnitude accepted as epoch seconds: ten digits.
EPOCH_LIMIT = 9_999_999_999


def strict_int(text: Column) -> Column:
    """``text`` as BIGINT when it is a sign and ASCII digits that fit; else null."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def int32_value(text: Column) -> Column:
    """``text`` as BIGINT when it is a strict integer within the 32-bit range."""
    value = strict_int(text)
    return F.when(value.between(INT32_MIN, INT32_MAX), value)


def epoch_seconds(text: Column) -> Column:
    """``text`` as epoch seconds when it is a strict integer within +-9,999,999,999."""
    value = strict_int(text)
    return F.when(value.between(-EPOCH_LIMIT, EPOCH_LIMIT), value)
