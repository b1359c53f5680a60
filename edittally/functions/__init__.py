"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` made of built-in Spark
expressions, so it runs inside whole-stage code generation.
"""

from edittally.functions.numbers import epoch_seconds, int32_value, strict_int
from edittally.functions.text import fields, normalize_word, words
from edittally.functions.time import (
    WEEKDAY_NAMES,
    epoch_to_date,
    epoch_to_timestamp,
    local_epoch_day,
    weekday_name,
    weekday_of_day,
    wrap_int32_millis,
)

__all__ = [
    "WEEKDAY_NAMES",
    "epoch_seconds",
    "epoch_to_date",
    "epoch_to_timestamp",
    "fields",
    "int32_value",
    "local_epoch_day",
    "normalize_word",
    "strict_int",
    "weekday_name",
    "weekday_of_day",
    "words",
    "wrap_int32_millis",
]
