"""Stable pseudonyms for the users of an edit log."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edittally.functions.text import FIELD_SEPARATORS

_LENGTH = 40


def pseudonymise(lines: DataFrame, secret: bytes) -> DataFrame:
    """``lines`` with the user of each ``line``, its first field, replaced by a pseudonym.

    A pseudonym is 40 hexadecimal digits of the user's HMAC-SHA-256 under ``secret``: the same in every
    run, and impossible to compute or check without the secret.  All other characters stay, and so do
    lines without a field.

    The secret must not show in a query plan, which Spark prints and logs.  That rules out built-in
    functions with the secret as a literal, so the digest is taken in Python, once per user and batch.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    @F.arrow_udf("string")
    def pseudonym(users: pa.Array) -> pa.Array:
        coded = users.cast(pa.binary()).dictionary_encode()
        names = [hmac.digest(secret, user, "sha256").hex()[:_LENGTH] for user in coded.dictionary.to_pylist()]
        return pa.array(names, pa.string()).take(coded.indices)

    line = F.col("line")
    fields = F.ltrim(line, F.lit(FIELD_SEPARATORS))
    user = F.regexp_extract(fields, r"^[^ \t\n\x0B\f\r]+", 0)
    before, after = F.substr(line, F.lit(1), F.length(line) - F.length(fields)), F.substr(fields, F.length(user) + 1)
    return lines.withColumn("line", F.when(user == "", line).otherwise(F.concat(before, pseudonym(user), after)))
