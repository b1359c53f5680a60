"""Licence texts, found by canonical digests.

Texts are brought to one form (case, punctuation, copyright lines, equivalent spellings) and their
digests are joined with those of known licences.  A licence is found when it is the whole text of a
document, a whole line of it, or a sentence after a copyright statement.  All work runs in Spark's
own functions.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence notices as projects state them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
]


#: First lines that projects put above licence texts that have no title of their own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"],
}
#: The start of a copyright statement, in lower case; not that of a wrapped line about copyright.
_STATEMENT = (
    r"(?m)^[^\n\p{L}]*(?:©|\(c\)(?=\s*(?:copyright|[0-9\[<{]))|all rights reserved|copyright\b(?![\"',.;)]|\s+(?:"
    r"and|as|by the|disclaimers?|for|holders?|in|interests?|is|laws?|licen[sc]es?|notices?|of|on|or|owners?|permission|rights?|"
    r"statements?|to|treaty)\b))"
)

_UNITS = "array<struct<whole: boolean, digest: string>>"


def licence_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of common licences in full, in the variants in which projects carry them."""
    texts = []
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        variants = [text]
        if licence.startswith("BSD"):
            variants.append(text.replace("HOLDER OR", "OWNER OR"))
            variants += [re.sub(r"(?m)^\d\. ", "* ", variant) for variant in variants]
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:  # what follows only says how to apply the licence
            variants += [terms, terms + end]
        texts += [(licence, f"{title}\n{variant}") for variant in variants for title in ["", *TITLES.get(licence, [])]]
    return texts


def known_notices(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the notices and full licence texts that the library knows."""
    return spark.createDataFrame(NOTICES + licence_texts(), "licence string, text string")


def canonical(text: Column) -> Column:
    """A text in lower case without copyright lines, with words split by single spaces and lines kept.

    Equivalent spellings become one: licence and license, and a version with or without "v" or
    "version" before its number.
    """
    text = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    text = F.regexp_replace(text, _STATEMENT + r"[^\n]*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(text, r"\b(?:version |v )(?=[0-9])|\bv(?=[0-9])", "")


def _without_statements(text: Column) -> Column:
    """A text in canonical form that keeps what follows a copyright statement on its line."""
    statement = _STATEMENT + r"[^\n]*?(?<!\bv)[.;][ \t]+(?:all rights reserved[.;][ \t]+)?(?=\S)"
    return canonical(F.regexp_replace(F.lower(text), statement, ""))


def _after_statements(text: Column) -> Column:
    """The sentences that follow a copyright statement on its line, in canonical form."""
    lines = F.regexp_extract_all(F.lower(text), F.lit(_STATEMENT + r"[^\n]*$"), F.lit(0))
    return F.transform(F.flatten(F.transform(lines, lambda line: F.split(line, r"(?<!\bv)[.;]\s+"))), canonical)


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Known licences in every whole ``text``.

    ``known`` has ``licence`` and ``text`` (default: :func:`known_notices`).  Returns one row per
    input row: ``doc_id``; ``licence``, that of the whole text, or null; and ``notices``, the sorted
    licences that stand as a line of their own or as a sentence after a copyright statement.  Null, empty and purely punctuated texts match
    nothing.  Of several licences with one canonical text the first by name counts.
    """
    known = known_notices(docs.sparkSession) if known is None else known
    digests = (
        known.select("licence", _digest(canonical(F.col("text"))).alias("digest"))
        .where("digest is not null")
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"))
    )
    texts = docs.select("text", F.md5("text").alias("key"), canonical(F.col("text")).alias("form"))

    def unit(form: Column, whole: bool) -> Column:
        return F.struct(F.lit(whole).alias("whole"), _digest(form).alias("digest"))

    whole = F.array(unit(F.col("form"), True))
    lines = F.transform(F.split("form", "\n"), lambda line: unit(line, False))
    after = F.transform(_after_statements(F.col("text")), lambda sentence: unit(sentence, False))
    after = F.concat(F.array(unit(_without_statements(F.col("text")), True)), after)
    after = F.when(F.col("text").rlike(r"(?i)copyright|\(c\)|©|all rights reserved"), after).otherwise(F.array().cast(_UNITS))
    found = (
        texts.select("key", F.explode(F.array_distinct(F.concat(whole, lines, after))).alias("unit"))
        .select("key", "unit.*")
        .join(digests, "digest")
        .groupBy("key")
        .agg(
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
        )
    )
    keys = docs.select("doc_id", F.md5("text").alias("key"))
    none = F.array().cast("array<string>")
    return keys.join(found, "key", "left").select("doc_id", "licence", F.coalesce("notices", none).alias("notices"))


def _digest(form: Column) -> Column:
    """The digest of a canonical text, or null if it has no words."""
    words = F.trim(F.regexp_replace(form, r"\s+", " "))
    return F.when(words != "", F.sha2(words, 256))
