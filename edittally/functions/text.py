"""Splitting lines into fields and words.

Two different notions of whitespace are in play and they must not be mixed:

* Edit-log **fields** are separated by runs of space, tab, LF, VT, FF or CR (the
  ASCII ``\\s`` class of Java regular expressions).  A leading separator yields an
  empty first field, trailing separators yield nothing, an empty line is one empty
  field and a line of separators has no field at all.
* Corpus **words** are maximal runs of characters other than space, tab, LF, CR and
  FF.  Vertical tab and no-break space are part of a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of the edit log: space, tab, LF, VT, FF, CR.
FIELD_SEPARATORS = " \t\n\x0b\x0c\r"
FIELD_SEPARATOR_RUN = r"[ \t\n\x0B\f\r]+"

# Word delimiters of the corpus: space, tab, LF, CR, FF (not VT, not NBSP).
WORD_PATTERN = r"[^ \t\n\r\f]+"

# Characters stripped from both ends of a word by the normalised word count.
WORD_EDGE_PUNCTUATION = ".,;:?!\"'()"


def fields(line: Column) -> Column:
    """Array of the whitespace-separated fields of ``line``.

    Trailing separators are trimmed before splitting so that no trailing empty
    field appears (Spark's ``split`` keeps them); a non-empty line made only of
    separators becomes the empty array.

    Most lines separate fields with single spaces only.  For those, splitting on
    one space gives exactly the same fields and avoids the regular-expression
    engine (a one-character pattern takes the JVM's plain split path); the checks
    that select it are substring searches.
    """
    plain = (
        (F.length(line) > 0)
        & ~line.startswith(" ")
        & ~line.endswith(" ")
        & ~line.contains("  ")
        & ~line.contains("\t")
        & ~line.contains("\n")
        & ~line.contains("\x0b")
        & ~line.contains("\x0c")
        & ~line.contains("\r")
    )
    trimmed = F.rtrim(line, F.lit(FIELD_SEPARATORS))
    general = F.when(
        (F.length(trimmed) == 0) & (F.length(line) > 0),
        F.array().cast("array<string>"),
    ).otherwise(F.split(trimmed, FIELD_SEPARATOR_RUN))
    return F.when(plain, F.split(line, " ")).otherwise(general)


def words(line: Column) -> Column:
    """Array of the words of ``line``, in order; never contains an empty word."""
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def normalize_word(word: Column) -> Column:
    """Lower-case ``word`` and strip edge punctuation; empty results become ''."""
    edge = "[" + "".join("\\" + c for c in WORD_EDGE_PUNCTUATION) + "]+"
    stripped = F.regexp_replace(F.lower(word), F.lit("^" + edge + "|" + edge + r"\z"), F.lit(""))
    return stripped
