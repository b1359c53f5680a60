"""Secrets in texts, found through a trigram index.

Every rule's regular expression is turned into a Boolean query over trigrams that each match must
hold.  The index lists, for every trigram that some rule asks for, the texts that hold it; the
intersection of these lists gives each rule its candidates, and only they are searched with the
expression itself.  Rules without a mandatory trigram search every text.  All work on texts runs
in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edittally.session import Scratch

_SPANS = "array<struct<start:long,rule:int,end:long,kind:string>>"
#: Numbers that are added up at a time.
_BLOCK = 64


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern``, leftmost and not overlapping, whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned passwords and keys, cloud access keys, long hexadecimal strings, chat tokens, signed web tokens.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams; every match holds all trigrams of at least one set.

    A set without trigrams means that the pattern can match texts that no trigram points to.
    """
    texts = _literals(parser.parse(pattern))
    return [{run[i : i + 3].lower() for run in text.split("\0") for i in range(len(run) - 2)} for text in texts]


def _literals(parsed) -> list[str]:
    """The texts that a match can have, with a zero character wherever anything may stand."""
    choices = []
    for kind, value in parsed:
        if kind is parser.LITERAL:
            choices.append([chr(value)])
        elif kind is parser.BRANCH:
            choices.append([text for branch in value[1] for text in _literals(branch)])
        elif kind is parser.SUBPATTERN:
            choices.append(_literals(value[3]))
        elif kind is parser.MAX_REPEAT and value[0] > 0:
            choices.append([text + "\0" for text in _literals(value[2])])
        elif kind is not parser.AT:
            choices.append(["\0"])
    return ["".join(parts) for parts in product(*choices)]


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram, key``: which texts hold which of ``trigrams``, in either case; ``texts`` has ``key`` and ``text``."""
    lower = texts.select("key", F.lower("text").alias("text"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains("text", trigram))
    return lower.select("key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``key, kinds``: the rules whose trigram query each text satisfies."""
    queries = [(rule.kind, i, len(part), t) for rule in rules for i, part in enumerate(trigram_query(rule.pattern)) for t in sorted(part)]
    asked = index.sparkSession.createDataFrame(queries, "kind string, part int, size int, trigram string")
    return (
        index.distinct()
        .join(F.broadcast(asked), "trigram")  # as small as the rules
        .groupBy("key", "kind", "part", "size")
        .count()
        .where("count = size")
        .groupBy("key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id, secrets`` for every row: all matches of all rules in the whole ``text``.

    ``secrets`` is an array of ``start, rule, end, kind`` (positions in characters, the end is
    exclusive; ``rule`` is the rule's place in ``rules``), ordered by start, then rule.  It is empty
    for null and empty texts.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    indexed = tuple(rule for rule in rules if all(trigram_query(rule.pattern)))
    trigrams = sorted({t for rule in indexed for part in trigram_query(rule.pattern) for t in part})
    found = Scratch(docs.sparkSession, "secrets").save("candidates", candidates(trigram_index(texts, trigrams), indexed))
    # Two texts with the same key only widen the search: the rules decide on the text itself.
    rows = texts.join(found, "key", "left")
    none = F.array().cast(_SPANS)
    spans = []
    for i, rule in enumerate(rules):
        search = F.array_contains("kinds", rule.kind) if rule in indexed else F.lit(True)
        spans.append(F.when(search & F.col("text").rlike(rule.pattern), _spans(F.col("text"), i, rule)).otherwise(none))
    return rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("secrets"))


def _spans(text: Column, place: int, rule: SecretRule) -> Column:
    """The matches of one rule; their positions add up from the lengths of matches and of what lies between."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def sizes(part: Column) -> Column:
        match = F.coalesce(F.length(part["match"]), F.lit(0)).cast("long")
        return F.struct((F.length(part["gap"]) + match).alias("step"), match.alias("match"), F.length(part["value"]).alias("value"))

    def placed(parts: Column) -> Column:
        ends = _running_totals(F.transform(parts, lambda part: part["step"]))
        return F.zip_with(parts, ends, lambda part, end: F.struct(part["match"], part["value"], end.alias("end")))

    def span(part: Column) -> Column:
        start = part["end"] - part["match"]
        return F.struct(start.alias("start"), F.lit(place).alias("rule"), part["end"].alias("end"), F.lit(rule.kind).alias("kind"))

    found = F.filter(_once(F.transform(parts, sizes), placed), lambda part: part["value"] >= rule.least)
    return F.transform(found, span)


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _running_totals(numbers: Column, levels: int = 2) -> Column:
    """Running totals of an array of longs that isn't empty.

    ``aggregate`` copies its state in every step, so totals are taken in short blocks; the running
    totals of whole blocks, found in the same way, say where each block ends.
    """

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("long"), lambda a, b: a + b)

    def scan(block: Column, before: Column) -> Column:
        begin = F.struct(before.alias("at"), F.array().cast("array<long>").alias("totals"))
        add = lambda s, n: F.struct((s["at"] + n).alias("at"), F.concat(s["totals"], F.array(s["at"] + n)).alias("totals"))
        return F.aggregate(block, begin, add, lambda s: s["totals"])

    def joined(blocks: Column) -> Column:
        ends = _running_totals(F.transform(blocks, total), levels - 1)
        return F.flatten(F.zip_with(blocks, ends, lambda block, end: scan(block, end - total(block))))

    if not levels:
        return scan(numbers, F.lit(0).cast("long"))
    return _once(
        numbers,
        lambda all_: _once(
            F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _BLOCK).cast("int")), lambda i: F.slice(all_, i * _BLOCK + 1, _BLOCK)),
            joined,
        ),
    )
