"""Trends, cohorts, edit wars, keywords, the search index and recommendations on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from edittally.operators import activity
from edittally.operators.recommend import _similar_articles, recommend_articles
from edittally.operators.words import keywords, search_index
from edittally.plans.jobs import run_job

DAY = 86_400
MONDAY = 4 * DAY  # 1970-01-05


def test_trending_keeps_ties_at_the_boundary(spark):
    weeks = [{"a": 3, "b": 2, "c": 2, "d": 1}, {"a": 4, "b": 2, "c": 5, "e": 1}, {}, {"a": 1}]
    rows = [(MONDAY + 7 * DAY * w + n, article) for w, counts in enumerate(weeks) for article, times in counts.items() for n in range(times)]
    got = activity.trending(spark.createDataFrame(rows, "epoch_s long, article_id string"), k=2)
    first, second, last = (dt.date(1970, 1, 5) + dt.timedelta(days=7 * w) for w in (0, 1, 3))
    assert {tuple(r) for r in got.collect()} == {
        (first, 1, "a", 3, 3), (first, 2, "b", 2, 2), (first, 2, "c", 2, 2),
        (second, 1, "c", 5, 3), (second, 2, "a", 4, 1), (second, 2, "e", 1, 1),
        (last, 1, "a", 1, 1),
    }
    assert "WindowGroupLimit" in got._jdf.queryExecution().toString()  # groups are cut before they move


def test_retention_starts_with_the_size_of_each_cohort(spark):
    def at(*date):
        return int(dt.datetime(*date, tzinfo=dt.timezone.utc).timestamp())

    rows = [("u", at(2023, 12, 31)), ("u", at(2024, 1, 1)), ("u", at(2024, 1, 2)), ("v", at(2023, 12, 1)), ("w", at(1969, 12, 31)), ("w", at(1970, 2, 1))]
    got = activity.retention_cohorts(spark.createDataFrame(rows, "user_id string, epoch_s long"))
    assert {tuple(r) for r in got.collect()} == {
        (dt.date(2023, 12, 1), 0, 2), (dt.date(2023, 12, 1), 1, 1), (dt.date(1969, 12, 1), 0, 1), (dt.date(1969, 12, 1), 2, 1),
    }


def test_edit_wars(spark):
    def at(text):
        return dt.datetime.fromisoformat(f"2024-05-{text}+00:00")

    rows = [
        # Article 1: turns 1, 2, 1 with an edit between; two reverts share a second, the smaller id counts first.
        (10, 1, 1, -1, at("01 10:00:00")), (12, 1, 1, -1, at("01 11:00:00")), (11, 2, 1, -1, at("01 11:00:00")), (13, 3, 1, 1, at("01 10:30:00")),
        # Article 2: one user alone; article 3: a single change; article 4: a war across midnight, no two turns on one date.
        (20, 1, 2, -1, at("01 10:00:00")), (21, 1, 2, -1, at("01 10:01:00")), (22, 1, 2, -1, at("01 10:02:00")),
        (30, 1, 3, -1, at("01 10:00:00")), (31, 2, 3, -1, at("01 10:01:00")),
        (40, 1, 4, -1, at("01 23:58:00")), (41, 2, 4, -1, at("01 23:59:00")), (42, 1, 4, -1, at("02 00:00:00")), (43, 2, 4, -1, at("02 00:01:00")),
        # Article 5: unknown users and times don't count.
        (50, 1, 5, -1, at("01 10:00:00")), (51, None, 5, -1, at("01 10:01:00")), (52, 1, 5, -1, at("01 10:02:00")), (53, 2, 5, -1, None),
    ]
    got = activity.edit_wars(spark.createDataFrame(rows, "edit_id long, user_id long, article_id long, weight int, edit_ts timestamp"))
    assert [tuple(r) for r in got.collect()] == [(dt.date(2024, 5, 1), 1, 3, 2, 2)]


LINES = [("f1", 0, "the cat the"), ("f1", 12, "cat sat"), ("f2", 0, "the dog"), ("f2", 8, " \t"), ("f3", 0, "the cat")]


def test_keywords(spark):
    got = {tuple(r) for r in keywords(spark.createDataFrame(LINES, "file_name string, byte_offset long, line string"), k=1).collect()}
    # ln(3/2) = 0.405465, ln(3) = 1.098612; "the" is in every file.
    assert got == {("f1", 1, "sat", 1, 1.098612), ("f2", 1, "dog", 1, 1.098612), ("f3", 1, "cat", 1, 0.405465)}


def test_search_index_finds_exactly_the_lines_of_a_word(spark, scratch):
    lines = spark.createDataFrame(LINES, "file_name string, byte_offset long, line string")
    found = {(r.word, r.file_name): (r.cnt, r.offsets) for r in search_index(lines).collect()}
    assert found["the", "f1"] == (2, [0]) and found["cat", "f1"] == (2, [0, 12]) and found["dog", "f2"] == (1, [0])
    assert sum(cnt for cnt, _ in found.values()) == 9

    # A word of every line, in many files: its entries are spread over tasks, in order.
    many = [(f"f{i:04}", 0, f"common w{i}") for i in range(3000)]
    source, out = os.path.join(scratch, "lines"), os.path.join(scratch, "index")
    spark.createDataFrame(many, "file_name string, byte_offset long, line string").write.parquet(source)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run_job(spark, "search-index", source, out, input_format="parquet")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    stored = spark.read.parquet(out).where("word = 'common'")
    assert stored.count() == 3000 and stored.select(F.input_file_name()).distinct().count() > 1
    assert [r.file_name for r in spark.read.parquet(out).where("word = 'w7'").collect()] == ["f0007"]


@pytest.fixture(scope="module")
def edits():
    """Made-up editors of four topics, each with 30 articles, and a bot that edits everything."""
    rng = random.Random(9)
    rows = [(f"u{u}", f"{u % 4}-{int(30 * rng.random() ** 2)}") for u in range(400) for _ in range(12)]
    return rows + [("bot", f"{t}-{a}") for t in range(4) for a in range(30)]


def test_recommendations_beat_popularity_on_held_out_edits(spark, edits):
    pairs = sorted(set(edits))
    held = {user: article for user, article in random.Random(1).sample(pairs, len(pairs)) if user != "bot"}
    known = [pair for pair in pairs if held.get(pair[0]) != pair[1]]
    got = recommend_articles(spark.createDataFrame(known, "user_id string, article_id string"), k=5).collect()
    assert not {(r.user_id, r.article_id) for r in got} & set(known)
    hits = sum(held.get(r.user_id) == r.article_id for r in got)
    counts = {}
    for _, article in known:
        counts[article] = counts.get(article, 0) + 1
    popular = sorted(counts, key=lambda a: -counts[a])
    own = {}
    for user, article in known:
        own.setdefault(user, set()).add(article)
    plain = sum(held[user] in [a for a in popular if a not in own.get(user, ())][:5] for user in held)
    assert hits > 1.5 * plain
    users = {r.user_id for r in got}
    assert users == {u for u, _ in known} - {"bot"}  # the bot has edited every article
    assert max(r["rank"] for r in got) == 5


def test_recommendations_of_nothing(spark):
    assert recommend_articles(spark.createDataFrame([], "user_id string, article_id string")).count() == 0


def test_similar_articles_are_counted_without_joining_users(spark):
    lists = {"u": "abc", "v": "ab", "w": "bd", "x": "d"}
    editors = {a: sum(a in articles for articles in lists.values()) for a in "abcd"}
    rows = [(user, ord(a), editors[a]) for user, articles in lists.items() for a in articles]
    similar = _similar_articles(spark.createDataFrame(rows, "user_id string, article long, editors int"), 1, 2)
    assert "Join" not in similar._jdf.queryExecution().executedPlan().toString()
    got = {chr(r.article): [(chr(n.other), n.both, n.others) for n in r.near] for r in similar.collect()}
    assert got == {"a": [("b", 2, 3)], "b": [("a", 2, 2)], "c": [("a", 1, 2)], "d": [("b", 1, 3)]}


def test_articles_outside_the_sample_are_not_recommended(spark):
    rows = [("busy", a) for a in "abcdefgh"] + [(f"u{i}", a) for i in range(4) for a in "abcdefghij"]
    got = recommend_articles(spark.createDataFrame(rows, "user_id string, article_id string"), k=2, most_articles=3).collect()
    assert {r.article_id for r in got if r.user_id == "busy"} <= {"i", "j"}


def test_search_index_counts_nothing_before_the_words_are_dealt_out(spark):
    lines = spark.range(3).select(F.lit("a.txt").alias("file_name"), F.col("id").alias("byte_offset"), F.lit("x y x").alias("line"))
    plan = search_index(lines)._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan
    assert "Aggregate" not in plan.split("Exchange")[-1]
