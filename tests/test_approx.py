"""Approximate queries and sampling against exact counts, with their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from edittally.operators.words import approx_distinct_count
from edittally.plans import corpus_queries, edit_log_queries


def test_distinct_words_within_two_percent(spark, data_root):
    for tables in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        row = corpus_queries.approx_distinct_words(spark, tables).first()
        exact = corpus_queries.word_counts(spark, tables)
        assert row.words == exact.agg(F.sum("cnt")).first()[0]
        assert abs(row.distinct_words - exact.count()) <= 0.02 * exact.count()


def test_heavy_hitters(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = {r.word: r.cnt for r in corpus_queries.word_counts(spark, tables).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_cnt for r in corpus_queries.approx_heavy_hitter_words(spark, tables).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0009 * n for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0001 * n for w in got)


def test_distinct_editors_estimate(spark, data_root):
    tables = f"{data_root}/sf0.01"
    est = edit_log_queries.approx_distinct_editors_per_article(spark, tables)
    exact = edit_log_queries.distinct_editors_per_article(spark, tables)
    rows = (
        est.select("article_id", F.col("editors").alias("est"), F.col("edits").alias("est_edits"))
        .join(exact, "article_id")
        .collect()
    )
    assert len(rows) == exact.count() == est.count()
    assert all(r.est_edits == r.edits for r in rows)
    close = sum(abs(r.est - r.editors) <= 0.05 * r.editors for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(1 <= r.est <= r.edits for r in rows)


def test_distinct_editors_bounds(spark, data_root):
    est = edit_log_queries.approx_distinct_editors_per_article(spark, f"{data_root}/odd")
    assert est.where((F.col("editors") < 1) | (F.col("editors") > F.col("edits"))).count() == 0


def test_user_edit_quantiles(spark, data_root):
    tables = f"{data_root}/sf0.01"
    counts = sorted(r.cnt for r in edit_log_queries.user_counts(spark, tables).collect())
    u = len(counts)
    got = {r.q: r.edits for r in edit_log_queries.approx_user_edit_quantiles(spark, tables).collect()}
    assert got[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, c in enumerate(counts) if c == got[q]]
        assert ranks and min(abs(r - q * u) for r in ranks) <= 0.01 * u + 1


def test_sample_is_reproducible_subset(spark, data_root):
    tables = f"{data_root}/sf0.01"
    lines = edit_log_queries.edit_lines(spark, tables)
    a = edit_log_queries.sample_edit_lines(spark, tables, seed=5)
    b = edit_log_queries.sample_edit_lines(spark, tables.rstrip("/") + "/", seed=5)
    n = lines.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert a.exceptAll(lines).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.groupBy("file_name", "byte_offset").count().where("count > 1").count() == 0
    # Another seed draws another sample; the same seed ignores partitioning.
    other = edit_log_queries.sample_edit_lines(spark, tables, seed=6)
    assert other.exceptAll(a).count() > 0


def test_distinct_count_of_a_large_vocabulary(spark):
    words = spark.range(600_000).selectExpr("cast(id % 400000 AS string) AS word")
    row = approx_distinct_count(words, "word").first()
    assert row.rows == 600_000 and abs(row.distinct - 400_000) <= 0.02 * 400_000
