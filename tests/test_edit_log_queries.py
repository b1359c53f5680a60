"""Every edit-log query against its reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from edittally.plans import edit_log_queries as q
from edittally.plans import edit_log_sql as sql
from tests.compare import assert_same

CASES = [
    (q.parsed_edit_log, sql.PARSED_EDIT_LOG_SQL, False),
    (q.timestamped_lines, sql.TIMESTAMPED_LINES_SQL, False),
    (q.edit_weekdays, sql.EDIT_WEEKDAYS_SQL, False),
    (q.user_counts, sql.USER_COUNTS_SQL, False),
    (q.article_counts, sql.ARTICLE_COUNTS_SQL, False),
    (q.user_ranking, sql.USER_RANKING_SQL, False),
    (q.article_ranking, sql.ARTICLE_RANKING_SQL, False),
    (q.weekday_counts, sql.WEEKDAY_COUNTS_SQL, False),
    (q.weekday_counts_as_written, sql.WEEKDAY_COUNTS_AS_WRITTEN_SQL, False),
    (q.weekday_counts_in_zone, sql.WEEKDAY_COUNTS_IN_ZONE_SQL, False),
    (q.user_counts_in_key_order, sql.USER_COUNTS_IN_KEY_ORDER_SQL, True),
    (q.top_editors, sql.TOP_EDITORS_SQL, False),
    (q.top_articles, sql.TOP_ARTICLES_SQL, False),
    (q.user_edit_rank, sql.USER_EDIT_RANK_SQL, False),
    (q.edit_count_histogram, sql.EDIT_COUNT_HISTOGRAM_SQL, False),
    (q.user_article_counts, sql.USER_ARTICLE_COUNTS_SQL, False),
    (q.distinct_editors_per_article, sql.DISTINCT_EDITORS_PER_ARTICLE_SQL, False),
    (q.distinct_articles_per_user, sql.DISTINCT_ARTICLES_PER_USER_SQL, False),
    (q.daily_edit_counts, sql.DAILY_EDIT_COUNTS_SQL, False),
    (q.weekday_hour_edit_counts, sql.WEEKDAY_HOUR_EDIT_COUNTS_SQL, False),
    (q.user_weekday_profile, sql.USER_WEEKDAY_PROFILE_SQL, False),
    (q.user_activity_span, sql.USER_ACTIVITY_SPAN_SQL, False),
    (q.edit_sessions, sql.EDIT_SESSIONS_SQL, False),
    (q.weekly_active_editors, sql.WEEKLY_ACTIVE_EDITORS_SQL, False),
    (q.new_editors_per_month, sql.NEW_EDITORS_PER_MONTH_SQL, False),
    (q.late_edit_lines, sql.LATE_EDIT_LINES_SQL, False),
    (q.duplicate_edit_lines, sql.DUPLICATE_EDIT_LINES_SQL, False),
    (q.validation_report, sql.VALIDATION_REPORT_SQL, False),
    (q.quality_summary, sql.QUALITY_SUMMARY_SQL, False),
    (q.trending_articles, sql.TRENDING_ARTICLES_SQL, False),
    (q.editor_retention_cohorts, sql.EDITOR_RETENTION_COHORTS_SQL, False),
    (q.user_article_first_edit, sql.USER_ARTICLE_FIRST_EDIT_SQL, False),
    (q.clean_edit_table, sql.CLEAN_EDIT_TABLE_SQL, False),
    (q.article_edit_wars, sql.ARTICLE_EDIT_WARS_SQL, False),
    (q.user_counts_tsv, sql.USER_COUNTS_TSV_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, tables, query, reference, ordered):
    tables_dir = f"{data_root}/{tables}"
    assert_same(query(spark, tables_dir), reference, tables_dir, ordered=ordered)
