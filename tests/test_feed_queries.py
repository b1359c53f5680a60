"""Every edit-feed query against its reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from edittally.plans import feed_queries as q
from edittally.plans import feed_sql as sql
from tests.compare import assert_same

CASES = [
    (q.dedup_edit_events, sql.DEDUP_EDIT_EVENTS_SQL),
    (q.event_user_edit_counts, sql.EVENT_USER_EDIT_COUNTS_SQL),
    (q.event_article_net_weight, sql.EVENT_ARTICLE_NET_WEIGHT_SQL),
    (q.event_weekday_counts, sql.EVENT_WEEKDAY_COUNTS_SQL),
    (q.event_hourly_counts, sql.EVENT_HOURLY_COUNTS_SQL),
    (q.late_edit_events, sql.LATE_EDIT_EVENTS_SQL),
    (q.redelivered_edit_events, sql.REDELIVERED_EDIT_EVENTS_SQL),
    (q.origin_daily_counts, sql.ORIGIN_DAILY_COUNTS_SQL),
    (q.tag_counts, sql.TAG_COUNTS_SQL),
    (q.comment_word_counts, sql.COMMENT_WORD_COUNTS_SQL),
    (q.edit_counts_by_origin, sql.EDIT_COUNTS_BY_ORIGIN_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, tables, query, reference):
    tables_dir = f"{data_root}/{tables}"
    assert_same(query(spark, tables_dir), reference, tables_dir)
