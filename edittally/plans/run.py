"""Run a named query over a directory of tables and store its result as Parquet.

Usage::

    python -m edittally.plans.run QUERY TABLES_DIR OUTPUT
    python -m edittally.plans.run --list

``TABLES_DIR`` holds ``edit_log.parquet``, ``edit_events.parquet``,
``corpus_lines.parquet`` and ``tally_lines.parquet``.  The output location must
not exist.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edittally.plans import (
    corpus_queries,
    edit_log_queries,
    feed_queries,
    graph_queries,
    model_queries,
    tally_queries,
)
from edittally.session import get_session

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # edit log
    "parse_edit_log": edit_log_queries.parsed_edit_log,
    "keep_timestamped": edit_log_queries.timestamped_lines,
    "edit_weekdays": edit_log_queries.edit_weekdays,
    "user_edit_counts": edit_log_queries.user_counts,
    "article_edit_counts": edit_log_queries.article_counts,
    "strict_article_edit_counts": edit_log_queries.strict_article_counts,
    "weekday_edit_counts": edit_log_queries.weekday_counts,
    "weekday_edit_counts_as_written": edit_log_queries.weekday_counts_as_written,
    "weekday_edit_counts_in_zone": edit_log_queries.weekday_counts_in_zone,
    "user_ranking": edit_log_queries.user_ranking,
    "article_ranking": edit_log_queries.article_ranking,
    "user_counts_in_key_order": edit_log_queries.user_counts_in_key_order,
    "top_editors": edit_log_queries.top_editors,
    "top_articles": edit_log_queries.top_articles,
    "user_edit_rank": edit_log_queries.user_edit_rank,
    "edit_count_histogram": edit_log_queries.edit_count_histogram,
    "approx_user_edit_quantiles": edit_log_queries.approx_user_edit_quantiles,
    "user_article_edit_counts": edit_log_queries.user_article_counts,
    "distinct_editors_per_article": edit_log_queries.distinct_editors_per_article,
    "distinct_articles_per_user": edit_log_queries.distinct_articles_per_user,
    "approx_distinct_editors_per_article": edit_log_queries.approx_distinct_editors_per_article,
    "daily_edit_counts": edit_log_queries.daily_edit_counts,
    "weekday_hour_edit_counts": edit_log_queries.weekday_hour_edit_counts,
    "user_weekday_profile": edit_log_queries.user_weekday_profile,
    "user_activity_span": edit_log_queries.user_activity_span,
    "edit_sessions": edit_log_queries.edit_sessions,
    "weekly_active_editors": edit_log_queries.weekly_active_editors,
    "new_editors_per_month": edit_log_queries.new_editors_per_month,
    "late_edit_lines": edit_log_queries.late_edit_lines,
    "duplicate_edit_lines": edit_log_queries.duplicate_edit_lines,
    "edit_log_validation_report": edit_log_queries.validation_report,
    "edit_log_quality_summary": edit_log_queries.quality_summary,
    "sample_edit_lines": edit_log_queries.sample_edit_lines,
    "trending_articles": edit_log_queries.trending_articles,
    "editor_retention_cohorts": edit_log_queries.editor_retention_cohorts,
    "user_article_first_edit": edit_log_queries.user_article_first_edit,
    "article_recommendations": edit_log_queries.article_recommendations,
    "article_edit_wars": edit_log_queries.article_edit_wars,
    "clean_edit_table": edit_log_queries.clean_edit_table,
    "incremental_daily_user_counts": edit_log_queries.incremental_daily_user_counts,
    "editor_article_components": graph_queries.editor_article_components,
    "editor_hits_scores": graph_queries.editor_hits_scores,
    "edit_graph_pagerank": graph_queries.edit_graph_pagerank,
    "daily_edit_forecast": model_queries.daily_edit_forecast,
    "editor_activity_clusters": model_queries.editor_activity_clusters,
    # edit feed
    "dedup_edit_events": feed_queries.dedup_edit_events,
    "merge_edit_events_into_table": feed_queries.merge_edit_events_into_table,
    "event_user_edit_counts": feed_queries.event_user_edit_counts,
    "event_article_net_weight": feed_queries.event_article_net_weight,
    "event_weekday_counts": feed_queries.event_weekday_counts,
    "event_hourly_counts": feed_queries.event_hourly_counts,
    "late_edit_events": feed_queries.late_edit_events,
    "redelivered_edit_events": feed_queries.redelivered_edit_events,
    "origin_daily_counts": feed_queries.origin_daily_counts,
    "tag_counts": feed_queries.tag_counts,
    "comment_word_counts": feed_queries.comment_word_counts,
    "edit_counts_by_origin": feed_queries.edit_counts_by_origin,
    # corpus
    "tokenize_corpus": corpus_queries.tokenize_corpus,
    "word_counts": corpus_queries.word_counts,
    "word_ranking": corpus_queries.word_ranking,
    "top_words": corpus_queries.top_words,
    "word_document_frequency": corpus_queries.word_document_frequency,
    "word_counts_per_folder": corpus_queries.word_counts_per_folder,
    "bigram_counts": corpus_queries.bigram_counts,
    "normalized_word_counts": corpus_queries.normalized_word_counts,
    "corpus_file_stats": corpus_queries.corpus_file_stats,
    "repeated_corpus_lines": corpus_queries.repeated_corpus_lines,
    "approx_distinct_words": corpus_queries.approx_distinct_words,
    "approx_heavy_hitter_words": corpus_queries.approx_heavy_hitter_words,
    "search_index": corpus_queries.search_index,
    "document_keywords": corpus_queries.document_keywords,
    # tally lines
    "parse_count_lines": tally_queries.parsed_count_lines,
    "tally_ranking": tally_queries.tally_ranking,
    "wide_tally_ranking": tally_queries.wide_tally_ranking,
    "tally_key_totals": tally_queries.tally_key_totals,
    "tally_validation_report": tally_queries.tally_validation_report,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m edittally.plans.run", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="directory of the input tables")
    parser.add_argument("output", nargs="?", help="new Parquet output location")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in QUERIES.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.query and args.tables_dir and args.output):
        parser.error("QUERY, TABLES_DIR and OUTPUT are required")
    if args.query not in QUERIES:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = get_session(f"edittally {args.query}")
    QUERIES[args.query](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
