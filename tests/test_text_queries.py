"""Corpus and tally queries against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from edittally.plans import corpus_queries as c
from edittally.plans import tally_queries as t
from edittally.plans import text_sql as sql
from tests.compare import assert_same

CASES = [
    (c.tokenize_corpus, sql.TOKENIZE_CORPUS_SQL, False),
    (c.word_counts, sql.WORD_COUNTS_SQL, False),
    (c.word_ranking, sql.WORD_RANKING_SQL, True),
    (c.top_words, sql.TOP_WORDS_SQL, False),
    (c.word_document_frequency, sql.WORD_DOCUMENT_FREQUENCY_SQL, False),
    (c.word_counts_per_folder, sql.WORD_COUNTS_PER_FOLDER_SQL, False),
    (c.bigram_counts, sql.BIGRAM_COUNTS_SQL, False),
    (c.normalized_word_counts, sql.NORMALIZED_WORD_COUNTS_SQL, False),
    (c.corpus_file_stats, sql.CORPUS_FILE_STATS_SQL, False),
    (c.repeated_corpus_lines, sql.REPEATED_CORPUS_LINES_SQL, False),
    (c.search_index, sql.SEARCH_INDEX_SQL, False),
    (c.document_keywords, sql.DOCUMENT_KEYWORDS_SQL, False),
    (t.parsed_count_lines, sql.PARSE_COUNT_LINES_SQL, False),
    (t.tally_ranking, sql.TALLY_RANKING_SQL, True),
    (t.wide_tally_ranking, sql.WIDE_TALLY_RANKING_SQL, True),
    (t.tally_key_totals, sql.TALLY_KEY_TOTALS_SQL, True),
    (t.tally_validation_report, sql.TALLY_VALIDATION_REPORT_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, data_root, tables, query, reference, ordered):
    tables_dir = f"{data_root}/{tables}"
    assert_same(query(spark, tables_dir), reference, tables_dir, ordered=ordered)
