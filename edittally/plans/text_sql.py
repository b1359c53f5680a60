"""Reference SQL (DuckDB dialect) for the corpus and tally queries.

Each constant states what the query of the same name in
:mod:`edittally.plans.corpus_queries` or :mod:`edittally.plans.tally_queries`
returns.
"""

# Words: maximal runs of characters other than space, tab, LF, CR, FF.
WORDS_CTE = r"""
WITH toks AS (
  SELECT file_name, byte_offset, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS ws FROM corpus_lines),
words AS (
  SELECT file_name, byte_offset, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM toks)
"""

TOKENIZE_CORPUS_SQL = WORDS_CTE + "SELECT file_name, byte_offset, pos, word FROM words"

WORD_COUNTS_SQL = WORDS_CTE + "SELECT word, count(*) AS cnt FROM words GROUP BY word"

WORD_RANKING_SQL = WORDS_CTE + "SELECT count(*) AS cnt, word FROM words GROUP BY word ORDER BY cnt DESC, word"

TOP_WORDS_SQL = WORDS_CTE + """
SELECT * FROM (SELECT CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank, word, count(*) AS cnt
               FROM words GROUP BY word) WHERE rank <= 100"""

WORD_DOCUMENT_FREQUENCY_SQL = WORDS_CTE + """
SELECT word, count(DISTINCT file_name) AS files, count(*) AS cnt FROM words GROUP BY word"""

WORD_COUNTS_PER_FOLDER_SQL = WORDS_CTE + """
SELECT split_part(file_name, '/', 2) AS folder, word, count(*) AS cnt FROM words GROUP BY 1, 2"""

BIGRAM_COUNTS_SQL = WORDS_CTE + """
SELECT first_word, second_word, count(*) AS cnt FROM (
  SELECT word AS first_word,
         lead(word) OVER (PARTITION BY file_name, byte_offset ORDER BY pos) AS second_word
  FROM words) WHERE second_word IS NOT NULL GROUP BY 1, 2"""

NORMALIZED_WORD_COUNTS_SQL = WORDS_CTE + r"""
SELECT word, count(*) AS cnt FROM (
  SELECT regexp_replace(lower(word), '^[.,;:?!"''()]+|[.,;:?!"''()]+$', '', 'g') AS word FROM words)
WHERE word <> '' GROUP BY word"""

CORPUS_FILE_STATS_SQL = """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) = 0) AS blank_lines,
       CAST(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS BIGINT) AS words,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM corpus_lines GROUP BY file_name"""

REPEATED_CORPUS_LINES_SQL = """
SELECT line, count(DISTINCT file_name) AS files, count(*) AS occurrences FROM corpus_lines
WHERE regexp_matches(line, '[^ \t\n\r\f]') GROUP BY line HAVING count(DISTINCT file_name) >= 2"""

SEARCH_INDEX_SQL = WORDS_CTE + """
SELECT word, file_name, count(*) AS cnt, list_sort(list(DISTINCT byte_offset)) AS offsets FROM words GROUP BY 1, 2"""

DOCUMENT_KEYWORDS_SQL = WORDS_CTE + """,
per_file AS (SELECT file_name, word, count(*) AS cnt FROM words GROUP BY 1, 2),
scored AS (
  SELECT file_name, word, cnt,
         round(cnt * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM per_file)
SELECT file_name, CAST(rank() OVER (PARTITION BY file_name ORDER BY score DESC) AS INTEGER) AS rank, word, cnt, score
FROM scored WHERE score > 0 QUALIFY rank() OVER (PARTITION BY file_name ORDER BY score DESC) <= 10"""

# Tally lines: key before the first tab; count after it when sign+digits in 32 bits.
TALLY_CTE = r"""
WITH t AS (
  SELECT file_name, byte_offset, line, strpos(line, chr(9)) AS tab FROM tally_lines),
p AS (
  SELECT file_name, byte_offset, line,
         CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) END AS key,
         CASE WHEN tab > 0 THEN substr(line, tab + 1) END AS rest
  FROM t),
v AS (
  SELECT *, CASE WHEN regexp_full_match(rest, '[+-]?[0-9]+')
                  AND TRY_CAST(rest AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                 THEN CAST(TRY_CAST(rest AS HUGEINT) AS BIGINT) END AS cnt
  FROM p)
"""

PARSE_COUNT_LINES_SQL = TALLY_CTE + "SELECT file_name, byte_offset, key, cnt, cnt IS NOT NULL AS valid FROM v"

TALLY_RANKING_SQL = TALLY_CTE + "SELECT cnt, key FROM v WHERE cnt IS NOT NULL ORDER BY cnt DESC, key"

WIDE_TALLY_RANKING_SQL = TALLY_CTE + """
SELECT TRY_CAST(rest AS BIGINT) AS cnt, key FROM p
WHERE regexp_full_match(rest, '[+-]?[0-9]+') AND TRY_CAST(rest AS BIGINT) IS NOT NULL ORDER BY cnt DESC, key"""

TALLY_KEY_TOTALS_SQL = TALLY_CTE + """
SELECT key, CAST(sum(cnt) AS BIGINT) AS total, count(*) AS lines FROM v WHERE cnt IS NOT NULL
GROUP BY key ORDER BY total DESC, key"""

TALLY_VALIDATION_REPORT_SQL = TALLY_CTE + """
SELECT file_name, byte_offset, line,
       CASE WHEN rest IS NULL THEN 'no_tab'
            WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN 'out_of_range'
            ELSE 'bad_number' END AS reason
FROM v WHERE cnt IS NULL"""

MISSPELLINGS_SQL = f"""
WITH counts AS ({NORMALIZED_WORD_COUNTS_SQL}),
cuts AS (SELECT word, cnt, unnest(range(0, length(word) + 1)) AS place FROM counts),
parts AS (
  SELECT word, cnt, substr(word, 1, place) AS l, substr(word, place + 1) AS r FROM cuts
  UNION SELECT word, cnt, substr(word, 1, place), substr(word, place + 2) FROM cuts)
SELECT a.word, a.cnt, b.word AS suggestion, b.cnt AS suggestion_cnt
FROM parts a JOIN parts b ON a.l = b.l AND a.r = b.r
WHERE length(a.word) >= 4 AND b.cnt >= 10 * a.cnt
QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.cnt DESC, b.word) = 1"""
