"""Reference SQL (DuckDB dialect) for the edit-log queries.

Each constant states, in plain SQL over the ``edit_log`` table, what the query of
the same name in :mod:`edittally.plans.edit_log_queries` returns.  The tests run
them with DuckDB over the same Parquet files and compare results.
"""

# Shared prefix: the parsed edit log, one row per line.
#   f         fields: split at runs of space, tab, LF, VT, FF, CR after trimming
#             trailing separators; a non-empty all-separator line has none
#   epoch_s   field 4 (1-based) when it is a sign and digits within +-9,999,999,999
EDITS_CTE = r"""
WITH parsed AS (
  SELECT file_name, byte_offset, line,
         CASE WHEN line <> '' AND rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''
              THEN []::VARCHAR[]
              ELSE string_split_regex(rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                      '[ \t\n\x0B\f\r]+') END AS f
  FROM edit_log),
edits AS (
  SELECT file_name, byte_offset, line,
         f[1] AS user_id, f[2] AS article_id,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+')
               AND abs(TRY_CAST(f[4] AS HUGEINT)) <= 9999999999
              THEN CAST(TRY_CAST(f[4] AS HUGEINT) AS BIGINT) END AS epoch_s,
         CAST(len(f) AS INTEGER) AS n_fields
  FROM parsed),
stamped AS (
  SELECT *, CAST(floor(epoch_s / 86400.0) AS BIGINT) AS day
  FROM edits WHERE n_fields >= 4 AND epoch_s IS NOT NULL),
user_counts AS (
  SELECT user_id, count(*) AS cnt FROM edits WHERE n_fields >= 1 GROUP BY user_id),
article_counts AS (
  SELECT article_id, count(*) AS cnt FROM edits WHERE n_fields >= 2 GROUP BY article_id)
"""

WEEKDAY_OF_DAY = "['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][((({d}) + 4) % 7 + 7) % 7 + 1]"


def _weekday(day_expr: str) -> str:
    return WEEKDAY_OF_DAY.format(d=day_expr)


PARSED_EDIT_LOG_SQL = EDITS_CTE + """
SELECT file_name, byte_offset, user_id, article_id, epoch_s, n_fields FROM edits"""

TIMESTAMPED_LINES_SQL = EDITS_CTE + """
SELECT file_name, byte_offset, user_id, article_id, epoch_s, n_fields FROM edits WHERE n_fields >= 4"""

EDIT_WEEKDAYS_SQL = EDITS_CTE + f"""
SELECT file_name, byte_offset, epoch_s, {_weekday('day')} AS weekday FROM stamped"""

USER_COUNTS_SQL = EDITS_CTE + "SELECT user_id, cnt FROM user_counts"

ARTICLE_COUNTS_SQL = EDITS_CTE + "SELECT article_id, cnt FROM article_counts"

USER_RANKING_SQL = EDITS_CTE + "SELECT cnt, user_id FROM user_counts"

ARTICLE_RANKING_SQL = EDITS_CTE + "SELECT cnt, article_id FROM article_counts"

WEEKDAY_COUNTS_SQL = EDITS_CTE + f"""
SELECT {_weekday('day')} AS weekday, count(*) AS cnt FROM stamped GROUP BY 1"""

WEEKDAY_COUNTS_AS_WRITTEN_SQL = EDITS_CTE + f"""
SELECT {_weekday('CAST(floor((((epoch_s * 1000 + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648) / 86400000.0) AS BIGINT)')} AS weekday,
       count(*) AS cnt
FROM stamped WHERE epoch_s BETWEEN -2147483648 AND 2147483647 GROUP BY 1"""

WEEKDAY_COUNTS_IN_ZONE_SQL = EDITS_CTE + """
SELECT dayname(timezone('America/Los_Angeles', to_timestamp(epoch_s))) AS weekday, count(*) AS cnt
FROM stamped GROUP BY 1"""

USER_COUNTS_IN_KEY_ORDER_SQL = EDITS_CTE + "SELECT user_id, cnt FROM user_counts ORDER BY user_id"

TOP_EDITORS_SQL = EDITS_CTE + """
SELECT * FROM (SELECT CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rank, user_id, cnt FROM user_counts)
WHERE rank <= 100"""

TOP_ARTICLES_SQL = EDITS_CTE + """
SELECT * FROM (SELECT CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rank, article_id, cnt FROM article_counts)
WHERE rank <= 100"""

USER_EDIT_RANK_SQL = EDITS_CTE + """
SELECT user_id, cnt,
       CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS dense_rank,
       cnt / sum(cnt) OVER () AS share
FROM user_counts"""

EDIT_COUNT_HISTOGRAM_SQL = EDITS_CTE + "SELECT cnt AS edits, count(*) AS users FROM user_counts GROUP BY cnt"

USER_ARTICLE_COUNTS_SQL = EDITS_CTE + """
SELECT user_id, article_id, count(*) AS cnt FROM edits WHERE n_fields >= 2 GROUP BY 1, 2"""

DISTINCT_EDITORS_PER_ARTICLE_SQL = EDITS_CTE + """
SELECT article_id, count(DISTINCT user_id) AS editors, count(*) AS edits FROM edits WHERE n_fields >= 2 GROUP BY 1"""

DISTINCT_ARTICLES_PER_USER_SQL = EDITS_CTE + """
SELECT user_id, count(DISTINCT article_id) AS articles, count(*) AS edits FROM edits WHERE n_fields >= 2 GROUP BY 1"""

DAILY_EDIT_COUNTS_SQL = EDITS_CTE + """
SELECT CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS edit_date, count(*) AS cnt FROM stamped GROUP BY 1"""

WEEKDAY_HOUR_EDIT_COUNTS_SQL = EDITS_CTE + f"""
SELECT {_weekday('day')} AS weekday, CAST(((epoch_s % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour, count(*) AS cnt
FROM stamped GROUP BY 1, 2"""

USER_WEEKDAY_PROFILE_SQL = EDITS_CTE + f"""
SELECT user_id, {_weekday('day')} AS weekday, count(*) AS cnt FROM stamped GROUP BY 1, 2"""

USER_ACTIVITY_SPAN_SQL = EDITS_CTE + """
SELECT user_id, to_timestamp(min(epoch_s)) AS first_edit, to_timestamp(max(epoch_s)) AS last_edit,
       count(DISTINCT day) AS active_days, count(*) AS edits
FROM stamped GROUP BY 1"""

EDIT_SESSIONS_SQL = EDITS_CTE + """,
gaps AS (
  SELECT user_id, epoch_s,
         CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) <= 1800 THEN 0 ELSE 1 END AS brk
  FROM stamped),
numbered AS (
  SELECT user_id, epoch_s,
         sum(brk) OVER (PARTITION BY user_id ORDER BY epoch_s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM gaps)
SELECT user_id, to_timestamp(min(epoch_s)) AS session_start, to_timestamp(max(epoch_s)) AS session_end, count(*) AS edits
FROM numbered GROUP BY user_id, s"""

WEEKLY_ACTIVE_EDITORS_SQL = EDITS_CTE + """
SELECT CAST(DATE '1970-01-01' + CAST(day - (((day - 4) % 7 + 7) % 7) AS INTEGER) AS DATE) AS week_start,
       count(DISTINCT user_id) AS editors, count(*) AS edits
FROM stamped GROUP BY 1"""

NEW_EDITORS_PER_MONTH_SQL = EDITS_CTE + """
SELECT CAST(date_trunc('month', CAST(DATE '1970-01-01' + CAST(floor(first / 86400.0) AS INTEGER) AS DATE)) AS DATE) AS month,
       count(*) AS new_editors
FROM (SELECT user_id, min(epoch_s) AS first FROM stamped GROUP BY 1) GROUP BY 1"""

LATE_EDIT_LINES_SQL = EDITS_CTE + """
SELECT * FROM (
  SELECT file_name, byte_offset, epoch_s,
         TRY_CAST(split_part(file_name, '/', 2) AS DATE) AS arrival_date,
         CAST(TRY_CAST(split_part(file_name, '/', 2) AS DATE) - CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS INTEGER) AS lag_days
  FROM stamped)
WHERE lag_days > 1"""

DUPLICATE_EDIT_LINES_SQL = EDITS_CTE + """
SELECT line, count(*) AS occurrences FROM edits WHERE n_fields >= 1 GROUP BY line HAVING count(*) >= 2"""

STATUS_EXPR = """CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields = 1 THEN 'user_only'
     WHEN n_fields < 4 THEN 'no_timestamp' WHEN epoch_s IS NULL THEN 'bad_timestamp'
     WHEN epoch_s NOT BETWEEN -2147483648 AND 2147483647 THEN 'beyond_int32' ELSE 'ok' END"""

VALIDATION_REPORT_SQL = EDITS_CTE + f"""
SELECT * FROM (SELECT file_name, byte_offset, line, {STATUS_EXPR} AS status FROM edits) WHERE status <> 'ok'"""

QUALITY_SUMMARY_SQL = EDITS_CTE + f"""
SELECT {STATUS_EXPR} AS status, count(*) AS lines FROM edits GROUP BY 1"""

USER_COUNTS_TSV_SQL = EDITS_CTE + "SELECT user_id || chr(9) || CAST(cnt AS VARCHAR) AS line FROM user_counts"

TRENDING_ARTICLES_SQL = EDITS_CTE + """,
weekly AS (
  SELECT day - (((day - 4) % 7 + 7) % 7) AS week, article_id, count(*) AS edits FROM stamped GROUP BY 1, 2),
gains AS (
  SELECT w.week, w.article_id, w.edits, w.edits - coalesce(p.edits, 0) AS gain
  FROM weekly w LEFT JOIN weekly p ON p.article_id = w.article_id AND p.week = w.week - 7)
SELECT DATE '1970-01-01' + CAST(week AS INTEGER) AS week_start,
       CAST(rank() OVER (PARTITION BY week ORDER BY gain DESC) AS INTEGER) AS rank, article_id, edits, gain
FROM gains WHERE gain > 0 QUALIFY rank() OVER (PARTITION BY week ORDER BY gain DESC) <= 10"""

EDITOR_RETENTION_COHORTS_SQL = EDITS_CTE + """,
months AS (SELECT DISTINCT user_id, date_trunc('month', DATE '1970-01-01' + CAST(day AS INTEGER)) AS month FROM stamped),
cohorts AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort FROM months)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS users
FROM cohorts GROUP BY 1, 2"""

USER_ARTICLE_FIRST_EDIT_SQL = EDITS_CTE + """
SELECT user_id, article_id, to_timestamp(min(epoch_s)) AS first_edit, to_timestamp(max(epoch_s)) AS last_edit
FROM stamped GROUP BY 1, 2"""

CLEAN_EDIT_TABLE_SQL = EDITS_CTE.replace("f[2] AS article_id,", "f[2] AS article_id, f[3] AS weight,") + """
SELECT user_id, article_id, weight, epoch_s, DATE '1970-01-01' + CAST(day AS INTEGER) AS edit_date, count(*) AS copies
FROM stamped GROUP BY ALL"""

ARTICLE_EDIT_WARS_SQL = """
WITH turns AS (
  SELECT CAST(edit_ts AT TIME ZONE 'UTC' AS DATE) AS edit_date, article_id, user_id,
         user_id <> lag(user_id) OVER (PARTITION BY article_id, CAST(edit_ts AT TIME ZONE 'UTC' AS DATE) ORDER BY edit_ts, edit_id) AS switch
  FROM article_history WHERE weight = -1 AND user_id IS NOT NULL AND edit_ts IS NOT NULL)
SELECT edit_date, article_id, count(*) AS reverts, count(DISTINCT user_id) AS users, count_if(switch) AS switches
FROM turns GROUP BY 1, 2 HAVING count_if(switch) >= 2"""

EDIT_LOG_ARCHIVE_SQL = """
WITH files AS (
  SELECT file_name, left(file_name, 13) || '.log' AS archive_name,
         CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes, count(*) AS lines
  FROM edit_log GROUP BY file_name)
SELECT file_name, archive_name,
       CAST(sum(bytes) OVER (PARTITION BY archive_name ORDER BY file_name) - bytes AS BIGINT) AS start_byte, bytes, lines
FROM files"""
