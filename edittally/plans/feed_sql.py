"""Reference SQL (DuckDB dialect) for the edit-feed queries.

Each constant states what the query of the same name in
:mod:`edittally.plans.feed_queries` returns, over the ``edit_events`` table.
"""

# The current version of every edit: its latest delivery; rows tied on ingest_ts
# are ordered by their other columns, nulls lowest.
LATEST_FIRST = """ingest_ts DESC, user_id DESC NULLS LAST, article_id DESC NULLS LAST, weight DESC NULLS LAST,
  edit_ts DESC NULLS LAST, origin DESC NULLS LAST, comment DESC NULLS LAST, tags DESC NULLS LAST"""
EARLIEST_FIRST = """ingest_ts ASC, user_id ASC NULLS FIRST, article_id ASC NULLS FIRST, weight ASC NULLS FIRST,
  edit_ts ASC NULLS FIRST, origin ASC NULLS FIRST, comment ASC NULLS FIRST, tags ASC NULLS FIRST"""
CURRENT_CTE = f"""
WITH cur AS (
  SELECT * FROM edit_events
  QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY {LATEST_FIRST}) = 1)
"""

WEEKDAYS = "['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday']"

DEDUP_EDIT_EVENTS_SQL = CURRENT_CTE + "SELECT * FROM cur"

EVENT_USER_EDIT_COUNTS_SQL = CURRENT_CTE + """
SELECT user_id, count(*) AS edits, CAST(sum(weight) AS BIGINT) AS net_weight FROM cur GROUP BY user_id"""

EVENT_ARTICLE_NET_WEIGHT_SQL = CURRENT_CTE + """
SELECT article_id, count(*) AS edits, count(*) FILTER (WHERE weight < 0) AS reverts,
       CAST(sum(weight) AS BIGINT) AS net_weight
FROM cur GROUP BY article_id"""

EVENT_WEEKDAY_COUNTS_SQL = CURRENT_CTE + f"""
SELECT {WEEKDAYS}[((CAST(floor(epoch_us(edit_ts) / 86400000000.0) AS BIGINT) + 4) % 7 + 7) % 7 + 1] AS weekday,
       count(*) AS cnt
FROM cur WHERE edit_ts IS NOT NULL GROUP BY 1"""

EVENT_HOURLY_COUNTS_SQL = CURRENT_CTE + """
SELECT to_timestamp(CAST(floor(epoch_us(edit_ts) / 3600000000.0) AS BIGINT) * 3600) AS window_start,
       count(*) AS edits
FROM cur WHERE edit_ts IS NOT NULL GROUP BY 1"""

LATE_EDIT_EVENTS_SQL = f"""
WITH firsts AS (
  SELECT * FROM edit_events
  QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY {EARLIEST_FIRST}) = 1)
SELECT * FROM (
  SELECT edit_id, edit_ts, ingest_ts, CAST(trunc((epoch_us(ingest_ts) - epoch_us(edit_ts)) / 1000000.0) AS BIGINT) AS delay_s
  FROM firsts WHERE edit_ts IS NOT NULL)
WHERE delay_s > 3600"""

REDELIVERED_EDIT_EVENTS_SQL = """
SELECT edit_id, count(*) AS deliveries,
       count(DISTINCT (user_id, article_id, weight, edit_ts, origin, comment, tags)) > 1 AS changed
FROM edit_events GROUP BY edit_id HAVING count(*) >= 2"""

ORIGIN_DAILY_COUNTS_SQL = CURRENT_CTE + """
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(edit_ts) / 86400000000.0) AS INTEGER) AS DATE) AS edit_date,
       origin, count(*) AS edits
FROM cur WHERE edit_ts IS NOT NULL GROUP BY 1, 2"""

TAG_COUNTS_SQL = CURRENT_CTE + """
SELECT tag, count(*) AS edits FROM (SELECT unnest(tags) AS tag FROM cur) WHERE tag IS NOT NULL GROUP BY tag"""

COMMENT_WORD_COUNTS_SQL = CURRENT_CTE + r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(comment, '[^ \t\n\r\f]+')) AS word FROM cur WHERE comment IS NOT NULL)
GROUP BY word"""

EDIT_COUNTS_BY_ORIGIN_SQL = "SELECT origin, count(*) AS cnt FROM edit_events GROUP BY origin"

EDIT_VERSION_HISTORY_SQL = """
WITH deliveries AS (SELECT DISTINCT * FROM edit_events),
clear AS (
  SELECT *, row(user_id, article_id, weight, edit_ts, origin, comment, tags) AS state FROM deliveries
  WHERE edit_id NOT IN (SELECT edit_id FROM deliveries GROUP BY edit_id, ingest_ts HAVING count(*) > 1)),
changes AS (
  SELECT * FROM clear
  WINDOW w AS (PARTITION BY edit_id ORDER BY ingest_ts)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT edit_id, CAST(row_number() OVER w AS INTEGER) AS version, user_id, article_id, weight, edit_ts, origin, comment, tags,
       ingest_ts AS valid_from, lead(ingest_ts) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY edit_id ORDER BY ingest_ts)"""

EDITOR_PEAK_RATES_SQL = CURRENT_CTE + """
SELECT user_id, edits AS peak_edits, edit_ts AS peak_start FROM (
  SELECT user_id, edit_ts, count(*) OVER (
           PARTITION BY user_id ORDER BY epoch_us(edit_ts) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS edits
  FROM cur WHERE user_id IS NOT NULL AND edit_ts IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY edits DESC, edit_ts) = 1"""
