"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement reads the tables as views named after them (feeds, feed_runs, page_responses,
landing_lines) and returns the same rows as the job of the same name; tests compare the two.
Dates are computed from epoch seconds, so the statements do not depend on the session time zone.
"""

from __future__ import annotations

VALIDATE_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id) run_id, source, run_ts, "trigger" FROM feed_runs)
SELECT r.run_id, r.source, r.run_ts, r."trigger",
       CASE WHEN r.run_ts IS NULL THEN NULL
            ELSE DATE '1970-01-01' + CAST(floor(epoch(r.run_ts) / 86400) AS INTEGER) - 1 END AS day,
       f.api,
       f.api IS NOT NULL AND r.run_ts IS NOT NULL AS valid,
       CASE WHEN f.api IS NULL THEN 'unknown_source' WHEN r.run_ts IS NULL THEN 'no_run_ts' END AS reason
FROM runs r LEFT JOIN feeds f ON f.source = r.source
"""

PREVIOUS_DAY_WINDOW_SQL = """
WITH runs AS (
  SELECT DISTINCT run_id,
         DATE '1970-01-01' + CAST(floor(epoch(run_ts) / 86400) AS INTEGER) - 1 AS day
  FROM feed_runs WHERE run_ts IS NOT NULL)
SELECT run_id, day,
       strftime(day, '%Y-%m-%d') || 'T00:00:00Z' AS min_iso,
       strftime(day, '%Y-%m-%d') || 'T23:59:59Z' AS max_iso,
       CAST((day - DATE '1970-01-01') AS BIGINT) * 86400 AS min_ts,
       CAST((day - DATE '1970-01-01') AS BIGINT) * 86400 + 86399 AS max_ts
FROM runs
"""

PARSE_CONTENT_RANGE_SQL = """
WITH r AS (SELECT DISTINCT response_id, content_range FROM page_responses WHERE content_range IS NOT NULL)
SELECT response_id,
       TRY_CAST(NULLIF(regexp_extract(content_range, '(\\d+)-(\\d+)/(\\d+)', 1), '') AS BIGINT) AS first,
       TRY_CAST(NULLIF(regexp_extract(content_range, '(\\d+)-(\\d+)/(\\d+)', 2), '') AS BIGINT) AS last,
       TRY_CAST(NULLIF(regexp_extract(content_range, '(\\d+)-(\\d+)/(\\d+)', 3), '') AS BIGINT) AS total
FROM r
"""

RETRY_SUMMARY_SQL = """
WITH rows_ AS (
  SELECT source, COUNT(*) AS n_rows, COUNT(DISTINCT response_id) AS n_distinct
  FROM page_responses GROUP BY source),
kept AS (
  SELECT run_id, page_no, status FROM (
    SELECT run_id, page_no, status,
           row_number() OVER (PARTITION BY run_id, page_no
                              ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rk
    FROM page_responses) WHERE rk = 1),
pages AS (
  SELECT source, run_id, page_no, COUNT(DISTINCT attempt) AS n_attempts
  FROM page_responses GROUP BY source, run_id, page_no)
SELECT r.source, r.n_rows, r.n_rows - r.n_distinct AS duplicate_rows,
       COUNT(*) AS pages,
       COUNT(*) FILTER (WHERE p.n_attempts > 1) AS retried_pages,
       COUNT(*) FILTER (WHERE p.n_attempts > 1 AND k.status IS NOT NULL AND k.status < 400) AS recovered_pages
FROM rows_ r JOIN pages p ON p.source = r.source
LEFT JOIN kept k ON k.run_id = p.run_id AND k.page_no = p.page_no
GROUP BY r.source, r.n_rows, r.n_distinct
"""

LANDED_BYTES_PER_DAY_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM landing_lines)
SELECT source, day, COUNT(DISTINCT file_name) AS n_files, COUNT(*) AS n_lines,
       SUM(octet_length(encode(line)) + 1) AS n_bytes
FROM lines GROUP BY source, day
"""

LATE_LANDINGS_SQL = """
WITH files AS (
  SELECT file_name, any_value(source) AS source, any_value(day) AS day,
         MAX(written_at) AS written_at, COUNT(DISTINCT line_no) AS n_lines
  FROM landing_lines GROUP BY file_name)
SELECT file_name, source, day, written_at,
       CAST(floor((epoch_us(written_at) - (CAST((day - DATE '1970-01-01') AS BIGINT) + 1) * 86400000000)
                  / 3600000000) AS BIGINT) AS delay_hours,
       n_lines
FROM files
WHERE floor((epoch_us(written_at) - (CAST((day - DATE '1970-01-01') AS BIGINT) + 1) * 86400000000)
            / 3600000000) >= 24
"""

# The valid lines of the landing zone: one leading byte-order mark and JSON white space removed.
_ZONE = """
WITH lines AS (SELECT DISTINCT * FROM landing_lines),
t AS (
  SELECT *, trim(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                 chr(32) || chr(9) || chr(10) || chr(13)) AS payload
  FROM lines),
zone AS (SELECT * FROM t WHERE payload <> '' AND json_valid(payload)),
objects AS (
  SELECT z.*, f.api FROM zone z JOIN feeds f ON f.source = z.source
  WHERE json_type(z.payload) = 'OBJECT')
"""

READ_LANDING_ZONE_SQL = _ZONE + """
SELECT source, day, file_name, line_no, payload, payload = 'null' AS is_null, written_at FROM zone
"""

INVALID_JSON_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM landing_lines),
t AS (
  SELECT *, trim(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                 chr(32) || chr(9) || chr(10) || chr(13)) AS payload
  FROM lines)
SELECT file_name, line_no, source, day,
       CASE WHEN payload = '' THEN 'blank' ELSE 'not_json' END AS reason,
       substr(line, 1, 200) AS head
FROM t WHERE payload = '' OR NOT json_valid(payload)
"""

FILTER_PUBLISHED_BETWEEN_SQL = _ZONE + """
SELECT file_name, line_no, source, day,
       CAST(json_extract(payload, '$.published_at_timestamp') AS BIGINT) AS published_at_timestamp
FROM objects
WHERE api = 'page'
  AND json_type(payload, '$.published_at_timestamp') IN ('UBIGINT', 'BIGINT')
  AND CAST(json_extract(payload, '$.published_at_timestamp') AS BIGINT) BETWEEN 1759276800 AND 1761955199
"""

FILTER_OFFICE_COUNTRY_SQL = _ZONE + """
SELECT file_name, line_no, source, day,
       CAST(json_array_length(payload, '$.offices') AS INTEGER) AS n_offices
FROM objects
WHERE api = 'page' AND json_type(payload, '$.offices') = 'ARRAY'
  AND EXISTS (
    SELECT 1 FROM (SELECT unnest(json_extract(payload, '$.offices[*]')) AS o)
    WHERE json_type(o) = 'OBJECT' AND json_type(o, '$.country_code') = 'VARCHAR'
      AND json_extract_string(o, '$.country_code') = 'FR')
"""

REPEATED_OFFERS_REPORT_SQL = _ZONE + """
, ids AS (
  SELECT source, day,
         CASE WHEN api = 'range' AND json_type(payload, '$.id') = 'VARCHAR' THEN json_extract_string(payload, '$.id')
              WHEN api = 'page' AND json_type(payload, '$.objectID') = 'VARCHAR' THEN json_extract_string(payload, '$.objectID')
         END AS offer_id
  FROM objects)
SELECT source, day, offer_id, COUNT(*) AS n_lines
FROM ids WHERE offer_id IS NOT NULL
GROUP BY source, day, offer_id HAVING COUNT(*) >= 2
"""

DAILY_KEYWORD_COUNTS_SQL = _ZONE + """
, titles AS (
  SELECT source, day,
         CASE WHEN api = 'range' AND json_type(payload, '$.title') = 'VARCHAR' THEN json_extract_string(payload, '$.title')
              WHEN api = 'page' AND json_type(payload, '$.name') = 'VARCHAR' THEN json_extract_string(payload, '$.name')
         END AS title
  FROM objects),
kw AS (
  SELECT source, day, COUNT(*) AS n FROM titles
  WHERE regexp_matches(title, '(?i)(^|[^\\pL\\p{Nd}\\pM_])data([^\\pL\\p{Nd}\\pM_]|$)')
  GROUP BY source, day)
SELECT z.source, z.day, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE json_type(z.payload) = 'OBJECT') AS n_objects,
       COALESCE(any_value(kw.n), 0) AS n_keyword
FROM zone z LEFT JOIN kw ON kw.source = z.source AND kw.day = z.day
GROUP BY z.source, z.day
"""

COUNTRY_OFFER_COUNTS_SQL = _ZONE + """
, codes AS (
  SELECT DISTINCT file_name, line_no, day, json_extract_string(o, '$.country_code') AS country_code
  FROM (SELECT file_name, line_no, day, unnest(json_extract(payload, '$.offices[*]')) AS o
        FROM objects WHERE api = 'page' AND json_type(payload, '$.offices') = 'ARRAY')
  WHERE json_type(o, '$.country_code') = 'VARCHAR')
SELECT day, country_code, COUNT(*) AS n_offers FROM codes GROUP BY day, country_code
"""

OFFER_LIFETIMES_SQL = _ZONE + """
, ids AS (
  SELECT source, day,
         CASE WHEN api = 'range' AND json_type(payload, '$.id') = 'VARCHAR' THEN json_extract_string(payload, '$.id')
              WHEN api = 'page' AND json_type(payload, '$.objectID') = 'VARCHAR' THEN json_extract_string(payload, '$.objectID')
         END AS offer_id
  FROM objects)
SELECT source, offer_id, MIN(day) AS first_day, MAX(day) AS last_day,
       COUNT(DISTINCT day) AS n_days, COUNT(*) AS n_lines
FROM ids WHERE offer_id IS NOT NULL GROUP BY source, offer_id
"""

PERSIST_RESPONSES_SQL = """
WITH runs AS (
  SELECT DISTINCT run_id,
         CASE WHEN run_ts IS NULL THEN NULL
              ELSE DATE '1970-01-01' + CAST(floor(epoch(run_ts) / 86400) AS INTEGER) - 1 END AS day
  FROM feed_runs)
SELECT DISTINCT p.response_id, p.run_id, p.source, r.day, p.page_no, p.attempt, p.fetched_at,
       p.status, p.content_range, p.body
FROM page_responses p LEFT JOIN runs r ON r.run_id = p.run_id
"""
