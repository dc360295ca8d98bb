"""Shared pieces of the DuckDB statements that the tests compare jobs with.

The SQL reads the stored tables registered as views under their own names
and restates each job's definition independently of the Spark code: the
fields come from the full line pattern with capture groups, not from the
positional cuts the Spark side uses.
"""

# The lines of each file's latest version, each stored line once, with the
# file's bucket, app, host and date and the five parsed fields.
LATEST_PARSED_LINES_SQL = r"""
latest_versions AS (
  SELECT source_file, max(file_modified_at) AS file_modified_at FROM log_lines GROUP BY 1
),
latest_rows AS (
  SELECT DISTINCT l.source_file, l.line_no, l.value
  FROM log_lines l JOIN latest_versions v USING (source_file, file_modified_at)
),
bodies AS (
  SELECT *, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1)
                 ELSE value END AS body,
         regexp_extract(source_file, '^s3://([^/]*)/([^/]*)/', 2) AS app,
         nullif(regexp_extract(source_file, '/(node-[^/]*)/', 1), '') AS host,
         CAST(regexp_extract(source_file, '/dt=(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS log_date
  FROM latest_rows
),
matched AS (
  SELECT *, regexp_full_match(body,
      '(?s)(\d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] (TRACE|DEBUG|INFO|WARN|ERROR) +(\S+) - (.*)') AS m
  FROM bodies
),
parsed_all AS (
  SELECT source_file, line_no, value, body, app, host, log_date, m,
    CASE WHEN m THEN regexp_extract(body, '(?s)^(\d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] (TRACE|DEBUG|INFO|WARN|ERROR) +(\S+) - (.*)$',
              ['clock', 'thread', 'level', 'logger', 'message']) END AS f
  FROM matched
),
classified AS (
  SELECT source_file, line_no, value, app, host, log_date,
    f.clock AS clock, f.thread AS thread, f.level AS level, f.logger AS logger, f.message AS message,
    m AND CAST(substr(f.clock, 1, 2) AS INT) <= 23 AND CAST(substr(f.clock, 4, 2) AS INT) <= 59
      AND CAST(substr(f.clock, 7, 2) AS INT) <= 59 AS well_formed,
    CASE WHEN body = '' THEN 'empty'
         WHEN NOT m THEN 'malformed'
         WHEN CAST(substr(f.clock, 1, 2) AS INT) > 23 OR CAST(substr(f.clock, 4, 2) AS INT) > 59
           OR CAST(substr(f.clock, 7, 2) AS INT) > 59 THEN 'bad_time' END AS reject_reason
  FROM parsed_all
),
wf AS (
  SELECT * FROM classified WHERE well_formed
)"""


def with_lines(query: str) -> str:
    """Prefix a query over `wf` (well-formed lines) or `classified` (all lines)."""
    return "WITH " + LATEST_PARSED_LINES_SQL + "\n" + query
