"""Log-mining jobs over the raw ``access_log`` table.

Each job takes ``(spark, data_dir)``, reads ``access_log`` from ``data_dir`` and
returns a DataFrame; nothing is collected.  The SQL constants beside the jobs
state the same results in DuckDB SQL over a view named ``access_log``; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minelab.operators import weblog as ops
from minelab.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_access_log(_lines(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as one typed row; fields fail independently to NULL."""
    return _parsed(spark, data_dir).select(*ops.PARSED_COLUMNS)


def daily_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per calendar date, with its weekday (1 = Sunday)."""
    return ops.daily_request_counts(_parsed(spark, data_dir)).select(
        "date", F.col("day_of_week").cast("int"), "requests"
    )


def weekday_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest and quietest daily totals for each weekday."""
    daily = ops.daily_request_counts(_parsed(spark, data_dir))
    return ops.weekday_extremes(daily).select(
        F.col("day_of_week").cast("int"), "max_requests", "min_requests"
    )


def video_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 most and 12 least requested ``.mpg`` file names."""
    return ops.asset_popularity(_parsed(spark, data_dir), ".mpg", 12)


def html_page_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 most and 12 least requested ``.html`` file names."""
    return ops.asset_popularity(_parsed(spark, data_dir), ".html", 12)


def host_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each host, separated by more than 30 minutes without a request."""
    return ops.host_visits(_parsed(spark, data_dir))


def visit_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors request each file directly after another, and where their visits begin and end."""
    return ops.visit_flow(_parsed(spark, data_dir))


def status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per HTTP status code (NULL when the status token is not an integer)."""
    return ops.status_code_counts(_parsed(spark, data_dir))


def daily_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes served per date."""
    return ops.daily_bytes(_parsed(spark, data_dir))


def hourly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per date and local hour."""
    return ops.hourly_request_counts(_parsed(spark, data_dir))


def weekday_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean requests per weekday and local hour, over the dates of each weekday."""
    return ops.weekday_hourly_profile(_parsed(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 hosts with most requests."""
    return ops.top_hosts(_parsed(spark, data_dir), 12)


def distinct_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct hosts per date."""
    return ops.distinct_hosts_per_day(_parsed(spark, data_dir))


def malformed_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without a usable request, with the first missing field."""
    return ops.malformed_log_lines(_lines(spark, data_dir))


def log_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file validation counts and time range."""
    return ops.log_parse_report(_lines(spark, data_dir))


# DuckDB statement of the parser: the same rules written independently in SQL.
PARSED_LOG_SQL = r"""
WITH raw AS (
  SELECT file_name, line_no, value,
         split_part(regexp_extract(value, '\[([^\]]*)\]', 1), ' ', 1) AS clock,
         string_split(value, ' ') AS toks
  FROM access_log
), parsed AS (
  SELECT file_name, line_no, value,
         NULLIF(split_part(value, ' ', 1), '') AS host,
         CASE WHEN regexp_full_match(clock, '\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}')
              THEN try_strptime(clock, '%d/%b/%Y:%H:%M:%S') END AS ts,
         CASE WHEN regexp_matches(value, '^[^\[]*\[[^\]]*\][^"]*"(.*)"[^"]*$')
              THEN regexp_extract(value, '^[^\[]*\[[^\]]*\][^"]*"(.*)"[^"]*$', 1) END AS request,
         CASE WHEN regexp_full_match(toks[-2], '[0-9]+') THEN TRY_CAST(toks[-2] AS INTEGER) END AS status,
         CASE WHEN regexp_full_match(toks[-1], '[0-9]+') THEN TRY_CAST(toks[-1] AS BIGINT) END AS bytes
  FROM raw
), log AS (
  SELECT *, CAST(ts AS DATE) AS date FROM parsed
)
"""

PARSE_ACCESS_LOG_SQL = PARSED_LOG_SQL + """
SELECT file_name, line_no, host, ts, date, request, status, bytes FROM log
"""

HOST_VISITS_SQL = PARSED_LOG_SQL + """
, marked AS (
  SELECT host, ts, bytes,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM log WHERE host IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, SUM(begins) OVER (PARTITION BY host ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT host, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(*) AS requests,
       CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS bytes_total
FROM numbered GROUP BY host, visit
"""

VISIT_FLOW_SQL = PARSED_LOG_SQL + r"""
, paths AS (
  SELECT DISTINCT host, ts, file_name, line_no, split_part(split_part(request, ' ', 2), '?', 1) AS path
  FROM log WHERE host IS NOT NULL AND ts IS NOT NULL
), placed AS (
  SELECT path, lag(path) OVER w AS before, lead(path) OVER w AS after,
         COALESCE(ts - lag(ts) OVER w <= INTERVAL 30 MINUTE, FALSE) AS follows,
         COALESCE(lead(ts) OVER w - ts <= INTERVAL 30 MINUTE, FALSE) AS goes_on
  FROM paths WHERE path LIKE '/%'
  WINDOW w AS (PARTITION BY host ORDER BY ts, file_name, line_no)
), steps AS (
  SELECT CASE WHEN follows THEN before ELSE '(start)' END AS from_path, path AS to_path FROM placed
  UNION ALL
  SELECT path, '(end)' FROM placed WHERE NOT goes_on
)
SELECT from_path, to_path, COUNT(*) AS steps FROM steps GROUP BY ALL
"""

DAILY_REQUEST_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, COUNT(*) AS requests
FROM log WHERE date IS NOT NULL GROUP BY date
"""

WEEKDAY_EXTREMES_SQL = PARSED_LOG_SQL + """
, daily AS (
  SELECT date, COUNT(*) AS requests FROM log WHERE date IS NOT NULL GROUP BY date
)
SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       MAX(requests) AS max_requests, MIN(requests) AS min_requests
FROM daily GROUP BY 1
"""


def _asset_popularity_sql(extension_regex: str) -> str:
    pattern = r"^(?:[^?]*/)?([^/?]*" + extension_regex + r")(?:\?.*)?$"
    return PARSED_LOG_SQL + f"""
, named AS (
  SELECT CASE WHEN regexp_matches(NULLIF(split_part(request, ' ', 2), ''), '{pattern}')
              THEN regexp_extract(split_part(request, ' ', 2), '{pattern}', 1) END AS name
  FROM log
), counts AS (
  SELECT name, COUNT(*) AS requests FROM named WHERE name IS NOT NULL GROUP BY name
)
SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY requests DESC, name) AS INTEGER) AS rank, name, requests
FROM counts QUALIFY rank <= 12
UNION ALL
SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY requests ASC, name) AS INTEGER) AS rank, name, requests
FROM counts QUALIFY rank <= 12
"""


VIDEO_POPULARITY_SQL = _asset_popularity_sql(r"\.mpg")

VIDEO_COUNTS_SQL = VIDEO_POPULARITY_SQL.split(", counts AS")[0] + """
SELECT name, COUNT(*) AS requests FROM named WHERE name IS NOT NULL GROUP BY name
"""
HTML_PAGE_POPULARITY_SQL = _asset_popularity_sql(r"\.html")

STATUS_CODE_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT status, COUNT(*) AS requests FROM log GROUP BY status
"""

DAILY_BYTES_SQL = PARSED_LOG_SQL + """
SELECT date, COUNT(*) AS requests, CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS bytes_total,
       COUNT(*) FILTER (WHERE bytes IS NULL) AS no_bytes
FROM log WHERE date IS NOT NULL GROUP BY date
"""

HOURLY_REQUEST_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT date, CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS requests
FROM log WHERE ts IS NOT NULL GROUP BY date, hour(ts)
"""

WEEKDAY_HOURLY_PROFILE_SQL = PARSED_LOG_SQL + """
, hourly AS (SELECT date, hour(ts) AS hour, COUNT(*) AS requests FROM log WHERE ts IS NOT NULL GROUP BY 1, 2)
, dates AS (SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, COUNT(DISTINCT date) AS dates FROM hourly GROUP BY 1)
, totals AS (SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(hour AS INTEGER) AS hour,
                    CAST(SUM(requests) AS BIGINT) AS requests FROM hourly GROUP BY 1, 2)
SELECT t.day_of_week, t.hour, d.dates, t.requests, t.requests / d.dates AS mean_requests
FROM totals t JOIN dates d USING (day_of_week)
"""

TOP_HOSTS_SQL = PARSED_LOG_SQL + """
, counts AS (SELECT host, COUNT(*) AS requests FROM log WHERE host IS NOT NULL GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS rank, host, requests
FROM counts QUALIFY rank <= 12
"""

DISTINCT_HOSTS_PER_DAY_SQL = PARSED_LOG_SQL + """
SELECT date, COUNT(DISTINCT host) AS hosts FROM log
WHERE date IS NOT NULL AND host IS NOT NULL GROUP BY date
"""

MALFORMED_LOG_LINES_SQL = PARSED_LOG_SQL + """
SELECT DISTINCT file_name, line_no, value,
       CASE WHEN ts IS NULL THEN 'no_time' WHEN request IS NULL THEN 'no_request'
            WHEN status IS NULL THEN 'no_status' ELSE 'no_host' END AS reason
FROM log
WHERE ts IS NULL OR request IS NULL OR status IS NULL OR host IS NULL
"""

LOG_PARSE_REPORT_SQL = PARSED_LOG_SQL + """
SELECT file_name, COUNT(*) AS rows, COUNT(DISTINCT line_no) AS lines,
       COUNT(DISTINCT line_no) FILTER (WHERE ts IS NULL) AS bad_time,
       COUNT(DISTINCT line_no) FILTER (WHERE request IS NULL) AS bad_request,
       COUNT(DISTINCT line_no) FILTER (WHERE status IS NULL) AS bad_status,
       COUNT(DISTINCT line_no) FILTER (WHERE bytes IS NULL) AS bad_bytes,
       MIN(ts) AS min_ts, MAX(ts) AS max_ts
FROM log GROUP BY file_name
"""
