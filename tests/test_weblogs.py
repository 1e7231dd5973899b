"""Log-mining jobs against their DuckDB statements, plus parser edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from minelab.operators import weblog as ops
from minelab.plans import weblogs as jobs

from support import assert_same_rows, duck, sf_dir

CASES = [
    ("parse_access_log", jobs.parse_access_log, jobs.PARSE_ACCESS_LOG_SQL),
    ("daily_request_counts", jobs.daily_request_counts, jobs.DAILY_REQUEST_COUNTS_SQL),
    ("weekday_extremes", jobs.weekday_extremes, jobs.WEEKDAY_EXTREMES_SQL),
    ("video_popularity", jobs.video_popularity, jobs.VIDEO_POPULARITY_SQL),
    ("html_page_popularity", jobs.html_page_popularity, jobs.HTML_PAGE_POPULARITY_SQL),
    ("status_code_counts", jobs.status_code_counts, jobs.STATUS_CODE_COUNTS_SQL),
    ("daily_bytes", jobs.daily_bytes, jobs.DAILY_BYTES_SQL),
    ("hourly_request_counts", jobs.hourly_request_counts, jobs.HOURLY_REQUEST_COUNTS_SQL),
    ("top_hosts", jobs.top_hosts, jobs.TOP_HOSTS_SQL),
    ("distinct_hosts_per_day", jobs.distinct_hosts_per_day, jobs.DISTINCT_HOSTS_PER_DAY_SQL),
    ("malformed_log_lines", jobs.malformed_log_lines, jobs.MALFORMED_LOG_LINES_SQL),
    ("log_parse_report", jobs.log_parse_report, jobs.LOG_PARSE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def _parse(spark, lines):
    df = spark.createDataFrame([(f"f{i}", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    return {r["line_no"]: r for r in ops.parse_access_log(df).collect()}


def test_parser_edge_cases(spark):
    # Made-up log lines for the test, including broken ones.
    lines = [
        'h1 - - [31/Jan/2024:23:30:00 -0400] "GET /a/x.mpg HTTP/1.0" 200 -',
        "",
        "lonehost",
        'h2 - alice [01/Aug/2025:10:00:00 -0400] "GET /a]b "q" HTTP/1.0" 404 12',
        'h3 - - [31/Feb/2025:10:00:00 -0400] "GET / HTTP/1.0" 200 --',
        'h4 - - [01/Aug/2025:10:0',
        '\x16\x03\x01 garbage 05 ???',
    ]
    for tz in ["UTC", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", tz)
        r = _parse(spark, lines)
        assert r[0]["ts"] == dt.datetime(2024, 1, 31, 23, 30) and r[0]["date"] == dt.date(2024, 1, 31)
        assert r[0]["bytes"] is None and r[0]["status"] == 200
        assert r[1]["host"] is None and r[1]["ts"] is None and r[1]["status"] is None
        assert r[2]["host"] == "lonehost" and r[2]["request"] is None and r[2]["bytes"] is None
        assert r[3]["request"] == 'GET /a]b "q" HTTP/1.0' and r[3]["bytes"] == 12
        assert r[4]["ts"] is None and r[4]["request"] == "GET / HTTP/1.0" and r[4]["bytes"] is None
        assert r[5]["ts"] is None and r[5]["request"] is None
        assert r[6]["status"] == 5 and r[6]["bytes"] is None
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_parser_under_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        r = _parse(spark, ["x - - [99/Xyz/2025:99:00:00 -0400] \"GET / HTTP/1.0\" abc 99999999999999999999"])
        assert r[0]["ts"] is None and r[0]["status"] is None and r[0]["bytes"] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_asset_names(spark):
    from minelab.functions.weblog import asset_name

    reqs = ["GET /a/x.mpg HTTP/1.0", "GET /b/x.mpg", "HEAD /a/x.mpg?t=1 HTTP/1.1", "GET /x.MPG HTTP/1.0",
            "GET /x.mpeg HTTP/1.0", 'GET /v/y.mpg" x"y HTTP/1.0', "GET / HTTP/1.0", None]
    df = spark.createDataFrame([(r,) for r in reqs], "request string")
    got = [r[0] for r in df.select(asset_name("request")).collect()]
    assert got == ["x.mpg", "x.mpg", "x.mpg", None, None, None, None, None]


def test_weekday_extremes_shape(spark):
    out = jobs.weekday_extremes(spark, sf_dir("sf0.01")).collect()
    assert {r["day_of_week"] for r in out} <= set(range(1, 8))
    assert all(r["max_requests"] >= r["min_requests"] for r in out)


def test_top_and_bottom_survive_repartition(spark):
    log = ops.parse_access_log(jobs._lines(spark, sf_dir("sf0.01")))
    a = ops.asset_popularity(log).collect()
    b = ops.asset_popularity(log.repartition(13)).collect()
    key = lambda r: (r["side"], r["rank"])
    assert sorted(a, key=key) == sorted(b, key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekday_hourly_profile(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(jobs.weekday_hourly_profile(spark, d), duck(d), jobs.WEEKDAY_HOURLY_PROFILE_SQL)
