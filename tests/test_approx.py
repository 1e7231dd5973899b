"""Approximate reports checked against exact counts computed in DuckDB."""

from __future__ import annotations

import pytest

from minelab.plans import approx, ratings as rjobs, weblogs as wjobs

from support import duck, sf_dir

FOLDERS = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_hosts_estimate(spark, folder):
    d = sf_dir(folder)
    exact = {r[0]: r[1] for r in duck(d).sql(wjobs.DISTINCT_HOSTS_PER_DAY_SQL).fetchall()}
    got = {r["date"]: r["hosts_estimate"] for r in approx.approx_distinct_hosts_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    d = sf_dir(folder)
    con = duck(d)
    counts = dict(con.sql(wjobs.PARSED_LOG_SQL + "SELECT host, COUNT(*) FROM log WHERE host IS NOT NULL GROUP BY host").fetchall())
    n = sum(counts.values())
    got = {r["host"]: r["share"] for r in approx.heavy_hitter_hosts(spark, d).collect()}
    for h, c in counts.items():
        if c >= 0.01 * n:
            assert h in got
        if c < 0.005 * n:
            assert h not in got
    for h, s in got.items():
        assert abs(s - counts[h] / n) <= 0.001


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_video_popularity(spark, folder):
    d = sf_dir(folder)
    con = duck(d)
    sql = wjobs.VIDEO_POPULARITY_SQL.split(", counts AS")[0] + """
    , counts AS (SELECT name, COUNT(*) AS requests FROM named WHERE name IS NOT NULL GROUP BY name)
    SELECT name, requests FROM counts"""
    counts = dict(con.sql(sql).fetchall())
    v = sum(counts.values())
    got = approx.approx_video_popularity(spark, d).collect()
    assert len(got) == min(12, len(counts))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) or sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))
    names = {r["name"] for r in got}
    assert len(names) == len(got)
    ordered = sorted(counts.values(), reverse=True)
    c12 = ordered[min(12, len(ordered)) - 1]
    for r in got:
        assert counts[r["name"]] >= c12 - 0.01 * v
        assert abs(r["requests_estimate"] - counts[r["name"]]) <= 0.01 * v
    unreturned = [c for nm, c in counts.items() if nm not in names]
    if unreturned:
        for nm, c in counts.items():
            if c > max(unreturned) + 0.01 * v:
                assert nm in names


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_users(spark, folder):
    d = sf_dir(folder)
    users, movies, rows = duck(d).sql(rjobs.COUNT_DISTINCT_RATERS_SQL).fetchall()[0]
    r = approx.approx_distinct_users(spark, d).collect()[0]
    assert abs(r["users_estimate"] - users) <= 0.05 * users
    assert abs(r["movies_estimate"] - movies) <= 0.05 * movies
    assert r["ratings"] == rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohort_thresholds(spark, folder):
    d = sf_dir(folder)
    acts = sorted((r[1] for r in duck(d).sql(rjobs.USER_ACTIVITY_COUNTS_SQL).fetchall()))
    u = len(acts)
    m = int(0.1 * u)
    r = approx.approx_cohort_thresholds(spark, d).collect()[0]
    hot_ok = abs(sum(1 for a in acts if a >= r["hot_min"]) - m) <= 0.01 * u
    assert hot_ok or r["hot_min"] == sorted(acts, reverse=True)[m - 1]
    cool_ok = abs(sum(1 for a in acts if a <= r["cool_max"]) - m) <= 0.01 * u
    assert cool_ok or r["cool_max"] == acts[m - 1]
