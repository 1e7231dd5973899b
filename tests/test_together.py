"""Movies liked together, lists for newcomers and steps within visits, against brute force and SQL."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from minelab.operators.newcomers import recommend_to_newcomers
from minelab.operators.together import liked_together
from minelab.operators.weblog import visit_flow
from minelab.plans import ratings, weblogs

from support import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("counters", [40, 8_000_000])
def test_pairs_liked_together(spark, counters):
    rng = random.Random(3)
    wide = 2**40
    likes = {(u, wide + m) for u in range(60) for m in range(25) if rng.random() < 1 / (1 + m % 7)}
    likes |= {(100, wide + m) for m in range(25)}  # a user who likes every movie
    users = {u for u, _ in likes}
    of = {m: {u for u, n in likes if n == m} for _, m in likes}
    want = {}
    for a, b in combinations(sorted(of), 2):
        both = len(of[a] & of[b])
        if 100 * both >= 20 * len(users):
            want[a, b] = (len(of[a]), len(of[b]), both, round(both * len(users) / (len(of[a]) * len(of[b])), 9))
    rows = [*likes, *rng.sample(sorted(likes), 50)]
    got = liked_together(spark.createDataFrame(rows, "user_id long, movie_id long"), 20, counters).collect()
    assert {(r.movie_a, r.movie_b): (r.liked_a, r.liked_b, r.liked_both, round(r.lift, 9)) for r in got} == want and len(got) == len(want) > 5


def test_nothing_liked(spark):
    assert liked_together(spark.createDataFrame([], "user_id long, movie_id long")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(ratings.movies_liked_together(spark, d), duck(d), ratings.MOVIES_LIKED_TOGETHER_SQL)
    assert_same_rows(weblogs.visit_flow(spark, d), duck(d), weblogs.VISIT_FLOW_SQL)


@pytest.mark.parametrize("block_rows", [6, 2048])
def test_lists_of_newcomers(spark, block_rows):
    rng = np.random.default_rng(4)
    factors = {int(m): rng.normal(size=3).astype(np.float32) for m in range(1, 31)}
    factors[31] = factors[2**35] = factors[5]  # equal movies: the smaller id comes first
    rows = [(int(u), int(m), float(r)) for u in range(20) for m, r in zip(rng.integers(1, 31, 1 + u % 4), rng.integers(1, 11, 4) / 2)]
    rows += [(50, 7, 4.0), (50, 7, 2.0), (51, 7, 3.0), (52, 999, 5.0), (53, 999, 5.0), (53, 5, 5.0)]
    rows += [(54, m, 3.0) for m in factors if m > 3]  # three movies are left
    got = {}
    table = spark.createDataFrame([(m, v.tolist()) for m, v in factors.items()], "movie_id long, factors array<float>")
    for r in recommend_to_newcomers(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), table, 10, 0.1, 3,
                                    block_rows).orderBy("rank").collect():
        got.setdefault(r.user_id, []).append((r.movie_id, r.score))
    assert set(got) == {u for u, m, _ in rows if m in factors} and 52 not in got
    for user, found in got.items():
        known = [(factors[m].astype(float), r) for u, m, r in rows if u == user and m in factors]
        x = np.array([v for v, _ in known])
        own = np.linalg.solve(x.T @ x + 0.1 * len(known) * np.eye(3), x.T @ np.array([r for _, r in known]))
        rated = {m for u, m, _ in rows if u == user}
        want = sorted(((-round(float(v.astype(float) @ own), 9), m) for m, v in factors.items() if m not in rated))[:10]
        assert [m for m, _ in found] == [m for _, m in want]
        assert [s for _, s in found] == pytest.approx([-s for s, _ in want], abs=1e-8)
    assert len(got[54]) == 3 and [m for m, _ in got[50]] == [m for m, _ in got[51]]


def test_visit_flow_across_minutes_and_copies(spark):
    start = datetime(2025, 8, 1, 23, 59, 30)

    def line(no, seconds, path, host="a"):
        return (host, start + timedelta(seconds=seconds), "f", no, f"GET {path} HTTP/1.0")

    rows = [line(1, 0, "/x"), line(2, 0, "/y?q=1"), line(2, 0, "/y?q=1"), line(3, 1800, "/y"), line(4, 3601, "/x"),
            line(5, 3600, "*"), line(6, 10, "/x", "b"), line(7, 5, "/x", None), ("c", None, "f", 8, "GET /x")]
    got = visit_flow(spark.createDataFrame(rows, "host string, ts timestamp_ntz, file_name string, line_no long, request string"))
    assert {(r.from_path, r.to_path): r.steps for r in got.collect()} == {
        ("(start)", "/x"): 3, ("/x", "/y"): 1, ("/y", "/y"): 1, ("/y", "(end)"): 1, ("/x", "(end)"): 2}
