"""Ratings and tags jobs against their DuckDB statements, plus merge and fold laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from minelab.operators import ratings as ops
from minelab.plans import ratings as jobs

from support import assert_same_rows, duck, rows_of_spark, sf_dir

CASES = [
    ("load_ratings", jobs.load_ratings, jobs.LOAD_RATINGS_SQL),
    ("rejected_ratings", jobs.rejected_ratings, jobs.REJECTED_RATINGS_SQL),
    ("load_tags", jobs.load_tags, jobs.LOAD_TAGS_SQL),
    ("rejected_tags", jobs.rejected_tags, jobs.REJECTED_TAGS_SQL),
    ("latest_ratings", jobs.latest_ratings, jobs.LATEST_RATINGS_SQL),
    ("rating_folds", jobs.rating_folds, jobs.RATING_FOLDS_SQL),
    ("user_activity_counts", jobs.user_activity_counts, jobs.USER_ACTIVITY_COUNTS_SQL),
    ("activity_histogram", jobs.activity_histogram, jobs.ACTIVITY_HISTOGRAM_SQL),
    ("count_distinct_raters", jobs.count_distinct_raters, jobs.COUNT_DISTINCT_RATERS_SQL),
    ("activity_cohorts", jobs.activity_cohorts, jobs.ACTIVITY_COHORTS_SQL),
    ("tag_counts", jobs.tag_counts, jobs.TAG_COUNTS_SQL),
    ("movie_directory", jobs.movie_directory, jobs.MOVIE_DIRECTORY_SQL),
    ("merge_ratings_upsert", jobs.merge_ratings_upsert, jobs.LATEST_RATINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    d = sf_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_upsert_is_idempotent_and_resumes(spark, tmp_path):
    d = sf_dir("sf0.01")
    table_dir = str(tmp_path / "current")
    # A run stopped after two batches, then a rerun of all batches in another order.
    jobs.merge_ratings_upsert(spark, d, table_dir, n_batches=4, batch_order=[2, 0])
    out = jobs.merge_ratings_upsert(spark, d, table_dir, n_batches=4, batch_order=[3, 1, 0, 2])
    assert_same_rows(out, duck(d), jobs.LATEST_RATINGS_SQL)
    again = jobs.merge_ratings_upsert(spark, d, table_dir, n_batches=4, batch_order=[1, 1])
    assert rows_of_spark(again) == rows_of_spark(out)


def test_folds_ignore_partitioning(spark):
    d = sf_dir("sf0.01")
    base = ops.valid_ratings(jobs._ratings(spark, d))
    a = rows_of_spark(ops.assign_folds(base))
    b = rows_of_spark(ops.assign_folds(base.repartition(7, "user_id")))
    assert a == b
    n = len(a)
    sizes = {}
    for r in a:
        sizes[r[-1]] = sizes.get(r[-1], 0) + 1
    assert set(sizes) == set(range(5))
    assert all(abs(s - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 for s in sizes.values())


def test_cohorts_with_ties_and_few_users(spark):
    rows = [(u, 1) for u in range(1, 21)] + [(21, 5), (22, 5), (23, 3)]
    activity = spark.createDataFrame(rows, "user_id long, n_ratings long")
    out = {(r["cohort"], r["user_id"]) for r in ops.activity_cohorts(activity).collect()}
    # 23 users -> 2 per cohort; hot: 21, 22; cool: the two smallest ids among the ties.
    assert out == {("hot", 21), ("hot", 22), ("cool", 1), ("cool", 2)}
    few = spark.createDataFrame([(u, u) for u in range(9)], "user_id long, n_ratings long")
    assert ops.activity_cohorts(few).count() == 0


def test_with_position_is_exact(spark):
    from minelab.operators.ranking import with_position

    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    got = sorted((r["k"], r["position"]) for r in with_position(df.repartition(5), ["k"]).collect())
    assert got == [(k, k + 1) for k in range(1000)]


def test_tag_ids(spark):
    # Made-up tag rows with dirty movie ids.
    rows = [(1, " 12 ", "a", 1), (1, "12.0", "b", 1), (1, "tt0000123", "c", 1), (1, "NaN", "d", 1),
            (1, "", "e", 1), (1, "7", None, 1)]
    df = spark.createDataFrame(rows, "user_id long, movie_id string, tag string, tagged_at long")
    assert [r["movie_id"] for r in ops.valid_tags(df).collect()] == [12]
    reasons = sorted(r["reason"] for r in ops.rejected_tags(df).collect())
    assert reasons == ["bad_movie_id"] * 4 + ["no_tag"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genre_rating_summary(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(jobs.genre_rating_summary(spark, d), duck(d), jobs.GENRE_RATING_SUMMARY_SQL)


def test_scan_positions_follow_file_order(spark, tmp_path):
    from minelab.operators.ranking import scan_positions

    path = str(tmp_path / "seq")
    spark.range(0, 5000, 1, 7).write.parquet(path)
    df = spark.read.parquet(path)
    got = sorted((r["position"], r["id"]) for r in scan_positions(df).collect())
    assert [p for p, _ in got] == list(range(1, 5001))
    again = sorted((r["position"], r["id"]) for r in scan_positions(spark.read.parquet(path)).collect())
    assert got == again


def test_cohorts_by_group_match_brute_force(spark):
    import random

    from minelab.operators.ratings import activity_cohorts_by

    rng = random.Random(7)
    rows = []
    for g in range(4):
        n_users = [5, 40, 333, 120][g]  # group 2 holds about a third of all users
        for u in range(n_users):
            rows.append((g, 1000 * g + u, rng.choice([1, 1, 1, 2, 2, 3, 5, 8, 13])))
    df = spark.createDataFrame(rows, "g int, user_id long, n_ratings long")
    got = {(r["g"], r["cohort"], r["user_id"]) for r in activity_cohorts_by(df, "g").collect()}
    want = set()
    for g in range(4):
        members = [(u, n) for gg, u, n in rows if gg == g]
        m = int(0.1 * len(members)) if len(members) >= 10 else 0
        hot = sorted(members, key=lambda x: (-x[1], x[0]))[:m]
        hot_ids = {u for u, _ in hot}
        cool = sorted([x for x in members if x[0] not in hot_ids], key=lambda x: (x[1], x[0]))[:m]
        want |= {(g, "hot", u) for u, _ in hot} | {(g, "cool", u) for u, _ in cool}
    assert got == want


def test_running_sums_match_brute_force(spark):
    from minelab.operators.ranking import running_sums

    rows = [(k, (k * 37) % 11, (k * 13) % 7) for k in range(500)]
    df = spark.createDataFrame(rows, "k long, a long, b long").repartition(6)
    for ascending in (True, False):
        got = {r["k"]: (r["a_before"], r["b_before"]) for r in running_sums(df, "k", ["a", "b"], ascending).collect()}
        order = sorted(rows, reverse=not ascending)
        acc_a = acc_b = 0
        for k, a, b in order:
            assert got[k] == (acc_a, acc_b)
            acc_a += a
            acc_b += b


def test_take_fraction_cuts_ties_by_key(spark):
    from minelab.operators.ranking import take_fraction

    rows = [(i, v) for i, v in enumerate([5, 5, 5, 5, 1, 1, 9, None, 2, 2, 2])]
    df = spark.createDataFrame(rows, "id long, v long")
    known = [r for r in rows if r[1] is not None]
    for largest in (True, False):
        for fraction in (0.0, 0.1, 0.3, 0.5, 1.0):
            want = sorted(known, key=lambda r: (-r[1] if largest else r[1], r[0]))[: int(fraction * len(known) + 1e-9)]
            assert sorted(map(tuple, take_fraction(df, "v", "id", fraction, largest).collect())) == sorted(want)
    assert take_fraction(df, "v", "id", 1.0, min_rows=11).count() == 0
