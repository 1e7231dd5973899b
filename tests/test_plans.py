"""Plan shapes of the batch jobs: no Python evaluation, no all-pairs joins, pruned scans."""

from __future__ import annotations

import pytest

from minelab.plans import approx, classify, ratings, weblogs

from support import sf_dir

JOBS = [
    weblogs.parse_access_log, weblogs.daily_request_counts, weblogs.weekday_extremes, weblogs.video_popularity,
    weblogs.status_code_counts, weblogs.daily_bytes, weblogs.hourly_request_counts, weblogs.top_hosts,
    weblogs.distinct_hosts_per_day, weblogs.malformed_log_lines, weblogs.log_parse_report,
    approx.approx_distinct_hosts_per_day, approx.heavy_hitter_hosts, approx.approx_video_popularity,
    approx.approx_distinct_users, ratings.rejected_ratings, ratings.rejected_tags, ratings.latest_ratings,
    ratings.rating_folds, ratings.user_activity_counts, ratings.count_distinct_raters, ratings.tag_counts,
    classify.label_counts, classify.sample_challenges,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    df = job(spark, sf_dir("sf0.001"))
    plan = _plan(df)
    for word in FORBIDDEN:
        assert word not in plan, (word, plan)


def test_scans_are_pruned_and_filtered(spark):
    d = sf_dir("sf0.001")
    plan = _plan(weblogs.daily_request_counts(spark, d))
    assert "ReadSchema: struct<value:string>" in plan
    plan = _plan(ratings.latest_ratings(spark, d))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)]" in plan
    plan = _plan(ratings.user_activity_counts(spark, d))
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in plan


def test_top_and_bottom_share_one_aggregation(spark):
    df = weblogs.video_popularity(spark, sf_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final and final.count("TakeOrderedAndProject") == 2


def test_load_dedupes_raw_lines_with_hash_aggregation(spark):
    from minelab.operators import weblog as ops
    from minelab.sources.tables import read_table

    lines = read_table(spark, sf_dir("sf0.001"), "access_log")
    parsed = ops.parse_access_log(ops.distinct_lines(lines), keep=("file_name", "line_no", "value"))
    plan = _plan(parsed)
    assert "SortAggregate" not in plan
    assert plan.count("HashAggregate(keys=[file_name") == 2  # partial (per task) and final
