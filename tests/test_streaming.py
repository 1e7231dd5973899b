"""Streams fed in two arrivals with a restart between them must end equal to the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from minelab.plans import ingest, ratings as rjobs, weblogs as wjobs
from minelab.sources.tables import read_table
from minelab.streaming import classify as sclassify
from minelab.streaming import ratings as sratings
from minelab.streaming import weblogs as slogs

from support import assert_same_rows, duck, rows_of_spark, sf_dir

SOURCE = "odd"
PUF_SOURCE = "sf0.01"


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """A source folder per table, filled in two arrivals of two files each."""
    src = tmp_path_factory.mktemp("stream-src")
    tables = {}
    for name in ("access_log", "ratings", "tags", "puf_train", "puf_test"):
        # Every odd challenge row misses a feature, so the scoring stream trains on sf0.01.
        df = read_table(spark, sf_dir(PUF_SOURCE if name.startswith("puf") else SOURCE), name)
        tables[name] = df.withColumn("_half", (F.abs(F.hash(*df.columns[:2])) % 2)).cache()
    # puf_train is only read in batch by the scoring stream's trainer.
    tables["puf_train"].drop("_half").write.parquet(str(src / "puf_train.parquet"))

    def arrive(half):
        for name, df in tables.items():
            if name == "puf_train":
                continue
            df.where(F.col("_half") == half).drop("_half").repartition(2).write.mode("append").parquet(
                str(src / f"{name}.parquet"))

    return str(src), arrive


def _run_twice(job, src, arrive, root):
    arrive(0)
    job(src, root)
    arrive(1)
    return job(src, root)


def test_streams_equal_batch(spark, arrivals, tmp_path):
    src, arrive = arrivals
    con = duck(sf_dir(SOURCE))
    arrive(0)
    firsts = {}
    jobs = {
        "ingest": (slogs.stream_log_ingest, ingest.INGEST_ACCESS_LOG_SQL),
        "daily": (slogs.stream_daily_request_counts, wjobs.DAILY_REQUEST_COUNTS_SQL),
        "weekday": (slogs.stream_weekday_extremes, wjobs.WEEKDAY_EXTREMES_SQL),
        "upsert": (sratings.stream_ratings_upsert, rjobs.LATEST_RATINGS_SQL),
        "activity": (sratings.stream_user_activity, rjobs.USER_ACTIVITY_COUNTS_SQL),
        "cohorts": (sratings.stream_activity_cohorts, rjobs.ACTIVITY_COHORTS_SQL),
        "tags": (sratings.stream_tag_counts, rjobs.TAG_COUNTS_SQL),
    }
    for key, (job, _sql) in jobs.items():
        firsts[key] = job(spark, src, str(tmp_path / key), 1)
    arrive(1)
    for key, (job, sql) in jobs.items():
        out = job(spark, src, str(tmp_path / key), 1)
        assert_same_rows(out, con, sql)
    # A run with nothing new changes nothing.
    again = slogs.stream_daily_request_counts(spark, src, str(tmp_path / "daily"), 1)
    assert_same_rows(again, con, wjobs.DAILY_REQUEST_COUNTS_SQL)


def test_video_counts_stream(spark, arrivals, tmp_path):
    src, _ = arrivals
    out = slogs.stream_video_counts(spark, src, str(tmp_path / "v"))
    want = wjobs.VIDEO_POPULARITY_SQL.split(", counts AS")[0] + """
    SELECT name, COUNT(*) AS requests FROM named WHERE name IS NOT NULL GROUP BY name"""
    assert_same_rows(out, duck(sf_dir(SOURCE)), want)


def test_classifier_scoring_stream(spark, arrivals, tmp_path):
    from minelab.plans import classify

    src, _ = arrivals
    out = sclassify.stream_classifier_scoring(spark, src, str(tmp_path / "c"))
    again = sclassify.stream_classifier_scoring(spark, src, str(tmp_path / "c"))
    model = classify.fit_logistic_regression(spark, sf_dir(PUF_SOURCE))
    got = {r["sample_id"]: (r["label"], round(r["probability"], 9), r["prediction"]) for r in again.collect()}
    want = {r["sample_id"]: (r["label"], round(r["probability"], 9), r["prediction"]) for r in model.collect()}
    assert got == want
    assert out.count() == again.count()


def test_hourly_windows(spark, tmp_path):
    d = sf_dir("sf0.01")
    out = slogs.stream_hourly_traffic(spark, d, str(tmp_path / "h")).collect()
    exact = {(r[0], r[1]): r[2] for r in duck(d).sql(wjobs.HOURLY_REQUEST_COUNTS_SQL).fetchall()}
    assert out and len({r["window_start"] for r in out}) == len(out)
    # Every closed window holds exactly the lines of its clock hour (no line is later than the watermark here).
    for r in out:
        key = (r["window_start"].date(), r["window_start"].hour)
        assert r["requests"] == exact[key]
    assert len(out) >= len(exact) - 8


def test_hourly_windows_of_a_night_when_clocks_change(spark, tmp_path):
    # At 2 o'clock on 9 March 2025 clocks in New York, the session's time zone, went to 3; the server's did not.
    lines = [f'h - - [09/Mar/2025:{clock} -0500] "GET /a HTTP/1.0" 200 1' for clock in ("02:10:00", "02:59:59", "03:00:00", "23:00:00")]
    spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, value string").coalesce(1).write.parquet(
        str(tmp_path / "access_log.parquet"))
    out = slogs.stream_hourly_traffic(spark, str(tmp_path), str(tmp_path / "h")).collect()
    assert sorted((r["window_start"].hour, r["window_end"].hour, r["requests"]) for r in out) == [(2, 3, 2), (3, 4, 1)]


def test_epoch_table_snapshots(spark, tmp_path):
    from pyspark.sql import types as T

    from minelab.sources.sinks import EpochTable

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    t = EpochTable(spark, str(tmp_path / "e"), schema, keys=["k"])
    for e in range(5):
        t.write(spark.createDataFrame([("a", e), (f"b{e % 2}", 10 * e)], schema), e)
    t.write(spark.createDataFrame([("a", 99)], schema), 2)  # a replayed epoch replaces its rows
    before = sorted(tuple(r) for r in t.latest().collect())
    assert t.compact(min_new_epochs=3)
    t.write(spark.createDataFrame([("c", 1)], schema), 5)
    after = sorted(tuple(r) for r in t.latest().collect())
    assert before == [("a", 4), ("b0", 40), ("b1", 30)]
    assert after == before + [("c", 1)]
    assert not t.compact(min_new_epochs=3)


def test_stream_ingest_drops_lines_redelivered_later(spark, tmp_path):
    d = sf_dir("sf0.001")
    lines = read_table(spark, d, "access_log")
    src = tmp_path / "src"
    lines.repartition(2).write.parquet(str(src / "access_log.parquet"))
    root = str(tmp_path / "ingest")
    first = rows_of_spark(slogs.stream_log_ingest(spark, str(src), root))
    # A later arrival that repeats a tenth of the lines already stored.
    lines.where(F.col("line_no") % 10 == 3).write.mode("append").parquet(str(src / "access_log.parquet"))
    again = rows_of_spark(slogs.stream_log_ingest(spark, str(src), root))
    assert again == first
    assert_same_rows(slogs.stream_log_ingest(spark, str(src), root), duck(d), ingest.INGEST_ACCESS_LOG_SQL)


def test_plan_runs_as_long_running_query(spark, tmp_path):
    d = sf_dir("sf0.01")
    plan = slogs.plan_daily_request_counts(spark, d, str(tmp_path / "daily"))
    query = plan.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(plan.result(), duck(d), wjobs.DAILY_REQUEST_COUNTS_SQL)
    # The once-only run on the same folders finds nothing new and gives the same table.
    assert_same_rows(plan.run_available(), duck(d), wjobs.DAILY_REQUEST_COUNTS_SQL)


def test_stream_upsert_quarantine(spark, tmp_path):
    from minelab.sources.sinks import EpochTable

    d = sf_dir("odd")
    root = str(tmp_path / "upsert")
    sratings.stream_ratings_upsert(spark, d, root)
    rejected = EpochTable(spark, f"{root}/rejected", sratings.REJECTED).read_all().drop("epoch")
    assert_same_rows(rejected, duck(d), rjobs.REJECTED_RATINGS_SQL)
