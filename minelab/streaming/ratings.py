"""Ratings and tags streams: current ratings, running activity and tag counts.

Per-key totals are stateful streaming aggregations (the state store keeps them
across restarts) whose changed rows are written per epoch; the current value of
a key is its row from the newest epoch.  Current ratings are merged per
micro-batch instead, so an older rating arriving late never replaces a newer
one, whatever the batching.  ``plan_*`` functions return a
:class:`~minelab.streaming.runner.StreamPlan` (run once, or start as a
long-running query); ``stream_*`` jobs run it once and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minelab.operators import ratings as ops
from minelab.session import fresh_path
from minelab.sources.sinks import EpochTable
from minelab.sources.tables import RATINGS, read_table_stream
from minelab.streaming.runner import StreamPlan

REJECTED = T.StructType(RATINGS.fields + [T.StructField("reason", T.StringType())])


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return (root or fresh_path(spark, "streams", name)).rstrip("/")


def plan_ratings_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamPlan:
    """Current rating per (user, movie) from the ratings stream; invalid rows are quarantined.

    Each micro-batch reduces its valid rows to the newest per pair and writes
    them under its epoch; reading keeps, per pair, the row with the greatest
    (rated_at, rating) over all epochs, so late and replayed rows are harmless.
    """
    base = _root(spark, root, "ratings_upsert")
    current = EpochTable(spark, f"{base}/current", RATINGS, keys=["user_id", "movie_id"],
                         order=["rated_at", "rating"])
    rejected = EpochTable(spark, f"{base}/rejected", REJECTED)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            current.write(ops.latest_per_pair(ops.valid_ratings(batch)), epoch)
            rejected.write(ops.rejected_ratings(batch), epoch)
        finally:
            batch.unpersist()

    stream = read_table_stream(spark, data_dir, "ratings", max_files_per_trigger)
    return StreamPlan(stream, f"{base}/checkpoint", handle, "append", current.latest, after=current.compact)


def stream_ratings_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Current rating per (user, movie), kept from the ratings stream."""
    return plan_ratings_upsert(spark, data_dir, root, max_files_per_trigger).run_available()


def _count_plan(spark: SparkSession, stream: DataFrame, keys: list[tuple[str, T.DataType]], base: str,
                result) -> StreamPlan:
    schema = T.StructType([T.StructField(k, t) for k, t in keys] + [T.StructField("n", T.LongType())])
    sink = EpochTable(spark, f"{base}/counts", schema, keys=[k for k, _ in keys])
    counts = stream.groupBy(*[k for k, _ in keys]).agg(F.count(F.lit(1)).alias("n"))
    return StreamPlan(counts, f"{base}/checkpoint", sink.write, "update", lambda: result(sink.latest()),
                      after=sink.compact)


def _activity(latest: DataFrame) -> DataFrame:
    return latest.select("user_id", F.col("n").alias("n_ratings"))


def _cohorts(latest: DataFrame) -> DataFrame:
    return ops.activity_cohorts(_activity(latest)).select("user_id", "n_ratings", "cohort")


def plan_user_activity(spark: SparkSession, data_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None, result=_activity) -> StreamPlan:
    """Running count of valid ratings per user."""
    base = _root(spark, root, "user_activity")
    stream = ops.valid_ratings(read_table_stream(spark, data_dir, "ratings", max_files_per_trigger))
    return _count_plan(spark, stream.select("user_id"), [("user_id", T.LongType())], base, result)


def stream_user_activity(spark: SparkSession, data_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of valid ratings per user from the ratings stream."""
    return plan_user_activity(spark, data_dir, root, max_files_per_trigger).run_available()


def plan_activity_cohorts(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamPlan:
    """Hot and cool cohorts recomputed from the running per-user counts."""
    return plan_user_activity(spark, data_dir, root or fresh_path(spark, "streams", "cohorts"),
                              max_files_per_trigger, _cohorts)


def stream_activity_cohorts(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Hot and cool cohorts kept current as ratings stream in."""
    return plan_activity_cohorts(spark, data_dir, root, max_files_per_trigger).run_available()


def _tags(latest: DataFrame) -> DataFrame:
    return latest.groupBy("tag").agg(F.sum("n").cast("long").alias("applied"), F.count("movie_id").alias("movies"))


def plan_tag_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                    max_files_per_trigger: int | None = None) -> StreamPlan:
    """Applications of each tag text and distinct movie-id texts, from the tags stream.

    Distinct counts are not incremental, so the stream keeps one count per
    (tag, movie id); a tag's applications are their sum and its movies their
    number.
    """
    base = _root(spark, root, "tag_counts")
    stream = read_table_stream(spark, data_dir, "tags", max_files_per_trigger).where(F.col("tag").isNotNull())
    return _count_plan(spark, stream.select("tag", "movie_id"),
                       [("tag", T.StringType()), ("movie_id", T.StringType())], base, _tags)


def stream_tag_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running applications per tag text from the tags stream."""
    return plan_tag_counts(spark, data_dir, root, max_files_per_trigger).run_available()
