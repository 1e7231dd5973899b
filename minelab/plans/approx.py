"""Approximate reports: distinct counts, frequent items and cohort thresholds.

They answer the same questions as the exact jobs with fixed-size sketches, for
when an exact distinct count or a full per-key count is too expensive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minelab.functions.weblog import asset_name
from minelab.operators import ratings as rops
from minelab.operators import sketches
from minelab.operators import weblog as wops
from minelab.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return wops.parse_access_log(read_table(spark, data_dir, "access_log"))


def _valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rops.valid_ratings(read_table(spark, data_dir, "ratings"))


def approx_distinct_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts per date (HyperLogLog++, 1% standard error)."""
    dated = _log(spark, data_dir).where(F.col("date").isNotNull() & F.col("host").isNotNull())
    return sketches.approx_distinct_by(dated, ["date"], "host", "hosts_estimate")


def heavy_hitter_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts sending at least 1% of the requests, with estimated shares."""
    return sketches.heavy_hitters(_log(spark, data_dir), "host", 0.01)


def approx_video_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximately the 12 most requested video names, with estimated counts."""
    names = _log(spark, data_dir).select(asset_name("request", ".mpg").alias("name"))
    top = sketches.approx_top_items(names, "name", 12)
    return top.select("rank", F.col("item").alias("name"), F.col("estimate").alias("requests_estimate"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and movies, and the exact count of valid ratings."""
    return _valid_ratings(spark, data_dir).agg(
        F.approx_count_distinct("user_id", sketches.DISTINCT_RSD).alias("users_estimate"),
        F.approx_count_distinct("movie_id", sketches.DISTINCT_RSD).alias("movies_estimate"),
        F.count(F.lit(1)).alias("ratings"),
    )


def approx_cohort_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity counts that bound the hot and cool 10% cohorts."""
    activity = rops.user_activity(_valid_ratings(spark, data_dir))
    return sketches.cohort_thresholds(activity, 0.1)
