"""Approximate aggregates backed by mergeable sketches.

Each is one aggregation whose per-task state has a fixed size (HyperLogLog++
registers, a frequent-items table), so the partial step inside each task does
the heavy work and the shuffle carries one small sketch per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minelab.operators.ranking import running_sums

#: Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
#: Items tracked by the frequent-items sketch; its count error is a few
#: ten-thousandths of the rows counted.
TRACKED_ITEMS = 10000


def approx_distinct_by(df: DataFrame, group: list[str], col: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``col`` values per group (HyperLogLog++)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).alias(alias))


def approx_top_items(df: DataFrame, col: str, k: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The k most frequent non-NULL values with estimated counts: ``rank, item, estimate``.

    Uses Spark's ``approx_top_k`` frequent-items sketch; ties of the estimate are
    ranked by value ascending.
    """
    top = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k({col}, {int(k)}, {int(tracked)})").alias("_top")
    )
    items = top.select(F.explode("_top").alias("_it")).select(
        F.col("_it.item").alias("item"), F.col("_it.count").cast("long").alias("estimate")
    )
    # At most k rows: a tiny single-partition window.
    rank = F.row_number().over(Window.orderBy(F.col("estimate").desc(), F.col("item").asc()))
    return items.select(rank.cast("int").alias("rank"), "item", "estimate")


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01, slack: float = 0.5,
                  tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows, with estimated shares.

    Candidates come from a frequent-items sketch big enough to hold every value
    above ``slack * min_share``; a value is reported when its estimated share
    passes the midpoint between the two shares, so every value at or above
    ``min_share`` is reported and none below ``slack * min_share`` is.
    """
    k = int(1.0 / (slack * min_share)) + 1
    present = df.where(F.col(col).isNotNull())
    agg = present.agg(
        F.expr(f"approx_top_k({col}, {k}, {int(tracked)})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = agg.select("_n", F.explode("_top").alias("_it")).select(
        F.col("_it.item").alias(col), (F.col("_it.count") / F.col("_n")).alias("share")
    )
    cut = (1.0 + slack) / 2.0 * min_share
    return items.where(F.col("share") >= cut)


def cohort_thresholds(activity: DataFrame, fraction: float = 0.1, tolerance: float = 0.01,
                      min_users: int = 10) -> DataFrame:
    """Activity counts bounding the top and bottom ``fraction`` of users: ``hot_min, cool_max``.

    Works on the histogram of activity counts (one row per distinct count):
    ``hot_min`` is the count whose "users at or above" is closest to
    ``m = floor(fraction·U)``, used when within ``tolerance·U`` of ``m``;
    otherwise the exact boundary (the count of the m-th most active user).
    ``cool_max`` mirrors it from the bottom.  The "at or above" and "at or
    below" totals are distributed prefix sums over the histogram.
    """
    spark = activity.sparkSession
    hist = activity.groupBy("n_ratings").agg(F.count(F.lit(1)).alias("users"))
    u = hist.agg(F.sum("users")).collect()[0][0] or 0  # one number: the user count
    if u < min_users:
        return spark.createDataFrame([(None, None)], "hot_min bigint, cool_max bigint")
    m = int(fraction * u + 1e-9)
    tol = tolerance * u
    above = running_sums(hist, "n_ratings", ["users"], ascending=False).select(
        "n_ratings", (F.col("users_before") + F.col("users")).alias("at_least"))
    below = running_sums(hist, "n_ratings", ["users"], ascending=True).select(
        "n_ratings", (F.col("users_before") + F.col("users")).alias("at_most"))
    h = above.join(below, "n_ratings")
    hot_diff = F.abs(F.col("at_least") - F.lit(m))
    cool_diff = F.abs(F.col("at_most") - F.lit(m))
    agg = h.agg(
        F.min_by(F.struct(hot_diff.alias("d"), F.col("n_ratings").alias("c")),
                 F.struct(hot_diff, F.col("n_ratings"))).alias("hot"),
        F.min_by(F.struct(cool_diff.alias("d"), F.col("n_ratings").alias("c")),
                 F.struct(cool_diff, F.col("n_ratings"))).alias("cool"),
        F.max(F.when(F.col("at_least") >= F.lit(m), F.col("n_ratings"))).alias("hot_exact"),
        F.min(F.when(F.col("at_most") >= F.lit(m), F.col("n_ratings"))).alias("cool_exact"),
    )
    hot = F.when(F.col("hot.d") <= F.lit(tol), F.col("hot.c")).otherwise(F.col("hot_exact"))
    cool = F.when(F.col("cool.d") <= F.lit(tol), F.col("cool.c")).otherwise(F.col("cool_exact"))
    return agg.select(hot.cast("long").alias("hot_min"), cool.cast("long").alias("cool_max"))


__all__ = ["approx_distinct_by", "approx_top_items", "heavy_hitters", "cohort_thresholds"]
