"""Operators over ratings and tags: validation, current values, folds, activity.

All of them are single aggregations or projections.  Per-key work (latest rating
of a pair, activity of a user, applications of a tag) is a hash aggregation with
a map-side partial step, so a user or tag holding a third of all rows is reduced
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minelab.functions.hashing import hash_bucket
from minelab.operators.ranking import group_takes, running_sums, take_by_group
from minelab.session import materialize

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
TAG_COLUMNS = ["user_id", "movie_id", "tag", "tagged_at"]

#: Lowest and highest valid rating (half-star scale).
MIN_RATING, MAX_RATING = 0.5, 5.0

#: Salt of the fold hash, so folds are independent of samples drawn elsewhere.
FOLD_SALT = "123"

_DIGITS_TRIMMED = r"^\s*([0-9]+)\s*$"


def valid_rating() -> Column:
    return F.col("rating").isNotNull() & F.col("rating").between(MIN_RATING, MAX_RATING)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is present and within 0.5–5.0; repeats are kept."""
    return ratings.where(valid_rating())


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Rows failing validation with the reason ``no_rating`` or ``out_of_range``."""
    reason = F.when(F.col("rating").isNull(), F.lit("no_rating")).otherwise(F.lit("out_of_range"))
    return ratings.where(~F.coalesce(valid_rating(), F.lit(False))).select(*RATING_COLUMNS, reason.alias("reason"))


def tag_movie_id() -> Column:
    """The movie id of a tag row as a bigint: trimmed text that is all ASCII digits, else NULL."""
    raw = F.col("movie_id")
    digits = F.regexp_extract(raw, _DIGITS_TRIMMED, 1)
    return F.when(raw.rlike(_DIGITS_TRIMMED), digits.try_cast("bigint"))


def valid_tags(tags: DataFrame) -> DataFrame:
    """Tag rows with a numeric movie id and a tag; the tag text is kept exactly as given."""
    typed = tags.select("user_id", tag_movie_id().alias("movie_id"), "tag", "tagged_at")
    return typed.where(F.col("movie_id").isNotNull() & F.col("tag").isNotNull())


def rejected_tags(tags: DataFrame) -> DataFrame:
    """Tag rows with an unusable movie id (``bad_movie_id``) or no tag (``no_tag``)."""
    movie = tag_movie_id()
    reason = F.when(movie.isNull(), F.lit("bad_movie_id")).when(F.col("tag").isNull(), F.lit("no_tag"))
    return tags.select(*TAG_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Current rating of each (user, movie): greatest ``rated_at``, then greatest rating.

    One aggregation with ``max_by`` on a struct, so the winner is found by the
    partial aggregation inside each task and no group is ever sorted.
    """
    winner = F.max_by(F.struct("rating", "rated_at"), F.struct("rated_at", "rating"))
    agg = ratings.groupBy("user_id", "movie_id").agg(winner.alias("_w"))
    return agg.select("user_id", "movie_id", F.col("_w.rating").alias("rating"), F.col("_w.rated_at").alias("rated_at"))


def assign_folds(ratings: DataFrame, k: int = 5, salt: str = FOLD_SALT, fold_col: str = "fold") -> DataFrame:
    """Add a fold in 0 … k-1 from a hash of the whole row.

    The fold depends only on the row's values, never on partitioning, so a rerun
    gives every row the same fold; exact repeats share a fold, so a duplicated
    rating never sits on both sides of a split.
    """
    return ratings.withColumn(fold_col, hash_bucket(salt, k, "user_id", "movie_id", "rated_at", "rating"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Valid ratings per user (repeats and re-ratings each count)."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def activity_histogram(activity: DataFrame) -> DataFrame:
    """Users per activity count, and users with at least that count.

    The "at least" column is a distributed prefix sum over the histogram in
    descending count order, so no single task holds the whole histogram.
    """
    hist = activity.groupBy("n_ratings").agg(F.count(F.lit(1)).alias("users"))
    above = running_sums(hist, "n_ratings", ["users"], ascending=False)
    return above.select("n_ratings", "users", (F.col("users_before") + F.col("users")).cast("long").alias("users_at_least"))


def activity_cohorts_by(activity: DataFrame, group: str, fraction: float = 0.1, min_users: int = 10) -> DataFrame:
    """Hot and cool cohorts within each group (e.g. each fold's training users), all groups at once.

    ``activity`` has ``group, user_id, n_ratings``.  Per group, m = floor(fraction·U);
    'hot' holds the m most active users and 'cool' the m least active among the
    others, ties by user id ascending; groups with fewer than ``min_users`` users
    get no rows.
    """
    activity = materialize(activity.select(group, "user_id", "n_ratings"))
    takes = materialize(group_takes(activity, group, fraction, min_users))
    hot = materialize(take_by_group(activity, group, "n_ratings", "user_id", takes, largest=True))
    rest = activity.join(hot.select(group, "user_id"), [group, "user_id"], "left_anti")
    cool = take_by_group(rest, group, "n_ratings", "user_id", takes, largest=False)
    return hot.withColumn("cohort", F.lit("hot")).unionByName(cool.withColumn("cohort", F.lit("cool")))


def activity_cohorts(activity: DataFrame, fraction: float = 0.1, min_users: int = 10) -> DataFrame:
    """'hot' = the floor(fraction·U) most active users, 'cool' = the same number of least active.

    Ties are broken by user id ascending.  A user is never in both cohorts: the
    cool cohort is drawn from users outside the hot one (this only matters when
    nearly every user has the same activity).  Fewer than ``min_users`` users
    give no rows.
    """
    grouped = activity.select(F.lit(0).alias("_g"), "user_id", "n_ratings")
    return activity_cohorts_by(grouped, "_g", fraction, min_users).drop("_g")




def movie_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: one row per distinct genre of each movie (pipe-separated list)."""
    return movies.select("movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre")).where(
        F.col("genre") != "")


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings per genre: ``genre, movies, ratings, mean_rating``.

    A rating counts once for each genre of its movie; movies without genres form
    the ``(no genres listed)`` group.
    The ratings are first reduced to one row per movie, so the join and the
    explode act on movies, not on rating rows.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    joined = per_movie.join(movie_genres(movies), "movie_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("n").cast("long").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def movie_directory(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One row for every movie that the catalogue, a rating or a tag names.

    ``listed`` tells whether the catalogue has it; only then are ``title``, ``year`` (from the
    title's end) and ``genres`` known.  ``top_tag`` is the tag put on it most often, ties in
    binary order.  Ratings and tags are reduced to one row for each movie before they
    meet the catalogue.
    """
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    counts = tags.groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("n"))
    tagged = counts.groupBy("movie_id").agg(F.sum("n").alias("n_tags"), F.min_by("tag", F.struct(-F.col("n"), F.col("tag"))).alias("top_tag"))
    names = F.filter(F.split("genres", r"\|"), lambda name: name != "")
    listed = movies.select(
        "movie_id", F.lit(True).alias("listed"), "title", F.regexp_extract("title", r"\(([0-9]{4})\)\z", 1).try_cast("int").alias("year"),
        F.when(F.col("genres") == "(no genres listed)", F.array().cast("array<string>")).otherwise(names).alias("genres"))
    none = F.lit(0).cast("long")
    return listed.join(rated, "movie_id", "full").join(tagged, "movie_id", "full").select(
        "movie_id", F.coalesce("listed", F.lit(False)).alias("listed"), "title", "year", "genres", F.coalesce("n_ratings", none).alias("n_ratings"),
        "mean_rating", F.coalesce("n_tags", none).alias("n_tags"), "top_tag")


def tag_counts(tags: DataFrame) -> DataFrame:
    """Applications per exact tag text, and distinct movie-id texts it was put on."""
    return (
        tags.where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("applied"), F.countDistinct("movie_id").alias("movies"))
    )


__all__ = [
    "RATING_COLUMNS",
    "TAG_COLUMNS",
    "MIN_RATING",
    "MAX_RATING",
    "valid_rating",
    "valid_ratings",
    "rejected_ratings",
    "tag_movie_id",
    "valid_tags",
    "rejected_tags",
    "latest_per_pair",
    "assign_folds",
    "user_activity",
    "activity_histogram",
    "activity_cohorts_by",
    "activity_cohorts",
    "movie_genres",
    "genre_rating_summary",
    "movie_directory",
    "tag_counts",
]
