"""Lists of movies: the most similar ones to each, popular ones a user has not rated, and how good lists are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minelab.operators.ranking import with_position
from minelab.session import materialize

#: Vectors in a block; two blocks are compared in one step.
BLOCK_ROWS = 2048


def _nearest(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` vectors of ``right`` with the greatest cosine to each of ``left``, itself left out."""
    def side(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("movie_id")
        vectors = np.array(table.column("factors").to_pylist(), np.float64)
        return table.column("movie_id").to_numpy(), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)

    (ids, a), (others, b) = side(left), side(right)
    # Added up factor by factor, equal vectors get equal cosines wherever they stand, which a matrix product may not give.
    cosine = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        cosine += np.multiply.outer(a[:, i], b[:, i])
    cosine[ids[:, None] == others] = -np.inf
    best = np.argsort(-cosine, axis=1, kind="stable")[:, :k]  # ties stay in the order of ids
    found = np.take_along_axis(cosine, best, axis=1)
    real = np.isfinite(found)
    return pa.table({"movie_id": np.repeat(ids, real.sum(axis=1)), "similar_movie_id": others[best][real], "similarity": found[real]})


def similar_movies(factors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` most similar other movies of each, by the cosine of ``factors``; ties by id.

    ``factors`` has distinct ``movie_id`` and equally long ``factors``; a vector of zeros has
    the similarity 0 to all.  All pairs are compared, block by block: each pair of blocks
    is one matrix, of which only ``k`` movies for each row leave the task.
    """
    factors = materialize(factors.select("movie_id", "factors"))
    blocks = max(1, -(-factors.count() // block_rows))
    placed = factors.withColumn("own", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = placed.withColumn("other", others).groupBy("own", "other")
    right = placed.withColumnRenamed("own", "other").withColumn("own", others).groupBy("own", "other")
    found = left.cogroup(right).applyInArrow(
        lambda a, b: _nearest(a, b, k) if len(a) and len(b) else _nearest_nothing(), "movie_id long, similar_movie_id long, similarity double")
    # At most k rows for each movie and block.
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "movie_id", "rank", "similar_movie_id", "similarity")


def _nearest_nothing() -> pa.Table:
    return pa.table({"movie_id": pa.array([], pa.int64()), "similar_movie_id": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})


def popular_unrated(ratings: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``users``, the ``k`` movies with most ``ratings`` that the user has not rated: ``user_id, rank, movie_id``.

    Movies are ranked once, ties by id.  A user's list is what lies in the gaps between the
    ranks of the movies rated, so it costs no more than the user's own ratings.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = materialize(with_position(counts, ["n", "movie_id"], [False, True], "place").select("movie_id", "place"))
    last = ranked.count()
    rated = ratings.join(users.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "movie_id").distinct()
    ends = users.select("user_id", F.lit(last + 1).cast("long").alias("place")).distinct()
    places = rated.join(ranked, "movie_id").select("user_id", "place").union(ends)
    in_order = Window.partitionBy("user_id").orderBy("place")
    gaps = places.select("user_id", "place", F.coalesce(F.lag("place").over(in_order), F.lit(0)).alias("before"),
                         F.row_number().over(in_order).alias("i"))
    # Before a gap that begins after rank b, behind i - 1 rated movies, lie b - (i - 1) others.
    gaps = gaps.withColumn("earlier", F.col("before") - F.col("i") + 1).where((F.col("place") - F.col("before") > 1) & (F.col("earlier") < k))
    end = F.least(F.col("place") - 1, F.col("before") + k - F.col("earlier"))
    listed = gaps.select("user_id", (F.col("earlier") - F.col("before")).alias("shift"), F.explode(F.sequence(F.col("before") + 1, end)).alias("place"))
    return listed.join(ranked, "place").select("user_id", (F.col("place") + F.col("shift")).cast("int").alias("rank"), "movie_id")


def list_quality(lists: DataFrame, liked: DataFrame) -> DataFrame:
    """How many of the ``liked`` movies (``user_id, movie_id``, distinct) the ``lists`` of these users hold, in one row.

    ``hits`` are liked movies on their user's list, ``precision`` is their part of all
    listed movies and ``recall`` the mean part of a user's liked movies; NULL where there is
    nothing to divide by.
    """
    hits = liked.join(lists.select("user_id", "movie_id", F.lit(1).alias("hit")), ["user_id", "movie_id"], "left")
    by_user = hits.groupBy("user_id").agg(F.count("hit").alias("hits"), F.count(F.lit(1)).alias("liked"))
    found = by_user.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
                        F.avg(F.col("hits") / F.col("liked")).alias("recall"))
    listed = lists.join(liked.select("user_id").distinct(), "user_id", "left_semi").agg(F.count(F.lit(1)).alias("listed"))
    # Two tables of one row each.
    return found.join(F.broadcast(listed)).select(
        "users", "hits", F.try_divide(F.col("hits"), F.col("listed")).alias("precision"), "recall")


__all__ = ["similar_movies", "popular_unrated", "list_quality"]
