"""Recommendations for users who came after the factorisation model was trained."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minelab.session import materialize

#: Users, and movies, whose scores are computed in one step.
BLOCK_ROWS = 2048


def fold_in(ratings: DataFrame, factors: DataFrame, reg_param: float = 0.1, rank: int = 10) -> DataFrame:
    """A vector for each user from their ``ratings`` of movies with ``factors``: ``user_id, vector``.

    It minimises the squared errors of the user's ``n`` ratings plus ``reg_param * n`` times
    its own squared length, as the model does for the users it was trained on.  The sums
    of each user are added up by Spark; what is left to solve are ``rank`` equations.
    """
    x = [F.col("factors")[i].cast("double") for i in range(rank)]
    sums = ratings.select("user_id", "movie_id", "rating").join(factors, "movie_id").groupBy("user_id").agg(
        F.array(*[F.sum(x[i] * x[j]) for i in range(rank) for j in range(i + 1)]).alias("products"),
        F.array(*[F.sum(F.col("rating") * v) for v in x]).alias("rated"), F.count(F.lit(1)).alias("n"))

    @F.pandas_udf("array<double>")
    def solved(products: pd.Series, rated: pd.Series, n: pd.Series) -> pd.Series:
        lower = np.tril_indices(rank)
        left = np.zeros((len(n), rank, rank))
        left[:, lower[0], lower[1]] = left[:, lower[1], lower[0]] = np.stack(products)
        left += reg_param * n.to_numpy()[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(left, np.stack(rated)[:, :, None])[:, :, 0]))

    return sums.select("user_id", solved("products", "rated", "n").alias("vector"))


def _best(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """The ``k`` movies with the greatest scores for each user, without those in ``rated``."""
    if not len(users) or not len(movies):
        return pa.table({"user_id": pa.array([], pa.int64()), "movie_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    movies = movies.sort_by("movie_id")
    ids = movies.column("movie_id").to_numpy()
    a = np.array(users.column("vector").to_pylist())
    b = np.array(movies.column("factors").to_pylist(), np.float64)
    scores = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):  # factor by factor, so that equal movies get equal scores in every block
        scores += np.multiply.outer(a[:, i], b[:, i])
    rated = users.column("rated").combine_chunks()
    row, movie = np.repeat(np.arange(len(a)), rated.value_lengths().to_numpy()), rated.flatten().to_numpy()
    place = np.minimum(np.searchsorted(ids, movie), len(ids) - 1)
    here = ids[place] == movie
    scores[row[here], place[here]] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ties stay in the order of ids
    found = np.take_along_axis(scores, best, axis=1)
    real = np.isfinite(found)
    return pa.table({"user_id": np.repeat(users.column("user_id").to_numpy(), real.sum(axis=1)), "movie_id": ids[best][real], "score": found[real]})


def recommend_to_newcomers(ratings: DataFrame, factors: DataFrame, k: int = 10, reg_param: float = 0.1, rank: int = 10,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best movies for each user of ``ratings`` that they have not rated: ``user_id, rank, movie_id, score``.

    ``ratings`` has ``user_id, movie_id, rating``, none NULL; ``factors`` has one row for each movie of
    the trained model.  Users without a rating of such a movie get no list.  Ties go to the
    smaller id.  Scores are computed for a block of users and one of movies at a time,
    and only ``k`` for each user leave it.
    """
    factors = materialize(factors.select("movie_id", "factors"))
    rated = ratings.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
    users = materialize(fold_in(ratings, factors, reg_param, rank).join(rated, "user_id"))

    def blocks(table: DataFrame) -> int:
        return max(1, -(-table.count() // block_rows))

    n_users, n_movies = blocks(users), blocks(factors)

    def dealt(table: DataFrame, key: str, own: str, n: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(users, "user_id", "u", n_users, "m", n_movies).groupBy("u", "m")
    right = dealt(factors, "movie_id", "m", n_movies, "u", n_users).groupBy("u", "m")
    found = left.cogroup(right).applyInArrow(lambda a, b: _best(a, b, k), "user_id long, movie_id long, score double")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")  # at most k rows for each user and block
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "movie_id", "score")


__all__ = ["fold_in", "recommend_to_newcomers"]
