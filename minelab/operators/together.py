"""Movies that the same users like: an exact search for all frequent pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minelab.operators.ranking import with_position
from minelab.session import materialize

#: Counters that a task holds at once; more movies are counted band by band.
COUNTERS = 8_000_000
#: Cells of the table of users and movies that is multiplied with itself in one step.
CELLS = 4_000_000


def _count_pairs(batches: Iterator[pa.RecordBatch], width: int, height: int) -> Iterator[pa.RecordBatch]:
    """Pairs of places with the number of ``movies`` lists that hold both, from rows sorted by ``band``.

    A band is the pairs whose first place is in ``band * height`` and the ``height - 1`` places after it.
    """
    def found(band: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i, row in enumerate(counts):
            a = band * height + i
            b = a + 1 + np.flatnonzero(row[a + 1:])
            if len(b):
                yield pa.record_batch({"a": np.full(len(b), a), "b": b, "liked_both": row[b].astype(np.int64)})

    step = max(1, CELLS // width)
    current, counts = None, None
    for batch in batches:
        bands, lists = batch.column("band").to_numpy(), batch.column("movies")
        for band in np.unique(bands):
            if band != current:
                if current is not None:
                    yield from found(current, counts)
                current, counts = int(band), np.zeros((min(height, width - int(band) * height), width), np.int64)
            rows = np.flatnonzero(bands == band)  # in a row, as bands are sorted
            for start in range(rows[0], rows[-1] + 1, step):
                part = lists.slice(start, min(step, rows[-1] + 1 - start))
                likes = np.zeros((len(part), width), np.float32)
                likes[np.repeat(np.arange(len(part)), part.value_lengths().to_numpy()), part.flatten().to_numpy()] = 1
                counts += (likes[:, current * height:current * height + len(counts)].T @ likes).astype(np.int64)
    if current is not None:
        yield from found(current, counts)


def liked_together(likes: DataFrame, percent: int = 1, counters: int = COUNTERS) -> DataFrame:
    """All pairs of movies that at least ``percent`` of the users like both.

    ``likes`` has ``user_id, movie_id``; repeated rows count once.  Returns ``movie_a <
    movie_b``, the users who like each and both, and ``lift``: how many times more users
    like both than if the two were independent.

    Only movies that enough users like can be in a pair.  There are at most ``100 /
    percent`` times as many as an average user likes, however many users there are.
    Each task adds up the product of its users' table of likes with itself, so a user
    who likes everything costs no more than others, and pairs are summed before they
    are shuffled.
    """
    likes = materialize(likes.select("user_id", "movie_id").distinct())
    users = likes.select("user_id").distinct().count()
    enough = F.lit(100) * F.col("liked") >= F.lit(percent * users)
    liked = with_position(likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("liked")).where(enough), ["movie_id"])
    liked = materialize(liked.select("movie_id", "liked", (F.col("position") - 1).alias("place")))
    width = max(1, liked.count())
    height = max(1, min(width, counters // width))

    lists = likes.join(liked, "movie_id").groupBy("user_id").agg(F.collect_list("place").alias("movies"))
    bands = lists.select(F.explode(F.array_distinct(F.transform("movies", lambda p: F.floor(p / height)))).alias("band"), "movies")
    pairs = bands.sortWithinPartitions("band").mapInArrow(
        lambda batches: _count_pairs(batches, width, height), "a long, b long, liked_both long")
    pairs = pairs.groupBy("a", "b").agg(F.sum("liked_both").alias("liked_both")).where(F.lit(100) * F.col("liked_both") >= F.lit(percent * users))
    for end in "ab":
        pairs = pairs.join(liked.select(F.col("place").alias(end), F.col("movie_id").alias(f"movie_{end}"), F.col("liked").alias(f"liked_{end}")), end)
    lift = F.col("liked_both").cast("double") * users / (F.col("liked_a").cast("double") * F.col("liked_b"))
    return pairs.select("movie_a", "movie_b", "liked_a", "liked_b", "liked_both", lift.alias("lift"))


__all__ = ["liked_together"]
