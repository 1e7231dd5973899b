"""Ratings and tags jobs: validation with quarantines, current values, folds, activity.

Jobs take ``(spark, data_dir)``.  Those that load tables write the typed table
and its quarantine below ``out_dir`` (default: a new folder under the session's
shared folder) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minelab.operators import ratings as ops
from minelab.operators.ranking import scan_positions
from minelab.operators.together import liked_together
from minelab.session import fresh_path
from minelab.sources.files import read_named_csv
from minelab.sources.sinks import EpochTable, write_table
from minelab.sources.tables import RATINGS, TAGS, read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tags")


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.valid_ratings(_ratings(spark, data_dir))


def load_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the validated ratings table and its quarantine; return the validated table.

    Every valid row is kept, repeats and re-ratings included.
    """
    out_dir = out_dir or fresh_path(spark, "load_ratings")
    raw = _ratings(spark, data_dir)
    write_table(ops.rejected_ratings(raw), f"{out_dir}/rejected_ratings")
    return write_table(ops.valid_ratings(raw).select(*ops.RATING_COLUMNS), f"{out_dir}/ratings")


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows that fail validation, with the reason."""
    return ops.rejected_ratings(_ratings(spark, data_dir))


def load_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the validated tags table (numeric movie id) and its quarantine; return the table."""
    out_dir = out_dir or fresh_path(spark, "load_tags")
    raw = _tags(spark, data_dir)
    write_table(ops.rejected_tags(raw), f"{out_dir}/rejected_tags")
    return write_table(ops.valid_tags(raw), f"{out_dir}/tags")


def import_ratings_and_tags(spark: SparkSession, ratings_path: str, tags_path: str, out_dir: str | None = None) -> DataFrame:
    """Load ratings and tags from CSV files with headers; return the valid records of both.

    Writes the same tables and quarantines as :func:`load_ratings` and :func:`load_tags`.
    Numbers that cannot be read are NULL.
    """
    out_dir = out_dir or fresh_path(spark, "import_ratings_and_tags")
    keys = {"userId": "user_id", "movieId": "movie_id"}
    ratings = read_named_csv(spark, ratings_path, {**keys, "rating": "rating", "timestamp": "rated_at"})
    ratings = ratings.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RATINGS.fields])
    tags = read_named_csv(spark, tags_path, {**keys, "tag": "tag", "timestamp": "tagged_at"})
    tags = tags.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in TAGS.fields])
    write_table(ops.rejected_ratings(ratings), f"{out_dir}/rejected_ratings")
    write_table(ops.rejected_tags(tags), f"{out_dir}/rejected_tags")
    ratings = write_table(ops.valid_ratings(ratings).select(*ops.RATING_COLUMNS), f"{out_dir}/ratings")
    tags = write_table(ops.valid_tags(tags), f"{out_dir}/tags")
    return ratings.select(
        F.lit("ratings").alias("source"), "user_id", "movie_id", "rating", F.lit(None).cast("string").alias("tag"),
        F.col("rated_at").alias("recorded_at")).unionByName(tags.select(
            F.lit("tags").alias("source"), "user_id", "movie_id", F.lit(None).cast("double").alias("rating"), "tag",
            F.col("tagged_at").alias("recorded_at")))


def rejected_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag rows with an unusable movie id or no tag, with the reason."""
    return ops.rejected_tags(_tags(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, movie): latest valid rating wins."""
    return ops.latest_per_pair(valid_ratings(spark, data_dir))


def movies_liked_together(spark: SparkSession, data_dir: str, liked_from: float = 4.0, percent: int = 1) -> DataFrame:
    """All pairs of movies that at least 1% of the users like both (a current rating of 4 or more), and how far above chance."""
    return liked_together(latest_ratings(spark, data_dir).where(F.col("rating") >= liked_from), percent)


def arrival_batches(ratings: DataFrame, n_batches: int) -> DataFrame:
    """Cut a table into ``n_batches`` consecutive runs of rows, in table order.

    Table order is the scan order of the files; a row's position in it comes
    from per-partition row counts (no shuffle), and ``batch`` is the position's
    share of the row count.
    """
    placed = scan_positions(ratings, "_pos")
    n = max(ratings.count(), 1)
    batch = F.least(F.floor((F.col("_pos") - 1) * F.lit(n_batches) / F.lit(n)), F.lit(n_batches - 1))
    return placed.withColumn("batch", batch.cast("int")).drop("_pos")


def merge_ratings_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                         n_batches: int = 4, batch_order: list[int] | None = None) -> DataFrame:
    """Merge the ratings, batch by batch in table order, into a keyed current-ratings table.

    The table is merged on read: each batch writes only its own newest row per
    (user, movie) under its batch number, and the current value of a pair is
    the row with the greatest ``rated_at``, then rating, over all batches, so an
    older row never replaces a newer one and the order of batches does not
    matter.  A batch already written is skipped (and rewriting it would change
    nothing), so rerunning after a stop resumes where it left off.  Each batch
    costs a pass over the batch, not over the table; a snapshot of the current
    rows keeps reads from growing with the number of batches.
    """
    table = EpochTable(spark, table_dir or fresh_path(spark, "current_ratings"), RATINGS,
                       keys=["user_id", "movie_id"], order=["rated_at", "rating"])
    batches = arrival_batches(_ratings(spark, data_dir), n_batches)
    done = set(table.epochs())
    for b in batch_order if batch_order is not None else range(n_batches):
        if b in done:
            continue
        part = batches.where(F.col("batch") == b).drop("batch")
        table.write(ops.latest_per_pair(ops.valid_ratings(part)), b)
        done.add(b)
    table.compact()
    return table.latest()


def rating_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with a repeatable fold in 0–4."""
    return ops.assign_folds(valid_ratings(spark, data_dir))


def user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per user."""
    return ops.user_activity(valid_ratings(spark, data_dir))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per activity count, and users with at least that count."""
    return ops.activity_histogram(ops.user_activity(valid_ratings(spark, data_dir)))


def count_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and movies, and row count, of valid ratings."""
    return valid_ratings(spark, data_dir).agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("ratings"),
    )


def activity_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom 10% of users by valid ratings ('hot' and 'cool')."""
    activity = ops.user_activity(valid_ratings(spark, data_dir))
    return ops.activity_cohorts(activity).select("user_id", "n_ratings", "cohort")


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies, valid ratings and mean rating per genre of the catalogue."""
    return ops.genre_rating_summary(valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


def all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``movie_id, tag`` of the valid rows of both tag tables."""
    more = read_table(spark, data_dir, "intl_tags").where(F.col("tag").isNotNull())
    return ops.valid_tags(_tags(spark, data_dir)).select("movie_id", "tag").unionByName(more.select("movie_id", "tag"))


def movie_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, year, genres, rating figures and most applied tag of every movie, listed in the catalogue or not."""
    ratings = valid_ratings(spark, data_dir).unionByName(ops.valid_ratings(read_table(spark, data_dir, "newcomer_ratings")))
    return ops.movie_directory(read_table(spark, data_dir, "movies"), ratings, all_tags(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per exact tag text and distinct movie-id texts."""
    return ops.tag_counts(_tags(spark, data_dir))


VALID_RATINGS_SQL = """
WITH valid AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
)
"""

LOAD_RATINGS_SQL = VALID_RATINGS_SQL + "SELECT user_id, movie_id, rating, rated_at FROM valid"

REJECTED_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL THEN 'no_rating' ELSE 'out_of_range' END AS reason
FROM ratings WHERE rating IS NULL OR NOT (rating BETWEEN 0.5 AND 5.0)
"""

TYPED_TAGS_SQL = r"""
WITH typed AS (
  SELECT user_id, movie_id AS raw_movie_id, tag, tagged_at,
         CASE WHEN regexp_full_match(movie_id, '\s*[0-9]+\s*')
              THEN TRY_CAST(regexp_extract(movie_id, '[0-9]+') AS BIGINT) END AS movie_id
  FROM tags
)
"""

LOAD_TAGS_SQL = TYPED_TAGS_SQL + """
SELECT user_id, movie_id, tag, tagged_at FROM typed WHERE movie_id IS NOT NULL AND tag IS NOT NULL
"""

REJECTED_TAGS_SQL = TYPED_TAGS_SQL + """
SELECT user_id, raw_movie_id AS movie_id, tag, tagged_at,
       CASE WHEN movie_id IS NULL THEN 'bad_movie_id' ELSE 'no_tag' END AS reason
FROM typed WHERE movie_id IS NULL OR tag IS NULL
"""

LATEST_RATINGS_SQL = VALID_RATINGS_SQL + """
SELECT user_id, movie_id, rating, rated_at FROM valid
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""

MOVIES_LIKED_TOGETHER_SQL = VALID_RATINGS_SQL + """
, likes AS (
  SELECT user_id, movie_id FROM (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
  ) WHERE rating >= 4
), liked AS (
  SELECT movie_id, COUNT(*) AS n FROM likes GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, COUNT(*) AS liked_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL
), users AS (SELECT COUNT(DISTINCT user_id) AS n FROM likes)
SELECT movie_a, movie_b, a.n AS liked_a, b.n AS liked_b, liked_both,
       CAST(liked_both AS DOUBLE) * users.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN liked a ON a.movie_id = movie_a JOIN liked b ON b.movie_id = movie_b CROSS JOIN users
WHERE 100 * liked_both >= users.n
"""

RATING_FOLDS_SQL = VALID_RATINGS_SQL + """
SELECT user_id, movie_id, rating, rated_at,
       CAST(CAST(('0x' || substr(md5('123|' || user_id || '|' || movie_id || '|' || rated_at || '|' || CAST(rating AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM valid
"""

USER_ACTIVITY_COUNTS_SQL = VALID_RATINGS_SQL + """
SELECT user_id, COUNT(*) AS n_ratings FROM valid GROUP BY user_id
"""

ACTIVITY_HISTOGRAM_SQL = VALID_RATINGS_SQL + """
, activity AS (SELECT user_id, COUNT(*) AS n_ratings FROM valid GROUP BY user_id)
, hist AS (SELECT n_ratings, COUNT(*) AS users FROM activity GROUP BY n_ratings)
SELECT n_ratings, users, CAST(SUM(users) OVER (ORDER BY n_ratings DESC) AS BIGINT) AS users_at_least FROM hist
"""

COUNT_DISTINCT_RATERS_SQL = VALID_RATINGS_SQL + """
SELECT COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT movie_id) AS movies, COUNT(*) AS ratings FROM valid
"""

ACTIVITY_COHORTS_SQL = VALID_RATINGS_SQL + """
, activity AS (SELECT user_id, COUNT(*) AS n_ratings FROM valid GROUP BY user_id)
, sized AS (SELECT CAST(floor(0.1 * COUNT(*)) AS BIGINT) AS m, COUNT(*) AS u FROM activity)
, ranked AS (
  SELECT user_id, n_ratings,
         row_number() OVER (ORDER BY n_ratings DESC, user_id) AS hot_pos,
         row_number() OVER (ORDER BY n_ratings ASC, user_id) AS cool_pos
  FROM activity
)
SELECT user_id, n_ratings, 'hot' AS cohort FROM ranked, sized WHERE u >= 10 AND hot_pos <= m
UNION ALL
SELECT user_id, n_ratings, 'cool' AS cohort FROM ranked, sized WHERE u >= 10 AND cool_pos <= m
"""

GENRE_RATING_SUMMARY_SQL = VALID_RATINGS_SQL + """
, genres AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT g.genre, COUNT(DISTINCT v.movie_id) AS movies, COUNT(*) AS ratings, AVG(v.rating) AS mean_rating
FROM valid v JOIN genres g ON g.movie_id = v.movie_id
WHERE g.genre <> ''
GROUP BY g.genre
"""

TAG_COUNTS_SQL = """
SELECT tag, COUNT(*) AS applied, COUNT(DISTINCT movie_id) AS movies FROM tags WHERE tag IS NOT NULL GROUP BY tag
"""

MOVIE_DIRECTORY_SQL = """
WITH rated AS (
  SELECT movie_id, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating
  FROM (SELECT movie_id, rating FROM ratings UNION ALL SELECT movie_id, rating FROM newcomer_ratings)
  WHERE rating BETWEEN 0.5 AND 5.0 GROUP BY movie_id
), tag_rows AS (
  SELECT TRY_CAST(regexp_extract(movie_id, '[0-9]+') AS BIGINT) AS movie_id, tag
  FROM tags WHERE regexp_full_match(movie_id, '\\s*[0-9]+\\s*') AND tag IS NOT NULL
  UNION ALL SELECT movie_id, tag FROM intl_tags WHERE tag IS NOT NULL
), counted AS (
  SELECT movie_id, tag, COUNT(*) AS n FROM tag_rows WHERE movie_id IS NOT NULL GROUP BY movie_id, tag
), tagged AS (
  SELECT movie_id, CAST(SUM(n) OVER (PARTITION BY movie_id) AS BIGINT) AS n_tags, tag AS top_tag FROM counted
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, tag) = 1
)
SELECT movie_id, title IS NOT NULL AS listed, title,
       TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)$', 1), '') AS INTEGER) AS year,
       CASE WHEN genres = '(no genres listed)' THEN [] ELSE list_filter(string_split(genres, '|'), lambda g: g <> '') END AS genres,
       COALESCE(n_ratings, 0) AS n_ratings, mean_rating, COALESCE(n_tags, 0) AS n_tags, top_tag
FROM movies FULL JOIN rated USING (movie_id) FULL JOIN tagged USING (movie_id)
"""
