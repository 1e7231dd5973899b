"""Epoch tables: snapshots must not hide epochs that arrive later."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from minelab.functions.weblog import log_bytes
from minelab.operators.ratings import movie_genres
from minelab.sources.sinks import EpochTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


def test_epochs_below_a_snapshot_stay_visible(spark, tmp_path):
    table = EpochTable(spark, str(tmp_path / "t"), SCHEMA, keys=["k"], order=["v"])
    for epoch in (5, 6, 1, 7, 0):
        table.write(spark.createDataFrame([(epoch, epoch), (100, epoch)], SCHEMA), epoch)
        table.compact(min_new_epochs=2)
    got = {tuple(r) for r in table.latest().collect()}
    assert got == {(0, 0), (1, 1), (5, 5), (6, 6), (7, 7), (100, 7)}


def test_a_final_line_ending_is_not_part_of_a_plain_integer(spark):
    line = 'h - - [01/Aug/2025:00:00:01 -0400] "GET / HTTP/1.0" 200 12'
    rows = spark.createDataFrame([(line,), (line + "\r",)], "value string")
    assert [r[0] for r in rows.select(log_bytes(F.col("value"))).collect()] == [12, None]


def test_a_repeated_genre_counts_once(spark):
    movies = spark.createDataFrame([(1, "Drama|Comedy|Drama")], "movie_id long, genres string")
    assert sorted(r.genre for r in movie_genres(movies).collect()) == ["Comedy", "Drama"]
