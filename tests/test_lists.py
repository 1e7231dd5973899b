"""Similar movies, popular lists and their quality against brute force; folded tags."""

from __future__ import annotations

import random

import numpy as np
import pytest
from minelab.functions.weblog import asset_name
from minelab.operators import lists


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_similar_movies_with_ties(spark, block_rows):
    rng = random.Random(1)
    vectors = {i: [float(rng.randint(-2, 2)) for _ in range(3)] for i in range(1, 61)}
    vectors |= {2**31 + 5: [0.0] * 3, 70: vectors[1], 71: vectors[1], 72: [2 * x for x in vectors[2]]}
    df = spark.createDataFrame(list(vectors.items()), "movie_id long, factors array<float>")
    got = lists.similar_movies(df, 10, block_rows).collect()

    def unit(v):
        v = np.array(v, np.float32).astype(float)
        return v / (np.linalg.norm(v) or 1)

    def cosine(a, b):
        a, b = unit(vectors[a]), unit(vectors[b])
        return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]

    want = {i: sorted((-cosine(i, j), j) for j in vectors if j != i)[:10] for i in vectors}
    assert {(r.movie_id, r.rank): r.similar_movie_id for r in got} == {(i, k): j for i, best in want.items() for k, (_, j) in enumerate(best, 1)}
    assert all(abs(r.similarity + want[r.movie_id][r.rank - 1][0]) < 1e-12 for r in got)
    assert lists.similar_movies(df.where("movie_id = 1")).count() == 0
