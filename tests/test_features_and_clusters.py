"""Parity products and the choice of a number of clusters."""

from __future__ import annotations

import random
from math import prod

import pytest
from pyspark.sql import functions as F

from minelab.operators.classify import parity_products
from minelab.plans.classify import parity_feature_accuracy


def _device(spark, seed, n):
    """Challenges of an eight-stage device whose label is the sign of a weighted sum of parity products."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        bits = [rng.choice([-1, 1]) for _ in range(8)]
        delay = sum(w * prod(bits[j:]) for j, w in enumerate([5, -3, 4, 2, -6, 3, -2, 4]))
        rows.append((i, int(delay > 0), bits))
    return spark.createDataFrame(rows, "sample_id long, label int, features array<int>")


def test_parity_products(spark):
    rows = _device(spark, 1, 50).select("features", parity_products().alias("p")).collect()
    assert all(r.p == [prod(r.features[i:]) for i in range(8)] for r in rows)
    assert spark.range(1).select(parity_products(F.array().cast("array<int>"))).first()[0] == []


def test_parity_products_make_a_device_linear(spark):
    train, test = _device(spark, 2, 600), _device(spark, 3, 300)
    got = {r.features: r for r in parity_feature_accuracy(train, test).collect()}
    assert got["parity"].accuracy > 0.95 > 0.75 > got["raw"].accuracy
    assert {(r.n, r.positives) for r in got.values()} == {(300, test.where("label = 1").count())}
    assert {(r.n, r.accuracy) for r in parity_feature_accuracy(train.limit(0), test).collect()} == {(300, None)}
    assert {(r.n, r.accuracy) for r in parity_feature_accuracy(train, test.limit(0)).collect()} == {(0, None)}
