"""The Merkle manifest against trees built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from minelab.llm import manifest


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashed(*below[i : i + 3]) for i in range(0, len(below), 3)])
    return levels


def way_of(levels, i):
    way = []
    for level in levels[:-1]:
        first = i // 3 * 3
        way.append(("".join(level[first:i]), "".join(level[i + 1 : first + 3])))
        i //= 3
    return way


def expected(rows):
    """``rows`` are (source, doc_id, text, text now)."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, hashed(field(r[2])))) for s in sources]
    trees = [levels_of([hashed(field(r[2])) for r in rows]) for rows in members]
    top = levels_of([tree[-1][0] for tree in trees])
    out = []
    for k, rows in enumerate(members):
        for i, (_, doc_id, text, now) in enumerate(rows):
            way = way_of(trees[k], i) + way_of(top, k)
            digest = hashed(field(now))
            for left, right in way:
                digest = hashed(left, digest, right)
            root = top[-1][0]
            out.append((doc_id, hashed(field(text)), trees[k][-1][0], root, hashed(*[x for pair in way for x in pair]), digest, digest == root))
    return out


def test_every_node_has_its_own_place():
    for levels in range(1, 8):
        found = np.concatenate([manifest.places(levels, depth, np.arange(3**depth)) for depth in range(levels)])
        assert sorted(found.tolist()) == list(range((3**levels - 1) // 2))


def test_subtrees_are_stored_together():
    """With six levels the lower three of each subtree follow one another."""
    for root in range(27):
        inside = [manifest.places(6, 3 + depth, np.arange(root * 3**depth, (root + 1) * 3**depth)) for depth in range(3)]
        found = np.sort(np.concatenate(inside))
        assert (np.diff(found) == 1).all()


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_trees_and_proofs(spark, levels):
    rows = [("hot", i, f"text {i}", f"text {i}" if i % 5 else "changed") for i in range(90)]
    rows += [(f"s{i}", 1000 + i, f"é {i}", f"é {i}") for i in range(12)]
    rows += [(None, 2000, None, None), (None, 2001, "", ""), ("", 2002, "-", "-"), ("Z", 2003, None, ""), ("é", 2004, "x", "x")]
    rows += [("twice", 3000, "same", "same"), ("twice", 3000, "same", "same"), ("twice", 3000, "other", "other"), ("twice", None, "no id", "no id")]
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "source string, doc_id long, text string, now string, tree long, block string")
    docs = docs.withColumn("leaf", manifest.leaf_digest(F.col("text"))).withColumn("current", manifest.leaf_digest(F.col("now")))
    path = f"{spark.sparkContext.getCheckpointDir()}/manifest-{levels}"
    got = [tuple(r) for r in manifest.write_manifest(docs, path, levels).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "source string, doc_id long, leaf string, current string")
    assert manifest.write_manifest(docs, f"{spark.sparkContext.getCheckpointDir()}/manifest-empty").count() == 0
