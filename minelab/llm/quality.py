"""Document quality by histogram gradient-boosted trees over text statistics.

Trees are grown level by level from histograms of binned features and kept as
flat arrays; scoring walks all documents of a batch down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minelab.llm.shingles import distinct_by_text, hash_words, text_slices

#: The trees are fitted on at most so many labelled documents, those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE = 60, 4, 32, 0.2

#: Kinds of bytes whose shares describe a text.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:", "!?",
          "'\"()-", "#$%&*+=@^~`", "<>[]{}|\\/_"]
_KIND = np.full(256, len(_KINDS), np.int64)
for _i, _letters in enumerate(_KINDS):
    _KIND[list(_letters.encode())] = _i
_N_KINDS = len(_KINDS) + 1
N_FEATURES = _N_KINDS + 5


@dataclass(frozen=True)
class Trees:
    """Node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``; values are those of the last level."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Statistics of each text of a slice; zeros for an empty one."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    kinds = np.bincount(_KIND[data] + np.repeat(np.arange(n) * _N_KINDS, size), minlength=n * _N_KINDS).reshape(n, -1)
    words, ends = hash_words(data, offsets)
    count = np.diff(ends)
    different = np.diff(distinct_by_text(words, ends)[1])
    lines = np.add.reduceat(np.append(data == 10, False), offsets[:-1]) * (size > 0) if n else size
    least = np.maximum(size, 1)
    return np.column_stack([
        kinds / least[:, None], np.log1p(size), np.log1p(count), size / np.maximum(count, 1),
        different / np.maximum(count, 1), lines / least]).astype(np.float32)


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for labels 0 and 1 (logistic loss); without both labels, a constant score."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    total = np.full(len(y), np.log(share / (1 - share)))
    start, found = float(np.log(share / (1 - share))), []
    if len(np.unique(y)) > 1:
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            slope, bend = y - p, p * (1 - p)
            feature, threshold = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf, np.float32)
            node = np.zeros(len(y), np.int64)
            for level in range(DEPTH):
                first, width = 2**level - 1, 2**level
                gains = []
                for column in binned.T:
                    at = (node - first) * BINS + column
                    g = np.bincount(at, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
                    h = np.bincount(at, bend, width * BINS).reshape(width, BINS).cumsum(axis=1)
                    right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g**2 / (h + 1) + right_g**2 / (right_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    gains.append(gain[:, :-1])
                gains = np.stack(gains, axis=1)
                best = gains.reshape(width, -1).argmax(axis=1)
                own = np.arange(first, first + width)
                feature[own], cut = best // (BINS - 1), best % (BINS - 1)
                threshold[own] = np.where(gains.reshape(width, -1).max(axis=1) > 1e-9, edges[feature[own], cut], np.inf)
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            leaf = node - (2**DEPTH - 1)
            value = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, bend, 2**DEPTH) + 1)
            total += value[leaf]
            found.append((feature, threshold, value))
    arrays = [np.array(a) for a in zip(*found)] or [np.zeros((0, 1))] * 3
    return Trees(start, *arrays)


def _with_features(rows: DataFrame, kept: list[str], use, schema) -> DataFrame:
    """Columns ``kept`` and the arrays that ``use`` makes of the features of column ``_text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("_text")):
                made = use(text_features(data, offsets))
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made.values()], names=[*kept, *made])

    return rows.mapInArrow(run, schema)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality") -> Trees:
    """Learn from the documents that ``labels`` marks 0 or 1 in ``label_col``; rows without id or mark are left out."""
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where(
        "_id is not null and _label in (0, 1)").orderBy(F.xxhash64("_id"), "_id", "_label").limit(TRAINING_ROWS)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).join(
        F.broadcast(chosen), "_id").select("_label", "_text")
    found = _with_features(rows, ["_label"], lambda x: {"x": pa.array([r.tobytes() for r in x], pa.binary())},
                           "_label int, x binary").collect()
    x = np.array([np.frombuffer(r["x"], np.float32) for r in found], np.float32).reshape(-1, N_FEATURES)
    y = np.array([r["_label"] for r in found], np.float64)
    order = np.lexsort([*x.T, y])
    return fit_trees(x[order], y[order])


def score_quality(docs: DataFrame, model: Trees, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from 0.5 up) added.

    NULL counts as an empty text, which gets the score of its zero statistics.
    Columns of ``docs`` named like the new ones are replaced; all others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")

    def use(x: np.ndarray) -> dict[str, pa.Array]:
        score = shared.value.scores(x)
        return {"score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))}

    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return _with_features(docs.select("*", F.col(text_col).cast("string").alias("_text")), docs.columns, use, schema)
