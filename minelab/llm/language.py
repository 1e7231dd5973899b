"""Language identification by the nearest of several centroids per language.

A text is the vector of its letter trigrams (hashed bytes, A-Z lower-cased),
weighted by TF-IDF and scaled to length one.  Each language has a few centroids,
found by clustering, since news, tables and lists of one language differ.  A text
gets the language of the centroid with the greatest cosine.  It is *rejected* if that
is a small part of the greatest cosine that so many different trigrams can have with
the centroid.  This part hardly depends on the length of a text, as the cosine does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minelab.llm.shingles import LOWER, text_slices

#: So many that trigrams of a language never learned rarely share a bucket with learned ones.
BUCKETS = 1 << 16
CENTROIDS = 3
#: The model is fitted on about so many documents of each language, chosen by a hash of their ids.
SAMPLE_PER_LANGUAGE = 1000
#: A text is rejected below this part of the similarity that its number of trigrams allows.  Texts of a language
#: left out of the fit mostly reach 0.03 to 0.07, and up to 0.12 with a learned language's lines among their own;
#: those of a learned one 0.3 to 0.9.
REJECT_BELOW = 0.12
UNKNOWN = "und"

#: Everything but letters is a space; bytes of other scripts count as letters.
_LETTERS = np.where((np.arange(256) >= 128) | ((LOWER >= ord("a")) & (LOWER <= ord("z"))), LOWER, 32).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    #: For each centroid, its greatest cosine with any text of 1, 2, 3... different trigrams.
    reach: np.ndarray


def _bucket(a, b, c):
    mixed = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + c * np.uint32(0xC2B2AE3D)).astype(np.uint32)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16)


_BLANK = int(_bucket(*np.full((3, 1), 32, np.uint32))[0])


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets that occur in the texts of a slice: the text's number, the bucket and its count, in this order.

    Each byte makes a trigram with its neighbours; a text has blanks around it.
    """
    letters = _LETTERS[data]
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    size = np.diff(offsets)
    before[offsets[:-1][size > 0]] = after[offsets[1:][size > 0] - 1] = 32
    buckets = _bucket(before, letters, after).astype(np.int64)
    keys = np.repeat(np.arange(len(size)) * BUCKETS, size) + buckets
    keys, counts = np.unique(keys[buckets != _BLANK], return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts


def _unit(text: np.ndarray, buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray, n: int) -> np.ndarray:
    """The weight of each count in its text's vector, for ``n`` texts."""
    weighted = np.log1p(counts) * idf[buckets]
    return weighted / np.sqrt(np.bincount(text, weighted**2, n))[text]


def _cosines(text: np.ndarray, buckets: np.ndarray, weights: np.ndarray, centers: np.ndarray, n: int) -> np.ndarray:
    """One row for each of ``n`` texts and one column for each center."""
    return np.stack([np.bincount(text, weights * center[buckets], n) for center in centers], axis=1)


def _clusters(text: np.ndarray, buckets: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Centers of ``n`` texts by spherical k-means from spread-out starts."""
    def center(chosen: np.ndarray) -> np.ndarray:
        total = np.bincount(buckets, weights * chosen[text], BUCKETS)
        return total / max(np.linalg.norm(total), 1e-9)

    centers = [center(np.ones(n))]
    while len(centers) < min(CENTROIDS, n):
        farthest = _cosines(text, buckets, weights, centers, n).max(axis=1).argmin()
        centers.append(center(np.arange(n) == farthest))
    for _ in range(10):
        nearest = _cosines(text, buckets, weights, centers, n).argmax(axis=1)
        centers = [center(nearest == i) if (nearest == i).any() else c for i, c in enumerate(centers)]
    return np.array(centers, np.float32)


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> LanguageModel:
    """Learn centroids from the rows of ``labelled`` that have a text and a language.

    Per language, ids whose hash falls below a share of all hashes are used, about
    ``SAMPLE_PER_LANGUAGE`` documents.  Without any labelled row the model knows no
    language and predicts ``und``.
    """
    rows = labelled.select(F.xxhash64(id_col).alias("h"), F.col(text_col).cast("string").alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.lit(float(SAMPLE_PER_LANGUAGE)) / F.col("n")
    chosen = rows.join(F.broadcast(sizes), "lang").where((F.col("h") / F.lit(2.0**64) + 0.5) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                text, buckets, counts = trigram_counts(data, offsets)
                ends = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(row, end - row), pa.ListArray.from_arrays(ends, buckets.astype(np.int32)),
                     pa.ListArray.from_arrays(ends, counts.astype(np.int32))], names=["lang", "buckets", "counts"])

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, buckets array<int>, counts array<int>")
    counted = counted.where(F.size("buckets") > 0).persist()
    idf = np.full(BUCKETS, np.log(1 + counted.count()), np.float32)
    for bucket, n in counted.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        idf[bucket] -= np.log(1 + n)
    idf += np.float32(0.1)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        text = np.repeat(np.arange(len(group)), group["buckets"].map(len))
        buckets, counts = np.concatenate(group["buckets"].tolist()), np.concatenate(group["counts"].tolist())
        centers = _clusters(text, buckets, _unit(text, buckets, counts, idf, len(group)), len(group))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "center": [c.tobytes() for c in centers]})

    centers = sorted(counted.groupBy("lang").applyInPandas(cluster, "lang string, center binary").collect())
    counted.unpersist()
    centroids = np.array([np.frombuffer(r["center"], np.float32) for r in centers], np.float32).reshape(-1, BUCKETS)
    reach = np.sqrt(np.cumsum(np.sort(centroids**2, axis=1)[:, ::-1], axis=1))
    return LanguageModel(idf, [r["lang"] for r in centers], centroids, reach)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``lang_rejected`` added.

    A text that is NULL or has no letter is ``und`` with score 0, and rejected.
    Columns of ``docs`` that have one of the three names are replaced; all others
    pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        known = texts.is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
        best, score, far = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.ones(len(texts), bool)
        for row, end, data, offsets in text_slices(texts):
            if model.languages:
                text, buckets, counts = trigram_counts(data, offsets)
                weights = _unit(text, buckets, counts, model.idf, end - row)
                cosine = _cosines(text, buckets, weights, model.centroids, end - row)
                best[row:end], score[row:end] = cosine.argmax(axis=1), cosine.max(axis=1).clip(0, 1)
                different = np.maximum(np.bincount(text, minlength=end - row), 1)
                far[row:end] = score[row:end] < REJECT_BELOW * model.reach[best[row:end], different - 1]
        best, score, far = np.where(known, best, len(names) - 1), np.where(known, score, 0.0), far | ~known
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(far)],
                                          names=["lang_pred", "score", "lang_rejected"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Only texts go to Python.  Called nondeterministic, the function is not run again for a filter on its results.
    find = F.arrow_udf(predict, "lang_pred string, score double, lang_rejected boolean").asNondeterministic()
    text = F.col(text_col).cast("string")
    docs = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score", "lang_rejected")],
                       find(F.when(text.rlike(r"\p{L}"), text)).alias("found in the text"))
    return docs.select(*docs.columns[:-1], "found in the text.*")
