"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / size`` times.  The whole part
is taken at once; what is left is a probability, rounded by moving words at random between
two documents until one has 0 or 1.  Each move keeps the words that the source is
expected to give, so these stray from the target by less than one document, a
small one where there are many.

The pairs form a tree: groups of bounded size are rounded in parallel, each
leaves one open document at most, and these are grouped again until one is left.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minelab.llm.shingles import mix
from minelab.llm.stored import stored

#: Documents that one task rounds together.
GROUP_ROWS = 10_000
#: Above this part of the words still open, a document is large.
LARGE = 0.01
_EPS = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = 3.0) -> DataFrame:
    """``source``, ``n_docs``, ``source_size`` and ``target`` of each source of ``sizes`` (source, size).

    ``weights`` go to the sources by code point, NULL last, and repeat.  Targets add
    up to the size of all sources; none exceeds ``most`` times its own source, and
    the excess is shared by the others by weight.  Works on one row for each source.
    """
    sources = stored(sizes.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("size").cast("long").alias("source_size")), "sources")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[place % len(weights)])
    # Sources in the order in which they reach their limit while a common level rises.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everywhere = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
             ) / F.sum("weight").over(later)
    levels = weighted.withColumn("level", level)
    free = F.when(most * F.col("source_size") > F.col("level") * F.col("weight"), F.col("level"))
    return levels.withColumn("level", F.first(free, ignorenulls=True).over(everywhere)).select(
        "source", "n_docs", "source_size",
        F.least(most * F.col("source_size"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))


def pivot(p: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round probabilities strictly between 0 and 1; at most one stays open.

    The open document meets the next one; words move between the two, either way
    with the odds that keep both expectations, until one has 0 or 1.  ``sizes`` are
    positive, the largest first, so that the one left over is small.  A document too
    large for that meets all smaller ones at once, each moving its share.
    """
    p, first = p.copy(), 0
    while first < len(p) - 1 and sizes[first] > LARGE * sizes[first:].sum():
        rest = slice(first + 1, None)
        room = np.minimum(p[rest], 1 - p[rest])
        words = float(room @ sizes[rest])
        if words < _EPS:
            break
        gain, loss = min((1 - p[first]) * sizes[first], words), min(p[first] * sizes[first], words)
        moved = gain if draws[first] * (gain + loss) < loss else -loss
        p[first] += moved / sizes[first]
        p[rest] -= moved / words * room
        if _EPS < p[first] < 1 - _EPS:
            break
        p[first] = round(p[first])
        first += 1
    p[np.abs(p - np.round(p)) < _EPS] = np.round(p[np.abs(p - np.round(p)) < _EPS])
    at = np.flatnonzero((p > 0) & (p < 1))
    p[at] = _pivot_in_turn(p[at], sizes[at], draws[at])
    return p


def _pivot_in_turn(p: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    p, sizes, open_at = p.tolist(), sizes.tolist(), None
    for at, draw in enumerate(draws.tolist()):
        if open_at is None:
            open_at = at
            continue
        a, b = open_at, at
        gain = min((1 - p[a]) * sizes[a], p[b] * sizes[b])
        loss = min(p[a] * sizes[a], (1 - p[b]) * sizes[b])
        words = gain if draw * (gain + loss) < loss else -loss
        open_at = None
        for i, moved in ((a, words), (b, -words)):
            p[i] += moved / sizes[i]
            if _EPS < p[i] < 1 - _EPS:
                open_at = i
            else:
                p[i] = float(round(p[i]))
    return np.array(p, float)


def _round_group(group: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Round the open documents of a group; ids seed the draws, so every run rounds alike.

    The one left over in the last group of a source goes the nearer way.
    """
    group = group.sort_values(["size", "doc_id"], ascending=False, ignore_index=True)
    draws = mix(group["doc_id"].fillna(-1).to_numpy(np.int64).view(np.uint64) ^ np.uint64(len(group))) / 2.0**64
    p, sizes = group["p"].to_numpy(float).copy(), group["size"].to_numpy()
    at = np.flatnonzero((p > 0) & (p < 1) & (sizes > 0))
    p[at] = pivot(p[at], sizes[at], draws[at])
    blank = (p > 0) & (p < 1) & (sizes == 0)
    p[blank] = draws[blank] < p[blank]
    if last:
        p = np.floor(p + 0.5)
    return group.assign(p=p)


def _round_some(group: pd.DataFrame) -> pd.DataFrame:
    return _round_group(group, last=False)


def _round_last(group: pd.DataFrame) -> pd.DataFrame:
    return _round_group(group, last=True)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often a mix as large as ``docs`` takes each document.

    Returns ``doc_id``, ``size`` (words between ASCII white space; NULL text: 0),
    ``source_size``, ``target`` of the source (see :func:`source_targets`), ``copies``
    (at most ``most``, rounded up) and ``taken`` (``copies * size``).  NULL is a source
    like any other.  Each row is a document, also one that repeats an id or has
    none.  Reruns agree.  Other columns are ignored.
    """
    words = F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                               F.coalesce(words, F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, most), "targets")
    expected = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    rows = sizes.join(F.broadcast(targets), sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sizes["source"], "size", "source_size", "target", "n_docs", expected.alias("expected"))
    whole = F.floor(F.col("expected") + _EPS)
    rows = rows.withColumn("whole", whole).withColumn("p", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
    rows = rows.withColumn("p", F.when(F.col("p") < _EPS, 0.0).otherwise(F.col("p"))).drop("expected")

    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    levels = max(1, math.ceil(math.log(max(largest, 2), GROUP_ROWS)))
    done, schema = [], rows.schema
    for level in range(1, levels + 1):
        last = level == levels
        groups = F.lit(1) if last else F.ceil(F.col("n_docs") / F.lit(float(GROUP_ROWS) ** level))

        dealt = rows.groupBy("source", F.pmod(F.xxhash64("doc_id", F.lit(level)), groups).alias("part"))
        rounded = dealt.applyInPandas(_round_last if last else _round_some, schema)
        if last:
            done.append(rounded)
        else:
            rounded = stored(rounded, "rounded")
            done.append(rounded.where("p = 0 or p = 1"))
            rows = rounded.where("p > 0 and p < 1")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    copies = (F.col("whole") + F.col("p")).cast("long")
    return out.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes their ids; ids must be unique, or each row follows the largest."""
    copies = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, docs[id_col].cast("long").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(
        *[docs[c] for c in docs.columns])
