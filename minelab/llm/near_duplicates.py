"""Near-duplicate documents by an inverted join on MinHash coordinates.

A document is the set of its word shingles.  Documents with equal sets form a
class at once, however many they are; only classes are compared.  Each class is
posted under its coordinate-value pairs, and two classes are candidates if at
least ``min_matches`` of their coordinates agree:

* *prefix*: pairs are ordered by how many classes share them; candidates must meet
  in one of the ``n_hashes - min_matches + 1`` rarest, so common values (passages
  that many documents quote) are hardly posted;
* *skip*: values of a single class are never posted, and members of a posting list
  that are connected already are not compared again (see
  :func:`minelab.llm.components.posted_components`).

Candidates are confirmed on the full shingle sets, and links joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minelab.llm import shingles
from minelab.llm.components import posted_components
from minelab.llm.stored import broadcast_up_to, stored

#: At a similarity of 0.8, fewer than 1 in 1000 pairs agree in under 18 of 32 coordinates.
N_HASHES = 32
MIN_MATCHES = 18

#: What a join may send to every task: shingles of four bytes, and ids of documents.
BROADCAST_SHINGLES = 8_000_000
BROADCAST_IDS = 2_000_000


def _texts_as_sets(docs: DataFrame, k: int, out: list, schema: str) -> DataFrame:
    """``docs`` has ``doc_id`` and ``text``; ``out`` are the columns to make of each shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in shingles.text_slices(batch.column("text")):
                hashes, ends = shingles.shingle_hashes(*shingles.hash_words(data, offsets), k)
                hashes, ends = shingles.distinct_by_text(hashes, ends)
                columns = [batch.column("doc_id").slice(row, end - row), *(f(hashes, ends) for f in out)]
                names = [c.split()[0] for c in schema.split(", ")]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(run, schema)


def _set_key(hashes: np.ndarray, ends: np.ndarray) -> pa.Array:
    """128 bits that do not depend on order: two sums over the distinct shingles."""
    sums = []
    for salt in (1, 2):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles.mix(hashes ^ np.uint64(salt)))])
        sums.append(total[ends[1:]] - total[ends[:-1]])
    raw = np.stack(sums, axis=1).astype("<u8").tobytes()
    return pa.Array.from_buffers(pa.binary(16), len(ends) - 1, [None, pa.py_buffer(raw)]).cast(pa.binary())


def _signature(hashes: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Coordinate-value pairs as single numbers: the coordinate above 32 bits of value."""
    tokens = shingles.min_hashes(hashes, ends, N_HASHES) + (np.arange(N_HASHES, dtype=np.int64) << 32)
    return pa.ListArray.from_arrays(np.arange(len(tokens) + 1, dtype=np.int32) * N_HASHES, tokens.ravel())


def _sizes(hashes: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(np.diff(ends))


def _sets(hashes: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(ends.astype(np.int32), (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))


def _confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of candidate ``pairs`` (a, b), those that agree in enough coordinates and in their full sets."""
    def side(table: DataFrame, node: str, column: str) -> DataFrame:
        return table.select(F.col("node").alias(node), F.col(column).alias(f"{column}_{node}"))

    met = (pairs.join(side(signatures, "a", "signature"), "a").join(side(signatures, "b", "signature"), "b")
           .where(F.size(F.array_intersect("signature_a", "signature_b")) >= MIN_MATCHES).select("a", "b"))
    met = stored(met, "candidates")
    wanted = stored(sets.select("node", "shingles").join(met.select(F.col("b").alias("node")).distinct(), "node", "left_semi"), "candidate_sets")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    wanted = broadcast_up_to(BROADCAST_SHINGLES, side(wanted, "b", "shingles"), F.size("shingles_b"))
    return (met.join(side(sets, "a", "shingles"), "a").join(wanted, "b")
            .where(100 * both >= percent * (F.size("shingles_a") + F.size("shingles_b") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles have
    at least ``percent`` % of their union in common.  ``component_id`` is the
    smallest id that links reach; that document is kept.

    Texts are lower-cased (A-Z) and split at ASCII white space; a text of fewer
    words is one shingle.  NULL, empty and blank texts have no shingles and stay
    alone.  Rows that repeat an id count as one document.  A row without id is
    linked with nothing, is kept and has no component.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(_texts_as_sets(
        docs, shingle_words, [_sizes, _set_key, _signature],
        "doc_id long, n_shingles long, set_key binary, signature array<long>"), "signed")
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "classes")

    tokens = classes.select("node", F.explode("signature").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    posted = tokens.join(common, "token").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"), F.sum(F.log("n")).alias("weight"))
    posted = stored(posted.where(F.size("tokens") >= MIN_MATCHES).select(
        "node", "weight", F.explode(F.expr(f"slice(tokens, 1, size(tokens) - {MIN_MATCHES - 1}).token")).alias("token")),
        "posted")
    nodes = broadcast_up_to(BROADCAST_IDS, stored(posted.select("node").distinct(), "nodes"))
    signatures = stored(classes.join(nodes, "node", "left_semi").select("node", "signature"), "signatures")
    sets = stored(_texts_as_sets(
        docs.join(nodes, docs["doc_id"] == nodes["node"], "left_semi"), shingle_words, [_sets, _sizes, shingles.parity_lists],
        "node long, shingles array<int>, size long, parities array<long>").dropDuplicates(["node"]), "sets")

    parts = posted_components(posted, lambda pairs: _confirmed(pairs, signatures, sets, percent), sets, percent)
    by_set = classes.join(parts, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", F.expr("if(n_shingles > 0 and doc_id is not null, set_key, null)").alias("set_key"))
    alone = out.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    linked = out.where("set_key is not null").join(by_set, "set_key").select("doc_id", "n_shingles", "component_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
