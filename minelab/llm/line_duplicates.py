"""Near-equal lines of documents, by MinHash over character shingles.

Equal lines form a class at once.  Each class is posted under bands of MinHash
coordinates, and lines that share a band are confirmed on their full sets:

* *runs*: bands are made of ``RUN`` consecutive bytes.  Lines that have 0.8 of their
  shingles in common also share long runs, while unrelated lines share many
  shingles but hardly a run, so the candidates do not grow with the square of the lines;
* *shingles*: lines of few different shingles, which can be near-equal without a common run,
  are posted under bands of shingles too.

Two lines that should be linked share a band in about 99 of 100 cases.  Links are joined into
components, of which one line is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minelab.llm.components import may_reach, posted_components
from minelab.llm.shingles import LOWER, PARITY_WORDS, mix, shingle_hashes, text_slices
from minelab.llm.stored import broadcast_up_to, stored

#: Characters of a shingle.
SHINGLE = 4
BANDS, ROWS = 12, 5
#: Bytes of a run.
RUN = 12
RUN_BANDS, RUN_ROWS = 16, 2
#: Lines of at most so many different shingles are posted under bands of shingles, and those
#: that have each shingle twice on average: only they can be near-equal by chance.
FEW_SHINGLES = 44
PERCENT = 80

#: 64-bit words of the parity bits that rule out pairs before full sets are made.  Edited copies of one line
#: often have a little less than ``PERCENT`` % in common with each other; with fewer bits most such pairs pass.
FINE_WORDS = 2 * PARITY_WORDS
#: Bits of a shingle's code in a set; the others number the lines of a slice, of which none is empty.
SET_BITS = 46

#: Bytes of lines hashed at a time, which fit a processor's cache.
SLICE_BYTES = 1 << 17

#: Tokens whose lines are looked up at a time: 16 bytes for each line.
RANGE_POSTINGS = 1_000_000

#: Ids of lines that a join may send to every task.
BROADCAST_IDS = 2_000_000


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's characters (A-Z lower-cased) as numbers made of their UTF-8 bytes, and their offsets."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(starts, append=len(data))
    out = LOWER[data[starts]].astype(np.uint64)
    for i in range(1, 4):
        wide = np.flatnonzero(width > i)
        out[wide] |= data[starts[wide] + i].astype(np.uint64) << np.uint64(8 * i)
    return out, np.searchsorted(starts, offsets)


def shingle_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's runs of ``SHINGLE`` characters, and their offsets; a shorter line is one run."""
    found, ends = characters(data, offsets)
    return shingle_hashes(mix(found), ends, SHINGLE)


def run_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's runs of ``RUN`` bytes (A-Z lower-cased), and their offsets; a shorter line has none."""
    counts = np.maximum(np.diff(offsets) - (RUN - 1), 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    eight = np.ndarray(len(data) + RUN - 8, "<u8", np.concatenate([LOWER[data], np.zeros(RUN, np.uint8)]), 0, (1,))
    first, last = mix(np.arange(1, 3, dtype=np.uint64)) | np.uint64(1)
    codes = eight[: len(data)] * first + eight[RUN - 8 :] * last
    return codes[np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)], ends


def has_few_shingles(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a line has few different shingles, at all or for its length, told by its runs of four bytes.

    Each run marks one of as many places as the line has bytes.  Different runs may share a place, so the
    marks are at most as many as the runs: no line of up to ``FEW_SHINGLES`` is missed.
    """
    sizes = np.diff(offsets)
    four = np.ndarray(len(data), "<u4", np.concatenate([LOWER[data], np.zeros(4, np.uint8)]), 0, (1,))
    spread = (four * np.uint32(0x9E3779B1)).astype(np.uint64) * np.repeat(sizes.astype(np.uint64), sizes)
    marks = np.zeros(len(data), bool)
    marks[(spread >> np.uint64(32)).astype(np.int64) + np.repeat(offsets[:-1], sizes)] = True
    marked, characters = (np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int32)])[offsets]) for x in (marks, (data & 0xC0) != 0x80))
    return (marked * characters <= FEW_SHINGLES * sizes) | (5 * marked <= 2 * sizes)


def band_tokens(codes: np.ndarray, ends: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One row of ``bands`` numbers for each line; lines share one if all its ``rows`` coordinates agree."""
    full = np.flatnonzero(np.diff(ends))
    out = np.zeros((len(ends) - 1, bands), np.uint64)
    if len(full):
        hashes = (mix(codes) >> np.uint64(32)).astype(np.uint32)
        factors = (mix(np.arange(500, 500 + bands * rows, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        spread, starts = np.empty_like(hashes), ends[full]
        lows = np.empty((bands, rows, len(full)), np.uint32)
        for low, factor in zip(lows.reshape(bands * rows, -1), factors):
            np.minimum.reduceat(np.multiply(hashes, factor, out=spread), starts, out=low)
        band = np.zeros((bands, len(full)), np.uint64)
        for row in range(rows):
            band = mix(band * np.uint64(31) + lows[:, row] + np.arange(row + 1, bands * rows + 1, rows, dtype=np.uint64)[:, None])
        out[full] = band.T
    return out


def _posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node`` and ``token`` for each band of the lines; a line that a batch repeats is posted once."""
    def posted(nodes: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        columns = [np.repeat(nodes, tokens.shape[1]), tokens.view(np.int64).ravel()]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "token"])

    for batch in batches:
        nodes, first = np.unique(batch.column("node").to_numpy(zero_copy_only=False), return_index=True)
        lines = batch.column("line").take(pa.array(first))
        few = []
        for row, end, data, offsets in text_slices(lines, SLICE_BYTES):
            codes, ends = run_codes(data, offsets)
            long = np.diff(ends) > 0
            yield posted(nodes[row:end][long], band_tokens(codes, ends, RUN_BANDS, RUN_ROWS)[long])
            few.append(row + np.flatnonzero(has_few_shingles(data, offsets)))
        few = np.concatenate(few) if few else first[:0]
        for row, end, data, offsets in text_slices(lines.take(pa.array(few)), SLICE_BYTES):
            yield posted(nodes[few[row:end]], band_tokens(*shingle_codes(data, offsets)))


def _shared(postings: np.ndarray) -> np.ndarray:
    """The postings of tokens that several different lines have."""
    order = np.argsort(np.ascontiguousarray(postings[:, 0]))
    tokens = postings[order, 0]
    again = np.zeros(len(order) + 1, bool)
    again[1:-1] = tokens[1:] == tokens[:-1]
    postings = postings[order[again[1:] | again[:-1]]]
    starts = np.flatnonzero(np.diff(postings[:, 0], prepend=~postings[:1, 0]))
    if not len(starts):
        return postings
    several = np.minimum.reduceat(postings[:, 1], starts) != np.maximum.reduceat(postings[:, 1], starts)
    return postings[np.repeat(several, np.diff(starts, append=len(postings)))]


def _two_of_each(postings: np.ndarray) -> np.ndarray:
    """The postings of each token's least and greatest line."""
    postings = postings[np.lexsort((postings[:, 1], postings[:, 0]))]
    first = np.append(True, postings[1:, 0] != postings[:-1, 0])
    return postings[first | np.append(first[1:], True)]


def shared_tokens(lines: DataFrame, n_lines: int) -> DataFrame:
    """``node`` and ``token`` of each band that several different ``lines`` have; a pair may come repeatedly.

    Few of all bands are shared.  So they are shuffled in blocks, each with some lines' tokens of one range,
    and only shared ones become rows.  A range has about ``RANGE_POSTINGS`` tokens, however many lines there are;
    of a token that very many lines have, two lines are remembered while the others pass.
    """
    ranges = n_lines * RUN_BANDS // RANGE_POSTINGS + 1

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(_posted(iter([batch])))
            if not made:
                continue
            tokens, nodes = (np.concatenate([m.column(c).to_numpy() for m in made]).view(np.uint64) for c in ("token", "node"))
            part = ((tokens >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part.astype(np.uint16) if ranges <= 1 << 16 else part, kind="stable")
            parts, counts = np.unique(part, return_counts=True)
            data = np.stack([tokens[order], nodes[order]], axis=1).tobytes()
            ends = np.append(0, np.cumsum(counts) * 16).astype(np.int32)
            blocks = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([pa.array(parts), blocks], names=["part", "block"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def found() -> pa.RecordBatch:
            shared = _shared(np.concatenate(waiting)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(shared[:, i]) for i in (1, 0)], names=["node", "token"])

        for batch in batches:
            for data in batch.column("block"):
                waiting.append(np.frombuffer(data.as_buffer(), np.uint64).reshape(-1, 2))
                size += len(waiting[-1])
                if size > 4 * RANGE_POSTINGS:
                    yield found()
                    waiting = [_two_of_each(np.concatenate(waiting))]
                    size = len(waiting[0])
        yield found()

    return lines.mapInArrow(block, "part int, block binary").groupBy("part").applyInArrow(share, "node long, token long")


def distinct_codes(codes: np.ndarray, ends: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct codes of each line, and their offsets.

    Of a code the first ``bits`` bits are kept, below the number of its line in the slice: so all lines are sorted at once.
    """
    line = np.repeat(np.arange(len(ends) - 1, dtype=np.uint64), np.diff(ends))
    codes = np.sort((line << np.uint64(bits)) | (codes >> np.uint64(64 - bits)))
    codes = codes[np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)]]
    return codes, np.searchsorted(codes, np.arange(len(ends), dtype=np.uint64) << np.uint64(bits))


def _parities(codes: np.ndarray, n_lines: int) -> np.ndarray:
    """One row of ``FINE_WORDS`` numbers for each line: each of its distinct codes of ``SET_BITS`` bits flips one of their bits."""
    out = np.zeros(n_lines * FINE_WORDS, np.uint64)
    word = (codes >> np.uint64(SET_BITS - FINE_WORDS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (codes & np.uint64(63)), first)
    return out.reshape(n_lines, FINE_WORDS)


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, rows.view(np.int64).ravel())


def _sizes(codes: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    codes, ends = distinct_codes(codes, ends, SET_BITS)
    fine = _parities(codes, len(ends) - 1)
    return [pa.array(np.diff(ends)), _lists(np.bitwise_xor(fine[:, :PARITY_WORDS], fine[:, PARITY_WORDS:])), _lists(fine)]


def _runs(codes: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    codes, ends = distinct_codes(codes, ends, 32)
    return [pa.ListArray.from_arrays(ends.astype(np.int32), codes.astype(np.uint32).view(np.int32))]


def _of_lines(lines: DataFrame, make: Callable[[np.ndarray, np.ndarray], list[pa.Array]], schema: str) -> DataFrame:
    """``node`` and the columns that ``make`` builds from the shingles of ``line``."""
    names = ["node", *(column.split()[0] for column in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("line"), SLICE_BYTES):
                made = make(*shingle_codes(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(row, end - row), *made], names=names)

    return lines.mapInArrow(run, f"node long, {schema}")


def fuzzy_line_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each line with ``doc_id``, ``line_no`` (from 0), ``component_id`` and whether it is ``kept``.

    Lines are near-equal if their sets of ``SHINGLE``-character shingles, in
    lower case (A-Z), have at least ``PERCENT`` % of their union in common.  A component is all
    lines that such links connect; its first line (by document, then number) is
    kept.  Blank lines separate paragraphs: they have no component and are kept.
    A NULL text has no lines; an empty one has a blank line.  Rows that repeat an
    id count as one document with equal line numbers; lines of rows without id
    come last.  Other columns are ignored.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("line_no", "line"))
    node = F.when(F.trim("line") != "", F.xxhash64("line"))
    places = stored(lines.select("doc_id", "line_no", node.alias("node")), "lines")
    lines = lines.select(node.alias("node"), "line").where("node is not null")
    same = Window.partitionBy("token")
    tokens = shared_tokens(lines, places.count()).repartition("token").distinct().select(
        "node", "token", F.count(F.lit(1)).over(same).alias("n"), F.min("node").over(same).alias("a"), F.max("node").over(same).alias("b"))
    tokens = stored(tokens, "shared_tokens")
    # Most shared tokens have two lines only: these pairs are compared as they are.
    couples = tokens.where("n = 2 and node = a").select("a", "b")
    weight = F.sum(F.log("n")).over(Window.partitionBy("node"))
    posted = stored(tokens.where("n > 2").select("node", "token", weight.alias("weight")), "posted_lines")
    # Of the texts, only those of lines that share a token are shuffled.
    nodes = broadcast_up_to(BROADCAST_IDS, stored(tokens.select("node").distinct(), "posted_nodes"))
    different = stored(lines.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("line").alias("line")), "different_lines")
    sets = stored(_of_lines(different, _sizes, "size long, parities array<long>, fine array<long>"), "line_sizes")

    def confirm(pairs: DataFrame) -> DataFrame:
        """The links among ``pairs``: full sets are made only of lines whose sizes and parities allow a link."""
        x, y = (sets.select(F.col("node").alias(node), F.struct("size", F.col("fine").alias("parities")).alias(f"{node}_set")) for node in "ab")
        pairs = stored(pairs, "line_candidates")
        pairs = stored(pairs.join(x, "a").join(y, "b").where(
            may_reach(F.col("a_set"), F.col("b_set"), PERCENT, FINE_WORDS)).select("a", "b"), "line_pairs")
        nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "line_nodes")
        runs = stored(_of_lines(different.join(broadcast_up_to(BROADCAST_IDS, nodes), "node", "left_semi"), _runs, "runs array<int>"), "line_runs")
        x, y = (runs.select(F.col("node").alias(node), F.col("runs").alias(f"runs_{node}")) for node in "ab")
        both = F.size(F.array_intersect("runs_a", "runs_b"))
        return pairs.join(x, "a").join(y, "b").where(
            (100 + PERCENT) * both >= PERCENT * (F.size("runs_a") + F.size("runs_b"))).select("a", "b")

    parts = posted_components(posted, confirm, sets, PERCENT, couples)
    parts = broadcast_up_to(BROADCAST_IDS, stored(parts, "line_components"))
    placed = places.join(parts, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "line_no")
    first = placed.where("component_id is not null").groupBy("component_id").agg(F.min(order).alias("first"))
    joined = placed.join(first, "component_id", "left")
    return joined.select("doc_id", "line_no", "component_id", F.coalesce(order == F.col("first"), F.lit(True)).alias("kept"))
