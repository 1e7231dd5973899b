"""Near-duplicate documents by SimHash fingerprints, joined by walking a binary trie of them.

Documents with equal fingerprints form a class at once; only distinct fingerprints
are compared.  Sorted 64-bit numbers are a binary trie: a node is the range of
numbers that begin with the same bits.  The trie is joined with itself by going
down pairs of nodes together.  Each pair carries the number of bits in which its
two nodes differ so far and is dropped once that exceeds ``MAX_BITS``.

To spread the work, the top of the trie is not walked but dealt out: if two numbers
differ in at most two bits, one third of their bits agrees.  Each number is
therefore posted three times, with another third turned to the front, and the
numbers that begin with the same third are one subtrie, joined in one task.
Subtries with too many numbers are dealt out again by the thirds of what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from minelab.llm.components import connected_components
from minelab.llm.shingles import LOWER, text_slices
from minelab.llm.stored import broadcast_up_to, stored

SHINGLE_WORDS, SEED = 3, 42
MAX_BITS = 2

#: A subtrie of more numbers is dealt out again; about so many numbers go to a task at a time.
SUBTRIE, GROUP = 32_768, 65_536
#: What a join may send to every task: names of subtries.
BROADCAST_TRIES = 1_000_000
#: Pairs of nodes that one step of the walk handles at a time.
FRONTIER = 1 << 20


def _hashes(text: bytes) -> np.ndarray:
    """XXH64 of all runs of ``SHINGLE_WORDS`` words, joined by single spaces; of the whole sequence if it is shorter."""
    words = text.split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[SHINGLE_WORDS - 1:].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)], np.uint64)


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text in lower case; 0 for a text without words."""
    return _majority(_hashes(text))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed number) of rows with ``doc_id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                # bytes.split() splits at the ASCII white space characters.
                raw = LOWER[data].tobytes()
                found = [fingerprint(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(np.array(found, np.uint64).view(np.int64))],
                    names=["doc_id", "fingerprint"])

    return docs.mapInArrow(run, "doc_id long, fingerprint long")


def _unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the places ``a[i]`` and ``b[i]``, and all that shared a label with them, the smaller of their labels."""
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shorter := labels[labels], labels):
            labels[:] = shorter


def join_subtries(numbers: np.ndarray, starts: np.ndarray, bits: int, budget: int = MAX_BITS) -> np.ndarray:
    """A label for each number, equal for numbers that links connect.

    A link joins two numbers of a subtrie that differ in at most ``budget`` of their last
    ``bits`` bits.  Subtries follow one another from ``starts`` on, each sorted and
    without repeats; their numbers agree in all earlier bits.
    """
    labels = np.arange(len(numbers))
    # How many numbers before each place have the bit set: where a node's upper half begins.
    ones = np.zeros((bits, len(numbers) + 1), np.int32)
    for bit in range(bits):
        np.cumsum((numbers >> np.uint64(bit)) & np.uint64(1), out=ones[bit, 1:])

    def halves(low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        return high - (ones[bit][high] - ones[bit][low])

    # Nodes paired with themselves: from each come its halves, and the pair of both, which differ in one bit.
    low, high = starts, np.append(starts[1:], len(numbers))
    waiting = []
    for bit in range(bits - 1, -1, -1):
        some = high - low > 1
        low, high = low[some], high[some]
        middle = halves(low, high, bit)
        both = (low < middle) & (middle < high)
        if budget:
            waiting.append((bit, np.stack([low, middle, middle, high, np.ones_like(low)])[:, both]))
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])

    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(numbers[a] ^ numbers[b]) <= budget
        _unite(labels, a[near], b[near])
        a, a_end, b, b_end, differ = pairs[:, ~single]
        if not len(a):
            continue
        bit -= 1
        a_half, b_half = halves(a, a_end, bit), halves(b, b_end, bit)
        below = np.concatenate([
            np.stack(pair) for pair in (
                (a, a_half, b, b_half, differ), (a_half, a_end, b_half, b_end, differ),
                (a, a_half, b_half, b_end, differ + 1), (a_half, a_end, b, b_half, differ + 1))], axis=1)
        waiting.append((bit, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]))
    return labels


def _turned(code: Column, bits: int, by: int) -> Column:
    """``code`` with its last ``bits`` bits rotated left by ``by``."""
    if not by:
        return code
    mask = (1 << bits) - 1
    rest = code.bitwiseAND(F.lit(mask if bits < 64 else -1))
    moved = F.shiftleft(rest, by).bitwiseOR(F.shiftrightunsigned(rest, bits - by)).bitwiseAND(F.lit(mask if bits < 64 else -1))
    return moved if bits == 64 else code.bitwiseAND(F.lit(~mask)).bitwiseOR(moved)


def _dealt(rows: DataFrame, bits: int) -> DataFrame:
    """Each number once for every part of its last ``bits`` bits, with that part in front; ``trie`` names its subtrie."""
    step = bits // (MAX_BITS + 1)
    turns = F.explode(F.array(*[
        F.struct((F.col("turns") * (MAX_BITS + 1) + i).alias("turns"), _turned(F.col("code"), bits, i * step).alias("code"))
        for i in range(MAX_BITS + 1)])).alias("t")
    return rows.select("node", turns).select(
        "node", "t.turns", "t.code", F.shiftrightunsigned("t.code", bits - step).alias("trie"))


def _links(posted: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect the same nodes as all pairs within the subtries of ``posted``."""

    def run(table: pa.Table) -> pa.Table:
        turns, trie = (table.column(c).to_numpy() for c in ("turns", "trie"))
        numbers, nodes = table.column("code").to_numpy().view(np.uint64), table.column("node").to_numpy()
        order = np.lexsort((numbers, trie, turns))
        turns, trie, numbers, nodes = turns[order], trie[order], numbers[order], nodes[order]
        new = np.append(True, (turns[1:] != turns[:-1]) | (trie[1:] != trie[:-1]))
        labels = join_subtries(numbers, np.flatnonzero(new), bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": nodes[linked], "b": nodes[labels[linked]]})

    groups = max(1, -(-posted.count() // GROUP))
    return posted.groupBy(F.pmod(F.xxhash64("turns", "trie"), F.lit(groups)).alias("group")).applyInArrow(run, "a long, b long")


def linked_fingerprints(classes: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes that are linked; ``classes`` has ``node`` and its ``fingerprint``, both distinct.

    ``component`` is the smallest node that links reach.
    """
    posted, bits, links = classes.select("node", F.lit(1).cast("long").alias("turns"), F.col("fingerprint").alias("code")), 64, None
    while True:
        posted = stored(_dealt(posted, bits), "subtries")
        bits -= bits // (MAX_BITS + 1)
        large = stored(posted.groupBy("turns", "trie").count().where(F.col("count") > SUBTRIE).drop("count"), "large_subtries")
        large = broadcast_up_to(BROADCAST_TRIES, large)
        found = stored(_links(posted.join(large, ["turns", "trie"], "left_anti"), bits), "trie_links")
        links = found if links is None else links.union(found)
        if large.isEmpty():
            return connected_components(links)
        posted = posted.join(large, ["turns", "trie"], "left_semi").select("node", "turns", "code")


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``MAX_BITS`` bits;
    ``component_id`` is the smallest id that links reach, the document's own included.

    Texts are lower-cased (A-Z) and split at ASCII white space; repeated shingles
    count each time.  NULL, empty and blank texts have the fingerprint zero, which is
    linked like any other.  All rows stay: one without id gets the component of its
    fingerprint, NULL if no row of it has an id, and one that repeats an id gets that of
    its own text, where fingerprints with the same smallest id are one component.  Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(fingerprints(docs), "fingerprints")
    classes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint_classes")
    parts = linked_fingerprints(classes.where("node is not null"))
    component = classes.join(parts.distinct(), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return signed.join(component, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
