"""SimHash fingerprints and the trie join against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from minelab.llm import simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_labels(numbers):
    """The smallest place that links of at most two bits reach from each place."""
    labels = list(range(len(numbers)))
    changed = True
    while changed:
        changed = False
        for i, number in enumerate(numbers):
            least = min(labels[j] for j in np.flatnonzero(np.bitwise_count(numbers ^ number) <= 2))
            if least < labels[i]:
                labels[i], changed = least, True
    return labels


def families(seed, centres, size, bits=64):
    """Distinct numbers in clouds of few changed bits around some centres."""
    rng = np.random.default_rng(seed)
    middle = rng.integers(0, 2**64, centres, dtype=np.uint64)
    out = []
    for _ in range(size):
        number = int(middle[rng.integers(centres)])
        for bit in rng.integers(0, bits, rng.integers(0, 7)):
            number ^= 1 << int(bit)
        out.append(number)
    return np.unique(np.array(out, np.uint64))


@pytest.mark.parametrize("frontier", [1 << 20, 7])
def test_walk_finds_all_links_within_subtries(frontier, monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", frontier)
    numbers = families(1, 6, 400, bits=43)
    first = numbers >> np.uint64(43)
    starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    want = []
    for a, b in zip(starts, [*starts[1:], len(numbers)]):
        want += [a + label for label in brute_labels(numbers[a:b])]
    assert simhash.join_subtries(numbers, starts, 43).tolist() == want


@pytest.mark.parametrize("subtrie", [simhash.SUBTRIE, 40])
def test_components_of_fingerprints(spark, subtrie, monkeypatch):
    """Also where subtries are so large that they are dealt out again."""
    monkeypatch.setattr(simhash, "SUBTRIE", subtrie)
    numbers = families(2, 12, 900)
    rows = [(i, int(n)) for i, n in enumerate(numbers.view(np.int64))]
    found = simhash.linked_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long")).collect()
    parts = {r.node: r.component for r in found}
    assert [parts.get(i, i) for i in range(len(numbers))] == brute_labels(numbers)


def test_documents_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [(7, base), (3, base.upper()), (9, base + " more"), (5, None), (4, ""), (6, " \t\n"), (None, base), (None, "alone without id"),
             (11, "é ÀB"), (11, "é ÀB"), (12, "one two"), (13, "x y z " * 20000)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, node long, fingerprint string")
    got = sorted((r.doc_id or -1, r.fingerprint, -1 if r.component_id is None else r.component_id) for r in simhash.simhash_duplicates(docs).collect())
    numbers = [brute_fingerprint(t) for _, t in texts]
    labels = brute_labels(np.array(numbers, np.uint64))
    want = []
    for (i, _), number, label in zip(texts, numbers, labels):
        ids = [j for (j, _), other in zip(texts, labels) if other == label and j is not None]
        want.append((i or -1, f"{number:016x}", min(ids, default=-1)))
    assert got == sorted(want)
    assert simhash.simhash_duplicates(docs.limit(0)).count() == 0
