"""Mergeable document fingerprints: all shingle hashes below a fixed part of their range.

The sketch grows with the text, so a short text can be looked for in a very long
one, and the sketch of a union of texts is the union of their sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minelab.llm.words import let, lower_ascii, shingles

SHINGLE_WORDS = 5
#: One of so many shingle hashes is kept.
SCALE = 4
_LIMIT = -(2**63) + 2**64 // SCALE


def _thinned(hashes: Column) -> Column:
    """The hashes below the limit or, if there are none, the smallest one."""
    return let(F.filter(hashes, lambda h: h < F.lit(_LIMIT)), lambda low: F.when(
        (F.size(low) == 0) & (F.size(hashes) > 0), F.array(F.array_min(hashes))).otherwise(F.array_sort(F.array_distinct(low))))


def sketch(text: Column) -> Column:
    """The sorted distinct hashes below the limit, of the lower-cased (A-Z) text's word shingles.

    A text of fewer words is one shingle.  If no hash is below the limit, the
    smallest is kept, so only a text without words has an empty sketch.
    """
    tokens = F.array_remove(F.split(lower_ascii(text), r"[\x20\x09-\x0D]+"), "")
    return let(shingles(tokens, SHINGLE_WORDS), _thinned)


def likeness(a: Column, b: Column) -> Column:
    """Estimated common part of the union of two texts' shingles (0 to 1); 1 for two empty sketches."""
    return let(F.size(F.array_intersect(a, b)), lambda both: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        both / (F.size(a) + F.size(b) - both)))


def containment(a: Column, b: Column) -> Column:
    """Estimated part of ``a``'s shingles that ``b`` has, for texts of any two lengths; 1 for an empty ``a``.

    NULL if ``a`` is so short that it has no hash below the limit and ``b`` lacks the one kept
    instead: a longer text drops that hash even if it holds all of ``a``.
    """
    both = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) == 0, 1.0).when((both > 0) | (F.array_min(a) < F.lit(_LIMIT)), both / F.size(a))


def merge(a: Column, b: Column) -> Column:
    """The sketch of both texts' shingles together."""
    return let(F.array_union(a, b), _thinned)


def as_text(hashes: Column) -> Column:
    """A sketch as hexadecimal numbers, comma-joined."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ",")


def with_next(docs: DataFrame, id_col: str, derived: dict[str, Column]) -> DataFrame:
    """``docs`` and ``derived`` columns with ``next``: the same of the row with the next smaller id (after the last: the first).

    Ids are cut into ranges of about equal size at actual ids.  The row at each cut
    also goes, as a guest, to the range that needs it as its follower; so one
    shuffle is enough, and no task gets more than a range.  Ids must be unique and
    not NULL.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.max(id_col), F.percentile_approx(id_col, [i / n for i in range(1, n)] or [0.5], 100 * n)).first()
    if found[0] is None:
        return docs.withColumns(derived).withColumn("next", F.struct("*"))
    # Range i holds the ids above cut i - 1, up to cut i.
    cuts = sorted({*found[1], found[0]})
    width = max(1, round(len(cuts) ** 0.5))
    groups = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    below = F.size(F.filter(F.array(*[F.lit(g[-1]) for g in groups]), lambda c: c < F.col(id_col)))
    group = F.array(*[F.array(*map(F.lit, g)) for g in groups])[below]
    place = below * width + F.size(F.filter(group, lambda c: c < F.col(id_col)))
    last = len(cuts) - 1
    at_cut = F.array_contains(group, F.col(id_col))
    follower = F.when(place == last, 0).otherwise(place + 1)
    dealt = docs.withColumn("_range", F.explode(F.when(at_cut, F.array(place, -follower - 1)).otherwise(F.array(place))))
    dealt = dealt.withColumn("_guest", F.col("_range") < 0).withColumn(
        "_range", F.when(F.col("_guest"), -F.col("_range") - 1).otherwise(F.col("_range"))).repartition(n, "_range").withColumns(derived)
    order = Window.partitionBy("_range").orderBy(F.col("_guest"), F.col(id_col).desc())
    return dealt.withColumn("next", F.lead(F.struct(*docs.columns, *derived)).over(order)).where(~F.col("_guest")).drop("_range", "_guest")
