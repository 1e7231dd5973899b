"""Words and word shingles of text columns as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: ASCII characters other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it.

    The optimizer may copy an expression to each place that names it, also into
    lambda functions, where it would run again for every element.
    """
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """The words of a text, lower-cased (A-Z); none for NULL."""
    return F.coalesce(F.array_remove(F.split(lower_ascii(text), SEPARATORS), ""), F.array().cast("array<string>"))


def shingles(items: Column, k: int) -> Column:
    """Hashes of every ``k`` consecutive items; of the whole sequence if it is shorter, of nothing if it is empty."""
    return let(items, lambda w: F.when(F.size(w) == 0, F.array().cast("array<long>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(w) - k)),
        lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(k)]))))
