"""Fill-in-the-middle training texts: the middle of a document moved behind its end.

A text is cut at the ends of *units*, which are runs of the letters A-Z and single
other characters, so no word is split.  Units are found without a loop over
characters: the UTF-8 bytes of many texts are read as 64-bit words, arithmetic on
whole words marks the bytes that end a unit, and a running sum of marks for each
word leads from a unit's number to its word and then to its byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minelab.llm.shingles import text_slices

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)
_SEVEN, _EIGHT = np.uint64(7), np.uint64(8)


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Marks moved one byte back, so that each byte has its follower's."""
    out = marks >> _EIGHT
    out[:-1] |= marks[1:] << np.uint64(56)
    return out


class Marks:
    """The top bits of some bytes, with their number before every 64-bit word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marks stand before byte ``at``."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        inside = np.append(self.words, np.uint64(0))[word] & ((np.uint64(1) << (byte * _EIGHT)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def select(self, n: np.ndarray) -> np.ndarray:
        """The byte after mark number ``n`` (from 1)."""
        word = np.searchsorted(self.before, n) - 1
        wanted = (n - self.before[word]).astype(np.uint64)
        # Byte j of the product counts the word's marks up to byte j; bytes with too few come before the one wanted.
        counts = (self.words[word] >> _SEVEN) * _ONES
        earlier = (wanted * _ONES + _TOPS - _ONES - counts) & _TOPS
        return word * 8 + np.bitwise_count(earlier) + 1


def mark_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """The last bytes of all units, and of all characters, in UTF-8 texts that follow one another."""
    padded = np.zeros((len(data) + 15) // 8 * 8, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    inner = words & ~(words << np.uint64(1)) & _TOPS
    folded = (words | np.uint64(0x2020202020202020)) & ~_TOPS
    letters = (folded + np.uint64(0x1F) * _ONES) & ~(folded + np.uint64(0x05) * _ONES) & ~words & _TOPS
    characters = ~_next_byte(inner) & _TOPS
    units = characters & ~(letters & _next_byte(letters))
    texts = offsets[1:][np.diff(offsets) > 0]
    for marks in (units, characters):
        marks.view(np.uint8)[texts - 1] |= 0x80  # a text's last byte ends both, whatever the next text begins with
        marks.view(np.uint8)[len(data):] = 0
    return Marks(units), Marks(characters)


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers of 32 bits that depend on the row's id and the seed alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def move_middles(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, number ``n`` of units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` % of the texts are cut at two places drawn from the row's id, so
    reruns agree.  Their ``form`` is ``psm`` (prefix, suffix, middle, each behind its
    mark) or, for ``suffix_first_percent`` % of them, ``spm`` (suffix, prefix, middle).
    The others are ``plain``: the text as it was, with NULL lengths.

    NULL counts as empty; empty texts and those that contain a mark stay plain, so
    every output can be turned back (see :func:`restored`).  Rows keep their ids,
    NULL and repeated ones too; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       *_draws(id_col, seed))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = marks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(row, end - row)
                draws = [part.column(f"draw{i}").to_numpy() for i in range(4)]
                units, characters = mark_bytes(data, offsets)
                first = units.rank(offsets[:-1])
                n = units.rank(offsets[1:]) - first
                places = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
                cuts = np.where(places > 0, units.select(np.maximum(first + places, 1)) if len(data) else 0, offsets[:-1])
                lengths = np.diff(characters.rank(np.stack([offsets[:-1], *cuts])), axis=0)
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                plain = (draws[2] % 100 >= percent) | np.array([not t or any(x in t for x in marks) for t in texts])
                swapped = draws[3] % 100 < suffix_first_percent
                out = []
                for text, begin, one, two, as_is, turned in zip(texts, offsets, *cuts, plain, swapped):
                    one, two = one - begin, two - begin
                    if as_is:
                        out.append(text)
                    elif turned:
                        out.append(b"".join((s, text[two:], p, text[:one], m, text[one:two])))
                    else:
                        out.append(b"".join((p, text[:one], s, text[two:], m, text[one:two])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(np.where(plain, "plain", np.where(swapped, "spm", "psm"))),
                     *(pa.array(x, pa.int64(), mask=plain) for x in lengths), pa.array(out, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output of :func:`move_middles` and its form."""
    pieces = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return F.when(form == "plain", output).when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2])).otherwise(
        F.concat(pieces[2], pieces[3], pieces[1]))
