"""Tokenising texts chunk by chunk, with a memory of chunks already seen.

A chunk is a run of white space and the run of other characters after it.  Both
kinds of tokenizer used here split a text before they merge bytes, and always
split between a character that is not white space and white space after it.  So
the tokens of a text are the tokens of its chunks, one after another.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from minelab.llm.shingles import SPACE

#: Python takes the control characters 1C to 1F for white space, the tokenizers do not.
CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

#: About 200 MB of chunks for each Python worker; merging a chunk anew costs far more than looking it up.
MEMORY_ENTRIES = 1_200_000

_MARKS = ".,;:!?"
#: Letters up to here have kept their Unicode class in all versions.
LAST_LATIN = "ɏ"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read where the job starts; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def tokenizer_of(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, built once in each Python worker."""
    return Tokenizer.from_str(definition)


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is white space outside ASCII, told by its UTF-8 bytes."""
    third, second, first = (data[at - i].astype(np.int32) for i in (3, 2, 1))
    three = (third << 16) | (second << 8) | first
    general = (three >= 0xE28080) & (three <= 0xE2808A)
    return general | np.isin(three, [0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]) | (
        (second == 0xC2) & ((first == 0x85) | (first == 0xA0)))


def cut_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The chunks of some texts, one after another, and the number of chunks before each text.

    ``data`` are the UTF-8 bytes of the texts, at least one, and ``offsets`` where each begins.  Only ASCII white
    space begins a chunk here, so words with other white space between them stay together.
    """
    white = SPACE[data]
    begins = white.copy()
    begins[1:] &= ~white[:-1]
    at = np.flatnonzero(begins)
    at = at[data[at - 1] >= 0x80]
    begins[at[_after_wide_space(data, at)]] = False
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    places = pa.py_buffer(np.append(starts, len(data)))
    return pa.LargeStringArray.from_buffers(len(starts), places, pa.py_buffer(data)), np.searchsorted(starts, offsets)


class ChunkMemory(dict):
    """What ``make`` returns for a chunk; results are added up over the parts of a chunk.

    Punctuation after a letter is a token of its own and is looked up apart, unless the
    letter's lower case ends in a combining mark, which belongs with the punctuation.
    Once full, the memory keeps what it has and makes the rest anew each time.
    """

    def __init__(self, make: Callable[[str], Any], entries: int = MEMORY_ENTRIES):
        super().__init__()
        self.make = make
        self.room = entries

    def __missing__(self, chunk: str) -> Any:
        word = chunk.rstrip(_MARKS)
        if len(word) < len(chunk) and word and word[-1].isalpha() and word[-1] <= LAST_LATIN and len(word[-1].lower()) == 1:
            value = self[word] + self[chunk[len(word):]]
        else:
            value = self.make(chunk)
        if len(self) < self.room:
            self[chunk] = value
        return value
