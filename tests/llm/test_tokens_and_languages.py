"""Token counts and ids of odd characters as the library gives them, and columns named like the operators' own."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from minelab.llm import token_counts, token_files
from minelab.llm.chunks import CHUNKS, ChunkMemory, read_tokenizer
from minelab.llm.language import fit_language_model, identify_languages

#: Letters whose lower case has a combining mark, white space of all kinds, marks, digits, other scripts.
ODD = "İıſßŉǰΐςΣ\x1c\x1d\x1f\x85\xa0 　​̇́.,;:!?'s'()-\"01½²ÅééZaB ẞª漢한😀\n\t\r  "


def test_odd_characters_are_tokenised_like_the_library():
    rng = random.Random(8)
    texts = ["BEYOĞLU BELEDİYESİ, İSTANBUL VALİLİĞİ.", "x),\x1c y", "Word\nNext word", "<|endoftext|>, a", ""]
    texts += ["".join(rng.choice(ODD) for _ in range(rng.randrange(1, 14))) for _ in range(20000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
        want = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
        if name.startswith("word"):
            memory = token_counts._memory(definition)
            assert [sum(map(memory.__getitem__, CHUNKS.findall(t))) for t in texts] == list(map(len, want))
        assert [np.frombuffer(token_files.encode_text(definition, t), "<u4").tolist() for t in texts] == want
        together = token_files.encode_texts(definition, pa.array([None, *texts, ""]))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in together] == [[], *want, []]


def test_repeated_chunks_are_looked_up_once(monkeypatch):
    asked = []

    class Memory:
        def __getitem__(self, chunk):
            asked.append(chunk)
            return chunk.encode()

    monkeypatch.setattr(token_files, "_memory", lambda definition: Memory())
    texts = ["one two  two\n", " two one two", "é two\u00a0 two"] * 50
    assert list(token_files.encode_texts("", pa.array(texts))) == [t.encode() for t in texts]
    assert sorted(asked) == sorted(["one", " two", "  two", "\n", " one", "é", " two\u00a0 two"])


def test_language_columns_with_clashing_names(spark):
    # Invented texts; the columns have names that the operator uses or once used.
    rows = [(i, ["the cat sat on the mat again", "der Hund lief durch den Wald"][i % 2], ["en", "de"][i % 2], "x", 1.5, "y") for i in range(40)]
    rows += [(100, None, None, "x", 1.5, "y"), (101, "12 !", "en", "x", 1.5, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _letters string, score double, found string")
    found = identify_languages(docs, fit_language_model(docs))
    assert found.columns == ["doc_id", "text", "lang", "_letters", "found", "lang_pred", "score", "lang_rejected"]
    for r in found.collect():
        assert (r.lang_pred, r.lang_rejected) == ((r.lang, False) if r.doc_id < 100 else ("und", True))
        assert (r["_letters"], r.found) == ("x", "y")


def test_a_million_chunks_are_made_once():
    made = []
    memory = ChunkMemory(lambda chunk: made.append(chunk) or 1)
    for _ in range(2):
        assert sum(memory[f" {i}"] for i in range(1_000_000)) == 1_000_000
    assert len(made) == 1_000_000


def test_encoding_remembers_a_bounded_number_of_chunks():
    """A worker keeps its memory while other jobs run, so half a million different words must not fill it."""
    token_files._memory.cache_clear()
    memory = token_files._memory(read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"))
    memory.make = str.encode
    try:
        assert all(memory[f" {i}"] == b" %d" % i for i in range(500_000))
        assert len(memory) <= 300_000
    finally:
        token_files._memory.cache_clear()
