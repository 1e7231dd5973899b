"""Fill-in-the-middle texts: places against brute force, and exact round trips."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from minelab.llm import middle

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(st.sampled_from("aZz@[`{é漢😀 \n\0<P>") | st.characters(exclude_categories=["Cs"]), max_size=30), min_size=1, max_size=6))
def test_marks_equal_a_loop_over_characters(texts):
    raw = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    units, characters = middle.mark_bytes(np.frombuffer(b"".join(raw), np.uint8), offsets)
    ends, at = [], 0
    for text in texts:
        for unit in UNIT.findall(text):
            at += len(unit.encode())
            ends.append(at)
    assert units.select(np.arange(1, len(ends) + 1)).tolist() == ends
    assert units.rank(offsets).tolist() == [sum(e <= o for e in ends) for o in offsets]
    assert characters.rank(offsets).tolist() == np.cumsum([0, *map(len, texts)]).tolist()


def test_round_trip_and_shares(spark):
    texts = ["", None, "one", "a <S> mark", "<P>", "é漢😀 x", " \n\t", "word " * 50000, "It's 3 o'clock.\n" * 3]
    rows = [(i, texts[i % len(texts)] if i < 90 else f"Some words, number {i}: ä ß!", "x", 1) for i in range(3000)] + [(None, "no id", "x", 1), (5, "again", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, draw0 int")
    moved = middle.move_middles(docs).withColumn("back", middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((r.doc_id or -1, r.back) for r in moved) == sorted((i or -1, t or "") for i, t, *_ in rows)
    for r in moved:
        assert r.n == len(UNIT.findall(r.back))
        if r.form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (r.back, None, None)
        else:
            cuts = [r.back[: r.prefix_chars], r.back[r.prefix_chars : r.prefix_chars + r.middle_chars], r.back[r.prefix_chars + r.middle_chars :]]
            assert [unit for cut in cuts for unit in UNIT.findall(cut)] == UNIT.findall(r.back)
            first, second, third = cuts
            assert r.output == (f"<S>{third}<P>{first}<M>{second}" if r.form == "spm" else f"<P>{first}<S>{third}<M>{second}")
    forms = [r.form for r in moved if r.doc_id is not None and r.doc_id >= 90]
    assert abs(forms.count("plain") / len(forms) - 0.1) < 0.03
    assert abs(forms.count("spm") / len(forms) - 0.18) < 0.03
    assert middle.move_middles(docs.limit(0)).count() == 0


def test_reruns_agree_and_seeds_differ(spark):
    docs = spark.createDataFrame([(i, f"some words, number {i}") for i in range(200)], "doc_id long, text string")
    first, again, other = (sorted(map(tuple, middle.move_middles(d, seed=s).collect())) for d, s in ((docs, 1), (docs.repartition(5), 1), (docs, 2)))
    assert first == again != other
