"""License notices in documents: known phrases, and text blocks that contain most words of a notice.

The second is an exact set-similarity join of text blocks with notice templates.
Only words of templates can add to a block's containment, so all filters work on
these: a document, then a block, needs enough of them (length filter); it must hold
one of a template's rarest words, since otherwise too many are missing (prefix
filter, words in the order of their frequency in the whole corpus); and the words
from the first common one on must suffice (positional filter).
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minelab.llm.stored import stored
from minelab.llm.words import let, words

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as they stand in documents, and their labels.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("reserved", "Copyright. All rights reserved"),
    # What file headers and license files say in full.
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
               "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            "disclaimer in the documentation and/or other materials provided with the distribution"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("mpl", "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]

#: Part of a template's distinct words that a block must contain.
CONTAINMENT = 0.9

#: Sentences end so, or at a blank line; a notice may be wrapped over several lines.  A block
#: is as many consecutive sentences as the notice has that it is compared with.
_SENTENCE_END = r"\n\s*\n|(?<=[.!?;])\s"


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text.lower())


def _starts(tokens: Column, phrase: str) -> Column:
    """Places (from 0) where the words of ``phrase`` stand in a row."""
    first, *others = phrase.split()

    def here(i: Column) -> Column:
        match = F.get(tokens, i) == first
        for j, word in enumerate(others, 1):
            match = match & F.coalesce(F.get(tokens, i + j) == word, F.lit(False))
        return match

    return F.filter(F.sequence(F.lit(0), F.greatest(F.size(tokens) - 1, F.lit(0))), here)


def _places(tokens: Column, phrase: str, label: str) -> Column:
    """An array of ``(start, label)``; the places are only looked for if all words of the phrase occur."""
    kind = "array<struct<start:bigint,label:string>>"
    found = F.transform(_starts(tokens, phrase), lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
    present = F.lit(True)
    for word in phrase.split():
        present = present & F.array_contains(tokens, word)
    return F.when(present, found.cast(kind)).otherwise(F.array().cast(kind))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                  containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, phrase places, ``labels`` and ``score``.

    ``n_base`` counts all places of ``phrases``, ``first_word`` and ``last_word`` are the
    first and last of them (words from 0, else NULL), and ``base_labels`` their labels.
    ``labels`` adds those of ``templates`` of whose distinct words a text block has at
    least the part ``containment``.  Labels are distinct, sorted and comma-joined.
    ``score`` is 1 with a phrase, else the greatest such part found, or 0.

    Words are lower-cased (A-Z).  NULL counts as an empty text.  Each row is judged
    by itself, also if it repeats an id or has none.  Other columns are ignored.
    """
    notices = [(i, label, sorted(set(_plain_words(text)))) for i, (label, text) in enumerate(templates)]
    sentences = [len(re.split(_SENTENCE_END, text)) for _, text in templates]
    needed = {i: math.ceil(containment * len(t) - 1e-9) for i, _, t in notices}
    vocabulary = sorted({w for _, _, t in notices for w in t})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.array_intersect(w, _strings(vocabulary)).alias("present"),
        F.concat(*[_places(w, phrase, label) for phrase, label in phrases.items()]).alias("places"),
    )).alias("found")).select("doc_id", "text", "found.*")
    enough = F.lit(False)
    for i, _, t in notices:
        enough = enough | (F.size(F.array_intersect("present", _strings(t))) >= needed[i])
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "places", "present",
                              F.when(enough, F.col("text")).alias("text")), "license_words")

    counts = {r["word"]: r["n"] for r in rows.select(F.explode("present").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).collect()}  # at most one row for each word of the templates
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    heads = []
    for i, label, t in notices:
        by_rarity = sorted(t, key=order.index)
        heads += [(i, label, sentences[i], t, len(t), needed[i], word, place)
                  for place, word in enumerate(by_rarity[: len(t) - needed[i] + 1])]
    heads = docs.sparkSession.createDataFrame(
        heads, "template int, label string, sentences int, notice array<string>, n int, needed int, word string, place int")

    own = rows.where("text is not null").select("row", F.transform(F.split("text", _SENTENCE_END), lambda s: let(
        words(s), lambda w: F.filter(_strings(order), lambda v: F.array_contains(w, v)))).alias("own"))

    def runs(n: int) -> Column:
        """The template words of every ``n`` consecutive sentences, rarest first."""
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("own") - n + 1))
        together = F.col("own") if n == 1 else F.transform(starts, lambda i: let(
            F.flatten(F.slice("own", i, n)), lambda w: F.filter(_strings(order), lambda v: F.array_contains(w, v))))
        return F.transform(together, lambda w: F.struct(F.lit(n).alias("sentences"), w.alias("own")))

    blocks = own.select("row", F.explode(F.concat(*map(runs, sorted(set(sentences))))).alias("block")).select("row", "block.*")
    candidates = blocks.select("row", "sentences", "own", F.posexplode("own").alias("at", "word")).join(F.broadcast(heads), ["word", "sentences"])
    candidates = candidates.where(F.least(F.col("n") - F.col("place"), F.size("own") - F.col("at")) >= F.col("needed"))
    part = F.size(F.array_intersect("own", "notice")) / F.col("n")
    noticed = candidates.select("row", "label", part.alias("part")).where(F.col("part") >= containment - 1e-9)
    noticed = noticed.groupBy("row").agg(F.collect_set("label").alias("noticed"), F.max("part").alias("part"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts, base = F.col("places.start"), F.col("places.label")
    return rows.drop("text", "present").join(noticed, "row", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce("noticed", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("part", F.lit(0.0))).alias("score"))
