"""Corpus operators against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from minelab.llm import fingerprints, jobs, licenses, line_duplicates, mixing, quality, shingles, token_files
from minelab.llm.components import connected_components, may_reach
from minelab.llm.decontamination import find_contamination
from minelab.llm.language import fit_language_model, identify_languages
from minelab.llm.line_duplicates import fuzzy_line_duplicates
from minelab.llm.near_duplicates import near_duplicates
from minelab.llm.token_counts import token_counts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Columns that the operators do not know, named like some of their own.
SCHEMA = "doc_id long, text string, lang string, source string, node long, key string, n long, component_id string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, 1, "x", 2, None) for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near copies, exact copies, notices, a very long text, and rows with nothing in them."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 4))) for _ in range(900)]
    made = []
    for i in range(60):
        text = " ".join(rng.choice(vocabulary) for _ in range(rng.randint(3, 160)))
        made.append((i * 7, text.capitalize() + ".\nAll rights reserved." * (i % 9 == 0), ["en", "de", None][i % 3], f"s{i % 4}"))
    base = " ".join(rng.choice(vocabulary) for _ in range(120)).split()
    for i in range(40):
        copy = base[:]
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        made.append((1000 + i, " ".join(copy), "en", "s1"))
    made += [(2000 + i, made[3][1], "en", "s2") for i in range(5)]
    made += [(3000, None, None, None), (3001, "", "en", "s1"), (3002, " \t\n", "en", None), (3003, "é ß ÀB", "de", "s0"),
             (3004, "12 345 --", "en", "s0"), (3005, " ".join(vocabulary) * 40, "en", "s3"), (3006, "one  two<|endoftext|> It's", "en", "s3"),
             (3007, "licensed under the apache license, version 2.0.", "en", "s3"), (3008, "CC BY CC-by general Public license", "en", "s3")]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_connected_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)] + [(5, None)]
    parent = list(range(500))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if b is not None:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: root(x) for a, b in links if b is not None and a != b for x in (a, b)}


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    smallest = {i: i for i in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    found = by_id(near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), smallest[i], smallest[i] == i) for i, s in sets.items()}
    assert near_duplicates(empty).isEmpty()


def test_near_duplicates_of_repeated_rows_and_missing_ids(spark, rows):
    odd = frame(spark, [rows[1], rows[1], (None, *rows[1][1:]), (9999, *rows[1][1:])])
    found = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd).collect()]
    assert sorted(found, key=str) == [(7, 7, True), (7, 7, True), (9999, 7, False), (None, None, True)]


@pytest.mark.parametrize("short", [False, True])
def test_contamination(spark, docs, rows, empty, short):
    items = [(i, " ".join(words(rows[i][1])[5:40])) for i in range(10, 20)] + [(50, None), (None, "abc"), (51, "")]
    items += [(60, " ".join(words(rows[30][1])[2:5])), (61, "is absent here")] * short
    windows = {}
    for i, text in items:
        w = words(text)
        for j in range(max(1, len(w) - 9)) if w and i is not None else ():
            windows.setdefault(tuple(w[j : j + 10]), set()).add(str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(find_contamination(docs, benchmark))
    for i, text, *_ in rows:
        w, hit, named = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit.update(range(j, j + n))
                    named |= windows[tuple(w[j : j + n])]
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert tuple(found[i]) == (i, len(w), len(hit), len(named), digest, bool(hit))
    assert find_contamination(empty, benchmark).isEmpty()
    assert not find_contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_licenses(docs, rows, empty):
    found = by_id(licenses.scan_licenses(docs))
    for i, text, *_ in rows:
        w = words(text)
        places = [(j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(w))
                  if w[j : j + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(w), len(places), ",".join(sorted({p for _, p in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert found[3007].labels == "apache" and found[3007].score == 1 and found[3008].labels == "cc-by,gpl"
    assert licenses.scan_licenses(empty).isEmpty()


def test_license_notices_wrapped_over_lines(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    texts = [mit, bsd, f"Some title\n{mit}.\n{bsd}", mit.replace("\n", "\n \n"), bsd.replace("\n", ".\n")]
    found = by_id(licenses.scan_licenses(frame(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])))
    assert [found[i].labels for i in range(5)] == ["mit", "bsd", "bsd,mit", "", ""]


def test_every_notice_is_found_in_its_own_words(spark):
    rng = random.Random(8)
    texts = []
    for label, notice in licenses.TEMPLATES:
        w = notice.split()
        wrapped = "".join(x + rng.choice([" ", " ", "\n"]) for x in w)
        texts += [(label, f"Some words before. {notice}. Others after."), (label, f"Before.\n\n{wrapped}\n\nAfter")]
        texts.append((None, "x. " + " ".join(w[: len(w) // 2])))
    found = by_id(licenses.scan_licenses(frame(spark, [(i, t, "en", "s") for i, (_, t) in enumerate(texts)]), phrases={"no such phrase": "none"}))

    def brute(text):
        """Labels by comparing each notice with all runs of as many sentences as it has."""
        got = set()
        parts = re.split(r"\n\s*\n|(?<=[.!?;])\s", text)
        for label, notice in licenses.TEMPLATES:
            own = set(words(notice))
            n = len(re.split(r"\n\s*\n|(?<=[.!?;])\s", notice))
            for i in range(max(1, len(parts) - n + 1)):
                if 10 * len(own & {w for p in parts[i:i + n] for w in words(p)}) >= 9 * len(own):
                    got.add(label)
        return ",".join(sorted(got))

    for i, (label, text) in enumerate(texts):
        assert found[i].labels == brute(text), text
        assert label is None or label in found[i].labels.split(",")


def test_containment_of_short_texts(spark):
    rng = random.Random(9)
    long = [str(rng.random()) for _ in range(2000)]
    rows = [(" ".join(long[i:i + 6]), " ".join(long)) for i in range(0, 1900, 20)]
    a, b = (fingerprints.sketch(F.col(c)) for c in ("a", "b"))
    got = spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.containment(a, b).alias("part"), (fingerprints.merge(a, b) == b).alias("same")).collect()
    assert {r.part for r in got} == {1.0, None} and all(r.same for r in got)


def test_fingerprints_of_edited_texts(docs, rows, empty):
    found = by_id(jobs.edited_fingerprints(docs))
    texts = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[2000].fingerprint == found[2001].fingerprint == found[21].fingerprint
    far = [r for r in found.values() if r.n_chars > 400 and r.doc_id < 1000]
    assert np.mean([r.near_edited for r in far]) > 0.4 and np.mean([r.near_next for r in far]) < 0.05
    assert jobs.edited_fingerprints(empty).isEmpty()


def test_sketches_merge(spark):
    df = spark.createDataFrame([(" ".join(map(str, range(400))), " ".join(map(str, range(396, 900))), " ".join(map(str, range(900))))],
                               "a string, b string, both string")
    a, b, both = (fingerprints.sketch(df[c]) for c in df.columns)
    merged, whole, part = df.select(fingerprints.merge(a, b), both, fingerprints.containment(a, both)).first()
    assert merged == whole and part == 1


def test_token_counts_and_files(spark, docs, rows, empty, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    found = by_id(token_counts(docs, f"{folder}/word_bpe_49k.json"))
    for i, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 2048)
    assert token_counts(empty, f"{folder}/word_bpe_49k.json").isEmpty()

    tokenizer, path = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), str(tmp_path / "files")
    token_files.write_token_files(docs, path, f"{folder}/byte_bpe_50k.json", 2)
    found, start = by_id(token_files.read_digests(spark, path)), 0
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_document(spark, path, 3008) == ids and token_files.read_document(spark, path, 5) is None
    token_files.write_token_files(empty, str(tmp_path / "none"), f"{folder}/byte_bpe_50k.json", 2)
    assert token_files.read_digests(spark, str(tmp_path / "none")).isEmpty()


def test_compression_dictionary_is_trained_on_all_parts_of_a_table(spark, tmp_path):
    texts = [(i, f"{'first' if i < 3000 else 'other'} source, document {i * i}", "en", "s") for i in range(6000)]
    for name, made in ("up", texts), ("down", texts[::-1]):
        token_files.write_token_files(frame(spark, made), str(tmp_path / name), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", 2)
    up, down = (spark.read.parquet(str(tmp_path / name / "dictionary")).first() for name in ("up", "down"))
    assert up.dictionary_hash == down.dictionary_hash


def test_mixing(docs, rows, empty):
    out = mixing.mix_sources(docs)
    found = by_id(out)
    assert found == by_id(mixing.mix_sources(docs.repartition(7)))
    sizes = {i: len((t or "").split()) for i, t, *_ in rows}
    by_source = {}
    for i, _, _, s in rows:
        by_source.setdefault(s, []).append(i)
    names = [*sorted(s for s in by_source if s), None]
    total, capped = sum(sizes.values()), set()
    weight = {s: [5, 2, 1][k % 3] for k, s in enumerate(names)}
    size = {s: sum(sizes[i] for i in by_source[s]) for s in names}
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(3 * size[s] for s in capped)
        target = {s: 3 * size[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in names}
        over = {s for s in free if target[s] > 3 * size[s]}
        if not over:
            break
        capped |= over
    for s in names:
        for i in by_source[s]:
            assert (found[i]["size"], found[i].source_size) == (sizes[i], size[s]) and found[i].taken <= 3 * sizes[i]
            assert found[i].target == pytest.approx(target[s])
    repeated = mixing.repeat_documents(docs, out)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in found.values())
    assert mixing.mix_sources(empty).isEmpty()


def test_rounding_keeps_the_words():
    rng = np.random.default_rng(3)
    sizes = np.sort(rng.integers(1, 900, 4000))[::-1].astype(float)
    p = rng.uniform(0.05, 0.95, 4000)
    done = mixing.pivot(p, sizes, rng.random(4000))
    assert done @ sizes == pytest.approx(p @ sizes) and ((done > 0) & (done < 1)).sum() <= 1
    mean = np.mean([mixing.pivot(p[:40], sizes[:40], rng.random(40)) for _ in range(4000)], axis=0)
    assert np.abs(mean - p[:40]).max() < 0.05


def test_fuzzy_lines(spark, rows, empty):
    line = " ".join(rows[5][1].split()[:40])
    docs = frame(spark, [(1, f"{line}\n\nalone", "en", "a"), (2, line[:-3] + "xyz\nALONE", "en", "a"), (3, None, None, None), (4, "", "en", "a")])
    found = {(r.doc_id, r.line_no): (r.component_id, r.kept) for r in fuzzy_line_duplicates(docs).collect()}
    assert found[1, 0][0] == found[2, 0][0] and found[1, 2][0] == found[2, 1][0] != found[1, 0][0]
    assert {k for k, v in found.items() if v[1]} == {(1, 0), (1, 1), (1, 2), (4, 0)} and found[1, 1][0] is None
    assert fuzzy_line_duplicates(empty).isEmpty()


def test_short_lines_with_one_changed_character(spark):
    rng = random.Random(8)
    lines = []
    for size in range(26, 74, 2):
        line = "".join(rng.choice("abcdefghij klmnoprstuv äéß") for _ in range(size)).strip().ljust(size, "x")
        lines += [line, line[: size // 2] + "7" + line[size // 2 + 1 :]]
    sets = [{line[j : j + 4] for j in range(len(line) - 3)} for line in lines]
    found = {r.doc_id: r.component_id for r in fuzzy_line_duplicates(frame(spark, [(i, t, "de", "s") for i, t in enumerate(lines)])).collect()}
    linked = {(i, j) for j in found for i in range(j) if found[i] == found[j]}
    assert linked == {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if len(a & b) >= 0.8 * len(a | b)}
    assert {(i, i + 1) for i, line in enumerate(lines) if i % 2 == 0 and len(line) >= 40} <= linked


def test_unrelated_lines_share_no_band():
    rng = random.Random(4)
    syllables = ["the", "an", "er", "in", "tion", "ed", "ou", "ha", "re", "st"]  # invented text of very common letters
    lines = ["".join(rng.choice(syllables) + " " * (rng.random() < 0.4) for _ in range(150)) for _ in range(4000)]
    edited = [line[:100] + "7" + line[101:] for line in lines[:200]]
    digits = ["".join(rng.choice("01") for _ in range(300)) for _ in range(2)]
    lines += edited + digits
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(lines)), pa.int64()), pa.array(lines)], names=["node", "line"])
    found = defaultdict(set)
    for out in line_duplicates._posted(iter([batch])):
        for node, token in zip(*(column.to_pylist() for column in out.columns)):
            found[token].add(node)
    pairs = {pair for nodes in found.values() for pair in itertools.combinations(sorted(nodes), 2)}
    assert {(i, 4000 + i) for i in range(200)} | {(4200, 4201)} <= pairs and len(pairs) < 400


@pytest.mark.parametrize("size", [100, 1_000_000])
def test_only_shared_bands_become_rows(spark, monkeypatch, size):
    monkeypatch.setattr(line_duplicates, "RANGE_POSTINGS", size)
    rng = random.Random(6)
    base = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(200))  # invented text
    lines = [base[:at] + "7" + base[at + 1 :] for at in range(200)]
    lines += ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(200)) for _ in range(300)]
    lines = list(enumerate(lines, -250)) * 2
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*lines)], names=["node", "line"])
    nodes = defaultdict(set)
    for out in line_duplicates._posted(iter([batch])):
        for node, token in zip(*(column.to_pylist() for column in out.columns)):
            nodes[token].add(node)
    table = spark.createDataFrame(lines, "node long, line string").repartition(3)
    found = {tuple(r) for r in line_duplicates.shared_tokens(table, len(lines)).collect()}
    assert found == {(n, token) for token, some in nodes.items() if len(some) > 1 for n in some}
    assert max(map(len, nodes.values())) > 100 and len(found) < len(nodes)


def test_edited_copies_that_miss_the_threshold_are_ruled_out_by_parities():
    rng = random.Random(5)
    base = [rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(400)]  # invented text
    lines = []
    for _ in range(60):
        line = list(base)
        for at in rng.sample(range(400), 14):
            line[at] = rng.choice("0123456789")
        lines.append("".join(line))
    data, offsets = np.frombuffer("".join(lines).encode(), np.uint8), np.arange(61) * 400
    sizes, coarse, fine = line_duplicates._sizes(*line_duplicates.shingle_codes(data, offsets))
    sets = [{line[j : j + 4] for j in range(397)} for line in lines]
    assert sizes.to_pylist() == list(map(len, sets))
    below = {"coarse": 0, "fine": 0}
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        allowed = 20 * (len(a) + len(b)) / 180
        for name, column in (("coarse", coarse), ("fine", fine)):
            x, y = (np.array(column[k].as_py(), np.int64).view(np.uint64) for k in (i, j))
            differ = int(np.bitwise_count(x ^ y).sum())
            assert differ <= len(a ^ b)
            below[name] += differ <= allowed < len(a ^ b)
    assert below["fine"] < 0.1 * 60 * 59 / 2 and below["fine"] <= below["coarse"]


def test_languages_held_out(spark, docs, empty):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf).join(table, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    model = fit_language_model(docs)
    out = by_id(identify_languages(docs, model))
    assert {i for i, r in out.items() if r.lang_pred == "und"} == {3000, 3001, 3002, 3004} and out[3000].lang_rejected
    assert identify_languages(empty, model).isEmpty()
    assert {r.lang_pred for r in identify_languages(docs, fit_language_model(empty)).collect()} == {"und"}


def test_languages_left_out_of_the_fit_are_rejected(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = fit_language_model(table.where("lang <> 'fr'"))
    out = identify_languages(table.withColumn("french", F.col("lang") == "fr"), model).collect()
    assert np.mean([r.lang_rejected for r in out if r.french]) > 0.95
    assert not [r.text for r in out if r.lang_rejected and not r.french]
    assert min(len(r.text) for r in out if not r.french) < 20
    rng = random.Random(2)
    foreign = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
               "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar.",
               "Watu wote wamezaliwa huru, hadhi na haki zao ni sawa.",
               *(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n)) for n in (8, 300, 3000))]
    out = identify_languages(frame(spark, [(i, t, None, "s") for i, t in enumerate(foreign)]), model).collect()
    assert all(r.lang_rejected for r in out)


def test_quality_held_out(spark, docs, empty):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    found = jobs.document_quality(spark, sf).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.93
    none = quality.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(empty, none).isEmpty()


def test_parity_bits_never_rule_out_similar_sets(spark):
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 63, n, np.uint64)) for n in (0, 1, 40, 300, 3000)]
    sets += [np.unique(np.concatenate([s[cut:], rng.integers(0, 1 << 63, cut, np.uint64)])) for s in sets[2:] for cut in (2, 5, 20)]
    ends = np.cumsum([0, *map(len, sets)])
    bits = shingles.parity_bits(np.concatenate(sets), ends).view(np.int64).tolist()
    rows = spark.createDataFrame([(i, len(s), b) for i, (s, b) in enumerate(zip(sets, bits))], "i int, size long, parities array<long>")
    x, y = (rows.select(F.struct("*").alias(name)) for name in "xy")
    passed = {(r[0], r[1]) for r in x.join(y, F.col("x.i") < F.col("y.i")).where(may_reach(F.col("x"), F.col("y"), 80)).select("x.i", "y.i").collect()}
    likeness = {(i, j): len(np.intersect1d(a, b)) / max(1, len(np.union1d(a, b)))
                for j, b in enumerate(sets) for i, a in enumerate(sets[:j])}
    assert {pair for pair, j in likeness.items() if j >= 0.8} <= passed
    assert not {pair for pair, j in likeness.items() if j < 0.6 and len(sets[pair[1]]) <= 300} & passed
