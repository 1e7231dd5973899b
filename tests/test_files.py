"""Raw files: line numbers and ids however the reading is divided, and CSV text without loss."""

from __future__ import annotations

import csv
import gzip
import random
from datetime import datetime, timedelta

import pytest

from minelab.operators.weblog import host_visits
from minelab.plans.classify import import_challenges
from minelab.plans.ingest import LogStore, ingest_log_files
from minelab.plans.ratings import import_ratings_and_tags
from minelab.sources.files import read_log_files


@pytest.fixture(params=["300", "128m"])
def block_size(spark, request):
    """Blocks that cut files in many places, and whole files."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_line_numbers(spark, tmp_path, block_size):
    # Made-up lines, some of them empty, with all three kinds of line end.
    rng = random.Random(3)
    files = {f"web{i}/access.log": [f"line {j} of {i}" * rng.randint(0, 3) for j in range(rng.randint(1, 90))] for i in range(5)}
    for i, (name, lines) in enumerate(files.items()):
        folder = tmp_path / f"file_name={name.replace('/', '%2F')}"
        folder.mkdir()
        raw = ["\n", "\r\n", "\r"][i % 3].join(lines).encode() + b"\n" * (i < 3)
        (folder / f"data.txt{'.gz' * (i % 2)}").write_bytes(gzip.compress(raw) if i % 2 else raw)
    want = [(name, n, line) for i, (name, lines) in enumerate(files.items())
            for n, line in enumerate(lines if i < 3 or lines[-1] else lines[:-1], 1)]
    assert sorted(map(tuple, read_log_files(spark, str(tmp_path)).collect())) == sorted(want)
    loaded = spark.createDataFrame([("web1/access.log",), ("web2/access.log",)], "file_name string")
    rest = read_log_files(spark, str(tmp_path), loaded).collect()
    assert sorted(map(tuple, rest)) == sorted(row for row in want if row[0] not in ("web1/access.log", "web2/access.log"))


def test_log_files_are_loaded_once(spark, tmp_path):
    # Made-up log lines; the third cannot be parsed.
    lines = ['h1 - - [01/Aug/2025:00:00:01 -0400] "GET /a HTTP/1.0" 200 10', "", "junk", 'h2 - - [02/Aug/2025:00:00:01 -0400] "GET /b" 404 -']
    for day in (1, 2):
        folder = tmp_path / "in" / f"file_name=day{day}"
        folder.mkdir(parents=True)
        (folder / "x.txt").write_text("\n".join(lines) + "\n")
        for _ in range(2):
            table = ingest_log_files(spark, str(tmp_path / "in"), str(tmp_path / "store"))
            assert sorted((r.file_name, r.line_no, r.host) for r in table.collect()) == [
                (f"day{d}", n, h) for d in range(1, day + 1) for n, h in ((1, "h1"), (4, "h2"))]
            bad = LogStore(spark, str(tmp_path / "store")).quarantine.read()
            assert sorted((r.file_name, r.line_no, r.value) for r in bad.collect()) == [
                (f"day{d}", n, v) for d in range(1, day + 1) for n, v in ((2, ""), (3, "junk"))]


def test_csv_text_without_loss(spark, tmp_path):
    # Made-up tags with everything that CSV readers like to change.
    texts = ["a,b", 'say "hi"', '"', "two\nlines", "cr\rlf\r\n", "back\\slash\\", '\\"', " spaces ", "", "null", "NULL", "é漢😀", "#x", "a\tb", "userId"]
    with open(tmp_path / "tags-1.csv", "w", newline="") as file:
        out = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n")
        out.writerow(["userId", "movieId", "tag", "timestamp"])
        out.writerows([i, " 7 ", text, 5] for i, text in enumerate(texts))
    (tmp_path / "tags-2.csv").write_text('tag,timestamp,userId,movieId\nother order,6,100,8\n,6,101,8\nx,6,102,tt8\n')
    (tmp_path / "ratings.csv").write_text("timestamp,rating,movieId,userId\n9,4.5,3,1\n9,,3,1\n9,six,3,1\n9,5.5,3,1\n9,4.5,3,1\n")
    got = import_ratings_and_tags(spark, str(tmp_path / "ratings.csv"), str(tmp_path / "tags-*.csv"), str(tmp_path / "out")).collect()
    assert sorted((r.user_id, r.movie_id, r.tag, r.recorded_at) for r in got if r.source == "tags") == [
        (i, 7, text, 5) for i, text in enumerate(texts)] + [(100, 8, "other order", 6)]
    assert [tuple(r) for r in got if r.source == "ratings"] == [("ratings", 1, 3, 4.5, None, 9)] * 2
    reasons = {name: sorted(r.reason for r in spark.read.parquet(str(tmp_path / "out" / name)).collect()) for name in ("rejected_tags", "rejected_ratings")}
    assert reasons == {"rejected_tags": ["bad_movie_id", "no_tag"], "rejected_ratings": ["no_rating", "no_rating", "out_of_range"]}


def test_record_ids_do_not_depend_on_the_reading(spark, tmp_path):
    rng = random.Random(4)
    for split in ("train", "test"):
        (tmp_path / split).mkdir()
        for part in range(3):
            rows = [[rng.choice(["-1", "1"]) for _ in range(129)] for _ in range(20)]
            rows[5][7] = rows[6][128] = ""
            (tmp_path / split / f"{part}.csv").write_text("".join(",".join(row) + "\n" for row in rows))
    found = []
    for size in ("500", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            out = str(tmp_path / f"out{size}")
            kept = import_challenges(spark, str(tmp_path / "train"), str(tmp_path / "test"), out).collect()
            bad = spark.read.parquet(f"{out}/rejected_challenges").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(kept) == 108 and len(bad) == 12
        assert len({r.record_id for r in kept + bad}) == 120
        found.append((sorted(map(str, kept)), sorted(map(str, bad))))
    assert found[0] == found[1]


def test_visits_across_midnight_with_a_busy_host(spark):
    rng = random.Random(5)
    start, rows = datetime(2025, 8, 1, 22), []
    for host, n in (("busy", 400), ("a", 60), ("b", 60), ("A", 3)):
        at = start
        for _ in range(n):
            # Gaps of exactly 30 minutes do not end a visit, a second more does.
            at += timedelta(seconds=rng.choice([0, 1, 600, 1799, 1800, 1801, 4000]))
            rows.append((host, at, rng.choice([None, 5])))
    rows += [("edge", start, None), ("edge", start + timedelta(minutes=30), None), (None, start, 1), ("c", None, 1)]
    want, last = [], {}
    for host, at, size in sorted((r for r in rows if None not in r[:2]), key=lambda r: r[:2]):
        if host not in last or at - last[host][2] > timedelta(minutes=30):
            last[host] = [host, at, at, 0, 0]
            want.append(last[host])
        last[host][2:] = [at, last[host][3] + 1, last[host][4] + (size or 0)]
    rng.shuffle(rows)
    got = host_visits(spark.createDataFrame(rows, "host string, ts timestamp_ntz, bytes bigint"))
    assert sorted(map(list, got.collect())) == sorted(want)
