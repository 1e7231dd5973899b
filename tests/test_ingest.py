"""Batch and incremental log ingestion: exact table, quarantine, reruns and stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from minelab.plans import ingest, weblogs
from minelab.sources.tables import read_table

from support import assert_same_rows, duck, sf_dir


class Stop(RuntimeError):
    pass


def _stop():
    raise Stop()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, folder, tmp_path):
    d = sf_dir(folder)
    out = ingest.ingest_access_log(spark, d, str(tmp_path / "store"))
    assert_same_rows(out, duck(d), ingest.INGEST_ACCESS_LOG_SQL)
    store = ingest.LogStore(spark, str(tmp_path / "store"))
    assert_same_rows(store.quarantine.read(), duck(d), weblogs.MALFORMED_LOG_LINES_SQL)


def test_incremental_with_stop_and_rerun(spark, tmp_path):
    d = sf_dir("odd")
    lines = read_table(spark, d, "access_log")
    day = F.regexp_extract("file_name", r"access-\d{4}-\d{2}-(\d{2})", 1).cast("int")
    store = ingest.LogStore(spark, str(tmp_path / "store"))
    store.load_new_files(lines.where(day <= 5))
    with pytest.raises(Stop):
        store.load_new_files(lines.where(day <= 15), before_commit=_stop)
    store.load_new_files(lines.where(day <= 15))
    store.load_new_files(lines)
    assert store.load_new_files(lines) is None
    assert_same_rows(store.table.read(), duck(d), ingest.INGEST_ACCESS_LOG_SQL)
    assert_same_rows(store.quarantine.read(), duck(d), weblogs.MALFORMED_LOG_LINES_SQL)


def test_rerun_on_the_same_root_changes_nothing(spark, tmp_path):
    d = sf_dir("odd")
    ingest.ingest_access_log(spark, d, str(tmp_path / "store"))
    again = ingest.ingest_access_log(spark, d, str(tmp_path / "store"))
    assert_same_rows(again, duck(d), ingest.INGEST_ACCESS_LOG_SQL)
    store = ingest.LogStore(spark, str(tmp_path / "store"))
    assert_same_rows(store.quarantine.read(), duck(d), weblogs.MALFORMED_LOG_LINES_SQL)
    runs = [p for p in (tmp_path / "store" / "access_log").iterdir() if p.name.startswith("run=")]
    files = [f for r in runs for f in r.glob("date=*/*.parquet")]
    assert len(files) == len({f.parent for f in files})


@pytest.mark.parametrize("written", [0, 1, 2, 3])
def test_stop_after_any_write_leaves_nothing_visible(spark, tmp_path, monkeypatch, written):
    d = sf_dir("sf0.001")
    store = ingest.LogStore(spark, str(tmp_path / "store"))
    tables, write = [store.table, store.quarantine, store.loads], ingest.RunTable.write_uncommitted

    def stops(self, *args, **kwargs):
        if written < 3 and self is tables[written]:
            raise Stop()
        write(self, *args, **kwargs)

    monkeypatch.setattr(ingest.RunTable, "write_uncommitted", stops)
    with pytest.raises(Stop):
        store.load_new_files(read_table(spark, d, "access_log"), before_commit=_stop)
    assert all(t.read().isEmpty() for t in tables)
    monkeypatch.undo()
    store.load_new_files(read_table(spark, d, "access_log"))
    assert_same_rows(store.table.read(), duck(d), ingest.INGEST_ACCESS_LOG_SQL)
    assert_same_rows(store.quarantine.read(), duck(d), weblogs.MALFORMED_LOG_LINES_SQL)


def test_table_is_partitioned_by_date(spark, tmp_path):
    ingest.ingest_access_log(spark, sf_dir("sf0.001"), str(tmp_path / "s"))
    runs = [p for p in (tmp_path / "s" / "access_log").iterdir() if p.name.startswith("run=")]
    assert runs and all(any(q.name.startswith("date=") for q in r.iterdir()) for r in runs)
