"""Loading raw access-log lines into a typed table partitioned by date.

A line is kept once per (file_name, line_no) (redelivered copies are identical)
and is valid when host, ts, request and status all parse; bytes may be NULL.
Invalid lines go to a quarantine table with the first missing field.

Both the one-shot load and the incremental load write through a
:class:`~minelab.sources.sinks.RunTable`: a run's rows become visible only when
its commit file is written, and that commit also records which source files the
run loaded.  A run that stops part-way is invisible and its files are loaded
again by the next run, so no line is lost or doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from minelab.operators import weblog as ops
from minelab.plans.weblogs import PARSED_LOG_SQL
from minelab.session import fresh_path
from minelab.sources.files import read_log_files
from minelab.sources.sinks import RunTable
from minelab.sources.tables import read_table

LOG_TABLE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("request", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


class LogStore:
    """The typed log table and its quarantine, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        commits = f"{self.root}/_commits"
        self.table = RunTable(spark, f"{self.root}/access_log", LOG_TABLE, ["date"], commits)
        self.quarantine = RunTable(spark, f"{self.root}/quarantine", QUARANTINE, None, commits)
        self.loads = RunTable(spark, f"{self.root}/_loaded_files",
                              T.StructType([T.StructField("file_name", T.StringType())]), None, commits)

    def loaded_files(self) -> DataFrame:
        return self.loads.read()

    def load(self, lines: DataFrame, run_id: str | None = None,
             before_commit: Callable[[], None] | None = None) -> str:
        """Parse, deduplicate and write ``lines`` as one run; returns the run id.

        All three tables become visible together, by one commit file that is written
        last, so a stop anywhere leaves the previous state.
        """
        run_id = run_id or uuid.uuid4().hex
        # Copies removed from the raw lines (one shuffle of raw text), parsed once
        # after the shuffle, then split into the table and the quarantine.
        parsed = ops.parse_access_log(ops.distinct_lines(lines), keep=("file_name", "line_no", "value"))
        parsed = parsed.withColumn("reason", ops.failure_reason()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = parsed.where(F.col("reason").isNull()).select(*[f.name for f in LOG_TABLE.fields])
            # A date's rows go to one task, or to several if they are many, not to all.
            valid = valid.hint("rebalance", "date")
            bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")
            files = lines.select("file_name").distinct()
            self.table.write_uncommitted(valid, run_id)
            self.quarantine.write_uncommitted(bad, run_id)
            self.loads.write_uncommitted(files, run_id)
        finally:
            parsed.unpersist()
        if before_commit is not None:
            before_commit()
        self.table.commit(run_id)
        return run_id

    def load_new_files(self, lines: DataFrame, before_commit: Callable[[], None] | None = None) -> str | None:
        """Load only the lines of files not loaded by an earlier committed run."""
        new = lines.join(self.loaded_files(), "file_name", "left_anti")
        if new.limit(1).count() == 0:
            return None
        return self.load(new, before_commit=before_commit)


def ingest_access_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every raw line into the typed log table (once per line) and quarantine bad lines.

    Files that ``root`` has already are skipped, so a rerun leaves the same table.
    """
    store = LogStore(spark, root or fresh_path(spark, "log_store"))
    store.load_new_files(read_table(spark, data_dir, "access_log"))
    return store.table.read()


def ingest_log_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Load the text files below ``path`` into the typed log table, numbering their lines.

    Plain and gzip files may be mixed.  Files that ``root`` has already are skipped.
    """
    store = LogStore(spark, root or fresh_path(spark, "log_store"))
    store.load_new_files(read_log_files(spark, path, store.loaded_files()))
    return store.table.read()


def incremental_log_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the log files that are not yet in the table, then return the table."""
    store = LogStore(spark, root or fresh_path(spark, "log_store"))
    store.load_new_files(read_table(spark, data_dir, "access_log"))
    return store.table.read()


INGEST_ACCESS_LOG_SQL = PARSED_LOG_SQL + """
SELECT DISTINCT file_name, line_no, host, ts, date, request, status, bytes FROM log
WHERE host IS NOT NULL AND ts IS NOT NULL AND request IS NOT NULL AND status IS NOT NULL
"""
