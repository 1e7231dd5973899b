"""Readers for raw text and CSV files whose records need a number of their own.

Spark cuts large files into blocks that several tasks read, so no task knows how
many lines came before its own.  The readers here write what was read once,
count the records of each block, and shift them by a running sum over the blocks
of a file.  The numbers are those of reading each file from its start, however the
reading was divided.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minelab.session import fresh_path
from minelab.sources.sinks import write_table


def _scanned(records: DataFrame) -> DataFrame:
    """``records``, straight from a scan of files, with their file, its block and their place in the scan."""
    return records.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                          F.monotonically_increasing_id().alias("_scan"))


def _numbered(scanned: DataFrame, number_col: str, over_all_files: bool = False) -> DataFrame:
    # Written, not scanned twice: a second scan may cut the files differently.
    scanned = write_table(scanned, fresh_path(scanned.sparkSession, "numbered_records"))
    blocks = scanned.groupBy("_file", "_start").agg(F.min("_scan").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row for each block of some 100 MB, so a running sum over all of them stays small.
    order = Window.orderBy("_file", "_start") if over_all_files else Window.partitionBy("_file").orderBy("_start")
    blocks = blocks.select("_file", "_start", (F.sum("_n").over(order) - F.col("_n") - F.col("_first") + 1).alias("_shift"))
    return scanned.join(blocks, ["_file", "_start"]).withColumn(number_col, F.col("_scan") + F.col("_shift")).drop(
        "_file", "_start", "_scan", "_shift")


def number_records(records: DataFrame, number_col: str) -> DataFrame:
    """``records``, straight from a scan of files, with a number from 1 on for each.

    The numbers run on from file to file, in the order of their paths, so they are
    unique, and the same for the same files.
    """
    return _numbered(_scanned(records), number_col, over_all_files=True)


def read_log_files(spark: SparkSession, path: str, loaded: DataFrame | None = None) -> DataFrame:
    """``file_name, line_no, value`` of every line of the plain or gzip text files below ``path``.

    A line ends at a line feed, a carriage return or both together; empty lines count.
    ``file_name`` is the value of a folder named ``file_name=...`` around the file, and the
    file's path if there is none.  Files whose names are in ``loaded`` are left out.
    """
    lines = _scanned(spark.read.text(path))
    name = F.col("file_name") if "file_name" in lines.columns else F.col("_file")
    lines = lines.withColumn("file_name", name.cast("string"))
    if loaded is not None:
        lines = lines.join(loaded.select("file_name"), "file_name", "left_anti")
    return _numbered(lines, "line_no").select("file_name", "line_no", "value")


def read_named_csv(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Text columns of CSV files with headers: ``columns`` maps a header's names to those of the result.

    Each file's own header decides where its columns stand.  An empty field is NULL, a
    quoted empty one is empty text.  Quoted text keeps commas, line breaks, backslashes
    and surrounding spaces; a quote inside it is doubled.  Since a quoted field may hold
    line breaks, a file is read by one task: deliver large tables as many files.
    """
    fields = spark.read.options(
        header=False, inferSchema=False, multiLine=True, lineSep="\n", quote='"', escape='"', emptyValue="",
        nullValue=f"null-{uuid.uuid4().hex}")  # no text is equal to it, so only fields without quotes are NULL
    records = fields.csv(path)
    own = [c for c in records.columns if c.startswith("_c")]  # without those that folders are named after
    records = records.select(F.array(*own).alias("fields"), F.col("_metadata.file_path").alias("file"))
    is_header = F.size(F.array_except(F.array(*[F.lit(c) for c in columns]), "fields")) == 0
    places = records.where(is_header).groupBy("file").agg(F.first("fields").alias("header"))
    placed = records.where(~is_header).join(places, "file")
    return placed.select(*[F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1).alias(name) for c, name in columns.items()])


__all__ = ["number_records", "read_log_files", "read_named_csv"]
