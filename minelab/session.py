"""Helpers that locate the shared work folder of a Spark session.

Jobs that write tables (ingestion, quarantines, streaming state) need a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only
a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            return jdir.get()
    except Exception:
        pass
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master if hasattr(spark, "sparkContext") else ""
    if not str(master).startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="minelab-")
    spark.sparkContext.setCheckpointDir(local)
    return _checkpoint_dir(spark).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'tables', 'access_log')``."""
    return "/".join([shared_dir(spark), "minelab", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_path` but unique to this call, for outputs of a single run."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where a result is read more than once and must be identical each time
    (for example rows whose order comes from a shuffle), and to keep long
    iterative plans from growing without bound.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)




def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any shared file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def read_small_files(spark: SparkSession, path: str) -> list[str]:
    """Contents of the files directly in ``path`` (empty when it does not exist).

    For commit markers of a few bytes: read through the Hadoop file system on
    the driver, without starting a Spark job.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if status.isFile() and not status.getPath().getName().startswith((".", "_")):
            stream = fs.open(status.getPath())
            try:
                out.append(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
    return out


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file that is never seen half written: it gets its name once it is complete.

    An existing marker stays as it is.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        return
    parent = hpath.getParent()
    fs.mkdirs(parent)
    unnamed = jvm.org.apache.hadoop.fs.Path(parent, f".{uuid.uuid4().hex}.tmp")
    out = fs.create(unnamed, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(unnamed, hpath) and not fs.exists(hpath):
        raise OSError(f"could not write {path}")


__all__ = [
    "shared_dir",
    "work_path",
    "fresh_path",
    "materialize",
    "exists",
    "list_dirs",
    "read_small_files",
    "write_marker",
]
