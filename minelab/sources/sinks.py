"""Writers for job outputs: plain tables, committed runs, and epoch-keyed tables.

Outputs go to folders below the session's shared folder (see
:mod:`minelab.session`) or to a path the caller passes.  Spark's file commit
makes each write all-or-nothing; commit files (runs) and per-epoch folders make
re-applying a batch after a stop a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minelab.session import exists, list_dirs, read_small_files, write_marker


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return a DataFrame reading it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else _read_partitioned(df, path)


def _read_partitioned(df: DataFrame, path: str) -> DataFrame:
    # Partition columns come back from the folder names; give them their types back.
    spark = df.sparkSession
    return spark.read.schema(df.schema).option("basePath", path).parquet(path).select(*df.columns)


class RunTable:
    """An append-only table written in runs, each visible only after its commit file.

    Rows of a run go to ``<path>/run=<id>/…`` (optionally partitioned further,
    e.g. by date).  Readers select the committed runs by partition pruning on
    ``run``, so a run stopped before its commit leaves nothing visible and a
    rerun of the same work under a new id cannot duplicate rows.  Tables that share
    a ``commits_path`` become visible together, by one commit.  The commit
    file of a run can carry a note, such as the source files it loaded.
    """

    def __init__(self, spark: SparkSession, path: str, schema, partition_by: list[str] | None = None,
                 commits_path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits_path = commits_path or f"{self.path}/_commits"
        self.schema = schema
        self.partition_by = list(partition_by or [])

    def commits(self) -> dict[str, str]:
        out = {}
        for text in read_small_files(self.spark, self.commits_path):
            run, _, note = text.partition("\t")
            out[run] = note
        return out

    def write_uncommitted(self, df: DataFrame, run_id: str, note: str = "") -> None:
        if run_id in self.commits():
            return
        writer = df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/run={run_id}")

    def commit(self, run_id: str, note: str = "") -> None:
        write_marker(self.spark, f"{self.commits_path}/{run_id}.txt", f"{run_id}\t{note}")

    def read(self) -> DataFrame:
        from pyspark.sql import functions as F

        runs = sorted(self.commits())
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/run={r}" for r in runs]
        df = self.spark.read.schema(self._file_schema()).option("basePath", self.path).parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def _file_schema(self):
        from pyspark.sql import types as T

        fields = [f for f in self.schema.fields if f.name not in self.partition_by]
        parts = [f for f in self.schema.fields if f.name in self.partition_by]
        return T.StructType(fields + parts + [T.StructField("run", T.StringType())])


class EpochTable:
    """Micro-batch output keyed by epoch: replaying an epoch overwrites the same folder.

    ``write(df, epoch)`` is what a ``foreachBatch`` sink calls; a restarted
    stream that replays an epoch rewrites identical rows in place, so nothing is
    doubled.  ``latest(keys, order)`` reads the newest row per key, where
    "newest" is the greatest ``order`` (the epoch by default).  ``compact()``
    writes the newest rows as a snapshot, after which readers combine the
    snapshot with the later epochs only, so reads do not grow with the number of
    epochs; older folders are left in place.
    """

    def __init__(self, spark: SparkSession, path: str, schema, keys: list[str] | None = None,
                 order: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.order = order

    def write(self, df: DataFrame, epoch: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.path}/epoch={int(epoch):012d}")
        write_marker(self.spark, f"{self.path}/epoch={int(epoch):012d}/_DONE", "")

    def _full_schema(self):
        from pyspark.sql import types as T

        return T.StructType(self.schema.fields + [T.StructField("epoch", T.LongType())])

    def epochs(self) -> list[int]:
        """Committed epoch numbers."""
        return self._epochs()

    def _epochs(self) -> list[int]:
        return sorted(int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self.path)
                      if d.startswith("epoch=") and exists(self.spark, f"{self.path}/{d}/_DONE"))

    def _snapshot(self) -> tuple[str | None, set[int]]:
        """The folder of the latest snapshot, and the epochs whose rows it holds."""
        notes = [text.split("\t") for text in read_small_files(self.spark, f"{self.path}/_snapshots/_held")]
        if not notes:
            return None, set()
        name, held = max(notes)
        return f"{self.path}/_snapshots/{name}", {int(e) for e in held.split(",")}

    def read_all(self) -> DataFrame:
        """Rows of the latest snapshot and of every committed epoch that it lacks, with ``epoch``."""
        from pyspark.sql import functions as F

        snapshot, held = self._snapshot()
        epochs = [e for e in self._epochs() if e not in held]
        parts = []
        if snapshot is not None:
            parts.append(self.spark.read.schema(self._full_schema()).parquet(snapshot))
        if epochs:
            parts.append(self.spark.read.schema(self._full_schema()).option("basePath", self.path).parquet(
                *[f"{self.path}/epoch={e:012d}" for e in epochs]))
        if not parts:
            return self.spark.createDataFrame([], self._full_schema())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*[F.col(f.name) for f in self._full_schema().fields])

    def _latest_with_epoch(self, keys: list[str], order: list[str] | None) -> DataFrame:
        from pyspark.sql import functions as F

        values = [f.name for f in self.schema.fields if f.name not in keys] + ["epoch"]
        rank = F.struct(*[F.col(c) for c in (order or ["epoch"])])
        agg = self.read_all().groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_v"))
        return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def latest(self, keys: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
        keys = keys or self.keys
        order = order or self.order
        return self._latest_with_epoch(keys, order).drop("epoch")

    def compact(self, min_new_epochs: int = 32) -> bool:
        """Snapshot the newest rows when at least ``min_new_epochs`` epochs came since the last one."""
        _, held = self._snapshot()
        epochs = [e for e in self._epochs() if e not in held]
        if len(epochs) < min_new_epochs or not self.keys:
            return False
        held = sorted({*held, *epochs})
        name = f"epochs={len(held):012d}"
        self._latest_with_epoch(self.keys, self.order).write.mode("overwrite").parquet(f"{self.path}/_snapshots/{name}")
        write_marker(self.spark, f"{self.path}/_snapshots/_held/{name}", f"{name}\t{','.join(map(str, held))}")
        return True


__all__ = ["write_table", "RunTable", "EpochTable"]
