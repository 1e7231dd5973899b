"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minelab.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table below ``spark.checkpoint.dir`` and return it read back.

    It cuts the lineage: rows that are read more than once are computed once, are
    the same each time, and survive the loss of executors.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_up_to(limit: int, rows: DataFrame, size: Column | None = None) -> DataFrame:
    """``rows``, to be sent to every task of a join if they are at most ``limit`` (or their ``size`` adds up to that).

    It spares the join's other side a shuffle.  Beyond the limit Spark plans the join as usual.
    """
    total = rows.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(rows) if total <= limit else rows
