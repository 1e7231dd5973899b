"""Ranking operators: top and bottom k, exact fractions, extreme keys per group.

Small k (a report of 12 names) is planned by Spark as ``TakeOrderedAndProject``:
every partition keeps its own k best rows and only those reach the final merge,
so no full sort happens.  A fraction of a data-sized table (the top 10% of users)
is different: its size grows with the data, so it is never funnelled through a
``limit``.  :func:`take_fraction` finds the boundary value from running sums over the
rows of each sort value and ranks only the rows tied on that boundary, with a
distributed row numbering (:func:`with_position`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minelab.session import materialize


def _order(cols: Sequence[str], ascending: bool | Sequence[bool]) -> list[Column]:
    if isinstance(ascending, bool):
        ascending = [ascending] * len(cols)
    return [
        F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last()
        for c, a in zip(cols, ascending)
    ]


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest ``by``; ties by ``tie_break`` ascending; adds a 1-based rank."""
    order = _order([by], False) + _order(list(tie_break), True)
    return _ranked_limit(df, order, k, rank_col)


def bottom_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The k rows with the smallest ``by``; ties by ``tie_break`` ascending; adds a 1-based rank."""
    order = _order([by], True) + _order(list(tie_break), True)
    return _ranked_limit(df, order, k, rank_col)


def _ranked_limit(df: DataFrame, order: list[Column], k: int, rank_col: str) -> DataFrame:
    # orderBy + limit becomes TakeOrderedAndProject (k rows per partition); the
    # row_number afterwards runs over at most k rows in a single partition.
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_and_bottom(
    counts: DataFrame, by: str, k: int, tie_break: Sequence[str], side_col: str = "side"
) -> DataFrame:
    """Union of the k largest ('top') and k smallest ('bottom') rows, each ranked from 1.

    A key can be on both sides when there are fewer than 2k keys.
    """
    top = top_k(counts, by, k, tie_break).withColumn(side_col, F.lit("top"))
    bottom = bottom_k(counts, by, k, tie_break).withColumn(side_col, F.lit("bottom"))
    return top.unionByName(bottom)


def with_position(df: DataFrame, order: Sequence[str], ascending: bool | Sequence[bool] = True,
                  position_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based position of every row in a total order, without one-task sorting.

    Rows are range-partitioned on the order, numbered inside each partition, and
    shifted by the row count of all earlier partitions (a table with one row per
    partition, broadcast back).  The input is checkpointed first so that both
    passes see the same partitioning.  ``order`` must be a total order (unique).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order(list(order), ascending)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    ranged = materialize(ranged.withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so its running sum and broadcast are cheap.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*cols))
    out = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return out.withColumn(position_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_part", "_local", "_offset"
    )


def scan_positions(df: DataFrame, position_col: str = "position") -> DataFrame:
    """Add each row's 1-based position in scan order (file order), without a shuffle.

    A row's position is the row count of the scan partitions before its own (a
    table with one row per partition, broadcast back) plus its index inside its
    partition (from ``monotonically_increasing_id``).  Use it on a plain scan,
    whose partitions and row order are the same on every run.
    """
    tagged = df.withColumn("_mono", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").withColumn(
        position_col, (F.col("_offset") + local + 1).cast("long")).drop("_mono", "_part", "_offset")


def running_sums(df: DataFrame, order: str, values: Sequence[str], ascending: bool = True,
                 suffix: str = "_before", num_partitions: int | None = None) -> DataFrame:
    """For each row, the sums of ``values`` over all rows strictly earlier in ``order``.

    ``order`` must be unique (e.g. one row per distinct score).  A distributed
    prefix sum: range partitions are summed in place, and each partition adds
    the totals of the partitions before it (one row per partition, broadcast).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    col = _order([order], ascending)
    ranged = df.repartitionByRange(n, *col)
    ranged = materialize(ranged.withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    inside = Window.partitionBy("_part").orderBy(*col).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_i_{v}") for v in values])
    out = out.join(F.broadcast(offsets), "_part")
    return out.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.col(f"_i_{v}")).alias(f"{v}{suffix}") for v in values]
    )


def take_by_group(df: DataFrame, group: str, by: str, key: str, takes: DataFrame, largest: bool = True) -> DataFrame:
    """Per group, as many rows as ``takes`` (``group, take``) says from one end of the order (``by``, then ``key`` ascending).

    ``df`` has one row per (group, key).  Running sums over the rows of each value
    of ``by`` tell which values are taken whole and which one is cut.  A group has few
    different values (activity counts: about sqrt(2 x rows)), so no task holds many.
    Only rows tied on a value that is cut are numbered, all groups at once.
    """
    order = F.col(by).desc() if largest else F.col(by).asc()
    earlier = F.sum("_n").over(Window.partitionBy(group).orderBy(order)) - F.col("_n")
    values = df.where(F.col(by).isNotNull()).groupBy(group, by).agg(F.count(F.lit(1)).alias("_n"))
    values = values.withColumn("_left", -earlier).join(takes, group).withColumn("_left", F.col("_left") + F.col("take"))
    values = materialize(values.where("_left > 0").select(group, by, "_n", "_left"))
    whole = df.join(values.where("_left >= _n").select(group, by), [group, by], "left_semi")
    tied = df.join(values.where("_left < _n").select(group, by, "_left"), [group, by])
    ranked = with_position(tied, [group, key], True, "_place")
    first = ranked.groupBy(group).agg(F.min("_place").alias("_first"))
    cut = ranked.join(first, group).where(F.col("_place") - F.col("_first") < F.col("_left"))
    return whole.select(*df.columns).unionByName(cut.select(*df.columns))


def take_fraction(df: DataFrame, by: str, key: str, fraction: float = 0.1, largest: bool = True, min_rows: int = 0) -> DataFrame:
    """Exactly ``floor(fraction * n)`` rows from one end of the order (``by``, then ``key`` ascending).

    ``df`` has one row per ``key``; rows without ``by`` do not count.  When ``n`` is below
    ``min_rows`` the result is empty.
    """
    grouped = df.withColumn("_g", F.lit(0))
    return take_by_group(grouped, "_g", by, key, group_takes(grouped.where(F.col(by).isNotNull()), "_g", fraction, min_rows), largest).drop("_g")


def group_takes(df: DataFrame, group: str, fraction: float, min_rows: int = 0) -> DataFrame:
    """``group, take``: ``floor(fraction * n)`` for groups of at least ``min_rows`` rows."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    # The small addition keeps 0.1 * 30 from being 2.
    return sizes.select(group, F.floor(F.lit(fraction) * F.col("_n") + 1e-9).alias("take"))


def extreme_keys(df: DataFrame, group: Sequence[str], key: str, by: str,
                 prefix_top: str = "top", prefix_bottom: str = "bottom") -> DataFrame:
    """Per group: the key with the largest and with the smallest ``by``, ties by key ascending.

    One aggregation with ``min_by`` over a (value, key) struct: no sort and no
    collection of whole groups.
    """
    top = F.min_by(F.struct(F.col(key).alias("k"), F.col(by).alias("v")), F.struct(-F.col(by), F.col(key)))
    bottom = F.min_by(F.struct(F.col(key).alias("k"), F.col(by).alias("v")), F.struct(F.col(by), F.col(key)))
    agg = df.groupBy(*group).agg(top.alias("_top"), bottom.alias("_bottom"))
    return agg.select(
        *group,
        F.col("_top.k").alias(f"{prefix_top}_{key}"),
        F.col("_top.v").alias(f"{prefix_top}_{by}"),
        F.col("_bottom.k").alias(f"{prefix_bottom}_{key}"),
        F.col("_bottom.v").alias(f"{prefix_bottom}_{by}"),
    )


__all__ = ["top_k", "bottom_k", "top_and_bottom", "with_position", "scan_positions", "running_sums", "take_by_group",
           "take_fraction", "group_takes", "extreme_keys"]
