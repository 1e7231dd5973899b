"""A Merkle manifest of a dataset: one hash that vouches for every row.

Each group of rows (a source) has a hash tree over its rows, and one more tree over
the groups' roots ends in the dataset's root.  A changed row is found with the few
hashes beside its way up, without reading any other row.

Trees are stored as blocks: subtrees of ``LEVELS`` levels whose leaves are
consecutive, each built in one task, and again blocks over the block roots.
Inside a block, nodes have the van Emde Boas order: the tree is split at half its
height, the upper part is stored first and the lower ones after it, each in the same
order again.  A way up then touches few neighbouring bytes whatever the size of
caches and pages, and a node's place follows from arithmetic alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minelab.llm.stored import stored

#: Nodes below one parent.
FAN = 3
#: Levels of a block above its leaves, of which it has up to ``FAN**LEVELS``.
LEVELS = 6

_BLOCKS = "tree string, block long, size long, height int, n long, nodes binary, top string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values; lengths keep neighbouring values apart, and NULL differs from empty text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _nodes(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FAN**levels - 1) // (FAN - 1)


def places(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes number ``index`` of a ``depth`` (the root's is 0) are stored in a tree of so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return places(upper, depth, index)
    subtree, inside = np.divmod(index, FAN ** (depth - upper))
    return _nodes(upper) + subtree * _nodes(levels - upper) + places(levels - upper, depth - upper, inside)


def _height(n: int) -> int:
    """Levels above ``n`` leaves until one node remains."""
    height = 0
    while n > 1:
        n, height = -(-n // FAN), height + 1
    return height


def build_block(leaves: list[str], height: int) -> tuple[bytes, str]:
    """The stored nodes of a tree over ``leaves`` (hexadecimal digests), and its topmost digest.

    Every ``FAN`` consecutive nodes become the hash of their digests; the last of a
    level may be fewer, even one.
    """
    out = np.zeros(_nodes(height + 1), "V32")
    level = "".join(leaves)
    for depth in range(height, -1, -1):
        out[places(height + 1, depth, np.arange(len(level) // 64))] = np.frombuffer(bytes.fromhex(level), "V32")
        top = level
        level = "".join(sha256(level[i : i + 64 * FAN].encode()).hexdigest() for i in range(0, len(level), 64 * FAN))
    return out.tobytes(), top


def ways_up(nodes: bytes, n: int, height: int) -> list[tuple[str, ...]]:
    """For each of a block's ``n`` leaves, the digests left and right of its way up, two texts for each level."""
    stored_nodes = np.frombuffer(nodes, "V32")
    sizes = [n]
    for _ in range(height):
        sizes.append(-(-sizes[-1] // FAN))
    ways: list[tuple[str, ...]] = [()]
    for level in range(height - 1, -1, -1):
        size = sizes[level]
        digests = stored_nodes[places(height + 1, height - level, np.arange(size))].tobytes().hex()
        above, ways = ways, []
        for i in range(size):
            first = i // FAN * FAN
            ways.append((digests[64 * first : 64 * i], digests[64 * (i + 1) : 64 * min(first + FAN, size)], *above[i // FAN]))
    return ways


def fold(digest: str, way: tuple[str, ...] | list[str]) -> str:
    """The root that a digest leads to with the digests beside its way."""
    for left, right in zip(way[::2], way[1::2]):
        digest = sha256((left + digest + right).encode()).hexdigest()
    return digest


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``index`` in their tree by ``order``, from 0, and the ``size`` of the tree."""
    ranges = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = leaves.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "numbered")
    # One row for each tree and range: no tree has more of them than there are ranges.
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    shift = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")
    runs = runs.select("tree", "part", shift.alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("index", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _grow(leaves: DataFrame, path: str, levels: int) -> list[DataFrame]:
    """Write the blocks over ``leaves``, then those over block roots until every tree has one root.

    ``leaves`` have ``tree``, ``index``, ``size`` and ``leaf``.  Returns the blocks of each height, the lowest first.
    """
    spark, width, grown = leaves.sparkSession, FAN**levels, []
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("height", pa.int32()),
                        ("n", pa.int64()), ("nodes", pa.binary()), ("top", pa.string())])

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        first = table.slice(0, 1).to_pylist()[0]
        height = min(levels, _height(first["size"]))
        nodes, top = build_block(table.column("leaf").to_pylist(), height)
        return pa.Table.from_pylist([{"tree": first["tree"], "block": first["index"] // width, "size": first["size"], "height": height,
                                      "n": len(table), "nodes": nodes, "top": top}], schema)

    while True:
        place = f"{path}/level={len(grown)}"
        block = F.floor(F.col("index") / width).alias("block")
        leaves.select("tree", "index", "size", "leaf").groupBy("tree", block).applyInArrow(build, _BLOCKS).write.parquet(place)
        grown.append(spark.read.schema(_BLOCKS).parquet(place))
        parts = grown[-1].where(F.col("size") > width)
        if parts.isEmpty():
            return grown
        leaves = parts.select("tree", F.col("block").alias("index"), F.ceil(F.col("size") / width).alias("size"), F.col("top").alias("leaf"))


def _beside(members: DataFrame, blocks: DataFrame, levels: int, make: Callable[[pa.Table, list[tuple[str, ...]]], dict],
            schema: str) -> DataFrame:
    """What ``make`` returns for the members of each block and the digests beside their ways to the root.

    ``members`` have ``tree`` and ``index``; ``blocks`` the digests ``above`` them that :func:`_placed` adds.
    """
    width = FAN**levels

    def run(members: pa.Table, block: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        inside = ways_up(row["nodes"], row["n"], row["height"])
        return pa.table(make(members, [(*inside[i % width], *row["above"]) for i in members.column("index").to_pylist()]))

    block = F.floor(F.col("index") / width).alias("block")
    return members.groupBy("tree", block).cogroup(blocks.groupBy("tree", "block")).applyInArrow(run, schema)


def _as_lists(ways: list[tuple[str, ...]]) -> pa.Array:
    return pa.array([list(way) for way in ways], pa.list_(pa.string()))


def _placed(grown: list[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """The lowest blocks, with the digests ``above`` them; ``roots`` has those above each whole ``tree``."""
    width, placed = FAN**levels, None
    for blocks in reversed(grown):
        whole = blocks.where(F.col("size") <= width).join(roots, "tree")
        if placed is not None:
            parts = blocks.where(F.col("size") > width)
            ways = _beside(parts.select("tree", F.col("block").alias("index")), placed, levels, lambda members, ways: {
                "tree": members.column("tree"), "block": members.column("index"), "above": _as_lists(ways)},
                "tree string, block long, above array<string>")
            whole = whole.unionByName(parts.join(ways, ["tree", "block"]))
        placed = whole
    return placed


def write_manifest(rows: DataFrame, path: str, levels: int = LEVELS) -> DataFrame:
    """Write the hash trees of ``rows`` below the new folder ``path`` and check each row against them.

    ``rows`` have ``source``, ``doc_id``, the ``leaf`` that :func:`leaf_digest` made of the
    recorded row, and ``current``, made in the same way of the row as it is found now.
    Returns for each row ``doc_id``, ``leaf``, the ``subroot`` of its source, the ``root``,
    ``proof_sha256`` (a hash of all digests beside its way up), ``folded_root``, to which
    ``current`` and these digests lead, and whether it is ``verified``: the root.

    Blocks have ``levels`` levels above their leaves, which changes no digest.

    Sources are in the order of their UTF-8 bytes, NULL first; a source's rows in
    that of their ids, and where ids repeat or are NULL, of their leaves.  A table
    without rows has no root and gives no rows.
    """
    # NULL, the empty source and all others get different names that keep their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = _numbered(rows.select(tree, F.col("doc_id").cast("long").alias("doc_id"), "leaf", "current"), "doc_id", "leaf")
    leaves = stored(leaves, "leaves")
    sources = _grow(leaves, f"{path}/sources", levels)
    tops = reduce(DataFrame.union, [blocks.where(F.col("size") <= FAN**levels) for blocks in sources])
    tops = tops.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("top").alias("leaf"))
    subroots = stored(_numbered(tops, "source_tree"), "subroots")
    whole = _grow(subroots, f"{path}/root", levels)
    root = whole[-1].select("top").first()
    root = root[0] if root else None

    nothing = subroots.select("tree").limit(1).withColumn("above", F.array().cast("array<string>"))
    roots = _beside(subroots, _placed(whole, nothing, levels), levels, lambda members, ways: {
        "tree": members.column("source_tree"), "subroot": members.column("leaf"), "above": _as_lists(ways)},
        "tree string, subroot string, above array<string>")
    roots = stored(roots, "source_ways")

    def check(members: pa.Table, ways: list[tuple[str, ...]]) -> dict:
        return {"tree": members.column("tree"), "doc_id": members.column("doc_id"), "leaf": members.column("leaf"),
                "proof_sha256": [sha256("".join(way).encode()).hexdigest() for way in ways],
                "folded_root": [fold(digest, way) for digest, way in zip(members.column("current").to_pylist(), ways)]}

    checked = _beside(leaves, _placed(sources, roots.select("tree", "above"), levels), levels, check,
                      "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string")
    return checked.join(roots.select("tree", "subroot"), "tree").select(
        "doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"))
