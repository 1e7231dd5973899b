"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minelab.llm.shingles import PARITY_WORDS
from minelab.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Distributed union-find: ``(node, component)`` for every linked node.

    ``links`` has two ``long`` columns ``a`` and ``b``; ``component`` is the smallest
    node that can be reached.  Each pass hangs every node's larger neighbours,
    then its smaller ones, below its smallest neighbour, until all trees have
    depth one (in the order of log² passes).  Neighbours are never gathered in
    one row: minima are aggregated on the map side and joined back.  NULL ends and
    links of a node with itself are ignored.
    """
    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    tree = stored(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        state = tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if not state[0] or state == before:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                tree.select("v", "v").distinct())
        before = state
        both = tree.union(tree.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        tree = stored(
            hung.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", "m")).distinct(), "links")


def posted_components(posted: DataFrame, confirm: Callable[[DataFrame], DataFrame], sets: DataFrame, percent: int,
                      couples: DataFrame | None = None) -> DataFrame:
    """Components of nodes that are linked if they share a token and ``confirm`` agrees.

    ``posted`` has ``node``, ``token`` and ``weight``; ``confirm`` takes pairs ``(a, b)`` with
    ``a < b`` and returns those that are links.  Comparing all pairs of a token would
    grow with the square of its nodes.  Instead each first meets the token's hub, its
    node of the greatest weight.  What hubs connect is one component; only nodes
    outside the hub's component meet the others again, so no link between
    components is missed.  Of these pairs, :func:`may_reach` lets only those through
    whose sets can have ``percent`` % of their union in common, and each only under the
    first token that both have.  ``sets`` has the ``size`` and ``parities`` of each ``node``;
    a node has few tokens, each once.  ``couples`` are further pairs ``(a, b)`` to confirm: those
    of tokens that only two nodes have need not be posted.
    """
    hubs = posted.groupBy("token").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    pairs = posted.join(hubs, "token").where("node <> hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    pairs = (pairs if couples is None else pairs.union(couples)).distinct()
    parts = stored(connected_components(confirm(pairs)), "hub_components")
    main = hubs.join(parts.withColumnRenamed("node", "hub"), "hub", "left").select(
        "token", F.coalesce("component", "hub").alias("main"))
    placed = posted.join(parts, "node", "left").join(main, "token").select(
        "token", "node", F.coalesce("component", "node").alias("component"), "main")
    apart = stored(placed.where("component <> main"), "apart")
    members = placed.join(apart.select("token").distinct(), "token", "left_semi")

    tokens = posted.groupBy("node").agg(F.sort_array(F.collect_list("token")).alias("tokens"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.withColumn("main", F.col("component") == F.col("main"))
        rows = rows.join(sets.select("node", "size", "parities"), "node").join(tokens, "node")
        return rows.select("token", F.struct("node", "component", "main", "size", "parities", "tokens").alias(name))

    met = side(apart, "x").join(side(members, "y"), "token").where(
        (F.col("x.component") != F.col("y.component")) & (F.col("y.main") | (F.col("x.node") < F.col("y.node")))
        & may_reach(F.col("x"), F.col("y"), percent)
        & (F.array_intersect("x.tokens", "y.tokens")[0] == F.col("token")))
    pairs = met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    return connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(confirm(pairs)))


def may_reach(x: Column, y: Column, percent: int, words: int = PARITY_WORDS) -> Column:
    """Whether two sets can have ``percent`` % of their union in common, by ``size`` and ``parities``.

    Each element that only one set has flips one parity bit, so the sets differ in
    at least as many elements as bits.  It never rules out a pair that reaches ``percent``.
    """
    differ = sum((F.bit_count(x["parities"][i].bitwiseXOR(y["parities"][i])) for i in range(words)), F.lit(0))
    apart = F.greatest(differ, F.abs(x["size"] - y["size"]))
    return (100 + percent) * apart <= (100 - percent) * (x["size"] + y["size"])
