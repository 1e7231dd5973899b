"""Lloyd's k-means from given starting centres, as DataFrame passes.

Spark ML's ``KMeans`` chooses its own starting centres (k-means||).  When the
start is given, this operator runs the same two steps directly: assign each
point to its nearest centre (ties to the lower cluster number), then move each
centre to the mean of its members (a centre without members stays).  The k
centres travel inside the expression as literals, so a round is one scan plus
one small aggregation (k rows) and no join; the points are checkpointed once.
A round also counts the points whose cluster changed since the previous
round, so no extra pass is needed to detect convergence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minelab.session import materialize


def _nearest(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it), first index on ties."""
    dists = [
        sum(((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)), F.lit(0.0))
        for centre in centres
    ]
    arr = F.array(*dists)
    best = F.array_min(arr)
    index = (F.array_position(arr, best) - 1).cast("int")
    return index, best


def lloyd_kmeans(points: DataFrame, key: str, cols: Sequence[str], centres: Sequence[Sequence[float]],
                 max_rounds: int = 20) -> DataFrame:
    """Run Lloyd's k-means from ``centres``: ``key, cluster, sq_distance`` to the final centre.

    Stops when no point changes cluster or after ``max_rounds`` rounds.
    """
    pts = materialize(points.select(key, *cols))
    centres = [list(map(float, c)) for c in centres]
    previous: list[list[float]] | None = None
    used = centres
    for _ in range(max_rounds):
        used = centres
        cluster, _d = _nearest(cols, centres)
        aggs = [F.count(F.lit(1)).alias("_n")] + [F.avg(c).alias(c) for c in cols]
        if previous is not None:
            before, _b = _nearest(cols, previous)
            aggs.append(F.count_if(before != cluster).alias("_changed"))
        means = pts.groupBy(cluster.alias("_c")).agg(*aggs).collect()  # at most k rows
        if previous is not None and sum(r["_changed"] for r in means) == 0:
            break  # the assignment under `centres` equals the previous one
        moved = [list(c) for c in centres]
        for r in means:
            moved[r["_c"]] = [r[c] for c in cols]
        previous, centres = centres, moved
    final_assign = used
    # Final cluster: assignment under the last centres used; distance to the updated mean.
    cluster, _d = _nearest(cols, final_assign)
    assigned = pts.select(key, *cols, cluster.alias("cluster"))
    # k rows, one per cluster.
    final_means = {r["cluster"]: [r[c] for c in cols] for r in
                   assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
    centre_of = F.create_map(*[x for cid, m in sorted(final_means.items())
                               for x in (F.lit(cid), F.array(*[F.lit(float(v)) for v in m]))])
    target = centre_of[F.col("cluster")]
    sq = sum(((F.col(c) - target[i]) * (F.col(c) - target[i]) for i, c in enumerate(cols)), F.lit(0.0))
    return assigned.select(key, "cluster", sq.alias("sq_distance"))


__all__ = ["lloyd_kmeans"]
