"""Graph operators over many small graphs at once.

Every operator takes edge and node tables carrying a graph key (for
instance ``dialect, doc_id, mapping_name``) and runs one frontier loop for
all graphs together: each round is a join of the frontier with the edges
and an anti-join with what is already known.  The number of rounds is the
depth of the deepest graph, never the number of graphs, and every round
cuts its lineage with ``materialize`` (a reliable checkpoint when the
session names a checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maplens.session import materialize, release



def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """Materialise one round's table and cut its lineage.

    Every round is checkpointed: a persisted-only round would embed the
    plans of all earlier rounds, which grows with every round.
    """
    return materialize(df)


def reach(
    edges: DataFrame,
    origins: DataFrame,
    key: list[str],
    max_hops: int | None = None,
) -> DataFrame:
    """Shortest edge counts from each origin to every node it reaches.

    ``edges``: ``key + [src, dst]``; ``origins``: ``key + [origin]``.
    Returns ``key + [origin, node, dist]`` for every node reachable from
    ``origin`` along one or more edges (the origin itself appears only when
    it lies on a cycle, with the cycle length), at most ``max_hops`` away.
    """
    e = materialize(edges.select(*key, "src", "dst").distinct(), reliable=False)
    frontier = origins.select(*key, "origin", F.col("origin").alias("node")).distinct()
    known = None
    hop = 0
    pieces = [e]
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (
            frontier.join(e.withColumnRenamed("src", "node"), [*key, "node"])
            .select(*key, "origin", F.col("dst").alias("node"))
            .distinct()
        )
        if known is not None:
            step = step.join(known.select(*key, "origin", "node"), [*key, "origin", "node"], "left_anti")
        step = materialize(step.withColumn("dist", F.lit(hop)))
        pieces.append(step)
        if step.isEmpty():
            break
        known = step if known is None else _keep(known.unionByName(step), hop)
        pieces.append(known)
        frontier = step.select(*key, "origin", "node")
    if known is None:
        result = frontier.limit(0).withColumn("dist", F.lit(0))
    else:
        result = materialize(known)
    release(*pieces)
    return result
