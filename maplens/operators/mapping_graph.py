"""Per-mapping graph searches run inside one task per mapping.

A mapping's instance graph lives in one export document (at most a few
hundred kilobytes), so its nodes and edges always fit one task.  Spark
groups nodes and edges by the mapping key (one shuffle of small rows) and
``cogroup().applyInPandas`` runs a plain breadth-first search or a
topological pass per mapping: one Spark job for the whole corpus, where a
frontier loop of joins would need several jobs per hop.  Graphs that span
the corpus (table lineage, migration waves) use the DataFrame loops of
``maplens.operators.graph`` instead.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjacency(src, dst) -> dict[str, list[str]]:
    """Successor lists, duplicates removed, in first-seen order."""
    adj: dict[str, list[str]] = {}
    seen = set()
    for s, d in zip(src, dst):
        if (s, d) in seen:
            continue
        seen.add((s, d))
        adj.setdefault(s, []).append(d)
    return adj


def bfs(adj: dict[str, list[str]], origin: str, max_hops: int | None = None) -> dict[str, int]:
    """Edge counts from ``origin`` (which has distance 0) to reachable nodes."""
    dist = {origin: 0}
    queue = deque([origin])
    while queue:
        u = queue.popleft()
        if max_hops is not None and dist[u] >= max_hops:
            continue
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def on_cycle(adj: dict[str, list[str]], nodes) -> set[str]:
    """Nodes lying on at least one directed cycle (self-loops included).

    One pass of Tarjan's algorithm, with its own stack instead of recursion:
    a node is on a cycle if its strongly connected component has another
    member or it links to itself.
    """
    found, low, position = set(), {}, {}
    component, inside = [], set()
    for root in nodes:
        if root in position:
            continue
        open_nodes = [(root, iter(adj.get(root, ())))]
        position[root] = low[root] = len(position)
        component.append(root)
        inside.add(root)
        while open_nodes:
            node, following = open_nodes[-1]
            for after in following:
                if after == node:
                    found.add(node)
                if after not in position:
                    position[after] = low[after] = len(position)
                    component.append(after)
                    inside.add(after)
                    open_nodes.append((after, iter(adj.get(after, ()))))
                    break
                if after in inside:
                    low[node] = min(low[node], position[after])
            else:
                open_nodes.pop()
                if open_nodes:
                    before = open_nodes[-1][0]
                    low[before] = min(low[before], low[node])
                if low[node] == position[node]:
                    members = [component.pop()]
                    while members[-1] != node:
                        members.append(component.pop())
                    inside.difference_update(members)
                    if len(members) > 1:
                        found.update(members)
    return found


def longest_depth(adj: dict[str, list[str]], nodes) -> dict[str, int]:
    """Longest path length ending at each node of an acyclic graph (Kahn order)."""
    indeg = {n: 0 for n in nodes}
    for s, ds in adj.items():
        for d in ds:
            indeg[d] = indeg.get(d, 0) + 1
            indeg.setdefault(s, indeg.get(s, 0))
    depth = {n: 0 for n in indeg}
    queue = deque(n for n, k in indeg.items() if k == 0)
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            depth[v] = max(depth[v], depth[u] + 1)
            indeg[v] -= 1
            if indeg[v] == 0:
                queue.append(v)
    return depth


def all_shortest_paths(adj, radj, s: str, t: str, max_hops: int):
    """(hops, list of node lists) of every shortest s-t path within max_hops."""
    fwd = bfs(adj, s, max_hops)
    if t not in fwd or s == t:
        return None, []
    total = fwd[t]
    back = bfs(radj, t, max_hops)
    paths = [[s]]
    for level in range(1, total + 1):
        grown = []
        for p in paths:
            for w in adj.get(p[-1], ()):
                if fwd.get(w) == level and back.get(w) == total - level:
                    grown.append(p + [w])
        paths = grown
    return total, paths


def nodes_on_shortest_paths(adj, radj, starts, ends, max_hops: int) -> list[tuple[str, str, str, int]]:
    """(start, end, node, distance from the start) of the inner nodes of all shortest paths.

    Distances from every start and to every end tell which nodes lie on a
    shortest path, so no path is written out, however many there are.
    """
    to_end = {t: bfs(radj, t, max_hops) for t in ends}
    found = []
    for s in starts:
        from_start = bfs(adj, s, max_hops)
        for t in ends:
            total = from_start.get(t)
            if total:
                back = to_end[t]
                found += [(s, t, v, d) for v, d in from_start.items() if 0 < d < total and back.get(v) == total - d]
    return found


def per_mapping(nodes: DataFrame, edges: DataFrame, key: list[str], fn, schema: str) -> DataFrame:
    """Run ``fn(key_tuple, nodes_pdf, edges_pdf) -> pdf`` once per mapping."""

    def run(k, npdf: pd.DataFrame, epdf: pd.DataFrame) -> pd.DataFrame:
        return fn(k, npdf, epdf)

    # The two sides often derive from one parsed table; fresh aliases keep
    # their grouping columns apart.
    left = nodes.select(*[F.col(c).alias(c) for c in nodes.columns])
    right = edges.select(*[F.col(c).alias(c) for c in edges.columns])
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(run, schema)
