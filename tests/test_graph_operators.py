import itertools
import random
import time

from pyspark.sql import functions as F

from maplens.operators.graph import reach
from maplens.operators.mapping_graph import adjacency, all_shortest_paths, bfs, longest_depth, nodes_on_shortest_paths, on_cycle


def random_graph(seed, n=7, p=0.3, acyclic=False):
    rnd = random.Random(seed)
    nodes = [f"n{i}" for i in range(n)]
    edges = [(a, b) for i, a in enumerate(nodes) for j, b in enumerate(nodes)
             if (i < j if acyclic else i != j) and rnd.random() < p]
    return nodes, edges


def simple_paths(edges, s, t, limit):
    adj = adjacency([a for a, _ in edges], [b for _, b in edges])
    out = []

    def walk(path):
        if len(path) - 1 > limit:
            return
        if path[-1] == t and len(path) > 1:
            out.append(path)
            return
        for v in adj.get(path[-1], ()):
            if v not in path:
                walk(path + [v])

    walk([s])
    return out


def test_all_shortest_paths_match_brute_force():
    for seed in range(40):
        nodes, edges = random_graph(seed)
        adj = adjacency([a for a, _ in edges], [b for _, b in edges])
        radj = adjacency([b for _, b in edges], [a for a, _ in edges])
        for s, t in itertools.permutations(nodes[:4], 2):
            brute = simple_paths(edges, s, t, 10)
            hops, paths = all_shortest_paths(adj, radj, s, t, 10)
            if not brute:
                assert paths == []
                continue
            best = min(len(p) - 1 for p in brute)
            assert hops == best
            assert sorted(paths) == sorted(p for p in brute if len(p) - 1 == best)


def test_cycle_nodes_and_depth():
    for seed in range(40):
        nodes, edges = random_graph(seed, acyclic=True)
        adj = adjacency([a for a, _ in edges], [b for _, b in edges])
        assert on_cycle(adj, nodes) == set()
        depth = longest_depth(adj, nodes)
        for v in nodes:
            longest = max([len(p) - 1 for u in nodes for p in simple_paths(edges, u, v, 99) if p[0] != v] or [0])
            assert depth[v] == longest
    adj = adjacency(["a", "b", "c", "d", "e"], ["b", "c", "a", "e", "e"])
    assert on_cycle(adj, ["a", "b", "c", "d", "e"]) == {"a", "b", "c", "e"}


def test_spark_reach_matches_python_bfs(spark):
    rows = []
    expected = set()
    for g in range(5):
        nodes, edges = random_graph(100 + g, n=6, p=0.35)
        rows += [(g, a, b) for a, b in edges]
        adj = adjacency([a for a, _ in edges], [b for _, b in edges])
        for s in nodes:
            # distances along one or more edges, the origin only via a cycle
            frontier, dist, hop = {s}, {}, 0
            seen = set()
            while frontier:
                hop += 1
                nxt = {v for u in frontier for v in adj.get(u, ()) if v not in seen}
                for v in nxt:
                    dist[v] = hop
                seen |= nxt
                frontier = nxt
            expected |= {(g, s, v, d) for v, d in dist.items()}
    e = spark.createDataFrame(rows, "g int, src string, dst string")
    origins = e.select("g", F.col("src").alias("origin")).union(e.select("g", F.col("dst").alias("origin"))).distinct()
    got = {(r.g, r.origin, r.node, r.dist) for r in reach(e, origins, ["g"]).collect()}
    assert got == {x for x in expected if (x[0], x[1]) in {(r.g, r.origin) for r in origins.collect()}}


def test_cycle_nodes_of_random_graphs():
    for seed in range(60):
        nodes, edges = random_graph(seed, n=8, p=0.18)
        adj = adjacency([a for a, _ in edges], [b for _, b in edges])
        assert on_cycle(adj, nodes) == {v for v in nodes if any(v in bfs(adj, w) for w in adj.get(v, ()))}


def test_large_cyclic_graph_takes_one_pass():
    n = 100_000
    adj = {i: [(i + 1) % n, (i + 7) % n] for i in range(n)} | {n + i: [n + i + 1] for i in range(n)}
    started = time.monotonic()
    assert len(on_cycle(adj, list(adj))) == n
    assert time.monotonic() - started < 10


def test_nodes_on_paths_without_listing_paths():
    for seed in range(40):
        nodes, edges = random_graph(seed)
        adj = adjacency([a for a, _ in edges], [b for _, b in edges])
        radj = adjacency([b for _, b in edges], [a for a, _ in edges])
        listed = {
            (s, t, v, hop)
            for s, t in itertools.product(nodes[:3], nodes[3:])
            for path in all_shortest_paths(adj, radj, s, t, 10)[1]
            for hop, v in enumerate(path[1:-1], 1)
        }
        assert set(nodes_on_shortest_paths(adj, radj, nodes[:3], nodes[3:], 10)) == listed
    # Ten layers of ten nodes, each linked to all of the next: 10^9 shortest paths.
    edges = [(10 * i + a, 10 * i + 10 + b) for i in range(9) for a in range(10) for b in range(10)]
    adj, radj = adjacency(*zip(*edges)), adjacency(*reversed(list(zip(*edges))))
    assert len(nodes_on_shortest_paths(adj, radj, [0], [99], 10)) == 80
