import random

import numpy as np
import xxhash

from maplens.llm.components import connected_components
from maplens.llm.simhash_dedup import VantageTree, drop_near_copies, find_near_copies, fingerprint, linked_groups, near_links


def _components(n, pairs):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _clustered(rng, n):
    """Random fingerprints, many of them a few bits away from an earlier one."""
    prints = []
    for _ in range(n):
        p = rng.getrandbits(64) if not prints or rng.random() < 0.4 else rng.choice(prints)
        for _ in range(rng.randrange(4)):
            p ^= 1 << rng.randrange(64)
        prints.append(p)
    return sorted(set(prints))


def test_fingerprint_counts_bits_of_shingles():
    for text in ("One two  three\nFOUR five four five four five", "a", "a b", "É x y z"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = [2 * sum(h >> b & 1 for h in hashes) > len(hashes) for b in range(64)]
        assert fingerprint(text.encode()) == sum(1 << b for b in range(64) if bits[b])
    assert fingerprint(b" \n") == 0


def test_tree_shards_bring_all_close_pairs_together():
    rng = random.Random(2)
    prints = np.array(_clustered(rng, 1500), np.uint64)
    tree = VantageTree(prints[::5], 5)
    rows, shards, member = tree.place(prints, 2)
    assert sorted(rows[member]) == list(range(len(prints))) and tree.shards > 8
    found = []
    for s in range(tree.shards):
        own, visiting = rows[(shards == s) & member], rows[(shards == s) & ~member]
        both = np.concatenate([own, visiting])
        found += [(both[i], both[r]) for i, r in enumerate(linked_groups(prints[own], prints[visiting], 2)) if r != i]
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2)
    assert _components(len(prints), found) == _components(len(prints), near.tolist())


def test_links_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr("maplens.llm.simhash_dedup.SHARD_ROWS", 64)
    prints = np.array(_clustered(random.Random(4), 800), np.uint64)
    signed = prints.view(np.int64).tolist()
    at = {p: i for i, p in enumerate(signed)}
    links = near_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2)
    assert _components(len(prints), [(at[r.a], at[r.b]) for r in links]) == _components(len(prints), near.tolist())


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    random.Random(1).shuffle(pairs)
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(5, None, 1), (3, "", 1), (7, "same words here again", 1), (7, "same words here again", 1), (None, "Same words here  again", 1), (9, "w " * 100_000, 1)],
        "doc_id long, text string, print int",
    )
    rows = find_near_copies(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, 7), (3, 3), (5, 3), (7, 7), (7, 7), (9, 9)]
    assert find_near_copies(docs.limit(0)).collect() == []
    assert sorted(r.doc_id or -1 for r in drop_near_copies(docs).collect()) == [-1, 3, 7, 9]
