"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

Texts with nearly the same shingles have fingerprints that differ in few
bits.  To find all such pairs, the fingerprints are split at the median of
their Hamming distance to a vantage point, again and again.  By the triangle
inequality only fingerprints close to a boundary can have a partner beyond
it, so each shard is searched by its own members and by those visitors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.llm.common import packed, read_table, stored
from maplens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints per shard; the number of shards grows with the corpus.
SHARD_ROWS = 4096
# Sampled fingerprints per shard from which the tree takes its boundaries.
SAMPLE_PER_SHARD = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text over word shingles, A-Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, last, 65_536):
        shingles = (b" ".join(words[i : i + shingle_words]) for i in range(at, min(last, at + 65_536)))
        hashes = np.array([digest(s, HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


class VantageTree:
    """Binary tree over Hamming space; leaves are numbered shards."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int = 11):
        self._random, self.shards = np.random.default_rng(seed), 0
        self._root = self._grow(np.unique(sample), depth)

    def _grow(self, sample: np.ndarray, depth: int):
        if depth and len(sample) > 1:
            point = self._random.choice(sample)
            away = np.bitwise_count(sample ^ point)
            middle = int(np.median(away))
            if 0 < (away <= middle).sum() < len(sample):
                return point, middle, self._grow(sample[away <= middle], depth - 1), self._grow(sample[away > middle], depth - 1)
        self.shards += 1
        return self.shards - 1

    def place(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, shard, is member) so that any two prints within ``radius`` share a shard that one is a member of."""
        found: list[tuple[np.ndarray, int, bool]] = []

        def descend(node, rows: np.ndarray, member: bool) -> None:
            if not len(rows):
                return
            if isinstance(node, int):
                found.append((rows, node, member))
                return
            point, middle, inner, outer = node
            away = np.bitwise_count(prints[rows] ^ point).astype(int)
            if member:
                descend(inner, rows[away <= middle], True)
                descend(outer, rows[away > middle], True)
                # Of a pair split here it is enough that the outer one looks inside.
                descend(inner, rows[(away > middle) & (away <= middle + radius)], False)
            else:
                descend(inner, rows[away <= middle + radius], False)
                descend(outer, rows[away > middle - radius], False)

        descend(self._root, np.arange(len(prints)), True)
        if not found:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool)
        sizes = [len(rows) for rows, _, _ in found]
        return (
            np.concatenate([rows for rows, _, _ in found]),
            np.repeat([shard for _, shard, _ in found], sizes),
            np.repeat([member for _, _, member in found], sizes),
        )


def linked_groups(members: np.ndarray, visitors: np.ndarray, radius: int) -> np.ndarray:
    """Index of the representative of each of members, then visitors, once linked ones are merged.

    Members are compared with all others; visitors only with members.
    """
    prints = np.concatenate([members, visitors])
    parent = np.arange(len(prints))
    if not len(members):
        return parent
    # Rings around one more vantage point: partners lie at most ``radius`` rings apart.
    ring = np.bitwise_count(prints ^ members[0]).astype(int)
    order = np.argsort(ring[: len(members)], kind="stable")
    ring_starts = np.searchsorted(ring[order], np.arange(67 + 2 * radius) - radius)
    for k in np.unique(ring):
        near = order[ring_starts[k] : ring_starts[k + 2 * radius + 1]]
        rows = np.flatnonzero(ring == k)
        for at in range(0, len(rows), 256):
            block = rows[at : at + 256]
            i, j = np.nonzero(np.bitwise_count(prints[block][:, None] ^ prints[near][None, :]) <= radius)
            a, b = parent[block[i]], parent[near[j]]
            for x, y in {(min(p), max(p)) for p in zip(a[a != b].tolist(), b[a != b].tolist())}:
                while parent[x] != x:
                    x = parent[x]
                while parent[y] != y:
                    y = parent[y]
                parent[max(x, y)] = min(x, y)
            while (shorter := parent[parent] != parent).any():
                parent[shorter] = parent[parent[shorter]]
    return parent


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values within ``max_bits`` of each other.

    Groups are linked through a representative in each shard, not pair by pair.
    """
    spark = prints.sparkSession
    n = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / SHARD_ROWS))))
    share = min(1.0, SAMPLE_PER_SHARD * 2**depth / max(n, 1) + 1e-6)
    by_hash = F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    sample = np.array([r[0] for r in prints.filter(by_hash).collect()], np.int64).view(np.uint64)
    tree = spark.sparkContext.broadcast(packed(VantageTree(sample, depth)))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own_tree = pickle.loads(tree.value)
        for batch in batches:
            own = batch["print"].to_numpy()
            rows, shards, member = own_tree.place(own.view(np.uint64), max_bits)
            yield pd.DataFrame({"print": own[rows], "shard": shards, "member": member})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["member", "print"], ascending=[False, True])
        own, members = shard["print"].to_numpy(), int(shard["member"].sum())
        bits = own.view(np.uint64)
        root = own[linked_groups(bits[:members], bits[members:], max_bits)]
        return pd.DataFrame({"a": own, "b": root})[own != root]

    placed = prints.mapInPandas(spread, "print long, shard long, member boolean")
    return placed.groupBy("shard").applyInPandas(search, "a long, b long")


def find_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and near-copy group of every document.

    Returns ``doc_id``, ``print`` (the fingerprint as a signed long) and
    ``component_id``, the smallest document id reachable over links of at
    most ``max_bits`` differing bits.  NULL and empty texts have fingerprint
    0 and are linked like any other; repeated rows stay separate rows; a NULL
    id is never the smallest unless its whole group has none.
    """

    def prints_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint((t or "").encode(), shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "print": found.view(np.int64)})

    prints = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(prints_of, "doc_id long, print long"), "fingerprints"
    )
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("print"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(first, "root").select("print", "component_id")
    return prints.join(groups, "print").select("doc_id", "print", "component_id")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents, one row per document."""
    found = find_near_copies(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-copy group, the one with the smallest id.

    Columns stay as they are.  Of rows that repeat the id one stays; rows
    without an id cannot be told apart and all stay.
    """
    found = find_near_copies(docs, shingle_words, max_bits)
    first = found.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter(F.col("doc_id").isNull()))
