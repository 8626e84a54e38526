"""Packing of tokenised documents into training sequences of fixed capacity.

Documents are tokenised once.  What remains to be decided depends only on
how many pieces there are of each length, a table that never exceeds the
capacity.  Patterns of pieces that fill a sequence are enumerated, a
non-negative least-squares fit says how often to repeat each, and best fit
packs the rest.  Pieces then find their places by their rank among the pieces
of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maplens.llm.common import read_table, stored, tokenizer_file
from maplens.llm.word_codes import WordCodes, lower_case_encoder

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Pieces of one length are ranked within buckets of about this many pieces.
BUCKET_ROWS = 100_000
# Shares of the fitted patterns to try, until a plan leaves no sequence to save.
PATTERN_SHARES = (1, 0.3, 0.1, 0.03, 0.01, 0)

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Tokenise whole texts and cut those over ``capacity`` into full pieces.

    Every text ends with the end-of-document id, so a NULL or empty text is
    one piece of length 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes(lower_case_encoder(shared.value))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = codes.of((text or "").encode().split()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def full_patterns(counts: np.ndarray, partners: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of present lengths that fill a sequence.

    ``counts[l]`` is the number of pieces of length ``l``.  Returns the
    lengths in each pattern, padded with 0, and how often each occurs in it.
    """
    capacity = len(counts) - 1
    present = np.flatnonzero(counts[1:]) + 1
    second = present[np.unique(np.linspace(0, len(present) - 1, partners).astype(int))]
    a, b = (x.ravel() for x in np.meshgrid(present, np.concatenate([[0], second])))
    a, b = a[a + b <= capacity], b[a + b <= capacity]
    # Each pair starts one pattern that has it once and one that has it as often as it fits.
    often = np.concatenate([np.ones(len(a), int), capacity // (a + b)])
    a, b = np.tile(a, 2), np.tile(b, 2)
    sizes, times, room = [a, b], [often, often * (b > 0)], capacity - often * (a + b)
    while (room >= present[0]).any():
        # The largest length that fits, as often as it fits, at least halves the room.
        size = np.where(room >= present[0], present[np.maximum(np.searchsorted(present, room, "right") - 1, 0)], 0)
        sizes.append(size)
        times.append(room // np.maximum(size, 1) * (size > 0))
        room = room - sizes[-1] * times[-1]
    full = room == 0
    return np.stack(sizes, 1)[full], np.stack(times, 1)[full]


def fit_repeats(sizes: np.ndarray, times: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose lengths match ``counts`` best (accelerated projected gradient)."""
    target = counts.astype(float)

    def lengths_of(x: np.ndarray) -> np.ndarray:
        return np.bincount(sizes.ravel(), (times * x[:, None]).ravel(), len(counts))

    def gradient(x: np.ndarray) -> np.ndarray:
        return (times * (lengths_of(x) - target)[sizes]).sum(1)

    # A row sum bound on the largest eigenvalue keeps every step safe.
    bound = (times * lengths_of(np.ones(len(sizes)))[sizes]).sum(1).max()
    x = momentum = np.zeros(len(sizes))
    t = 1.0
    for _ in range(steps):
        nxt = np.maximum(momentum - gradient(momentum) / bound, 0)
        t_next = (1 + (1 + 4 * t * t) ** 0.5) / 2
        momentum = nxt + (t - 1) / t_next * (nxt - x)
        x, t = nxt, t_next
    return x


Plan = list[tuple[tuple[int, ...], int]]


def best_fit(left: np.ndarray) -> Plan:
    """Pack the longest piece first, then whatever fills the room best, and repeat that while pieces last."""
    plan, left = [], left.copy()
    while left.any():
        room, pattern, free = len(left) - 1, {}, np.flatnonzero(left)
        while len(free := free[: np.searchsorted(free, room, "right")]):
            size, free = int(free[-1]), free[:-1]
            pattern[size] = min(room // size, int(left[size]))
            room -= size * pattern[size]
        repeats = min(int(left[size]) // n for size, n in pattern.items())
        for size, n in pattern.items():
            left[size] -= repeats * n
        plan.append((tuple(size for size, n in pattern.items() for _ in range(n)), repeats))
    return plan


def apply_patterns(left: np.ndarray, sizes: np.ndarray, times: np.ndarray, repeats: np.ndarray) -> Plan:
    """Repeat each pattern as often as wanted or as pieces allow, and pack the rest by best fit."""
    plan, left = [], left.copy()
    for size, often, wanted in zip(sizes, times, repeats):
        used, at = np.unique(size[often > 0], return_inverse=True)
        n = np.bincount(at, often[often > 0]).astype(int)
        most = min(int(wanted), int((left[used] // n).min()))
        if most:
            left[used] -= most * n
            plan.append((tuple(np.repeat(used, n)[::-1].tolist()), most))
    return plan + best_fit(left)


def plan_sequences(counts: np.ndarray) -> Plan:
    """Patterns and how many sequences follow each, using every piece exactly once.

    Fitted repeats are rounded up, the largest first.  Where that leaves too
    few short pieces to fill the last sequences, fewer patterns are taken.
    """
    left = counts.astype(int)
    left[0] = 0
    sizes, times = full_patterns(left) if left.any() else (np.zeros((0, 1), int),) * 2
    fitted = fit_repeats(sizes, times, left) if len(sizes) else np.zeros(0)
    order = np.argsort(-fitted, kind="stable")[: np.count_nonzero(fitted)]
    repeats, needed = np.ceil(fitted[order]), -(-int(left @ np.arange(len(left))) // (len(left) - 1))
    best = None
    for share in PATTERN_SHARES:
        taken = order[: int(len(order) * share)]
        plan = apply_patterns(left, sizes[taken], times[taken], repeats[: len(taken)])
        if best is None or sum(n for _, n in plan) < sum(n for _, n in best):
            best = plan
        if sum(n for _, n in best) == needed:
            break  # no plan needs fewer
    return best


def places(plan: Plan) -> np.ndarray:
    """Slots of the plan in order of length and rank.

    Columns: length, first rank, first sequence, offset, and how many pieces
    of this length follow each other there in each sequence.
    """
    rows, rank, sequence = [], {}, 0
    for pattern, repeats in plan:
        offset = 0
        for length, run in groupby(pattern):
            n = len(list(run))
            first = rank.get(length, 0)
            rows.append((length, first, sequence, offset, n))
            rank[length] = first + repeats * n
            offset += length * n
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Pieces of one sequence follow each other from offset 0 without gaps.
    Repeated rows are packed separately; an empty table stays empty.
    ``pieces`` must give the same rows each time it is read.
    """
    buckets = max(64, pieces.count() // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))
    pieces = pieces.withColumn("_bucket", bucket)
    by_bucket = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_bucket.select("length", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    counts = np.zeros(capacity + 1, int)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    slots = places(plan_sequences(counts))
    # Numbers run through all pieces in order of length, so one search finds a piece's slot.
    before = np.cumsum(counts) - counts
    shared = pieces.sparkSession.sparkContext.broadcast((before, slots, before[slots[:, 0]] + slots[:, 1]))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        before, slots, firsts = shared.value
        number = before[length] + rank.to_numpy()
        at = np.searchsorted(firsts, number, "right") - 1
        _, _, sequence, offset, run = slots[at].T
        nth = number - firsts[at]
        return pd.DataFrame({"sequence_id": sequence + nth // run, "offset": offset + nth % run * length.to_numpy()})

    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_in_bucket", F.row_number().over(within) - 1).join(starts, ["length", "_bucket"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_in_bucket")))
    return placed.select(*[c for c in pieces.columns if c != "_bucket"], "_place.*")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and give every piece its sequence and offset.

    Only documents longer than ``capacity`` are cut.  Other columns of the
    documents are not carried over.
    """
    vocabulary = tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    return pack(stored(token_pieces(docs, vocabulary, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
