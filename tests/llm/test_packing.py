import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from maplens.llm.packing import full_patterns, pack_documents, plan_sequences

TEXTS = [
    "Σας ΟΔΟΣ İstanbul <|endoftext|> a<|endoftext|>b it's I'LL 12 ３４ é é 漢字 ab\x85c 😀!!",
    "x\x1f\x1c y", None, "", " \n ", "the same words " * 3000, "word", "word",
]


def _check(rows, n_docs, capacity, ids_of):
    sequences = defaultdict(list)
    for r in rows:
        ids = ids_of[r.doc_id][r.start : r.start + r.length]
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert r.start == r.piece * capacity and (r.length == capacity or r.start + r.length == len(ids_of[r.doc_id]))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids_of.values())) and len({r.doc_id for r in rows}) == n_docs
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_match_the_tokenizer_and_fill_sequences(spark):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choice(["alpha", "Beta.", "gamma's", "ÉTÉ"]) for _ in range(rng.randrange(200))) for _ in range(150)]
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids_of = {i: own.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    used = _check(pack_documents(docs, 256).collect(), len(texts), 256, ids_of)
    assert used <= 1.03 * sum(map(len, ids_of.values())) / 256 + 1


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a")], "doc_id long, text string")
    rows = pack_documents(docs, 8).collect()
    assert sorted(r.length for r in rows) == [2, 4, 4]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3
    assert pack_documents(docs.limit(0), 8).collect() == []


def test_plan_uses_each_length_as_often_as_it_occurs():
    rng = np.random.default_rng(3)
    for counts in (rng.integers(0, 50, 301), rng.integers(0, 2, 301), np.eye(301, dtype=int)[160] * 1000):
        counts[0] = 0
        used = np.zeros(301, int)
        plan = plan_sequences(counts)
        for pattern, repeats in plan:
            assert sum(pattern) <= 300
            np.add.at(used, list(pattern), repeats)
        assert (used == counts).all()
    assert sum(n for _, n in plan) == 1000


def test_short_documents_fill_sequences(spark):
    rng = np.random.default_rng(4)
    needed = lambda counts: -(-int(counts @ np.arange(len(counts))) // (len(counts) - 1))
    used = lambda counts: sum(n for _, n in plan_sequences(counts))
    assert used(np.bincount([100] * 1000, minlength=2049)) == 50
    for lengths in (rng.integers(1, 12, 50_000), rng.integers(5, 680, 50_000), np.minimum(rng.lognormal(4.5, 0.7, 50_000), 680).astype(int)):
        counts = np.bincount(lengths, minlength=2049)
        assert used(counts) <= 1.001 * needed(counts) + 1
    docs = spark.createDataFrame([(i, "a " * (i % 5)) for i in range(500)], "doc_id long, text string")
    rows = pack_documents(docs, 30).collect()
    taken = {(r.sequence_id, r.offset + k) for r in rows for k in range(r.length)}
    assert len(taken) == sum(r.length for r in rows) == 1500 and max(at for _, at in taken) < 30
    assert len({r.sequence_id for r in rows}) == 50


def test_fitted_patterns_fill_most_sequences():
    rng = np.random.default_rng(5)
    counts = np.bincount(np.minimum(rng.lognormal(5.5, 0.9, 20_000), 2048).astype(int), minlength=2049)
    sizes, times = full_patterns(counts)
    assert ((sizes * times).sum(1) == 2048).all()
    fitted = {tuple(sorted(np.repeat(s, t).tolist(), reverse=True)) for s, t in zip(sizes, times)}
    plan = plan_sequences(counts)
    used = sum(n for _, n in plan)
    assert sum(n for pattern, n in plan if pattern in fitted) > used / 2
    assert used <= -(-int(counts @ np.arange(2049)) // 2048) + 1
