import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from maplens.llm import pitman_yor
from maplens.llm.pitman_yor import document_probabilities, score_texts


def test_counts_and_base_equal_brute_force(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i, ws in words.items() if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    rows = document_probabilities(spark, base).collect()
    assert len(rows) == len(words)
    for r in rows:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), n)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel=1e-6)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.93 * sum(r.base_score for r in unseen)


def test_probabilities_of_one_context_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "SPREAD_SHARE", 0.05 * 8)  # of one of eight parts: 0.05 of all words
    rng = random.Random(1)
    vocabulary = [a + b for a in "abcdefgh" for b in "xyz"] + ["the"] * 20
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 30))), True) for i in range(300)]
    seen = sorted({w for _, t, _ in rows for w in t.split()})
    # An end follows each first word, so its chance is taken off again.
    rows += [(1000 + i, w, False) for i, w in enumerate([*seen, "neverseen"])] + [(2000 + i, f"{w} {w}", False) for i, w in enumerate(["the", "ax"])]
    rows += [(3000, None, False), (3001, "", False), (3001, "", False)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"))
    got = {r.doc_id: r for r in scored.collect()}
    assert scored.count() == len(rows) and got[3000].n_tokens == got[3001].n_tokens == 1
    # First words of two letters open one context, "the" another.
    after = {2: got[2001].score, 3: got[2000].score}
    assert all(r.score < 0 for r in got.values()) and after[2] < 0 and after[3] < 0
    model_sum = 10 ** got[3000].score
    ends = {}
    for w, i in zip(seen, range(1000, 2000)):
        ends.setdefault(len(w), []).append(10 ** got[i].score)
    # P(word) P(end | context) summed over all words cannot exceed what the end leaves.
    assert sum(map(sum, ends.values())) + 10 ** got[1000 + len(seen)].score + model_sum <= 1 + 1e-6


def test_preceding_words_and_nonsense(spark, data_dir):
    """Learned pairs beat the same words in another order, and random letters (made up here) beat nothing."""
    rng = random.Random(4)
    follow = {a: rng.sample("bcdfghjklm", 2) for a in "bcdfghjklm"}

    def text(pairs):
        word, words = "b", []
        for _ in range(30):
            words.append(word * 3)
            word = rng.choice(follow[word] if pairs else "bcdfghjklm")
        return " ".join(words)

    rows = [(i, text(True), True) for i in range(400)] + [(1000 + i, text(i < 50), False) for i in range(100)]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    assert min(scores[1000 + i] for i in range(50)) > max(scores[1050 + i] for i in range(50)) + 5

    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", (F.col("doc_id") % 7 != 2).alias("learn"))
    letters = [(-1 - i, " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7)) for _ in range(60)), False) for i in range(50)]
    found = score_texts(docs.unionByName(spark.createDataFrame(letters, "doc_id long, text string, learn boolean"))).collect()
    per_word = lambda made_up: sorted(r.score / r.n_tokens for r in found if (r.doc_id < 0) == made_up)
    real = per_word(False)
    assert per_word(True)[-1] < real[len(real) // 10]


def test_nothing_to_learn_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", False), (None, None, False)], "doc_id long, text string, learn boolean")
    assert sorted(r.n_tokens for r in score_texts(docs).filter(F.col("train_tokens") == 0).collect()) == [1, 3]
    assert score_texts(docs.limit(0)).collect() == []


def test_words_frequent_only_in_late_rows(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(8)) for _ in range(2100)]
    texts += [" ".join(["late", rng.choice("abcdefgh")] * 40) for _ in range(200)]
    rows = [(i, t, i % 7 != 2) for i, t in enumerate(texts)]
    scores = []
    for some in (rows, rows[::-1]):
        docs = spark.createDataFrame(some, "doc_id long, text string, learn boolean").coalesce(1)
        assert pitman_yor.word_ids("late", pitman_yor.WordIds())[0] in pitman_yor._frequent_words(docs, 8)[0]
        scores.append({r.doc_id: r.score for r in score_texts(docs).collect()})
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)
