import os
import random

import numpy as np
from pyspark.sql import functions as F

from maplens.llm.toxicity import document_toxicity, find_toxic_passages, maximal_segments, train_toxicity


def _best(scores):
    totals = np.concatenate([[0], np.cumsum(scores)])
    return max(((totals[j] - totals[i], i, j) for i in range(len(scores)) for j in range(i + 1, len(totals))), key=lambda x: (round(x[0], 9), x[1] - x[2]))


def _recursive(scores, start=0):
    """Brute force: the best segment first, then what lies left and right of it."""
    if not len(scores):
        return []
    total, i, j = _best(scores)
    if total <= 1e-12:
        return []
    return [*_recursive(scores[:i], start), (start + i, start + j), *_recursive(scores[j:], start + j)]


def test_segments_equal_brute_force():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 5, 12, 30, 60):
        for _ in range(60):
            scores = rng.normal(-0.2, 1, n)
            assert [(s, e) for s, e, _ in maximal_segments(scores)] == _recursive(scores)


def test_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    held = document_toxicity(spark, base).filter("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in held.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.75 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.03 * counts[0, 0]


def test_passages_and_odd_rows(spark):
    # The texts are made up; "vile" stands for any word found only in texts labelled toxic.
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice(["river", "stone", "cloud", "light", "grass"]) for _ in range(30))
    rows = [(i, plain() + (" vile vile. " + plain() if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, plain() + " VILE vile " + plain()), (None, "river " * 100_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in find_toxic_passages(odd, model).collect()}
    assert found[3].score > 0.8 and [p.passage.lower() for p in found[3].passages] == ["vile vile"]
    assert all(found[i].score < 0.1 and not found[i].passages for i in (1, 2, None))
    assert find_toxic_passages(odd.limit(0), model).collect() == []
    nothing = train_toxicity(docs, labels.limit(0))
    assert find_toxic_passages(odd, nothing).agg(F.countDistinct("score")).first()[0] == 1
