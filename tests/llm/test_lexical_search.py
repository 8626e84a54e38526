"""Ranked search against scores computed document by document.  All texts are made up for the tests."""

import math
import random
import re

from maplens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, queries, best=20):
    """Scores of every document for every query."""
    split = [(d, terms(t)) for d, t in docs]
    split = [(d, t) for d, t in split if t]
    n_docs, n_terms = len(split), sum(len(t) for _, t in split)
    rows = []
    for item, text in queries:
        scored = []
        for doc, words in split:
            norm, score = 75 + (25 * len(words) * n_docs) // n_terms, 0
            for term in terms(text):
                tf, df = words.count(term), sum(term in w for _, w in split)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * ((1_000_000_000 * tf) // (1000 * tf + 12 * norm))
            scored += [(-score, doc)] if score > 0 else []
        rows += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:best])]
    return rows


def _docs(n, seed):
    rng = random.Random(seed)
    words = ["the", "The", "of", "Écoute", "écoute", "漢字", "x1", "don't", "a-b", "\x85", "rare", "٣", "new\nline"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words[: rng.choice([5, 20, 73])]) for _ in range(rng.choice([1, 3, 8, 8, 8, 40, 300]))) for _ in range(n)]
    return [(i, t) for i, t in enumerate(texts)] + [(n, None), (n + 1, ""), (n + 2, "...")] + [(n + 3 + i, texts[0]) for i in range(30)]


def test_equals_scores_of_every_document(spark, monkeypatch):
    docs = _docs(400, 1)
    queries = [(1, "the rare Écoute of w1 w1"), (2, "w5, W6! 漢字 w7 x1"), (3, docs[0][1]), (4, "absent"), (5, None), (6, "the")]
    expected = plain(docs, queries)
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for postings, scored, at_once in ((300_000, 1024, 256), (500, 7, 2)):
        monkeypatch.setattr(lexical_search, "ROW_POSTINGS", postings)
        monkeypatch.setattr(lexical_search, "SCORED_DOCS", scored)
        monkeypatch.setattr(lexical_search, "PASS_QUERIES", at_once)
        got = lexical_search.search_index(lexical_search.index_texts(table), asked)
        assert sorted(map(tuple, got.collect())) == expected


def test_poor_strata_are_left_out():
    rows = lexical_search._Rows()
    for i in range(3000):
        rows.add(i, [b"common"] * (1 + i % 50) + ([b"rare"] if i % 50 == 3 else []) + [b"other"] * 200 * (i % 50 > 40))
    row = rows.batch().to_pylist()[0]
    search = lexical_search.Search([lexical_search.Counter([b"rare", b"common"])])
    search.weigh(3000, row["n_terms"], {0: 60, 1: 3000})
    assert lexical_search.search_row(search, row, lexical_search.Best(1, 20)) < 300


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "lost"), (1, "found"), (2, "x " * 2_000_000)], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "lost found")], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical_search.search_index(lexical_search.index_texts(docs), asked).collect()] == [(7, 1, 1)]
    assert lexical_search.search_index(lexical_search.index_texts(docs.limit(0)), asked).collect() == []
    assert lexical_search.search_index(lexical_search.index_texts(docs), asked.limit(0)).collect() == []
