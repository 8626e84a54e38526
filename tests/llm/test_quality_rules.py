import os
import random

from pyspark.sql import functions as F

from maplens.llm.quality_rules import document_rules, keep_good_texts, repeated_words


def _repeated(words, window):
    seen = {}
    for i in range(len(words) - window + 1):
        seen.setdefault(tuple(words[i : i + window]), []).append(i)
    return len({i + k for at in seen.values() if len(at) > 1 for i in at for k in range(window)})


def test_repeated_words_equal_brute_force():
    rng = random.Random(5)
    for n in (0, 1, 7, 8, 9, 40, 200):
        words = [rng.choice([b"a", b"b", b"the"]) for _ in range(n)]
        assert repeated_words(words, 8) == _repeated(words, 8)


def test_measures_and_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    judged = document_rules(spark, base).cache()
    rows = judged.collect()
    assert len(rows) == len(docs)
    for r in rows:
        words = docs[r.doc_id].encode().split()
        lines = [x for x in docs[r.doc_id].split("\n") if x.strip()]
        assert r.n_words == len(words) and r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert not (r.base_failed and r.kept)
    labels = spark.read.parquet(f"{base}/labels.parquet").filter("quality = 1")
    good = judged.join(labels, "doc_id").filter("not base_failed")
    assert good.filter("not kept").count() <= 0.01 * good.count()


def test_odd_rows_keep_their_columns(spark):
    prose = " ".join(f"ordinary{i} words" for i in range(40))
    docs = spark.createDataFrame(
        [(1, prose, None, 2.5), (1, prose, None, 2.5), (None, prose, "en", None), (3, None, "en", 1.0), (4, "", "en", 1.0), (5, "x " * 90_000, "en", 1.0)],
        "doc_id long, text string, lang string, n_words double",
    )
    kept = keep_good_texts(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1]
    assert keep_good_texts(docs.limit(0)).collect() == []
    assert keep_good_texts(docs.drop("lang")).filter(F.col("doc_id") == 1).count() == 2


def test_unnamed_and_rare_languages_are_judged_within_their_script(spark):
    # Words of random letters, made up for the test; the vocabulary covers Ethiopic letters by bytes.
    rng = random.Random(7)
    text = lambda first, n: " ".join("".join(chr(first + rng.randrange(n)) for _ in range(rng.randrange(2, 7))) for _ in range(250))
    latin = [(i, text(ord("a"), 26), None if i % 2 else f"l{i}") for i in range(60)]
    ethiopic = [(100 + i, text(0x1208, 64), None if i % 2 else "am") for i in range(6)]
    common = [(1000 + i, text(ord("a"), 26), "en") for i in range(1200)]
    kept = keep_good_texts(spark.createDataFrame(latin + ethiopic + common, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.filter("doc_id between 100 and 999").collect()} == set(range(100, 106))
