import random

from pyspark.sql import functions as F

from maplens.llm.line_dedup import MIN_WORDS, document_repeats, remove_repeated_lines, within_one_edit


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words) + 1), rng.randrange(3)
        words[at : at + (kind != 0)] = [rng.choice("vwxyz")] * (kind != 1)
    return words


def test_bit_parallel_distance(spark):
    rng = random.Random(1)
    pairs = [([], []), ([], ["a"]), (["a"], []), (["a", "b"], [])]
    for _ in range(400):
        a = [rng.choice("ab") for _ in range(rng.randrange(1, 8))]
        pairs.append((a, _changed(rng, a, rng.randrange(3)) if rng.random() < 0.8 else [rng.choice("ab") for _ in range(rng.randrange(8))]))
    rows = spark.createDataFrame(pairs, "a array<string>, b array<string>").withColumn("near", within_one_edit(F.col("a"), F.col("b"))).collect()
    assert [r.near for r in rows] == [_edits(a, b) <= 1 for a, b in pairs]


def _expected(docs):
    """Texts without the lines that equal an earlier line or lie near one that stays."""
    seen, stay, kept = [], [], {}
    for doc_id, text in sorted(docs):
        lines = []
        for line in text.split("\n"):
            words = line.split()
            near = any(min(len(words), len(s)) >= MIN_WORDS and _edits(words, s) <= 1 for s in stay if abs(len(s) - len(words)) < 2)
            if not words or not near and words not in seen:
                lines.append(line)
                stay += [words] if words else []
            seen += [words] if words else []
        kept[doc_id] = "\n".join(lines)
    return kept


def test_lines_equal_brute_force(spark):
    rng = random.Random(2)
    lines = [[rng.choice("abcdefgh") for _ in range(n)] for n in (3, 9, 10, 11, 12, 17, 30, 41)]
    docs = []
    for i in range(60):
        some = [" ".join(_changed(rng, rng.choice(lines), rng.choice([0, 0, 1, 1, 2]))) for _ in range(rng.randrange(5))]
        docs.append((i, "\n".join([*some, "", " own line " + str(i)])))
    got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == _expected(docs)


def test_chains_keep_a_near_copy(spark):
    """Each line of the chain, made up for the test, changes one more word."""
    lines = [" ".join(f"new{i}" if i < n else f"old{i}" for i in range(12)) for n in range(9)]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.text} == {0, 2, 4, 6, 8}
    assert {r.doc_id: r.removed[0].first_doc_id for r in got if r.removed} == {1: 0, 3: 2, 5: 4, 7: 6}


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(2, "a b\nc", 1), (1, "a b", 1), (1, "a b", 1), (3, None, 1), (4, "", 1), (None, "x " * 60_000 + "\nx y", 1), (5, "x y\n\nx y", 1)],
        "doc_id long, text string, removed int",
    )
    got = remove_repeated_lines(docs).collect()
    assert len(got) == 7
    texts = {r.doc_id: r.text for r in got}
    assert (texts[1], texts[2], texts[3], texts[4], texts[5]) == ("a b", "c", None, "", "")
    assert [tuple(x) for x in next(r for r in got if r.doc_id == 2).removed] == [(0, 1)]
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_every_document_has_a_row(spark, data_dir):
    rows = document_repeats(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert any(r.removed for r in rows) and all(x.first_doc_id <= r.doc_id for r in rows for x in r.removed)
