import hashlib
import re
from collections import defaultdict

from maplens.llm.exact_dedup import find_exact_copies


def _expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {
        (i, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    }


def test_groups_equal_brute_force(spark):
    rows = [(i, "same  text\nhere" if i % 3 else f"text {i % 50}") for i in range(900)]
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "\t\n"), (1004, "a b"), (1005, "a b"), (1006, "x " * 50_000), (1007, "x\n" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = find_exact_copies(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got} == _expected(rows)
    assert len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_repeated_rows_keep_one_and_clashing_columns_are_ignored(spark):
    docs = spark.createDataFrame(
        [(1, "a", 5, "k"), (1, "a", 5, "k"), (2, "a", 5, "k"), (None, "b", 5, "k")],
        "doc_id long, text string, group_size long, digest string",
    )
    got = find_exact_copies(docs).collect()
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in got) == [
        (-1, -1, 1, True), (1, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False),
    ]


def test_few_rows_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string").repartition(20)
        assert {(r.doc_id, r.keep_id) for r in find_exact_copies(docs).collect()} == {(1, 1), (2, 1), (3, 3)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_empty_table(spark):
    assert find_exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
