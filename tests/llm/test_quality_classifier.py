import os

from pyspark.sql import functions as F

from maplens.llm.quality_classifier import (
    Condition,
    quality_scores,
    score_quality,
    train_quality_model,
    tree_rules,
)

TREE = """RandomForestClassificationModel: uid=x, numTrees=2, numClasses=2, numFeatures=2
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    If (feature 0 <= 0.5)
     Predict: 0.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""


def test_rules_are_the_tree_paths():
    a = lambda above, t: Condition("a", above, t)
    b = lambda above, t: Condition("b", above, t)
    assert tree_rules(TREE, ["a", "b"]) == [
        (a(False, 1.5),), (a(False, 1.5), b(False, 2.0)), (a(False, 1.5), b(True, 2.0)), (a(True, 1.5),),
        (a(False, 0.5),), (a(True, 0.5),),
    ]


def test_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scored = quality_scores(spark, base)
    assert scored.count() == spark.read.parquet(f"{base}/documents.parquet").count()
    held = scored.filter("held_out").join(labels, "doc_id").filter("quality is not null")
    right, n, lost = held.agg(
        F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*"),
        F.sum(((F.col("predicted") == 0) & (F.col("quality") == 1)).cast("int")),
    ).first()
    assert right / n > 0.93 and lost / n < 0.03


def test_odd_rows_without_labels(spark):
    docs = spark.createDataFrame(
        [(None, None, 1.0), (1, "", 1.0), (1, "", 1.0), (2, "word " * 100_000, 1.0)],
        "doc_id long, text string, quality_score double",
    )
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert [r.quality_score for r in rows] == [0.5] * 4
    assert rows[0].asDict().keys() == {"doc_id", "text", "quality_score"}
    assert score_quality(docs.limit(0), train_quality_model(docs, labels)).collect() == []
