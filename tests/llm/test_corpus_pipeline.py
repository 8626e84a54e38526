import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_shrink_the_corpus_and_keep_its_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    good = spark.read.parquet(f"{base}/labels.parquet").filter("quality = 1")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, base).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before.count()
        if name in ("quality classifier", "quality rules"):
            clean = before.join(good, "doc_id", "left_semi")
            assert clean.join(docs, "doc_id", "left_anti").count() <= 0.06 * clean.count()
    assert docs.count() == docs.select("doc_id").distinct().count()
    packed = corpus_pipeline.pack_sequences(spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048


def test_odd_tables_run_through(spark, data_dir):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "odd")).count() > 0
