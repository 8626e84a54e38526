"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.llm import line_dedup, packing, quality_classifier, quality_rules, simhash_dedup
from maplens.llm.common import read_table, stored
from maplens.session import configure


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones rejects."""
    model = quality_classifier.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_quality(docs, model)
    return scored.filter(F.col("quality_score") >= quality_classifier.ACCEPT).select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the length, repetition or vocabulary rules."""
    configure(spark)
    return quality_rules.keep_good_texts(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stand earlier in the corpus, and documents with nothing else."""
    configure(spark)
    cleaned = line_dedup.remove_repeated_lines(docs)
    emptied = F.col("removed").isNotNull() & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    cleaned = cleaned.filter(~emptied)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    configure(spark)
    return simhash_dedup.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    configure(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
