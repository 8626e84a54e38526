"""The PC model kept as tables, so that exports are parsed once and read many times.

Every table is bucketed by document.  A mapping lies within one document, so
joins and groupings inside mappings find their rows in the same bucket and
move nothing between machines, and a job reads only the columns that it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.session import configure
from maplens.sources.pc import KEY, PcCorpus

TABLES = ["mappings", "instances", "transformations", "ports", "groups", "properties", "connectors"]


class StoredPcCorpus(PcCorpus):
    """A PC model read from the tables that ``store_pc_model`` wrote.

    It serves all functions of ``maplens.plans.pc`` that take a corpus, but
    not those that need the parsed documents themselves.
    """

    def __init__(self, spark: SparkSession, name: str):
        configure(spark)
        # Lets joins on more columns than the document use its buckets, too.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        for table in [*TABLES, "source_definitions"]:
            setattr(self, table, spark.table(f"{name}_{table}"))


def store_pc_model(exports: DataFrame, name: str, buckets: int | None = None) -> StoredPcCorpus:
    """Parse ``exports`` and save the model as tables ``<name>_mappings``, ``<name>_ports`` and so on.

    ``buckets`` (the session's shuffle partitions unless given) should leave a
    few hundred MB to a bucket of the largest table.  Existing tables are an
    error, not overwritten.
    """
    spark = exports.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    corpus = PcCorpus(exports)
    for table, rows in (corpus.model_tables() | {"source_definitions": corpus.source_definitions}).items():
        rows = rows.withColumn("doc_id", F.col("doc_id").cast("bigint"))
        order = [c for c in KEY if c in rows.columns]
        rows.repartition(n, "doc_id").write.bucketBy(n, "doc_id").sortBy(*order).saveAsTable(f"{name}_{table}")
    return StoredPcCorpus(spark, name)
