"""Exact deduplication of texts that stays balanced under huge groups of copies.

Texts are compared by the SHA-256 of their form with white space collapsed.
A frequent-items sketch (Misra-Gries counters) names the digests that may
be held by many rows.  Their exact counts and first rows are then computed
and broadcast, so rows of large groups are decided where they are read.
All other digests belong to small groups and are shuffled normally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maplens.llm.common import WHITE_SPACE, read_table, stored

# A group that holds more than about one row in HEAVY_GROUPS is always found
# by a sketch of SKETCH_ITEMS counters; both bound what is broadcast.
HEAVY_GROUPS = 500
SKETCH_ITEMS = 4096


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose texts are equal up to the kind and amount of white space.

    Returns one row per input row: the id, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  A NULL text counts
    as empty and all empty texts form one group.  NULL ids sort after all
    others.  When the smallest id itself is repeated, one of its rows is kept.
    An empty table gives an empty result; other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), f"{WHITE_SPACE}+", " ")
    digests = stored(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")), "text-digests")

    # Candidates by a 64-bit key keep the sketch small; the exact count follows.
    # Sketches merge in two steps; both are grouped, as empty sketches cannot merge.
    frequent = (
        digests.groupBy((F.spark_partition_id() % 64).alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(xxhash64(digest), {SKETCH_ITEMS})").alias("s"))
        .groupBy((F.col("part") < 0).alias("all"))
        .agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(s, {SKETCH_ITEMS}), {HEAVY_GROUPS})").alias("top"))
        .select(F.explode("top.item").alias("key"))
    )
    heavy = (
        digests.join(F.broadcast(frequent), F.xxhash64("digest") == F.col("key"), "left_semi")
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    marked = digests.join(F.broadcast(heavy), "digest", "left")
    in_order = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    whole = Window.partitionBy("digest")
    small = marked.filter(F.col("group_size").isNull()).select(
        "digest",
        "id",
        F.first("id").over(in_order).alias("keep_id"),
        F.count("*").over(whole).alias("group_size"),
        (F.row_number().over(in_order) == 1).alias("kept"),
    )
    # In a large group only the rows that carry the kept id can tie.
    large = marked.filter(F.col("group_size").isNotNull())
    first = F.col("id").eqNullSafe(F.col("keep_id"))
    repeats = Window.partitionBy("digest").orderBy("id")
    keepers = large.filter(first).withColumn("kept", F.row_number().over(repeats) == 1)
    others = large.filter(~first).withColumn("kept", F.lit(False))
    return small.unionByName(keepers).unionByName(others).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    return find_exact_copies(read_table(spark, base_dir, "documents"))
