"""Table access and small helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.session import configure, scratch_path

# Words are maximal runs of characters other than these.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps read the written rows, so the loss of an executor never
    repeats the steps before.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(value: object) -> bytes:
    """An object of this library as bytes, for a broadcast; ``pickle.loads`` restores it where the library is missing, too."""
    return cloudpickle.dumps(value)


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def words_of(text: Column) -> Column:
    """Words of a text in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})"), F.lit(1))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Contents of a public vocabulary file (a few MB), to ship with a job."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def training_labels(labels: DataFrame, label: str, held_out: int, folds: int, max_rows: int) -> DataFrame:
    """Labels outside the held-out fold, one row per document, about ``max_rows`` at most.

    A larger set is thinned by a hash of the document id, so the result is
    small enough to broadcast.  NULL labels are ignored, and of several
    labels of one document the largest counts.
    """
    known = (
        labels.filter(F.col(label).isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
        .groupBy("doc_id")
        .agg(F.max(label).alias(label))
    )
    share = max_rows / max(known.count(), 1)
    if share < 1:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return known
