"""Landed export tables: read, deduplicate, parse and classify documents.

A landed table holds one XML document per row and may contain exact copies
of a row.  ``parse_documents`` turns it into one row per file id with the
parsed document and, for unusable files, the reason and the raw text.

Scale notes: finding copies aggregates the id column alone; only rows of
duplicated ids are shuffled.  Parsing is a narrow map-side step, and the
parsed table is materialised once per corpus so that the many model tables
derived from it never parse a document twice.
"""

from __future__ import annotations

from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.sources.xml_schemas import XML_OPTIONS

REJECT_NULL = "null"
REJECT_EMPTY = "empty"
REJECT_MALFORMED = "malformed"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


# The root element, after a byte order mark, declarations, comments and instructions.
ROOT = r"(?s)^\x{FEFF}?(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)*+<([^\s/>]+)"


def _well_formed(documents: pd.Series) -> pd.Series:
    """Whether each text is one well-formed document; NULL stays NULL."""

    def judge(text: str) -> bool:
        try:
            expat.ParserCreate().Parse(text, True)
        except (expat.ExpatError, UnicodeEncodeError):
            return False
        return True

    return documents.map(judge, na_action="ignore").astype("boolean")


def broken_end(xml: Column) -> Column:
    """Whether a document, sound up to the end of its root element, has more than one root or text behind it.

    Nearly all documents end with the only end tag of their root, which the
    first test sees.  The others (roots without content, comments at the end,
    end tags quoted inside) are given to a strict parser.
    """
    end = F.concat(F.lit("</"), F.regexp_extract(xml, ROOT, 1))
    ends = (F.length(xml) - F.length(F.replace(xml, end, F.lit("")))) / F.length(end)
    plain = (ends == 1) & F.rtrim(F.translate(xml, "\t\r\n", "   ")).endswith(F.concat(end, F.lit(">")))
    return ~F.coalesce(F.pandas_udf(_well_formed, "boolean")(F.when(~plain, xml)), F.lit(True))


def reject_reason(xml: Column, parsed: Column) -> Column:
    """'null', 'empty' or 'malformed' for an unusable document, else NULL."""
    return (
        F.when(xml.isNull(), F.lit(REJECT_NULL))
        .when(xml.rlike(r"^\s*$"), F.lit(REJECT_EMPTY))
        .when(parsed.isNull() | parsed["_corrupt_record"].isNotNull() | broken_end(xml), F.lit(REJECT_MALFORMED))
    )


# Largest number of duplicated ids whose key set is broadcast (8 bytes each).
DUPLICATE_KEYS_BROADCAST_LIMIT = 4_000_000


def drop_copies(raw: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ``id_col``; rows sharing an id are copies.

    Only the id column is aggregated to find ids that occur more than once
    (a cheap hash aggregate on a long).  Rows of unique ids then pass, and
    only rows of duplicated ids are reduced.  The set of duplicated ids is
    counted and broadcast while it is small; a larger one is joined by
    shuffle in the same plan.  Of the copies, the one kept carries the
    earliest ``landed_at``.
    """
    duplicated = raw.groupBy(id_col).count().filter(F.col("count") > 1).select(id_col)
    n_duplicated = duplicated.count()
    if n_duplicated == 0:
        return raw
    keys = F.broadcast(duplicated) if n_duplicated <= DUPLICATE_KEYS_BROADCAST_LIMIT else duplicated
    unique_rows = raw.join(keys, id_col, "left_anti")
    others = [c for c in raw.columns if c not in (id_col, "landed_at")]
    copies = (
        raw.join(keys, id_col, "left_semi")
        .groupBy(id_col)
        .agg(F.min("landed_at").alias("landed_at"), *[F.first(c).alias(c) for c in others])
    )
    return unique_rows.unionByName(copies)


def parse_documents(raw: DataFrame, id_col: str, schema: str, keep: list[str]) -> DataFrame:
    """One row per distinct ``id_col``.

    Columns: ``id_col``, the ``keep`` columns, ``landed_at`` (earliest of the
    copies), ``reject_reason``, ``rejected_xml`` (raw text of an unusable
    document, else NULL) and ``doc`` (the parsed document, NULL if rejected).
    Parsing is a narrow, map-side step after copies are dropped.  The texts are
    spread over the cluster first: they compress so well that a single block
    of a file may hold thousands, which one task would parse alone.
    """
    distinct_rows = drop_copies(raw.select(id_col, *keep, "landed_at", "xml"), id_col).repartition(id_col)
    parsed = distinct_rows.withColumn("doc", F.from_xml(F.col("xml"), schema, XML_OPTIONS))
    reason = reject_reason(F.col("xml"), F.col("doc"))
    return parsed.select(
        id_col,
        *keep,
        "landed_at",
        reason.alias("reject_reason"),
        F.when(reason.isNotNull(), F.col("xml")).alias("rejected_xml"),
        F.when(reason.isNull(), F.col("doc").dropFields("_corrupt_record")).alias("doc"),
    )


def quarantine_rows(documents: DataFrame, id_col: str, source_table: str) -> DataFrame:
    """Rejected files of a parsed document table, in the quarantine layout."""
    return documents.filter(F.col("reject_reason").isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        F.col(id_col).cast("bigint").alias("file_id"),
        F.col("reject_reason").alias("reason"),
        F.col("landed_at"),
        F.col("rejected_xml").alias("xml"),
    )
