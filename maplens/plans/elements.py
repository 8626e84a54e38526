"""What elements the exports of a corpus hold, and where."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.session import configure
from maplens.sources.documents import drop_copies, read_table

# Paths counted by one task before it passes them on.
PATHS_AT_ONCE = 200_000


def element_paths(xml: str | None) -> Counter:
    """Elements of a well-formed document by path from the root; none for any other text."""
    counts, path = Counter(), [""]

    def start(name: str, _: dict) -> None:
        path.append(f"{path[-1]}/{name}" if path[-1] else name)
        counts[path[-1]] += 1

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = lambda name: path.pop()
    try:
        parser.Parse(xml or "", True)
    except (expat.ExpatError, UnicodeEncodeError):
        return Counter()
    return counts


def count_elements(documents: DataFrame) -> DataFrame:
    """``path``, ``n_elements`` and ``n_documents`` over the ``xml`` column of all well-formed documents.

    Documents are parsed in tasks that keep counts alone, so one very large
    document needs no more than its own text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elements, holders = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(elements.keys(), pa.string()), pa.array(elements.values()), pa.array([holders[p] for p in elements])]
            return pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["path", "n", "d"])

        for batch in batches:
            for xml in batch.column(0):
                found = element_paths(xml.as_py())
                elements.update(found)
                holders.update(found.keys())
                if len(elements) > PATHS_AT_ONCE:
                    yield counted()
                    elements.clear()
                    holders.clear()
        yield counted()

    counts = documents.select("xml").mapInArrow(count, "path string, n long, d long")
    return counts.groupBy("path").agg(F.sum("n").alias("n_elements"), F.sum("d").alias("n_documents"))


def is_read(dialect: str) -> F.Column:
    """Whether the model tables take in the transformations at ``path``; NULL for other elements."""
    names = F.split("path", "/")
    up = lambda n: F.try_element_at(names, F.lit(-1 - n))
    if dialect == "PC":
        return F.when(up(0) == "TRANSFORMATION", F.coalesce(up(1).isin("MAPPING", "FOLDER"), F.lit(False)))
    inside = (up(1) == "transformations") & (up(2) == "mapping:Mapping")
    return F.when(up(0) == "AbstractTransformation", F.coalesce(inside, F.lit(False)))


def export_element_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elements of all readable exports by path, with the transformations that no model table takes in."""
    configure(spark)
    parts = []
    for dialect, table in (("PC", "pc_exports"), ("BDM", "bdm_exports")):
        documents = drop_copies(read_table(spark, base_dir, table).select("doc_id", "landed_at", "xml"), "doc_id")
        parts.append(count_elements(documents).select(F.lit(dialect).alias("dialect"), "*", is_read(dialect).alias("is_read")))
    return parts[0].unionByName(parts[1])
