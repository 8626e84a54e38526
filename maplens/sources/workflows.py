"""PC workflow exports: session extensions and the connections they assign."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.session import configure, keep
from maplens.sources.documents import parse_documents, quarantine_rows, read_table
from maplens.sources.xml_schemas import PC_WORKFLOW_DOCUMENT


class PcWorkflows:
    """Parsed ``pc_workflows`` table, one row per workflow file id."""

    def __init__(self, workflows: DataFrame):
        configure(workflows.sparkSession)
        parsed = parse_documents(workflows, "wf_doc_id", PC_WORKFLOW_DOCUMENT, keep=["doc_id"])
        self.documents = keep(parsed)

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "PcWorkflows":
        return cls(read_table(spark, base_dir, "pc_workflows"))

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine_rows(self.documents, "wf_doc_id", "pc_workflows")

    @cached_property
    def session_extensions(self) -> DataFrame:
        """Distinct session-extension connections of every accepted file.

        An extension without a connection reference gives one row with NULL
        connection columns (``explode_outer``).
        """
        docs = self.documents.filter(F.col("reject_reason").isNull())
        sessions = docs.select(
            "wf_doc_id",
            "doc_id",
            F.explode(
                F.flatten(
                    F.transform(
                        F.coalesce(F.col("doc.REPOSITORY"), F.array()),
                        lambda r: F.flatten(
                            F.transform(
                                F.coalesce(r["FOLDER"], F.array()),
                                lambda f: F.flatten(
                                    F.transform(
                                        F.coalesce(f["WORKFLOW"], F.array()),
                                        lambda w: F.transform(
                                            F.coalesce(w["SESSION"], F.array()),
                                            lambda s: F.struct(w["_NAME"].alias("workflow_name"), s.alias("s")),
                                        ),
                                    )
                                ),
                            )
                        ),
                    )
                )
            ).alias("x"),
        )
        ext = sessions.select(
            "wf_doc_id",
            "doc_id",
            F.col("x.workflow_name").alias("workflow_name"),
            F.trim(F.col("x.s._MAPPINGNAME")).alias("mapping_name"),
            F.explode(F.col("x.s.SESSIONEXTENSION")).alias("e"),
        )
        refs = ext.select(
            "wf_doc_id",
            "doc_id",
            "workflow_name",
            "mapping_name",
            F.col("e._SINSTANCENAME").alias("instance_name"),
            F.col("e._TYPE").alias("extension_type"),
            F.explode_outer(F.col("e.CONNECTIONREFERENCE")).alias("r"),
        )
        return refs.select(
            F.col("wf_doc_id").cast("bigint").alias("wf_doc_id"),
            F.col("doc_id").cast("bigint").alias("doc_id"),
            "workflow_name",
            "mapping_name",
            "instance_name",
            "extension_type",
            F.col("r._CONNECTIONNAME").alias("connection_name"),
            F.col("r._CONNECTIONSUBTYPE").alias("connection_subtype"),
        ).distinct()

    @cached_property
    def session_connections(self) -> DataFrame:
        """Document-scoped connections: one row per distinct assignment."""
        return (
            self.session_extensions.filter(F.col("doc_id").isNotNull() & F.col("connection_subtype").isNotNull())
            .select("doc_id", "instance_name", "extension_type", "connection_name", "connection_subtype")
            .distinct()
        )
