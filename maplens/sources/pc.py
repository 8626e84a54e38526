"""PC (``POWERMART``) exports flattened into keyed model tables.

Every table carries the mapping key ``(doc_id, mapping_name)``, where
``mapping_name`` is the MAPPING ``NAME`` without surrounding white space.
Two MAPPING elements of one document with the same key form one mapping;
positions then continue across them in document order.

All tables are narrow projections of the parsed document table: a mapping
lives entirely inside its document row, so resolving an instance's
definition, choosing the folder-level transformations a mapping uses and
numbering elements are row-local expressions with no shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.session import configure, keep
from maplens.sources.documents import parse_documents, quarantine_rows, read_table
from maplens.sources.xml_schemas import PC_DOCUMENT

KEY = ["doc_id", "mapping_name"]


class PcCorpus:
    """The PC model of a landed ``pc_exports`` table."""

    def __init__(self, exports: DataFrame):
        configure(exports.sparkSession)
        parsed = parse_documents(
            exports, "doc_id", PC_DOCUMENT, keep=["repository", "folder_name", "exported_at"]
        )
        self.documents = keep(parsed)

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "PcCorpus":
        return cls(read_table(spark, base_dir, "pc_exports"))

    # -- documents ---------------------------------------------------------

    @cached_property
    def accepted(self) -> DataFrame:
        return self.documents.filter(F.col("reject_reason").isNull())

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine_rows(self.documents, "doc_id", "pc_exports")

    @cached_property
    def folders(self) -> DataFrame:
        """One row per FOLDER of an accepted document, in document order."""
        return self.accepted.select(
            "doc_id",
            "repository",
            "exported_at",
            F.posexplode(
                F.flatten(
                    F.transform(
                        F.coalesce(F.col("doc.REPOSITORY"), F.array()),
                        lambda r: F.transform(
                            F.coalesce(r["FOLDER"], F.array()),
                            lambda f: F.struct(r["_NAME"].alias("repository_name"), f.alias("folder")),
                        ),
                    )
                )
            ).alias("folder_pos", "f"),
        ).select(
            "doc_id",
            "repository",
            "exported_at",
            "folder_pos",
            F.col("f.repository_name").alias("repository_name"),
            F.col("f.folder._NAME").alias("folder_name"),
            F.col("f.folder").alias("folder"),
        )

    @cached_property
    def mapping_elements(self) -> DataFrame:
        """One row per MAPPING element with its used transformations.

        ``used_tx`` holds the transformations inside the MAPPING followed by
        the folder-level ones that an instance names and no MAPPING element
        with the same key defines; each belongs to the first element using it.  ``inst_offset``/``conn_offset`` count the INSTANCE and
        CONNECTOR elements of earlier MAPPING elements with the same key, so
        positions continue across merged elements.
        """
        maps = self.accepted.select(
            "doc_id",
            "exported_at",
            "landed_at",
            F.flatten(
                F.transform(
                    F.coalesce(F.col("doc.REPOSITORY"), F.array()),
                    lambda r: F.flatten(
                        F.transform(
                            F.coalesce(r["FOLDER"], F.array()),
                            lambda f: F.transform(
                                F.coalesce(f["MAPPING"], F.array()),
                                lambda m: F.struct(
                                    r["_NAME"].alias("repository_name"),
                                    f["_NAME"].alias("folder_name"),
                                    F.trim(m["_NAME"]).alias("mapping_name"),
                                    m.alias("m"),
                                    F.filter(
                                        F.coalesce(f["TRANSFORMATION"], F.array()),
                                        lambda t: F.exists(
                                            F.coalesce(m["INSTANCE"], F.array()),
                                            lambda i: i["_TRANSFORMATION_NAME"] == t["_NAME"],
                                        ),
                                    ).alias("shared_tx"),
                                    F.size(F.coalesce(m["TRANSFORMATION"], F.array())).alias("n_inside"),
                                ),
                            ),
                        )
                    ),
                )
            ).alias("maps"),
        )

        def defined_elsewhere(t, m, i):
            """Inside any element of the same mapping, or already taken from the folder by an earlier one."""
            same = lambda x: x["mapping_name"].eqNullSafe(m["mapping_name"])
            named = lambda u: u["_NAME"] == t["_NAME"]
            return F.exists("maps", lambda x: same(x) & F.exists(F.coalesce(x["m"]["TRANSFORMATION"], F.array()), named)) | F.exists(
                F.slice("maps", 1, i), lambda x: same(x) & F.exists(x["shared_tx"], named)
            )

        offsets = F.transform(
            "maps",
            lambda m, i: m.withField(
                "used_tx",
                F.concat(
                    F.coalesce(m["m"]["TRANSFORMATION"], F.array()),
                    F.filter(m["shared_tx"], lambda t: ~F.coalesce(defined_elsewhere(t, m, i), F.lit(False))),
                ),
            ).withField(
                "inst_offset",
                F.aggregate(
                    F.slice("maps", 1, i),
                    F.lit(0),
                    lambda acc, x: acc
                    + F.when(x["mapping_name"] == m["mapping_name"], F.size(F.coalesce(x["m"]["INSTANCE"], F.array()))).otherwise(0),
                ),
            ).withField(
                "conn_offset",
                F.aggregate(
                    F.slice("maps", 1, i),
                    F.lit(0),
                    lambda acc, x: acc
                    + F.when(x["mapping_name"] == m["mapping_name"], F.size(F.coalesce(x["m"]["CONNECTOR"], F.array()))).otherwise(0),
                ),
            ),
        )
        return maps.select("doc_id", "exported_at", "landed_at", F.posexplode(offsets).alias("m_idx", "e")).select(
            "doc_id",
            F.col("e.mapping_name").alias("mapping_name"),
            "m_idx",
            "exported_at",
            "landed_at",
            F.col("e.repository_name").alias("repository_name"),
            F.col("e.folder_name").alias("folder_name"),
            F.col("e.m").alias("m"),
            F.col("e.used_tx").alias("used_tx"),
            F.col("e.n_inside").alias("n_inside"),
            F.col("e.inst_offset").alias("inst_offset"),
            F.col("e.conn_offset").alias("conn_offset"),
        )

    # -- model tables --------------------------------------------------------

    @cached_property
    def mappings(self) -> DataFrame:
        """One row per mapping with element counts (merged elements add)."""
        e = self.mapping_elements
        return e.groupBy(*KEY).agg(
            F.min_by("repository_name", "m_idx").alias("repository"),
            F.min_by("folder_name", "m_idx").alias("folder_name"),
            F.first("exported_at").alias("exported_at"),
            F.first("landed_at").alias("landed_at"),
            F.sum(F.size(F.coalesce(F.col("m.INSTANCE"), F.array()))).cast("int").alias("n_instances"),
            F.sum(F.size(F.coalesce(F.col("m.TRANSFORMATION"), F.array()))).cast("int").alias("n_transformations"),
            F.sum(
                F.aggregate(
                    F.coalesce(F.col("m.TRANSFORMATION"), F.array()),
                    F.lit(0),
                    lambda acc, t: acc + F.size(F.coalesce(t["TRANSFORMFIELD"], F.array())),
                )
            ).cast("int").alias("n_fields"),
            F.sum(F.size(F.coalesce(F.col("m.CONNECTOR"), F.array()))).cast("int").alias("n_connectors"),
        )

    @cached_property
    def instances(self) -> DataFrame:
        e = self.mapping_elements
        return keep(
            e.select(*KEY, "inst_offset", F.posexplode(F.col("m.INSTANCE")).alias("p", "i")).select(
                *KEY,
                (F.col("inst_offset") + F.col("p") + 1).cast("int").alias("pos"),
                F.col("i._NAME").alias("instance_name"),
                F.col("i._TYPE").alias("instance_type"),
                F.col("i._TRANSFORMATION_NAME").alias("transformation_name"),
                F.col("i._TRANSFORMATION_TYPE").alias("transformation_type"),
            )
        )

    @cached_property
    def connectors(self) -> DataFrame:
        e = self.mapping_elements
        return keep(
            e.select(*KEY, "conn_offset", F.posexplode(F.col("m.CONNECTOR")).alias("p", "c")).select(
                *KEY,
                (F.col("conn_offset") + F.col("p") + 1).cast("int").alias("pos"),
                F.col("c._FROMINSTANCE").alias("from_instance"),
                F.col("c._FROMINSTANCETYPE").alias("from_type"),
                F.col("c._FROMFIELD").alias("from_field"),
                F.col("c._TOINSTANCE").alias("to_instance"),
                F.col("c._TOINSTANCETYPE").alias("to_type"),
                F.col("c._TOFIELD").alias("to_field"),
            )
        )

    @cached_property
    def transformations(self) -> DataFrame:
        """Used transformations: inside the mapping first, then folder-level."""
        e = self.mapping_elements
        return keep(
            e.select(*KEY, "m_idx", "n_inside", F.posexplode("used_tx").alias("tx_pos", "t")).select(
                *KEY,
                "m_idx",
                "tx_pos",
                F.col("t._NAME").alias("tx_name"),
                F.col("t._TYPE").alias("tx_type"),
                F.when(F.col("tx_pos") < F.col("n_inside"), F.lit("mapping")).otherwise(F.lit("folder")).alias("defined_in"),
                F.col("t").alias("t"),
            )
        )

    @cached_property
    def ports(self) -> DataFrame:
        """One row per TRANSFORMFIELD of a used transformation."""
        t = self.transformations
        p = t.select(*KEY, "m_idx", "tx_pos", "tx_name", "tx_type", F.posexplode("t.TRANSFORMFIELD").alias("p", "f"))
        return keep(
            p.select(
                *KEY,
                "m_idx",
                "tx_pos",
                "tx_name",
                "tx_type",
                (F.col("p") + 1).cast("int").alias("pos"),
                F.col("f._NAME").alias("port_name"),
                F.col("f._DATATYPE").alias("datatype"),
                F.expr("try_cast(f._PRECISION AS BIGINT)").alias("precision"),
                F.expr("try_cast(f._SCALE AS BIGINT)").alias("scale"),
                F.col("f._PORTTYPE").alias("port_type"),
                F.col("f._EXPRESSION").alias("expression"),
                F.col("f._EXPRESSIONTYPE").alias("expression_type"),
                F.col("f._SORTDIRECTION").alias("sort_direction"),
                F.when(
                    F.col("tx_type") == "Joiner",
                    F.when(F.col("f._PORTTYPE").contains("/MASTER"), F.lit("Master")).otherwise(F.lit("Detail")),
                )
                .otherwise(F.col("f._GROUP"))
                .alias("group_name"),
                F.col("f._REF_FIELD").alias("ref_field"),
            )
        )

    @cached_property
    def properties(self) -> DataFrame:
        t = self.transformations
        return keep(
            t.select(*KEY, "m_idx", "tx_pos", "tx_name", "tx_type", F.posexplode("t.TABLEATTRIBUTE").alias("p", "a")).select(
                *KEY,
                "m_idx",
                "tx_pos",
                "tx_name",
                "tx_type",
                (F.col("p") + 1).cast("int").alias("pos"),
                F.col("a._NAME").alias("name"),
                F.col("a._VALUE").alias("value"),
            )
        )

    @cached_property
    def groups(self) -> DataFrame:
        t = self.transformations
        return keep(
            t.select(*KEY, "m_idx", "tx_pos", "tx_name", "tx_type", F.posexplode("t.GROUP").alias("p", "g")).select(
                *KEY,
                "m_idx",
                "tx_pos",
                "tx_name",
                "tx_type",
                (F.col("p") + 1).cast("int").alias("pos"),
                F.col("g._NAME").alias("group_name"),
                F.col("g._TYPE").alias("group_type"),
                F.col("g._EXPRESSION").alias("expression"),
            )
        )

    @cached_property
    def source_definitions(self) -> DataFrame:
        """Folder-level SOURCE elements, numbered within the document."""
        return self.accepted.select(
            "doc_id",
            F.posexplode(
                F.flatten(
                    F.transform(
                        F.coalesce(F.col("doc.REPOSITORY"), F.array()),
                        lambda r: F.flatten(
                            F.transform(
                                F.coalesce(r["FOLDER"], F.array()),
                                lambda f: F.transform(
                                    F.coalesce(f["SOURCE"], F.array()),
                                    lambda s: F.struct(f["_NAME"].alias("folder_name"), s.alias("s")),
                                ),
                            )
                        ),
                    )
                )
            ).alias("p", "x"),
        ).select(
            "doc_id",
            (F.col("p") + 1).cast("int").alias("pos"),
            F.col("x.folder_name").alias("folder_name"),
            F.col("x.s._NAME").alias("source_name"),
            F.col("x.s._BUSINESSNAME").alias("business_name"),
            F.col("x.s._DATABASETYPE").alias("database_type"),
            F.size(F.coalesce(F.col("x.s.SOURCEFIELD"), F.array())).cast("int").alias("n_fields"),
        )

    @cached_property
    def folder_transformations(self) -> DataFrame:
        """TRANSFORMATION elements directly in a FOLDER (shared definitions)."""
        return self.folders.select(
            "doc_id", "folder_pos", F.posexplode(F.col("folder.TRANSFORMATION")).alias("p", "t")
        ).select("doc_id", "folder_pos", "p", F.col("t._NAME").alias("tx_name"), F.col("t._TYPE").alias("tx_type"))

    def model_tables(self) -> dict[str, DataFrame]:
        """The model tables a corpus run writes, each keyed by the mapping."""
        return {
            "mappings": self.mappings,
            "instances": self.instances,
            "transformations": self.transformations.drop("t"),
            "ports": self.ports,
            "groups": self.groups,
            "properties": self.properties,
            "connectors": self.connectors,
        }
