"""BDM (``imx:IMX``) exports flattened into keyed model tables.

Mappings are keyed by ``(doc_id, mapping_name)`` with the name trimmed.
Ids are read from ``imx:id`` else ``id`` and types from ``xsi:type`` else
``type``.  As for PC, every table is a narrow projection of the parsed
document table; the only document-level lookup (a flat-file data source
named by a transformation's ``dso``) is an equi-join on ``(doc_id, id)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.functions import datatype_of, kind_of, system_of
from maplens.session import configure, keep
from maplens.sources.documents import parse_documents, quarantine_rows, read_table
from maplens.sources.xml_schemas import BDM_DOCUMENT

KEY = ["doc_id", "mapping_name"]

# Port families of a transformation: (family, interface array path, field
# array path inside one interface, whether the interface name is the group).
PORT_FAMILIES = [
    ("joiner", ["joinerInterfaces", "JoinerDataInterface"], ["joinerFields", "JoinerField"], True),
    ("filter", ["filterInterface", "FilterDataInterface"], ["filterFields", "FilterField"], False),
    ("sequence", ["sequenceGenInterfaces", "SequenceDataInterface"], ["sequenceGenFields", "SequenceField"], False),
    ("sorter", ["sorterDataInterface", "SorterDataInterface"], ["sorterFields", "SorterField"], False),
    ("expression", ["expressionInterface", "ExpressionDataInterface"], ["expressionFields", "ExpressionField"], False),
    ("aggregator", ["aggregatorInterface", "AggregatorDataInterface"], ["aggregatorFields", "AggregatorField"], False),
    ("relational", ["anonymousDso", "ownedCapabilityTypes", "ComplexType"], ["features", "StructuralFeature"], False),
    ("router", ["routerInterfaces", "RouterDataInterface"], ["routerFields", "RouterField"], True),
    ("union", ["unionInterfaces", "UnionDataInterface"], ["unionFields", "UnionField"], True),
    ("update_strategy", ["updateStrategyInterface", "UpdateStrategyDataInterface"], ["updateStrategyFields", "UpdateStrategyField"], False),
    ("sql", ["sqlInterfaces", "SqlDataInterface"], ["sqlFields", "SqlField"], True),
    ("java", ["javaInterfaces", "JavaDataInterface"], ["javaFields", "JavaField"], True),
]


def _path(c: Column, path: list[str]) -> Column:
    for p in path:
        c = c[p]
    return c


def _arr(c: Column) -> Column:
    return F.coalesce(c, F.array())


def any_id(s: Column) -> Column:
    """An element id, prefixed spelling first."""
    return F.coalesce(s["_imx:id"], s["_id"])


def any_type(s: Column) -> Column:
    """An element type, prefixed spelling first."""
    return F.coalesce(s["_xsi:type"], s["_type"])


def _field(f: Column, family: str, group: Column) -> Column:
    return F.struct(
        F.lit(family).alias("family"),
        group.alias("group_name"),
        any_id(f).alias("port_id"),
        f["_name"].alias("port_name"),
        any_type(f).alias("field_type"),
        f["_precision"].alias("precision"),
        f["_scale"].alias("scale"),
        f["_input"].alias("input"),
        f["_output"].alias("output"),
        f["_expression"].alias("expression"),
    )


def _family_fields(t: Column, family: str, iface_path: list[str], field_path: list[str], grouped: bool) -> Column:
    ifaces = _arr(_path(t, iface_path))
    return F.flatten(
        F.transform(
            ifaces,
            lambda i: F.transform(
                _arr(_path(i, field_path)),
                lambda f: _field(f, family, i["_name"] if grouped else F.lit(None).cast("string")),
            ),
        )
    )


class BdmCorpus:
    """The BDM model of a landed ``bdm_exports`` table."""

    def __init__(self, exports: DataFrame):
        configure(exports.sparkSession)
        parsed = parse_documents(exports, "doc_id", BDM_DOCUMENT, keep=["project", "folder_name", "exported_at"])
        self.documents = keep(parsed)

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "BdmCorpus":
        return cls(read_table(spark, base_dir, "bdm_exports"))

    @cached_property
    def accepted(self) -> DataFrame:
        return self.documents.filter(F.col("reject_reason").isNull())

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine_rows(self.documents, "doc_id", "bdm_exports")

    @cached_property
    def mapping_elements(self) -> DataFrame:
        """One row per mapping:Mapping element, with offsets for merged keys.

        ``tx_offset``, ``inst_offset`` and ``port_offset`` count elements of
        earlier mapping elements with the same trimmed name.
        """
        maps = self.accepted.select(
            "doc_id",
            "project",
            "folder_name",
            "exported_at",
            "landed_at",
            F.transform(
                _arr(F.col("doc.`mapping:Mapping`")),
                lambda m: F.struct(
                    F.trim(m["_name"]).alias("mapping_name"),
                    any_id(m).alias("mapping_id"),
                    m.alias("m"),
                    F.size(_arr(m["transformations"]["AbstractTransformation"])).alias("n_tx"),
                    F.size(_arr(m["instances"]["Instance"])).alias("n_inst"),
                    F.flatten(
                        F.transform(
                            _arr(m["instances"]["Instance"]),
                            lambda i: F.flatten(
                                F.transform(
                                    _arr(i["ports"]["TransformationFieldPort"]),
                                    lambda p: F.concat(
                                        F.array(
                                            F.struct(
                                                i["_name"].alias("instance_name"),
                                                any_id(p).alias("port_id"),
                                                F.lit(None).cast("string").alias("parent_port_id"),
                                                p["_transformationField"].alias("field_id"),
                                                p["_fromPort"].alias("from_port"),
                                                p["_toPorts"].alias("to_ports"),
                                            )
                                        ),
                                        F.transform(
                                            _arr(p["children"]["NestedPort"]),
                                            lambda c: F.struct(
                                                i["_name"].alias("instance_name"),
                                                any_id(c).alias("port_id"),
                                                any_id(p).alias("parent_port_id"),
                                                c["_structuralFeature"].alias("field_id"),
                                                c["_fromPort"].alias("from_port"),
                                                c["_toPorts"].alias("to_ports"),
                                            ),
                                        ),
                                    ),
                                )
                            ),
                        )
                    ).alias("ports"),
                ),
            ).alias("maps"),
        )

        def offset(count: str):
            return lambda m, i: F.aggregate(
                F.slice("maps", 1, i),
                F.lit(0),
                lambda acc, x: acc + F.when(x["mapping_name"] == m["mapping_name"], x[count]).otherwise(0),
            )

        with_offsets = F.transform(
            "maps",
            lambda m, i: m.withField("tx_offset", offset("n_tx")(m, i))
            .withField("inst_offset", offset("n_inst")(m, i))
            .withField("port_offset", F.aggregate(
                F.slice("maps", 1, i),
                F.lit(0),
                lambda acc, x: acc + F.when(x["mapping_name"] == m["mapping_name"], F.size(x["ports"])).otherwise(0),
            )),
        )
        return maps.select(
            "doc_id", "project", "folder_name", "exported_at", "landed_at", F.posexplode(with_offsets).alias("m_idx", "e")
        ).select(
            "doc_id",
            F.col("e.mapping_name").alias("mapping_name"),
            "m_idx",
            F.col("e.mapping_id").alias("mapping_id"),
            "project",
            "folder_name",
            "exported_at",
            "landed_at",
            F.col("e.m").alias("m"),
            F.col("e.ports").alias("ports"),
            F.col("e.tx_offset").alias("tx_offset"),
            F.col("e.inst_offset").alias("inst_offset"),
            F.col("e.port_offset").alias("port_offset"),
        )

    @cached_property
    def file_sources(self) -> DataFrame:
        """Document-level flat-file data sources, keyed by generator id."""
        return self.accepted.select("doc_id", F.explode(F.col("doc.`datasource:FlatByteDataSource`")).alias("s")).select(
            "doc_id",
            any_id(F.col("s.defaultGenerator")).alias("generator_id"),
            F.col("s._name").alias("source_name"),
            F.col("s.defaultReaderConfig._sourceFileName").alias("reader_file"),
            F.col("s.defaultReaderConfig.`_sourceFileDirectory.`").alias("reader_directory"),
            F.col("s.defaultWriterConfig").isNotNull().alias("has_writer"),
            F.col("s.defaultWriterConfig._targetFileName").alias("writer_file"),
            F.col("s.defaultWriterConfig.`_targetFileDirectory.`").alias("writer_directory"),
            F.flatten(
                F.transform(
                    _arr(F.col("s.defaultGenerator.ownedCapabilityTypes.ComplexType")),
                    lambda ct: F.transform(_arr(ct["features"]["StructuralFeature"]), lambda f: _field(f, "flat_file", F.lit(None).cast("string"))),
                )
            ).alias("fields"),
        )

    @cached_property
    def mappings(self) -> DataFrame:
        e = self.mapping_elements
        n_files = self.accepted.select(
            "doc_id", F.size(_arr(F.col("doc.`datasource:FlatByteDataSource`"))).cast("int").alias("n_file_sources")
        )
        summary = e.groupBy(*KEY).agg(
            F.first("mapping_id", ignorenulls=True).alias("mapping_id"),
            F.first("project").alias("project"),
            F.first("folder_name").alias("folder_name"),
            F.first("exported_at").alias("exported_at"),
            F.first("landed_at").alias("landed_at"),
            F.sum(F.size(_arr(F.col("m.transformations.AbstractTransformation")))).cast("int").alias("n_transformations"),
            F.sum(F.size(_arr(F.col("m.instances.Instance")))).cast("int").alias("n_instances"),
            F.sum(F.size("ports")).cast("int").alias("n_ports"),
            F.sum(
                F.aggregate(
                    _arr(F.col("m.instances.Instance")),
                    F.lit(0),
                    lambda acc, i: acc + F.size(_arr(i["fromOutlineLinks"]["OutlineLink"])),
                )
            ).cast("int").alias("n_links"),
        )
        return summary.join(n_files, "doc_id", "left")

    @cached_property
    def transformations(self) -> DataFrame:
        e = self.mapping_elements
        t = e.select(*KEY, "tx_offset", F.posexplode(F.col("m.transformations.AbstractTransformation")).alias("p", "t"))
        return keep(
            t.select(
                *KEY,
                (F.col("tx_offset") + F.col("p") + 1).cast("int").alias("pos"),
                any_id(F.col("t")).alias("tx_id"),
                F.col("t._name").alias("tx_name"),
                any_type(F.col("t")).alias("tx_type"),
                kind_of(any_type(F.col("t"))).alias("kind"),
                F.col("t._dso").alias("dso_id"),
                "t",
            )
        )

    @cached_property
    def instances(self) -> DataFrame:
        """Instances with the kind of the same-named transformation."""
        e = self.mapping_elements
        i = e.select(*KEY, "inst_offset", F.posexplode(F.col("m.instances.Instance")).alias("p", "i")).select(
            *KEY,
            (F.col("inst_offset") + F.col("p") + 1).cast("int").alias("pos"),
            any_id(F.col("i")).alias("instance_id"),
            F.col("i._name").alias("instance_name"),
            F.col("i.fromOutlineLinks.OutlineLink").alias("links"),
        )
        kinds = self.transformations.groupBy(*KEY, F.col("tx_name").alias("instance_name")).agg(
            F.min_by("kind", "pos").alias("kind")
        )
        return keep(
            i.join(kinds, [*KEY, "instance_name"], "left")
        )

    @cached_property
    def outline_links(self) -> DataFrame:
        return self.instances.select(
            *KEY,
            "instance_name",
            F.col("instance_id").alias("from_id"),
            F.col("kind").alias("from_kind"),
            F.explode_outer("links").alias("l"),
        ).select(*KEY, "instance_name", "from_id", "from_kind", F.col("l._toInstance").alias("to_id"))

    @cached_property
    def instance_ports(self) -> DataFrame:
        e = self.mapping_elements
        return keep(
            e.select(*KEY, "port_offset", F.posexplode("ports").alias("p", "x")).select(
                *KEY,
                (F.col("port_offset") + F.col("p") + 1).cast("int").alias("pos"),
                F.col("x.instance_name").alias("instance_name"),
                F.col("x.port_id").alias("port_id"),
                F.col("x.parent_port_id").alias("parent_port_id"),
                F.col("x.field_id").alias("field_id"),
                F.col("x.from_port").alias("from_port"),
                F.col("x.to_ports").alias("to_ports"),
            )
        )

    @cached_property
    def port_catalog(self) -> DataFrame:
        """Every field of every transformation across all port families.

        Flat-file fields come from the data source whose generator id the
        transformation's ``dso`` names (an equi-join on ``(doc_id, id)``).
        """
        t = self.transformations
        own = t.select(
            *KEY,
            "pos",
            "tx_name",
            "tx_type",
            "kind",
            F.posexplode(F.concat(*[_family_fields(F.col("t"), *fam) for fam in PORT_FAMILIES])).alias("field_pos", "f"),
        )
        files = self.file_sources.select("doc_id", F.col("generator_id").alias("dso_id"), "fields")
        linked = t.filter(F.col("dso_id").isNotNull()).select(*KEY, "pos", "tx_name", "tx_type", "kind", "dso_id")
        flat = linked.join(files, ["doc_id", "dso_id"], "inner").select(
            *KEY, "pos", "tx_name", "tx_type", "kind", F.posexplode("fields").alias("field_pos", "f")
        ).withColumn("field_pos", F.col("field_pos") + 1_000_000)
        fields = own.unionByName(flat)
        return keep(
            fields.select(
                *KEY,
                F.col("pos").alias("tx_pos"),
                "field_pos",
                "tx_name",
                "tx_type",
                "kind",
                F.col("f.family").alias("family"),
                F.col("f.group_name").alias("group_name"),
                F.col("f.port_name").alias("port_name"),
                F.col("f.port_id").alias("port_id"),
                datatype_of(F.col("f.field_type")).alias("datatype"),
                F.expr("try_cast(f.precision AS BIGINT)").alias("precision"),
                F.expr("try_cast(f.scale AS BIGINT)").alias("scale"),
                F.coalesce(F.col("f.input") == "true", F.lit(False)).alias("is_input"),
                F.coalesce(F.col("f.output") == "true", F.lit(False)).alias("is_output"),
                F.col("f.expression").alias("expression"),
            )
        )

    @cached_property
    def endpoints(self) -> DataFrame:
        """Relational and flat-file endpoints of every transformation."""
        t = self.transformations
        first_cfg = F.col("t.anonymousDso.defaultConfigs.DSORuntimeConfig")[0]
        relational = t.filter(F.col("t.anonymousDso").isNotNull()).select(
            *KEY,
            "tx_name",
            "tx_type",
            "kind",
            F.coalesce(first_cfg["_connectionName"], F.lit("")).alias("connection_name"),
            system_of(first_cfg["_connectInfo"]).alias("system_type"),
            F.col("t.anonymousDso._name").alias("object_name"),
            F.coalesce(F.col("t.anonymousDso._tableDefinitions"), F.col("t.anonymousDso._tableDefinition")).alias("table_id"),
            F.lit(None).cast("string").alias("directory"),
        )
        files = self.file_sources.select(
            "doc_id", F.col("generator_id").alias("dso_id"), "reader_file", "reader_directory", "has_writer", "writer_file", "writer_directory"
        )
        use_writer = (F.col("kind") == "target") & F.col("has_writer")
        flat = t.filter(F.col("dso_id").isNotNull()).join(files, ["doc_id", "dso_id"], "inner").select(
            *KEY,
            "tx_name",
            "tx_type",
            "kind",
            F.lit("").alias("connection_name"),
            F.lit("FlatFile").alias("system_type"),
            F.when(use_writer, F.col("writer_file")).otherwise(F.col("reader_file")).alias("object_name"),
            F.lit(None).cast("string").alias("table_id"),
            F.when(use_writer, F.col("writer_directory")).otherwise(F.col("reader_directory")).alias("directory"),
        )
        return keep(
            relational.unionByName(flat).distinct()
        )

    def model_tables(self) -> dict[str, DataFrame]:
        return {
            "mappings": self.mappings,
            "transformations": self.transformations.drop("t"),
            "instances": self.instances.drop("links"),
            "ports": self.instance_ports,
            "links": self.outline_links.drop("from_kind"),
            "endpoints": self.endpoints,
            "port_catalog": self.port_catalog,
        }
