"""BDM model listings, port-level lineage and the BDM documentation reports.

Same conventions as the PC plans: ``*_of`` functions take a ``BdmCorpus``;
the ``(spark, base_dir)`` functions are the runnable jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.functions import ordered_join, pair, split_bdm_condition
from maplens.session import scratch_path
from maplens.sources.bdm import KEY, BdmCorpus
from maplens.sources.sinks import write_tables

# -- listings --------------------------------------------------------------------


def transformations_of(b: BdmCorpus) -> DataFrame:
    return b.transformations.select(
        F.col("doc_id").cast("bigint"), "mapping_name", "pos", "tx_id", "tx_name", "tx_type", "kind", "dso_id"
    )


def mapping_instances_of(b: BdmCorpus) -> DataFrame:
    return b.instances.select(F.col("doc_id").cast("bigint"), "mapping_name", "pos", "instance_id", "instance_name", "kind")


def outline_links_of(b: BdmCorpus) -> DataFrame:
    return b.outline_links.select(F.col("doc_id").cast("bigint"), "mapping_name", "instance_name", "from_id", "to_id")


def endpoints_of(b: BdmCorpus) -> DataFrame:
    return b.endpoints.select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        "tx_name",
        "tx_type",
        "connection_name",
        "system_type",
        "object_name",
        "table_id",
        "directory",
    )


def port_catalog_of(b: BdmCorpus) -> DataFrame:
    return b.port_catalog.select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        "tx_name",
        "kind",
        "group_name",
        "port_name",
        "port_id",
        "datatype",
        "precision",
        "scale",
        "is_input",
        "is_output",
        "expression",
    )


def instance_ports_of(b: BdmCorpus) -> DataFrame:
    return b.instance_ports.select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        "pos",
        "instance_name",
        "port_id",
        "parent_port_id",
        "field_id",
        "from_port",
        "to_ports",
    )


def instance_edges_of(b: BdmCorpus) -> DataFrame:
    """Outline links resolved to instance names and kinds; unknown ids dropped."""
    links = b.outline_links.filter(F.col("to_id").isNotNull())
    dst = b.instances.select(*KEY, F.col("instance_id").alias("to_id"), F.col("instance_name").alias("to_instance"), F.col("kind").alias("to_kind"))
    # the from side is the link's own instance, whose kind the link row carries
    return (
        links.join(dst, [*KEY, "to_id"], "inner")
        .select(
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            F.col("instance_name").alias("from_instance"),
            "from_kind",
            "to_instance",
            "to_kind",
        )
        .distinct()
    )


def _port_links(b: BdmCorpus) -> DataFrame:
    """Distinct (p, q) port-id pairs: q listed in p.toPorts, or q.fromPort = p."""
    ports = b.instance_ports
    by_to = ports.filter(F.col("to_ports").isNotNull()).select(
        *KEY, F.col("port_id").alias("p_id"), F.explode(F.split(F.trim("to_ports"), r"\s+")).alias("q_id")
    ).filter(F.col("q_id") != "")
    by_from = ports.filter(F.col("from_port").isNotNull()).select(*KEY, F.col("from_port").alias("p_id"), F.col("port_id").alias("q_id"))
    return by_to.unionByName(by_from).distinct()


def _resolved_ports(b: BdmCorpus) -> DataFrame:
    """Instance ports with the catalog row their field resolves to."""
    cat = b.port_catalog.select(
        *KEY,
        F.col("tx_name").alias("instance_name"),
        F.col("port_id").alias("field_id"),
        F.col("kind").alias("c_kind"),
        F.col("group_name").alias("c_group"),
        F.col("port_name").alias("c_port"),
    )
    return b.instance_ports.join(cat, [*KEY, "instance_name", "field_id"], "inner")


def port_neighbours_of(b: BdmCorpus) -> DataFrame:
    links = _port_links(b)
    rp = _resolved_ports(b)
    frm = rp.select(
        *KEY,
        F.col("port_id").alias("p_id"),
        F.col("instance_name").alias("from_tx"),
        F.col("c_kind").alias("from_kind"),
        F.col("c_group").alias("from_group"),
        F.col("c_port").alias("from_port"),
    )
    to = rp.select(
        *KEY,
        F.col("port_id").alias("q_id"),
        F.col("instance_name").alias("to_tx"),
        F.col("c_kind").alias("to_kind"),
        F.col("c_group").alias("to_group"),
        F.col("c_port").alias("to_port"),
        F.col("pos").alias("to_pos"),
    )
    return (
        links.join(frm, [*KEY, "p_id"], "inner")
        .join(to, [*KEY, "q_id"], "inner")
        .select(
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            "from_tx",
            "from_kind",
            "from_group",
            "from_port",
            "to_tx",
            "to_kind",
            "to_group",
            "to_port",
            "to_pos",
        )
        .distinct()
    )


def unresolved_ports_of(b: BdmCorpus) -> DataFrame:
    cat = b.port_catalog.select(*KEY, F.col("tx_name").alias("instance_name"), F.col("port_id").alias("field_id"))
    return (
        b.instance_ports.filter(F.col("field_id").isNotNull())
        .join(cat, [*KEY, "instance_name", "field_id"], "left_anti")
        .select(F.col("doc_id").cast("bigint"), "mapping_name", "instance_name", "port_id", "field_id")
    )


# -- reports ------------------------------------------------------------------------


def _tx(b: BdmCorpus, tx_type: str) -> DataFrame:
    return b.transformations.filter(F.col("tx_type") == tx_type).withColumn("doc_id", F.col("doc_id").cast("bigint"))


def report_source_of(b: BdmCorpus) -> DataFrame:
    e = endpoints_of(b)
    return e.filter(F.col("tx_type").contains("SourceTx") & F.col("system_type").isNotNull()).select(
        "doc_id",
        "mapping_name",
        F.col("tx_name").alias("source_name"),
        "connection_name",
        F.col("system_type").alias("source_type"),
        F.col("object_name").alias("source_object"),
    )


def report_target_of(b: BdmCorpus) -> DataFrame:
    e = endpoints_of(b)
    return e.filter(F.col("tx_type").contains("TargetTx") & F.col("system_type").isNotNull()).select(
        "doc_id",
        "mapping_name",
        F.col("tx_name").alias("source_name"),
        "connection_name",
        F.col("system_type").alias("source_type"),
        F.col("object_name").alias("source_object"),
        F.when(F.col("system_type") == "FlatFile", F.col("directory")).alias("directory"),
    )


def report_filter_of(b: BdmCorpus) -> DataFrame:
    return _tx(b, "filter:FilterTx").select(
        "doc_id",
        "mapping_name",
        F.col("tx_name").alias("filter_name"),
        F.lit("Advanced").alias("filter_type"),
        F.col("t._filterCondition").alias("advanced_filter_condition"),
    )


def report_sql_of(b: BdmCorpus) -> DataFrame:
    return _tx(b, "sqltx:SqlTx").select(
        "doc_id",
        "mapping_name",
        F.col("tx_name").alias("transformation_name"),
        F.lit("").alias("connection_name"),
        F.col("t._sqlQuery").alias("sql_type"),
        F.lit("").alias("field_mapping"),
        F.col("t._active").alias("is_active"),
        F.lit("").alias("auto_commit"),
        F.col("t._isContinueOnErrorSelected").alias("is_continue_on_error"),
        F.col("t._maxOutRowCount").alias("max_output_row_count"),
        F.lit("").alias("transformation_scope"),
        F.lit("").alias("add_numrowsaffected_port"),
    )


def report_java_of(b: BdmCorpus) -> DataFrame:
    return _tx(b, "javatx:JavaTx").select(
        "doc_id",
        "mapping_name",
        F.col("tx_name").alias("transformation_name"),
        F.col("t._active").alias("is_active"),
        F.col("t._scope").alias("transformation_scope"),
        F.lit("").alias("enable_high_precision"),
        F.lit("").alias("classpath"),
        F.col("t._importPackagesSnippet").alias("import_packages"),
        F.col("t._helperCodeSnippet").alias("helper_code"),
        F.col("t._onInputRowMethodSnippet").alias("on_input_row"),
        F.col("t._onEndOfDataMethodSnippet").alias("at_the_end_of_data"),
        F.lit("").alias("on_receiving_transaction"),
    )


def report_lookup_of(b: BdmCorpus) -> DataFrame:
    dynamic = F.col("t._updateDynamicCacheCondition")
    return _tx(b, "lookup:LookupTx").select(
        "doc_id",
        "mapping_name",
        F.col("tx_name").alias("lookup_name"),
        F.lit("No").alias("is_unconnected_lookup"),
        F.col("t.anonymousDso.defaultConfigs.DSORuntimeConfig")[0]["_connectionName"].alias("connection_name"),
        F.col("t.anonymousDso._name").alias("lookup_object"),
        F.col("t._multipleMatchHandling").alias("multiple_matches"),
        F.col("t.anonymousDso._sqlQuery").alias("sql_override"),
        F.col("t.anonymousDso._filterCondition").alias("source_filter"),
        F.lit("No").alias("caching_enabled"),
        F.when(dynamic.eqNullSafe("true"), F.lit("No")).otherwise(F.lit("Yes")).alias("is_lookup_static"),
        dynamic.alias("is_dynamic_lookup"),
        F.col("t._returnPort").alias("return_fields"),
    )


def report_router_of(b: BdmCorpus) -> DataFrame:
    return (
        _tx(b, "router:RouterTx")
        .select("doc_id", "mapping_name", "tx_name", F.explode(F.col("t.routerInterfaces.RouterDataInterface")).alias("i"))
        .filter(F.col("i._dataCondition").isNotNull())
        .select(
            "doc_id",
            "mapping_name",
            F.col("tx_name").alias("router_name"),
            F.col("i._name").alias("group_name"),
            F.col("i._dataCondition").alias("group_condition"),
        )
    )


def report_joiner_of(b: BdmCorpus) -> DataFrame:
    master, details = split_bdm_condition(F.col("t._joinCondition"))
    return _tx(b, "joiner:JoinerTx").select(
        "doc_id",
        "mapping_name",
        F.col("tx_name").alias("joiner_name"),
        F.col("t._joinType").alias("join_type"),
        master.alias("join_condition_master"),
        details.alias("join_condition_details"),
    )


def _field_refs(b: BdmCorpus, tx_type: str, refs) -> DataFrame:
    """(K, tx_pos, field id) of the field references a transformation lists."""
    t = b.transformations.filter(F.col("tx_type") == tx_type)
    return t.select(*KEY, F.col("pos").alias("tx_pos"), F.explode(refs(F.col("t"))).alias("ref_id")).filter(
        F.col("ref_id").isNotNull()
    ).distinct()


def report_aggregator_of(b: BdmCorpus) -> DataFrame:
    fields = b.port_catalog.filter((F.col("tx_type") == "aggregator:AggregatorTx") & (F.col("family") == "aggregator"))
    keys = _field_refs(
        b,
        "aggregator:AggregatorTx",
        lambda t: F.transform(F.coalesce(t["groupByFields"]["fields"]["TransformationFieldRef"], F.array()), lambda r: r["_transformationField"]),
    ).withColumn("is_key", F.lit(True))
    return (
        fields.join(keys.withColumnRenamed("ref_id", "port_id"), [*KEY, "tx_pos", "port_id"], "left")
        .select(
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            F.col("tx_name").alias("aggregator_name"),
            "port_name",
            "precision",
            F.when(F.col("is_key"), F.lit("True")).otherwise(F.lit("False")).alias("is_aggregate_column"),
        )
        .distinct()
    )


def report_sorter_of(b: BdmCorpus) -> DataFrame:
    fields = b.port_catalog.filter(F.col("tx_type") == "sorter:SorterTx")
    keys = _field_refs(
        b,
        "sorter:SorterTx",
        lambda t: F.transform(
            F.coalesce(t["sortKeys"]["fieldRefs"]["SortKeyFieldRef"], F.array()), lambda r: r["fieldRef"]["_transformationField"]
        ),
    )
    return (
        fields.join(keys.withColumnRenamed("ref_id", "port_id"), [*KEY, "tx_pos", "port_id"], "left_semi")
        .select(
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            F.col("tx_name").alias("sorter_name"),
            F.col("port_name").alias("sort_field"),
            F.lit("Ascending").alias("sort_order"),
        )
        .distinct()
    )


def report_expression_of(b: BdmCorpus) -> DataFrame:
    return b.port_catalog.filter(
        (F.col("family") == "expression") & F.col("expression").isNotNull() & ~F.col("expression").eqNullSafe(F.col("port_name"))
    ).select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        F.col("tx_name").alias("expression_name"),
        F.lit("Output Field").alias("field_type"),
        F.col("port_name").alias("field_name"),
        F.col("datatype").alias("type"),
        "precision",
        F.lit("0").alias("scale"),
        F.col("expression").alias("expression_text"),
    )


def report_new_fields_of(b: BdmCorpus) -> DataFrame:
    return b.port_catalog.filter(F.col("kind").isin("javatx", "sqltx") & (F.col("group_name") == "Output")).select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        F.col("tx_name").alias("transformation_name"),
        F.col("port_name").alias("field_name"),
        F.col("group_name").alias("field_type"),
        F.col("datatype").alias("type"),
        "precision",
    )


def report_incoming_fields_of(b: BdmCorpus) -> DataFrame:
    fields = b.port_catalog.filter((F.col("family") == "expression") & F.col("is_input"))
    return fields.groupBy(*KEY, "tx_name").agg(
        ordered_join(F.struct("tx_pos", "field_pos"), F.col("port_name"), ", ").alias("detail_output")
    ).select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        F.col("tx_name").alias("transformation_name"),
        F.lit("Include").alias("file_rules_operator"),
        F.lit("Named Fields").alias("field_selection_criteria"),
        "detail_output",
    )


def _pairs_by_to_pos(links: DataFrame, group_cols: list[str], out: str) -> DataFrame:
    p = links.select(*group_cols, pair("from_port", "to_port").alias("p"), "to_pos")
    first = p.groupBy(*group_cols, "p").agg(F.min("to_pos").alias("to_pos"))
    return first.groupBy(*group_cols).agg(ordered_join(F.struct("to_pos", "p"), F.col("p"), ",").alias(out))


def report_target_field_mapping_of(b: BdmCorpus) -> DataFrame:
    links = port_neighbours_of(b).filter(F.col("to_kind") == "target")
    return _pairs_by_to_pos(links, ["doc_id", "mapping_name", "to_tx"], "field_map").select(
        "doc_id", "mapping_name", F.col("to_tx").alias("target_name"), F.lit("Manual").alias("field_map_option"), "field_map"
    )


_EDGE = ["from_tx", "from_kind", "from_group", "to_tx", "to_kind", "to_group"]


def _edge_out() -> list:
    return [
        F.col("from_tx").alias("from_transformation"),
        F.col("from_kind").alias("from_type"),
        "from_group",
        F.col("to_tx").alias("to_transformation"),
        F.col("to_kind").alias("to_type"),
        "to_group",
    ]


def report_transformation_lineage_of(b: BdmCorpus) -> DataFrame:
    return port_neighbours_of(b).select("doc_id", "mapping_name", *_EDGE).distinct().select("doc_id", "mapping_name", *_edge_out())


def report_ports_rename_of(b: BdmCorpus) -> DataFrame:
    links = port_neighbours_of(b).filter((F.col("from_port") != F.col("to_port")) & ~F.col("to_kind").eqNullSafe("target"))
    return _pairs_by_to_pos(links, ["doc_id", "mapping_name", *_EDGE], "port_trans").select(
        "doc_id", "mapping_name", *_edge_out(), "port_trans"
    )


# -- jobs ----------------------------------------------------------------------------


def _b(spark: SparkSession, base_dir: str) -> BdmCorpus:
    return BdmCorpus.load(spark, base_dir)


def bdm_transformations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transformation definition of every BDM mapping."""
    return transformations_of(_b(spark, base_dir))


def bdm_mapping_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every instance of every BDM mapping with its resolved kind."""
    return mapping_instances_of(_b(spark, base_dir))


def bdm_outline_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing instance links, keeping instances that link nowhere."""
    return outline_links_of(_b(spark, base_dir))


def bdm_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source, target and lookup endpoints with connection and object."""
    return endpoints_of(_b(spark, base_dir))


def bdm_port_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of every transformation across all port families."""
    return port_catalog_of(_b(spark, base_dir))


def bdm_instance_ports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every port placed on an instance, nested ports included."""
    return instance_ports_of(_b(spark, base_dir))


def bdm_instance_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instance-level graph with kinds at both ends."""
    return instance_edges_of(_b(spark, base_dir))


def bdm_port_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port-to-port links resolved to named fields, fan-out included."""
    return port_neighbours_of(_b(spark, base_dir))


def bdm_unresolved_ports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the instance ports whose field is missing from the port catalog."""
    rejects = {"port_rejects": unresolved_ports_of(_b(spark, base_dir))}
    return spark.read.parquet(write_tables(rejects, out_dir or scratch_path(spark, "ports"))["port_rejects"])


def bdm_report_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_source_of(_b(spark, base_dir))


def bdm_report_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_target_of(_b(spark, base_dir))


def bdm_report_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_filter_of(_b(spark, base_dir))


def bdm_report_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_sql_of(_b(spark, base_dir))


def bdm_report_java(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_java_of(_b(spark, base_dir))


def bdm_report_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_lookup_of(_b(spark, base_dir))


def bdm_report_router(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_router_of(_b(spark, base_dir))


def bdm_report_joiner(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_joiner_of(_b(spark, base_dir))


def bdm_report_aggregator(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_aggregator_of(_b(spark, base_dir))


def bdm_report_sorter(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_sorter_of(_b(spark, base_dir))


def bdm_report_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_expression_of(_b(spark, base_dir))


def bdm_report_new_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_new_fields_of(_b(spark, base_dir))


def bdm_report_incoming_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_incoming_fields_of(_b(spark, base_dir))


def bdm_report_target_field_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_target_field_mapping_of(_b(spark, base_dir))


def bdm_report_transformation_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_transformation_lineage_of(_b(spark, base_dir))


def bdm_report_ports_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ports_rename_of(_b(spark, base_dir))
