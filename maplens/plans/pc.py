"""PC model listings, field lineage and the thirteen PC documentation reports.

Functions named ``*_of`` take model objects and return DataFrames; the
``(spark, base_dir)`` functions at the bottom of each section load the
landed tables and are the runnable jobs.  Every result carries the mapping
key ``(doc_id, mapping_name)``; joins inside a mapping are equi-joins on
that key plus names, so they scale with the number of mappings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.functions import ordered_join, pair, split_pc_condition
from maplens.sources.pc import KEY, PcCorpus
from maplens.sources.workflows import PcWorkflows

# -- model listings ------------------------------------------------------------


def mapping_instances_of(pc: PcCorpus) -> DataFrame:
    return pc.instances.select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        "pos",
        "instance_name",
        "instance_type",
        "transformation_name",
        "transformation_type",
    )


def transformation_ports_of(pc: PcCorpus) -> DataFrame:
    return pc.ports.select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        "tx_name",
        "tx_type",
        "pos",
        "port_name",
        "datatype",
        "precision",
        "scale",
        "port_type",
        "expression",
        "expression_type",
        "sort_direction",
        "group_name",
        "ref_field",
    )


def transformation_properties_of(pc: PcCorpus) -> DataFrame:
    return pc.properties.select(
        F.col("doc_id").cast("bigint"), "mapping_name", "tx_name", "tx_type", "pos", "name", "value"
    )


def transformation_groups_of(pc: PcCorpus) -> DataFrame:
    return pc.groups.select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        "tx_name",
        "tx_type",
        "pos",
        "group_name",
        "group_type",
        "expression",
    )


def connectors_of(pc: PcCorpus) -> DataFrame:
    return pc.connectors.select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        "pos",
        "from_instance",
        "from_type",
        "from_field",
        "to_instance",
        "to_type",
        "to_field",
    )


def router_refs_of(pc: PcCorpus) -> DataFrame:
    """Router output ports (group other than INPUT) and the input they copy."""
    return pc.ports.filter(
        (F.col("tx_type") == "Router") & F.col("group_name").isNotNull() & (F.col("group_name") != "INPUT")
    ).select(F.col("doc_id").cast("bigint"), "mapping_name", "tx_name", "group_name", "port_name", "ref_field")


def source_definitions_of(pc: PcCorpus) -> DataFrame:
    return pc.source_definitions.select(
        F.col("doc_id").cast("bigint"),
        "pos",
        "folder_name",
        "source_name",
        "business_name",
        "database_type",
        "n_fields",
    )


# -- field lineage ---------------------------------------------------------------


def resolved_connectors_of(pc: PcCorpus) -> DataFrame:
    """Connectors with the transformation and port group at each end.

    An end's transformation is its instance's TRANSFORMATION_NAME, else the
    instance name; its group is the group of the port with that
    transformation name, the connector's instance type and the field name.
    """
    inst = pc.instances.select(
        *KEY,
        F.col("instance_name"),
        F.coalesce(F.col("transformation_name"), F.col("instance_name")).alias("tx_for"),
    ).distinct()
    ports = pc.ports.select(*KEY, "tx_name", "tx_type", "port_name", "group_name").distinct()
    c = pc.connectors
    for side in ("from", "to"):
        i = inst.withColumnRenamed("instance_name", f"{side}_instance").withColumnRenamed("tx_for", f"{side}_tx_for")
        c = c.join(i, [*KEY, f"{side}_instance"], "left").withColumn(
            f"{side}_tx", F.coalesce(F.col(f"{side}_tx_for"), F.col(f"{side}_instance"))
        ).drop(f"{side}_tx_for")
        p = ports.select(
            *KEY,
            F.col("tx_name").alias(f"{side}_tx"),
            F.col("tx_type").alias(f"{side}_type"),
            F.col("port_name").alias(f"{side}_field"),
            F.col("group_name").alias(f"{side}_group"),
        )
        c = c.join(p, [*KEY, f"{side}_tx", f"{side}_type", f"{side}_field"], "left")
    return c


_LINEAGE_COLS = [
    "from_instance",
    "from_type",
    "from_group",
    "from_field",
    "to_instance",
    "to_type",
    "to_group",
    "to_field",
]
_EDGE_COLS = ["from_instance", "from_type", "from_group", "to_instance", "to_type", "to_group"]


def instance_edges_of(pc: PcCorpus) -> DataFrame:
    """Distinct instance-level links with groups; links into qualifiers dropped."""
    return (
        resolved_connectors_of(pc)
        .filter(~F.col("to_type").eqNullSafe("Source Qualifier"))
        .select(F.col("doc_id").cast("bigint"), "mapping_name", *_EDGE_COLS)
        .distinct()
    )


def port_lineage_of(pc: PcCorpus) -> DataFrame:
    """Distinct field-level links with groups; links into qualifiers kept."""
    return resolved_connectors_of(pc).select(F.col("doc_id").cast("bigint"), "mapping_name", *_LINEAGE_COLS).distinct()


def _router_resolved_with_pos(pc: PcCorpus) -> DataFrame:
    """Resolved connectors where a router output field is replaced by its REF_FIELD."""
    refs = (
        router_refs_of(pc)
        .filter(F.col("ref_field").isNotNull())
        .select(
            "doc_id",
            "mapping_name",
            F.col("tx_name").alias("from_tx"),
            F.col("port_name").alias("from_field"),
            F.col("ref_field"),
        )
        .distinct()
    )
    c = resolved_connectors_of(pc).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    resolvable = (F.col("from_type") == "Router") & F.col("from_group").isNotNull()
    c = c.join(refs, ["doc_id", "mapping_name", "from_tx", "from_field"], "left")
    return c.withColumn("from_field", F.when(resolvable & F.col("ref_field").isNotNull(), F.col("ref_field")).otherwise(F.col("from_field")))


def router_resolved_lineage_of(pc: PcCorpus) -> DataFrame:
    return _router_resolved_with_pos(pc).select("doc_id", "mapping_name", *_LINEAGE_COLS).distinct()


def direct_feeds_of(pc: PcCorpus) -> DataFrame:
    """Start instances (type contains Source or Sequence) linked straight to a target."""
    inst = pc.instances
    starts = inst.filter(
        F.col("transformation_type").contains("Source") | F.col("transformation_type").contains("Sequence")
    ).select(*KEY, F.col("instance_name").alias("from_instance"))
    targets = inst.filter(F.col("instance_type") == "TARGET").select(*KEY, F.col("instance_name").alias("to_instance"))
    edges = instance_edges_of(pc).select("doc_id", "mapping_name", "from_instance", "to_instance")
    return (
        edges.join(targets.withColumn("doc_id", F.col("doc_id").cast("bigint")), ["doc_id", "mapping_name", "to_instance"], "left_semi")
        .join(starts.withColumn("doc_id", F.col("doc_id").cast("bigint")), ["doc_id", "mapping_name", "from_instance"], "left_semi")
        .select("doc_id", "mapping_name", F.col("from_instance").alias("instance_name"))
        .distinct()
    )


# -- reports --------------------------------------------------------------------


def report_source_of(pc: PcCorpus, connections: DataFrame) -> DataFrame:
    props = pc.properties.filter((F.col("tx_type") == "Source Qualifier") & (F.col("name") == "Source Filter"))
    first = props.groupBy(*KEY, "tx_name").agg(
        F.min_by("value", F.struct("m_idx", "tx_pos", "pos")).alias("query_filter")
    )
    conn = connections.select(
        F.col("doc_id").alias("doc_id"),
        F.col("instance_name").alias("tx_name"),
        "connection_name",
        F.col("connection_subtype").alias("source_type"),
    )
    return first.withColumn("doc_id", F.col("doc_id").cast("bigint")).join(conn, ["doc_id", "tx_name"], "left").select(
        "doc_id",
        "mapping_name",
        F.col("tx_name").alias("source_name"),
        "connection_name",
        "source_type",
        F.col("tx_name").alias("source_object"),
        F.lit("").alias("sql_query"),
        "query_filter",
    )


def report_target_of(pc: PcCorpus, connections: DataFrame) -> DataFrame:
    targets = pc.instances.filter(F.col("instance_type") == "TARGET").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    conn = connections.select("doc_id", "instance_name", "connection_name", F.col("connection_subtype").alias("source_type"))
    return targets.join(conn, ["doc_id", "instance_name"], "left").select(
        "doc_id",
        "mapping_name",
        F.col("instance_name").alias("target_name"),
        "connection_name",
        "source_type",
        F.col("transformation_name").alias("target_object"),
        F.lit("").alias("create_at_runtime"),
    )


def report_expression_of(pc: PcCorpus) -> DataFrame:
    return pc.ports.filter((F.col("tx_type") == "Expression") & (F.col("port_type") == "OUTPUT")).select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        F.col("tx_name").alias("expression_name"),
        F.lit("Output Field").alias("field_type"),
        F.col("port_name").alias("field_name"),
        F.col("datatype").alias("type"),
        "precision",
        "scale",
        F.col("expression").alias("expression_text"),
        "pos",
    )


def report_incoming_fields_of(pc: PcCorpus) -> DataFrame:
    ports = pc.ports.filter((F.col("tx_type") == "Expression") & (F.col("port_type") == "INPUT/OUTPUT"))
    return ports.groupBy(*KEY, "tx_name").agg(
        ordered_join(F.struct("m_idx", "tx_pos", "pos"), F.col("port_name"), ",").alias("detail_output")
    ).select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        F.col("tx_name").alias("transformation_name"),
        F.lit("Include").alias("file_rules_operator"),
        F.lit("Named Fields").alias("field_selection_criteria"),
        "detail_output",
    )


def report_filter_of(pc: PcCorpus) -> DataFrame:
    return pc.properties.filter((F.col("tx_type") == "Filter") & (F.col("name") == "Filter Condition")).select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        F.col("tx_name").alias("filter_name"),
        F.lit("Advanced").alias("filter_type"),
        F.col("value").alias("advanced_filter_condition"),
    )


def report_router_of(pc: PcCorpus) -> DataFrame:
    return pc.groups.filter(F.col("expression").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        F.col("tx_name").alias("router_name"),
        "group_name",
        F.col("expression").alias("group_condition"),
        "pos",
    )


def report_aggregator_of(pc: PcCorpus) -> DataFrame:
    return (
        pc.ports.filter(F.col("tx_type") == "Aggregator")
        .select(
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            F.col("tx_name").alias("aggregator_name"),
            "port_name",
            "precision",
            F.when(F.col("expression_type").eqNullSafe("GROUPBY"), F.lit("True")).otherwise(F.lit("False")).alias("is_aggregate_column"),
        )
        .distinct()
    )


def report_sorter_of(pc: PcCorpus) -> DataFrame:
    return (
        pc.ports.filter(F.col("tx_type") == "Sorter")
        .select(
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            F.col("tx_name").alias("sorter_name"),
            F.col("port_name").alias("sort_field"),
            F.col("sort_direction").alias("sort_order"),
        )
        .distinct()
    )


def report_joiner_of(pc: PcCorpus) -> DataFrame:
    props = pc.properties.filter(F.col("tx_type") == "Joiner")
    order = F.struct("m_idx", "tx_pos", "pos")
    agg = props.groupBy(*KEY, "tx_name").agg(
        F.min_by(F.col("value"), F.when(F.col("name") == "Join Condition", order)).alias("cond"),
        F.max(F.col("name") == "Join Condition").alias("has_cond"),
        F.min_by(F.col("value"), F.when(F.col("name") == "Join Type", order)).alias("join_type"),
        F.max(F.col("name") == "Join Type").alias("has_type"),
    )
    master, detail = split_pc_condition(F.col("cond"))
    return agg.filter(F.col("has_cond")).select(
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        F.col("tx_name").alias("joiner_name"),
        F.when(F.col("has_type"), F.col("join_type")).alias("join_type"),
        master.alias("join_condition_master"),
        detail.alias("join_condition_detail"),
    )


def report_transformation_lineage_of(pc: PcCorpus) -> DataFrame:
    return instance_edges_of(pc).select(
        "doc_id",
        "mapping_name",
        F.col("from_instance").alias("from_transformation"),
        "from_type",
        "from_group",
        F.col("to_instance").alias("to_transformation"),
        "to_type",
        "to_group",
    )


def _ordered_pairs(df: DataFrame, group_cols: list[str], out: str) -> DataFrame:
    """Distinct 'from->to' pairs per group, ordered by first connector position."""
    pairs = df.filter(F.col("from_field").isNotNull() & F.col("to_field").isNotNull()).select(
        *group_cols, pair("from_field", "to_field").alias("p"), "pos"
    )
    first = pairs.groupBy(*group_cols, "p").agg(F.min("pos").alias("pos"))
    return first.groupBy(*group_cols).agg(ordered_join(F.struct("pos", "p"), F.col("p"), ",").alias(out))


def report_target_field_mapping_of(pc: PcCorpus) -> DataFrame:
    links = _router_resolved_with_pos(pc).filter(F.col("to_type") == "Target Definition")
    return _ordered_pairs(links, ["doc_id", "mapping_name", "to_instance"], "field_map").select(
        "doc_id",
        "mapping_name",
        F.col("to_instance").alias("target_name"),
        F.lit("Manual").alias("field_map_option"),
        "field_map",
    )


def report_ports_rename_of(pc: PcCorpus) -> DataFrame:
    links = (
        resolved_connectors_of(pc)
        .withColumn("doc_id", F.col("doc_id").cast("bigint"))
        .filter((F.col("from_field") != F.col("to_field")) & ~F.col("to_type").eqNullSafe("Target Definition"))
    )
    return _ordered_pairs(links, ["doc_id", "mapping_name", *_EDGE_COLS], "field_map").select(
        "doc_id",
        "mapping_name",
        F.col("from_instance").alias("from_transformation"),
        "from_type",
        "from_group",
        F.col("to_instance").alias("to_transformation"),
        "to_type",
        "to_group",
        "field_map",
    )


# -- jobs ---------------------------------------------------------------------------


def _pc(spark: SparkSession, base_dir: str) -> PcCorpus:
    return PcCorpus.load(spark, base_dir)


def _connections(spark: SparkSession, base_dir: str) -> DataFrame:
    return PcWorkflows.load(spark, base_dir).session_connections


def pc_mapping_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every instance of every PC mapping, in document order."""
    return mapping_instances_of(_pc(spark, base_dir))


def pc_transformation_ports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of every transformation a PC mapping uses."""
    return transformation_ports_of(_pc(spark, base_dir))


def pc_transformation_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every named property (TABLEATTRIBUTE) of the transformations a mapping uses."""
    return transformation_properties_of(_pc(spark, base_dir))


def pc_transformation_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port groups of the transformations a mapping uses, with conditions."""
    return transformation_groups_of(_pc(spark, base_dir))


def pc_connectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw field-to-field connector, repeats kept."""
    return connectors_of(_pc(spark, base_dir))


def pc_session_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connections that workflow sessions assign to instances, per export."""
    return _connections(spark, base_dir)


def pc_source_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder-level source definitions with their field counts."""
    return source_definitions_of(_pc(spark, base_dir))


def pc_router_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Router output ports and the input port each copies."""
    return router_refs_of(_pc(spark, base_dir))


def pc_instance_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instance-level graph with the port group at each end."""
    return instance_edges_of(_pc(spark, base_dir))


def pc_port_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct field-level lineage links with groups."""
    return port_lineage_of(_pc(spark, base_dir))


def pc_router_resolved_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field lineage with every router output port replaced by its source field."""
    return router_resolved_lineage_of(_pc(spark, base_dir))


def pc_direct_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start nodes linked straight into a target."""
    return direct_feeds_of(_pc(spark, base_dir))


def pc_report_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_source_of(_pc(spark, base_dir), _connections(spark, base_dir))


def pc_report_target(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_target_of(_pc(spark, base_dir), _connections(spark, base_dir))


def pc_report_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_expression_of(_pc(spark, base_dir))


def pc_report_incoming_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_incoming_fields_of(_pc(spark, base_dir))


def pc_report_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_filter_of(_pc(spark, base_dir))


def pc_report_router(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_router_of(_pc(spark, base_dir))


def pc_report_aggregator(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_aggregator_of(_pc(spark, base_dir))


def pc_report_sorter(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_sorter_of(_pc(spark, base_dir))


def pc_report_joiner(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_joiner_of(_pc(spark, base_dir))


def pc_report_transformation_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_transformation_lineage_of(_pc(spark, base_dir))


def pc_report_target_field_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_target_field_mapping_of(_pc(spark, base_dir))


def pc_report_ports_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ports_rename_of(_pc(spark, base_dir))
