"""All documentation reports of a corpus run: CSV folders, manifests, cell bundle.

Every report keeps the mapping key ``(doc_id, mapping_name)``.  The CSV
writer applies the customary column headers (``Mapping Reference`` is the
mapping name).  The cell bundle replaces a per-mapping workbook with one
long table of cells for all reports of both dialects.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maplens.plans import bdm as bdm_plans
from maplens.plans import pc as pc_plans
from maplens.plans.graph import MappingGraphs, report_main_of
from maplens.session import keep, released_after, scratch_path
from maplens.sources.bdm import BdmCorpus
from maplens.sources.pc import PcCorpus
from maplens.sources.sinks import write_report
from maplens.sources.workflows import PcWorkflows

MR = ("mapping_name", "Mapping Reference")
_MAIN = [
    ("step_id", "Step Id"),
    ("group_key", "GroupKey"),
    ("step_name", "Step Name"),
    ("object_name", "Object Name"),
    ("object_type", "Object Type"),
    ("object_description", "Object Description"),
    ("step_for", "Step For"),
    ("group_names", "GroupNames"),
]
_LINEAGE = [
    ("from_transformation", "From Transformation"),
    ("from_type", "From Type"),
    ("from_group", "From Group"),
    ("to_transformation", "To Transformation"),
    ("to_type", "To Type"),
    ("to_group", "To Group"),
]

# Column headers of each report, in output order (after doc_id).
PC_HEADERS: dict[str, list[tuple[str, str]]] = {
    "main": [MR, *_MAIN],
    "source": [MR, ("source_name", "Source Name"), ("connection_name", "Connection Name"), ("source_type", "Source Type"),
               ("source_object", "Source Object"), ("sql_query", "SQL Query"), ("query_filter", "Query Filter")],
    "target": [MR, ("target_name", "Target Name"), ("connection_name", "Connection Name"), ("source_type", "Source Type"),
               ("target_object", "Target Object"), ("create_at_runtime", "CreateAtRuntime")],
    "expression": [MR, ("expression_name", "Expression Name"), ("field_type", "Field Type"), ("field_name", "Field Name"),
                   ("type", "Type"), ("precision", "Precision"), ("scale", "Scale"), ("expression_text", "Expression Text"), ("pos", "Pos")],
    "incoming_fields": [MR, ("transformation_name", "Transformation Name"), ("file_rules_operator", "File Rules - Operator"),
                        ("field_selection_criteria", "Field Selection Criteria"), ("detail_output", "Detail_Output")],
    "filter": [MR, ("filter_name", "Filter Name"), ("filter_type", "Filter Type"), ("advanced_filter_condition", "Advanced Filter Condition")],
    "router": [MR, ("router_name", "Router Name"), ("group_name", "Group Name"), ("group_condition", "Group Condition"), ("pos", "Pos")],
    "aggregator": [MR, ("aggregator_name", "Aggregator Name"), ("port_name", "Port_Name"), ("precision", "Precision"),
                   ("is_aggregate_column", "Is_Aggregate_Column")],
    "sorter": [MR, ("sorter_name", "Sorter Name"), ("sort_field", "Sort Field"), ("sort_order", "Order")],
    "joiner": [MR, ("joiner_name", "Joiner Name"), ("join_type", "Join Type"), ("join_condition_master", "Join Condition_Master"),
               ("join_condition_detail", "Join Condition_Detail")],
    "transformation_lineage": [MR, *_LINEAGE],
    "target_field_mapping": [MR, ("target_name", "Target Name"), ("field_map_option", "Field Map Option"), ("field_map", "Field_Map")],
    "ports_rename": [("mapping_name", "mapping_name"), *_LINEAGE, ("field_map", "Field_Map")],
}

BDM_HEADERS: dict[str, list[tuple[str, str]]] = {
    "main": [MR, *_MAIN],
    "source": [MR, ("source_name", "Source Name"), ("connection_name", "Connection Name"), ("source_type", "Source Type"),
               ("source_object", "Source Object")],
    "target": [MR, ("source_name", "Source Name"), ("connection_name", "Connection Name"), ("source_type", "Source Type"),
               ("source_object", "Source Object"), ("directory", "Directory")],
    "filter": PC_HEADERS["filter"],
    "sql": [MR, ("transformation_name", "Transformation Name"), ("connection_name", "Connection Name"), ("sql_type", "SQL Type"),
            ("field_mapping", "Field Mapping"), ("is_active", "Is Active"), ("auto_commit", "Auto Commit"),
            ("is_continue_on_error", "Is Continue on Error"), ("max_output_row_count", "Max Output Row Count"),
            ("transformation_scope", "Transformation Scope"), ("add_numrowsaffected_port", "Add NumRowsAffected Port")],
    "java": [MR, ("transformation_name", "Transformation Name"), ("is_active", "Is Active"), ("transformation_scope", "Transformation Scope"),
             ("enable_high_precision", "Enable High Precision"), ("classpath", "ClassPath"), ("import_packages", "Import Packages"),
             ("helper_code", "Helper Code"), ("on_input_row", "On Input Row"), ("at_the_end_of_data", "At the End of Data"),
             ("on_receiving_transaction", "On Receiving Transaction")],
    "lookup": [MR, ("lookup_name", "Lookup Name"), ("is_unconnected_lookup", "Is Unconnected Lookup"), ("connection_name", "Connection Name"),
               ("lookup_object", "Lookup Object"), ("multiple_matches", "Multiple Matches"), ("sql_override", "SQL Override"),
               ("source_filter", "Source Filter"), ("caching_enabled", "Caching Enabled"), ("is_lookup_static", "Is Lookup Static"),
               ("is_dynamic_lookup", "Is Dynamic Lookup"), ("return_fields", "Return Fields")],
    "router": [MR, ("router_name", "Router Name"), ("group_name", "Group Name"), ("group_condition", "Group Condition")],
    "joiner": [MR, ("joiner_name", "Joiner Name"), ("join_type", "Join Type"), ("join_condition_master", "Join Condition_Master"),
               ("join_condition_details", "Join Condition_Details")],
    "aggregator": PC_HEADERS["aggregator"],
    "sorter": PC_HEADERS["sorter"],
    "expression": [MR, ("expression_name", "Expression Name"), ("field_type", "Field Type"), ("field_name", "Field Name"),
                   ("type", "type"), ("precision", "Precision"), ("scale", "scale"), ("expression_text", "Expression Text")],
    "new_fields": [MR, ("transformation_name", "Transformation Name"), ("field_name", "Field Name"), ("field_type", "Field Type"),
                   ("type", "Type"), ("precision", "Precision")],
    "incoming_fields": PC_HEADERS["incoming_fields"],
    "target_field_mapping": PC_HEADERS["target_field_mapping"],
    "transformation_lineage": PC_HEADERS["transformation_lineage"],
    "ports_rename": [("mapping_name", "mapping_name"), *_LINEAGE, ("port_trans", "Port_trans")],
}


def compute(*tables: DataFrame) -> None:
    """Compute persisted tables, one after the other, before concurrent jobs read them.

    Jobs that find a table missing at the same time each compute it again,
    once on every executor.
    """
    for table in tables:
        table.count()


def pc_reports(pc: PcCorpus, connections: DataFrame, graphs: MappingGraphs) -> dict[str, DataFrame]:
    """The thirteen PC reports, keyed by report name.

    What several of them read is computed here: the model tables, and the
    connectors with both ends resolved, which three reports start from.
    """
    compute(pc.documents, keep(pc.mappings), pc.instances, pc.connectors, pc.transformations, pc.ports, pc.properties, pc.groups)
    compute(keep(pc_plans.resolved_connectors_of(pc)))
    return {
        "main": report_main_of(graphs, "PC"),
        "source": pc_plans.report_source_of(pc, connections),
        "target": pc_plans.report_target_of(pc, connections),
        "expression": pc_plans.report_expression_of(pc),
        "incoming_fields": pc_plans.report_incoming_fields_of(pc),
        "filter": pc_plans.report_filter_of(pc),
        "router": pc_plans.report_router_of(pc),
        "aggregator": pc_plans.report_aggregator_of(pc),
        "sorter": pc_plans.report_sorter_of(pc),
        "joiner": pc_plans.report_joiner_of(pc),
        "transformation_lineage": pc_plans.report_transformation_lineage_of(pc),
        "target_field_mapping": pc_plans.report_target_field_mapping_of(pc),
        "ports_rename": pc_plans.report_ports_rename_of(pc),
    }


def bdm_reports(b: BdmCorpus, graphs: MappingGraphs) -> dict[str, DataFrame]:
    """The seventeen BDM reports, keyed by report name.

    What several of them read is computed here: the model tables, and the
    links between ports, which three reports start from.
    """
    compute(b.documents, keep(b.mappings), b.transformations, b.instances, b.port_catalog, b.instance_ports, b.endpoints)
    compute(keep(bdm_plans.port_neighbours_of(b)))
    return {
        "main": report_main_of(graphs, "BDM"),
        "source": bdm_plans.report_source_of(b),
        "target": bdm_plans.report_target_of(b),
        "filter": bdm_plans.report_filter_of(b),
        "sql": bdm_plans.report_sql_of(b),
        "java": bdm_plans.report_java_of(b),
        "lookup": bdm_plans.report_lookup_of(b),
        "router": bdm_plans.report_router_of(b),
        "joiner": bdm_plans.report_joiner_of(b),
        "aggregator": bdm_plans.report_aggregator_of(b),
        "sorter": bdm_plans.report_sorter_of(b),
        "expression": bdm_plans.report_expression_of(b),
        "new_fields": bdm_plans.report_new_fields_of(b),
        "incoming_fields": bdm_plans.report_incoming_fields_of(b),
        "target_field_mapping": bdm_plans.report_target_field_mapping_of(b),
        "transformation_lineage": bdm_plans.report_transformation_lineage_of(b),
        "ports_rename": bdm_plans.report_ports_rename_of(b),
    }


def write_reports(
    reports: dict[str, DataFrame], headers: dict[str, list[tuple[str, str]]], out_dir: str, parallel: int = 8
) -> None:
    """One headed CSV folder per report, written even when empty.

    The writes are independent Spark jobs; they are submitted from a few
    driver threads so that the cluster runs them side by side.
    """
    def write(name: str) -> None:
        write_report(reports[name], [("doc_id", "doc_id"), *headers[name]], f"{out_dir.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(reports)))) as pool:
        list(pool.map(write, reports))


def manifest(mappings: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Rows per (mapping, report), zero included."""
    keys = [df.select("doc_id", "mapping_name", F.lit(name).alias("report")) for name, df in reports.items()]
    counts = reduce(DataFrame.unionByName, keys).groupBy("doc_id", "mapping_name", "report").agg(F.count("*").alias("n_rows"))
    grid = mappings.select(F.col("doc_id").cast("bigint"), "mapping_name").distinct().withColumn(
        "report", F.explode(F.array(*[F.lit(n) for n in reports]))
    )
    return grid.join(counts, ["doc_id", "mapping_name", "report"], "left").select(
        "doc_id", "mapping_name", "report", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def cells(sheet: str, report: DataFrame) -> DataFrame:
    """One row per cell of a report, rows numbered per mapping."""
    value_cols = [c for c in report.columns if c not in ("doc_id", "mapping_name")]
    as_text = [F.col(c).cast("string") for c in value_cols]
    w = Window.partitionBy("doc_id", "mapping_name").orderBy(*[t.asc_nulls_first() for t in as_text])
    numbered = report.select("doc_id", "mapping_name", *[t.alias(c) for t, c in zip(as_text, value_cols)]).withColumn(
        "row_num", F.row_number().over(w)
    )
    entries = F.array(*[F.struct(F.lit(c).alias("header"), F.col(c).alias("value")) for c in value_cols])
    return numbered.select(
        F.lit(sheet).alias("sheet"),
        F.col("doc_id").cast("bigint"),
        "mapping_name",
        F.col("row_num").cast("int"),
        F.posexplode(entries).alias("p", "cell"),
    ).select(
        "sheet", "doc_id", "mapping_name", "row_num", (F.col("p") + 1).cast("int").alias("col_num"),
        F.col("cell.header").alias("header"), F.col("cell.value").alias("value"),
    )


# -- jobs -------------------------------------------------------------------------------


def pc_mapping_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all thirteen PC reports as CSV folders; return the manifest.

    Each report is persisted as it is written, so the manifest counts read
    the kept rows instead of computing the reports again.
    """
    pc = PcCorpus.load(spark, base_dir)
    graphs = MappingGraphs(pc, None)
    reports = {k: keep(v) for k, v in pc_reports(pc, PcWorkflows.load(spark, base_dir).session_connections, graphs).items()}
    write_reports(reports, PC_HEADERS, out_dir or scratch_path(spark, "pc_reports"))
    return manifest(pc.mappings, reports)


def bdm_mapping_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all seventeen BDM reports as CSV folders; return the manifest.

    Unresolved ports are written beside them as the rejects table.
    """
    b = BdmCorpus.load(spark, base_dir)
    graphs = MappingGraphs(None, b)
    reports = {k: keep(v) for k, v in bdm_reports(b, graphs).items()}
    out = out_dir or scratch_path(spark, "bdm_reports")
    write_reports(reports, BDM_HEADERS, out)
    bdm_plans.unresolved_ports_of(b).write.parquet(f"{out}/unresolved_ports")
    return manifest(b.mappings, reports)


def report_cell_bundle(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every report of both dialects as one long table of cells.

    Each report is written as a partition of that table, so no plan holds
    more than one of them, and what the reports share is released at the end.
    """
    out = out_dir or scratch_path(spark, "report_cells")
    with released_after():
        pc, b = PcCorpus.load(spark, base_dir), BdmCorpus.load(spark, base_dir)
        graphs = MappingGraphs(pc, b)
        sheets = {f"pc_report_{k}": v for k, v in pc_reports(pc, PcWorkflows.load(spark, base_dir).session_connections, graphs).items()}
        sheets |= {f"bdm_report_{k}": v for k, v in bdm_reports(b, graphs).items()}
        write = lambda sheet: cells(sheet, sheets[sheet]).drop("sheet").write.parquet(f"{out}/sheet={sheet}")
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(write, sheets))
    return spark.read.parquet(out).select("sheet", "doc_id", "mapping_name", "row_num", "col_num", "header", "value")
