"""Rows of the reports and port families that need one transformation of each kind, derived by hand."""

import pytest
from samples import BDM_KINDS, PC_EXPORT, PC_KINDS, PC_WORKFLOW, T0, bdm_exports, pc_exports, pc_workflows

from maplens.plans import bdm, pc
from maplens.plans.reports import report_cell_bundle
from maplens.sources.bdm import BdmCorpus
from maplens.sources.pc import PcCorpus

KEY = (1, "m_kinds")


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def p(spark):
    return PcCorpus(pc_exports(spark, [(1, PC_KINDS, T0, T0)]))


@pytest.fixture(scope="module")
def b(spark):
    return BdmCorpus(bdm_exports(spark, [(1, BDM_KINDS, T0, T0)]))


def test_pc_filter_aggregator_sorter_joiner(p):
    assert rows(pc.report_filter_of(p)) == {(*KEY, "FIL", "Advanced", "AMT > 0\nAND X = 'a, b'")}
    assert rows(pc.report_aggregator_of(p)) == {(*KEY, "AGG", "REGION", 10, "True"), (*KEY, "AGG", "TOTAL", None, "False")}
    assert rows(pc.report_sorter_of(p)) == {(*KEY, "SRT", "REGION", "DESCENDING"), (*KEY, "SRT", "AMT", None)}
    assert rows(pc.report_joiner_of(p)) == {(*KEY, "JNR", "Normal Join", "A ", " B1 AND C = D"), (*KEY, "JNR2", None, "", "none")}
    sides = {(r.tx_name, r.port_name, r.group_name) for r in p.ports.filter("tx_type = 'Joiner'").collect()}
    assert sides == {("JNR", "A", "Master"), ("JNR", "B1", "Detail")}


def test_pc_source_definitions(spark):
    found = PcCorpus(pc_exports(spark, [(1, PC_EXPORT, T0, T0)])).source_definitions
    assert rows(found) == {(1, 1, "f", "ORDERS", "Orders", "db", 1)}


def test_bdm_reports_of_single_transformations(b):
    assert rows(bdm.report_filter_of(b)) == {(*KEY, "Fil", "Advanced", "AMT+%3E+0")}
    assert rows(bdm.report_sql_of(b)) == {(*KEY, "Sql", "", "SELECT 1", "", "true", "", "false", "5", "", "")}
    assert rows(bdm.report_java_of(b)) == {(*KEY, "Jav", "true", "row", "", "", "import a;\nimport b;", None, "x++;", None, "")}
    assert rows(bdm.report_lookup_of(b)) == {(*KEY, "Lkp", "No", "c1", "T", "first", "SELECT 2", "K=1", "No", "No", "true", "r1")}
    assert rows(bdm.report_router_of(b)) == {(*KEY, "Rtr", "BIG", "AMT > 1")}
    assert rows(bdm.report_joiner_of(b)) == {(*KEY, "Jnr", "NORMAL", "M.B", "D.A")}


def test_bdm_reports_of_fields(b):
    assert rows(bdm.report_aggregator_of(b)) == {(*KEY, "Agg", "A", 9, "True"), (*KEY, "Agg", "B", 9, "False")}
    assert rows(bdm.report_sorter_of(b)) == {(*KEY, "Srt", "B", "Ascending")}
    assert rows(bdm.report_new_fields_of(b)) == {(*KEY, "Jav", "J", "Output", "int", 9), (*KEY, "Sql", "Q", "Output", "int", 9)}


def test_port_families(b):
    found = rows(b.port_catalog.select("tx_name", "family", "group_name", "port_name", "port_id", "datatype", "precision", "is_input", "is_output"))
    expected = [
        ("Fil", "filter", None, "A", "filter-i-A"), ("Sql", "sql", "Input", "Q", "sql-Input-Q"), ("Sql", "sql", "Output", "Q", "sql-Output-Q"),
        ("Jav", "java", "Output", "J", "java-Output-J"), ("Jav", "java", "Output2", "J", "java-Output2-J"),
        ("Rtr", "router", "BIG", "A", "router-BIG-A"), ("Rtr", "router", "DEFAULT", "A", "router-DEFAULT-A"),
        ("Jnr", "joiner", "Master", "A", "joiner-Master-A"), ("Jnr", "joiner", "Detail", "A", "joiner-Detail-A"),
        ("Agg", "aggregator", None, "A", "aggregator-i-A"), ("Agg", "aggregator", None, "B", "aggregator-i-B"),
        ("Srt", "sorter", None, "A", "sorter-i-A"), ("Srt", "sorter", None, "B", "sorter-i-B"), ("Uni", "union", "U1", "A", "union-U1-A"),
        ("Seq", "sequence", None, "NEXTVAL", "sequenceGen-i-NEXTVAL"), ("Upd", "update_strategy", None, "A", "updateStrategy-i-A"),
    ]
    assert found == {(*e, "int", 9, True, False) for e in expected}


def test_cell_bundle(spark, tmp_path):
    pc_exports(spark, [(1, PC_KINDS, T0, T0), (2, PC_EXPORT, T0, T0)]).write.parquet(str(tmp_path / "pc_exports.parquet"))
    bdm_exports(spark, [(1, BDM_KINDS, T0, T0)]).write.parquet(str(tmp_path / "bdm_exports.parquet"))
    pc_workflows(spark, [(9, 2, PC_WORKFLOW)]).write.parquet(str(tmp_path / "pc_workflows.parquet"))
    cells = report_cell_bundle(spark, str(tmp_path)).collect()
    sheet = lambda name: {tuple(r)[1:] for r in cells if r.sheet == name}
    assert sheet("pc_report_sorter") == {
        (*KEY, 1, 1, "sorter_name", "SRT"), (*KEY, 1, 2, "sort_field", "AMT"), (*KEY, 1, 3, "sort_order", None),
        (*KEY, 2, 1, "sorter_name", "SRT"), (*KEY, 2, 2, "sort_field", "REGION"), (*KEY, 2, 3, "sort_order", "DESCENDING"),
    }
    assert {c[5] for c in sheet("pc_report_source") if c[4] == "connection_name"} == {"c_in"}
    assert sheet("bdm_report_router") == {(*KEY, 1, i + 1, *c) for i, c in enumerate([("router_name", "Rtr"), ("group_name", "BIG"), ("group_condition", "AMT > 1")])}
