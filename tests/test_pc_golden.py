import pytest
from samples import PC_EXPORT, PC_WORKFLOW, T0, pc_exports, pc_workflows

from maplens.plans import pc as P
from maplens.sources.pc import PcCorpus
from maplens.sources.workflows import PcWorkflows


@pytest.fixture(scope="module")
def pc(spark):
    return PcCorpus(pc_exports(spark, [(1, PC_EXPORT, T0, T0)]))


@pytest.fixture(scope="module")
def conns(spark):
    return PcWorkflows(pc_workflows(spark, [(10, 1, PC_WORKFLOW)])).session_connections


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_mapping_key_is_trimmed_and_counts(pc):
    m = pc.mappings.collect()
    assert len(m) == 1
    r = m[0]
    assert (r.mapping_name, r.repository, r.folder_name) == ("m_orders", "R1", "f")
    assert (r.n_instances, r.n_transformations, r.n_fields, r.n_connectors) == (6, 4, 6, 5)


def test_instances_in_document_order(pc):
    got = rows(P.mapping_instances_of(pc), "pos", "instance_name", "transformation_name")
    assert got[0] == (1, "ORDERS", "ORDERS") and got[-1] == (6, "TGT", "BIG_ORDERS")


def test_report_source(pc, conns):
    got = rows(P.report_source_of(pc, conns), "source_name", "connection_name", "source_type", "source_object", "query_filter")
    assert got == [("SQ", "c_in", "db", "SQ", "AMT > 0")]


def test_report_target(pc, conns):
    got = rows(P.report_target_of(pc, conns), "target_name", "connection_name", "source_type", "target_object")
    assert got == [("TGT", "c_out", "db", "BIG_ORDERS")]


def test_report_expression(pc):
    got = rows(P.report_expression_of(pc), "expression_name", "field_name", "type", "precision", "scale", "expression_text")
    assert got == [("EXP", "NET", "decimal", 12, 2, "GROSS * 0.9")]


def test_report_incoming_fields(pc):
    assert rows(P.report_incoming_fields_of(pc), "transformation_name", "detail_output") == [("EXP", "GROSS")]


def test_report_router(pc):
    assert rows(P.report_router_of(pc), "router_name", "group_name", "group_condition") == [("RTR", "BIG", "NET > 100")]


def test_empty_reports(pc):
    for f in (P.report_filter_of, P.report_aggregator_of, P.report_sorter_of, P.report_joiner_of):
        assert f(pc).count() == 0


def test_transformation_lineage(pc):
    got = rows(P.report_transformation_lineage_of(pc), "from_transformation", "from_group", "to_transformation", "to_group")
    assert got == [("EXP", None, "RTR", "INPUT"), ("RTR", "BIG", "TGT", None), ("SEQ", None, "TGT", None), ("SQ", None, "EXP", None)]


def test_target_field_mapping_keeps_all_links(pc):
    assert rows(P.report_target_field_mapping_of(pc), "target_name", "field_map") == [("TGT", "NET->TOTAL,NEXTVAL->SK")]


def test_ports_rename(pc):
    got = rows(P.report_ports_rename_of(pc), "from_transformation", "to_transformation", "field_map")
    assert got == [("SQ", "EXP", "AMT->GROSS")]


def test_direct_feeds(pc):
    assert rows(P.direct_feeds_of(pc), "instance_name") == [("SEQ",)]


def test_session_connection_without_reference_is_dropped(conns):
    assert rows(conns, "instance_name") == [("SQ",), ("TGT",)]
