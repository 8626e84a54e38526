import pytest
from samples import BDM_EXPORT, T0, bdm_exports

from maplens.plans import bdm as B
from maplens.sources.bdm import BdmCorpus


@pytest.fixture(scope="module")
def b(spark):
    return BdmCorpus(bdm_exports(spark, [(1, BDM_EXPORT, T0, T0)]))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_source_and_target(b):
    assert rows(B.report_source_of(b), "source_name", "connection_name", "source_type", "source_object") == [("Read", "c_in", "db", "ORDERS")]
    assert rows(B.report_target_of(b), "source_name", "connection_name", "source_type", "source_object", "directory") == [
        ("Write", "", "FlatFile", "out.csv", "/out")
    ]


def test_expression_and_incoming(b):
    assert rows(B.report_expression_of(b), "expression_name", "field_name", "type", "precision", "expression_text") == [
        ("Exp", "NET", "decimal", 12, "GROSS*0.9")
    ]
    assert rows(B.report_incoming_fields_of(b), "transformation_name", "detail_output") == [("Exp", "GROSS")]


def test_port_lineage_reports(b):
    assert rows(B.report_target_field_mapping_of(b), "target_name", "field_map") == [("Write", "NET->TOTAL")]
    assert rows(B.report_transformation_lineage_of(b), "from_transformation", "to_transformation") == [("Exp", "Write"), ("Read", "Exp")]
    assert rows(B.report_ports_rename_of(b), "from_transformation", "to_transformation", "port_trans") == [("Read", "Exp", "AMT->GROSS")]


def test_other_reports_empty(b):
    for f in (B.report_filter_of, B.report_sql_of, B.report_java_of, B.report_lookup_of, B.report_router_of,
              B.report_joiner_of, B.report_aggregator_of, B.report_sorter_of, B.report_new_fields_of):
        assert f(b).count() == 0


def test_containers_are_not_rejects(b):
    assert B.unresolved_ports_of(b).count() == 0


def test_plain_id_spelling(spark):
    # made up for the test: the same export written with plain id/type attributes
    plain = BDM_EXPORT.replace("imx:id=", "id=").replace("xsi:type=", "type=")
    b2 = BdmCorpus(bdm_exports(spark, [(2, plain, T0, T0)]))
    assert rows(B.transformations_of(b2), "tx_id", "kind") == [("T1", "source"), ("T2", "expression"), ("T3", "target")]
    assert B.port_neighbours_of(b2).count() == 2
