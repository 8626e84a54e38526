"""Physical plan checks: keyed joins only, no row-at-a-time Python, pruned scans."""

import os

from maplens.plans import bdm as B
from maplens.plans import pc as P
from maplens.plans.corpus import Corpora, frequent_port_names
from maplens.sources.bdm import BdmCorpus
from maplens.sources.pc import PcCorpus
from maplens.sources.workflows import PcWorkflows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_keyed(plan):
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_pc_lineage_plans_are_keyed(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    pc = PcCorpus.load(spark, base)
    connections = PcWorkflows.load(spark, base).session_connections
    for df in (P.port_lineage_of(pc), P.report_target_field_mapping_of(pc), P.report_source_of(pc, connections)):
        assert_keyed(plan_of(df))


def test_bdm_neighbour_plan_is_keyed(spark, data_dir):
    b = BdmCorpus.load(spark, os.path.join(data_dir, "sf0.001"))
    assert_keyed(plan_of(B.port_neighbours_of(b)))


def test_scan_reads_only_needed_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    raw = spark.read.parquet(f"{base}/pc_exports.parquet")
    pc = PcCorpus(raw)
    plan = pc.documents._jdf.queryExecution().executedPlan().toString()
    assert "file_path" not in plan


def test_top_names_use_a_bounded_top_k(spark, data_dir):
    plan = plan_of(frequent_port_names(Corpora(spark, os.path.join(data_dir, "sf0.001"))))
    assert "TakeOrderedAndProject" in plan
    assert_keyed(plan)
