"""Jobs on the stored model give the same rows and move none of them between machines."""

import os
import re
import uuid

import pytest

from maplens.plans import pc as plans
from maplens.sources.pc import PcCorpus
from maplens.sources.stored import store_pc_model


@pytest.fixture(scope="module")
def both(spark, data_dir):
    exports = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pc_exports.parquet"))
    before = spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
    yield PcCorpus(exports), store_pc_model(exports, f"model_{uuid.uuid4().hex[:8]}", buckets=4)
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", before)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_same_rows(both):
    parsed, stored = both
    for job in (plans.port_lineage_of, plans.router_resolved_lineage_of, plans.direct_feeds_of, plans.report_target_field_mapping_of, plans.source_definitions_of):
        expected = sorted(map(str, job(parsed).collect()))
        assert expected and sorted(map(str, job(stored).collect())) == expected, job


def test_joins_stay_within_buckets(spark, both):
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(plans.port_lineage_of(both[1]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_connectors_read_their_columns_only(both):
    plan = plan_of(both[1].connectors.select("from_instance", "to_instance"))
    assert re.findall(r"ReadSchema: struct<(.*?)>", plan) == ["from_instance:string,to_instance:string"]
