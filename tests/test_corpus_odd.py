import os

from pyspark.sql import functions as F

from maplens.plans.corpus import Corpora, current_versions, merge_current
from maplens.sources.bdm import BdmCorpus
from maplens.sources.pc import PcCorpus


def test_odd_tables_parse_and_keep_keys_unique(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    pc = PcCorpus.load(spark, odd)
    b = BdmCorpus.load(spark, odd)
    for m in (pc.mappings, b.mappings):
        assert m.count() == m.select("doc_id", "mapping_name").distinct().count()
        assert m.filter(F.col("mapping_name") != F.trim("mapping_name")).count() == 0
    docs = pc.documents
    assert docs.count() == docs.select("doc_id").distinct().count()


def test_current_version_does_not_depend_on_arrival_order(spark, data_dir):
    c = Corpora(spark, os.path.join(data_dir, "sf0.01"))
    m = c.mappings
    first, second = m.randomSplit([0.5, 0.5], seed=3)
    one_way = merge_current(merge_current(None, first), second)
    other_way = merge_current(merge_current(None, second), first)
    again = merge_current(one_way, m)
    a = sorted(current_versions(one_way).collect())
    assert a == sorted(current_versions(other_way).collect())
    assert a == sorted(current_versions(again).collect())
    assert a == sorted(current_versions(m).collect())
