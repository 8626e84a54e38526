"""Mappings written as several elements, renamed instances and waves of unconnected mappings."""

from samples import T0, bdm_exports, pc_exports, pc_workflows

from maplens.plans.corpus import Corpora
from maplens.plans.lineage import Lineage
from maplens.sources.pc import PcCorpus


def instance(name, kind="TRANSFORMATION", definition=None):
    return f'<INSTANCE NAME="{name}" TYPE="{kind}" TRANSFORMATION_NAME="{definition or name}" TRANSFORMATION_TYPE="x"/>'


def document(*parts):
    return f'<POWERMART><REPOSITORY NAME="R"><FOLDER NAME="f">{"".join(parts)}</FOLDER></REPOSITORY></POWERMART>'


def test_shared_transformation_counts_once_per_mapping(spark):
    shared = "".join(
        f'<TRANSFORMATION NAME="{n}" TYPE="Expression"><TRANSFORMFIELD NAME="folder_{n}"/></TRANSFORMATION>' for n in ("A", "B")
    )
    own = '<TRANSFORMATION NAME="B" TYPE="Expression"><TRANSFORMFIELD NAME="own_B"/></TRANSFORMATION>'
    xml = document(
        shared,
        f'<MAPPING NAME="m">{instance("A")}{instance("B")}</MAPPING>',
        f'<MAPPING NAME=" m">{own}{instance("A")}{instance("B")}</MAPPING>',
        f'<MAPPING NAME="other">{instance("A")}</MAPPING>',
    )
    ports = PcCorpus(pc_exports(spark, [(1, xml, T0, T0)])).ports
    assert sorted((r.mapping_name, r.port_name) for r in ports.collect()) == [("m", "folder_A"), ("m", "own_B"), ("other", "folder_A")]


def test_waves_of_chain_cycle_self_writer_and_unconnected_mapping(spark, tmp_path):
    def mapping(name, source, target, linked=True):
        link = '<CONNECTOR FROMINSTANCE="S" FROMFIELD="a" TOINSTANCE="T" TOFIELD="a"/>' if linked else ""
        return f'<MAPPING NAME="{name}">{instance("S", "SOURCE", source)}{instance("T", "TARGET", target)}{link}</MAPPING>'

    xml = document(
        mapping("first", "a", "b"),
        mapping("second", "B ", "c"),
        mapping("itself", "c", "C"),
        mapping("round_1", "x", "y"),
        mapping("round_2", "y", "x"),
        mapping("after_round", "x", "z"),
        mapping("unconnected", "a", "q", linked=False),
        '<MAPPING NAME="no_tables"/>',
    )
    pc_exports(spark, [(1, xml, T0, T0)]).write.parquet(f"{tmp_path}/pc_exports.parquet")
    bdm_exports(spark, []).write.parquet(f"{tmp_path}/bdm_exports.parquet")
    pc_workflows(spark, []).write.parquet(f"{tmp_path}/pc_workflows.parquet")
    waves = {r.mapping_name: r.wave for r in Lineage(Corpora(spark, str(tmp_path))).waves().collect()}
    assert waves == {
        "first": 1, "second": 2, "itself": 3, "round_1": None, "round_2": None, "after_round": None, "unconnected": 1
    }
