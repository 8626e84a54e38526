"""Inventories over small made-up exports, XML files read from a folder, and repeated merges."""

from samples import  T0, bdm_exports, pc_exports, pc_workflows
from maplens.plans.corpus import current_mapping_upsert

PC = """<POWERMART><REPOSITORY NAME="R"><FOLDER NAME="f">
<MAPPING NAME="a">
  <TRANSFORMATION NAME="LKP" TYPE="Lookup Procedure">
    <TRANSFORMFIELD NAME="x" EXPRESSION="$$Rate * $$rate + $$$Sys"/>
    <TABLEATTRIBUTE NAME="Lookup table name" VALUE=" rates "/>
    <TABLEATTRIBUTE NAME="Lookup Sql Override" VALUE="select 1 from t where d = $$DAY"/>
  </TRANSFORMATION>
  <INSTANCE NAME="LKP1" TYPE="TRANSFORMATION" TRANSFORMATION_NAME="LKP"/>
  <INSTANCE NAME="T1" TYPE="TARGET" TRANSFORMATION_NAME="net"/><INSTANCE NAME="T2" TYPE="TARGET" TRANSFORMATION_NAME="NET"/>
</MAPPING>
<MAPPING NAME="b"><INSTANCE NAME="T" TYPE="TARGET" TRANSFORMATION_NAME="Net "/><INSTANCE NAME="U" TYPE="TARGET" TRANSFORMATION_NAME="own"/></MAPPING>
</FOLDER></REPOSITORY></POWERMART>"""

WORKFLOW = """<POWERMART><REPOSITORY NAME="R"><FOLDER NAME="f"><WORKFLOW NAME="w"><SESSION NAME="s" MAPPINGNAME="a">
<SESSIONEXTENSION SINSTANCENAME="LKP1" TYPE="LOOKUPEXTENSION"><CONNECTIONREFERENCE CONNECTIONNAME="c1" CONNECTIONSUBTYPE="db"/>
<CONNECTIONREFERENCE CONNECTIONNAME="c2" CONNECTIONSUBTYPE="db"/></SESSIONEXTENSION></SESSION></WORKFLOW></FOLDER></REPOSITORY></POWERMART>"""

BDM = """<imx:IMX xmlns:imx="urn:imx" xmlns:xsi="urn:xsi" xmlns:mapping="urn:mapping"><mapping:Mapping imx:id="M" name="m"><transformations>
<AbstractTransformation imx:id="1" xsi:type="lookup:LookupTx" name="Find" lookupCondition="a = b" caseSensitive="" multipleMatchHandling="ANY">
  <anonymousDso name="Codes" sqlQuery="select $$X"/></AbstractTransformation>
<AbstractTransformation imx:id="2" xsi:type="filter:FilterTx" name="Keep" filterCondition="a &gt; $$x"/>
</transformations></mapping:Mapping></imx:IMX>"""


def land(spark, base, pc_docs, bdm_docs, workflows=()):
    pc_exports(spark, pc_docs).write.parquet(f"{base}/pc_exports.parquet")
    bdm_exports(spark, bdm_docs).write.parquet(f"{base}/bdm_exports.parquet")
    pc_workflows(spark, list(workflows)).write.parquet(f"{base}/pc_workflows.parquet")


def test_merging_twice_changes_nothing(spark, tmp_path):
    land(spark, tmp_path, [(1, PC, T0, T0)], [(1, BDM, T0, T0)])
    (tmp_path / "table/versions/merge-5").mkdir(parents=True)  # left by a run that died
    merged = [sorted(map(str, current_mapping_upsert(spark, str(tmp_path), str(tmp_path / "table")).collect())) for _ in range(2)]
    assert merged[0] == merged[1] and len(merged[0]) == 3
    assert {p.name for p in (tmp_path / "table/versions").iterdir()} == {"merge-5", "merge-6", "merge-7"}
