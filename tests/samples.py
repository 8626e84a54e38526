"""Small hand-written exports used by the golden tests.

The documents are made up for the tests; expected rows were derived by hand.
"""

import datetime as dt

PC_EXPORT = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE POWERMART SYSTEM "powrmart.dtd">
<POWERMART><REPOSITORY NAME="R1"><FOLDER NAME="f">
  <SOURCE NAME="ORDERS" BUSINESSNAME="Orders" DATABASETYPE="db"><SOURCEFIELD NAME="AMT"/></SOURCE>
  <MAPPING NAME="m_orders ">
    <TRANSFORMATION NAME="SQ" TYPE="Source Qualifier">
      <TRANSFORMFIELD NAME="AMT" PORTTYPE="INPUT/OUTPUT"/>
      <TABLEATTRIBUTE NAME="Source Filter" VALUE="AMT &gt; 0"/>
    </TRANSFORMATION>
    <TRANSFORMATION NAME="EXP" TYPE="Expression">
      <TRANSFORMFIELD NAME="GROSS" PORTTYPE="INPUT/OUTPUT" EXPRESSION="GROSS"/>
      <TRANSFORMFIELD NAME="NET" PORTTYPE="OUTPUT" DATATYPE="decimal" PRECISION="12" SCALE="2" EXPRESSION="GROSS * 0.9"/>
    </TRANSFORMATION>
    <TRANSFORMATION NAME="RTR" TYPE="Router">
      <GROUP NAME="INPUT" TYPE="INPUT"/>
      <GROUP NAME="BIG" TYPE="OUTPUT" EXPRESSION="NET &gt; 100"/>
      <TRANSFORMFIELD NAME="NET" GROUP="INPUT" PORTTYPE="INPUT"/>
      <TRANSFORMFIELD NAME="NET1" GROUP="BIG" PORTTYPE="OUTPUT" REF_FIELD="NET"/>
    </TRANSFORMATION>
    <TRANSFORMATION NAME="SEQ" TYPE="Sequence"><TRANSFORMFIELD NAME="NEXTVAL" PORTTYPE="OUTPUT"/></TRANSFORMATION>
    <INSTANCE NAME="ORDERS" TYPE="SOURCE" TRANSFORMATION_NAME="ORDERS" TRANSFORMATION_TYPE="Source Definition"/>
    <INSTANCE NAME="SQ" TYPE="TRANSFORMATION" TRANSFORMATION_NAME="SQ" TRANSFORMATION_TYPE="Source Qualifier"/>
    <INSTANCE NAME="EXP" TYPE="TRANSFORMATION" TRANSFORMATION_NAME="EXP" TRANSFORMATION_TYPE="Expression"/>
    <INSTANCE NAME="RTR" TYPE="TRANSFORMATION" TRANSFORMATION_NAME="RTR" TRANSFORMATION_TYPE="Router"/>
    <INSTANCE NAME="SEQ" TYPE="TRANSFORMATION" TRANSFORMATION_NAME="SEQ" TRANSFORMATION_TYPE="Sequence"/>
    <INSTANCE NAME="TGT" TYPE="TARGET" TRANSFORMATION_NAME="BIG_ORDERS" TRANSFORMATION_TYPE="Target Definition"/>
    <CONNECTOR FROMINSTANCE="ORDERS" FROMINSTANCETYPE="Source Definition" FROMFIELD="AMT" TOINSTANCE="SQ" TOINSTANCETYPE="Source Qualifier" TOFIELD="AMT"/>
    <CONNECTOR FROMINSTANCE="SQ" FROMINSTANCETYPE="Source Qualifier" FROMFIELD="AMT" TOINSTANCE="EXP" TOINSTANCETYPE="Expression" TOFIELD="GROSS"/>
    <CONNECTOR FROMINSTANCE="EXP" FROMINSTANCETYPE="Expression" FROMFIELD="NET" TOINSTANCE="RTR" TOINSTANCETYPE="Router" TOFIELD="NET"/>
    <CONNECTOR FROMINSTANCE="RTR" FROMINSTANCETYPE="Router" FROMFIELD="NET1" TOINSTANCE="TGT" TOINSTANCETYPE="Target Definition" TOFIELD="TOTAL"/>
    <CONNECTOR FROMINSTANCE="SEQ" FROMINSTANCETYPE="Sequence" FROMFIELD="NEXTVAL" TOINSTANCE="TGT" TOINSTANCETYPE="Target Definition" TOFIELD="SK"/>
  </MAPPING>
</FOLDER></REPOSITORY></POWERMART>"""

PC_WORKFLOW = """<POWERMART><REPOSITORY NAME="R1"><FOLDER NAME="f"><WORKFLOW NAME="wf">
<SESSION NAME="s1" MAPPINGNAME="m_orders">
  <SESSIONEXTENSION SINSTANCENAME="SQ" TYPE="READER"><CONNECTIONREFERENCE CONNECTIONNAME="c_in" CONNECTIONSUBTYPE="db"/></SESSIONEXTENSION>
  <SESSIONEXTENSION SINSTANCENAME="TGT" TYPE="WRITER"><CONNECTIONREFERENCE CONNECTIONNAME="c_out" CONNECTIONSUBTYPE="db"/></SESSIONEXTENSION>
  <SESSIONEXTENSION SINSTANCENAME="ORDERS" TYPE="READER"/>
</SESSION></WORKFLOW></FOLDER></REPOSITORY></POWERMART>"""

BDM_EXPORT = """<imx:IMX xmlns:imx="urn:imx" xmlns:xsi="urn:xsi" xmlns:mapping="urn:mapping" xmlns:datasource="urn:datasource">
  <mapping:Mapping imx:id="M1" name="m_net">
    <transformations>
      <AbstractTransformation imx:id="T1" xsi:type="source:SourceTx" name="Read">
        <anonymousDso name="ORDERS" tableDefinitions="D1">
          <defaultConfigs><DSORuntimeConfig connectInfo="conn:db" connectionName="c_in"/></defaultConfigs>
          <ownedCapabilityTypes><ComplexType><features><StructuralFeature imx:id="F1" name="AMT"/></features></ComplexType></ownedCapabilityTypes>
        </anonymousDso>
      </AbstractTransformation>
      <AbstractTransformation imx:id="T2" xsi:type="expression:ExpressionTx" name="Exp">
        <expressionInterface><ExpressionDataInterface><expressionFields>
          <ExpressionField imx:id="F2" name="GROSS" input="true" output="true" precision="12" type="types%2Fdecimal" expression="GROSS"/>
          <ExpressionField imx:id="F3" name="NET" output="true" precision="12" type="types%2Fdecimal" expression="GROSS*0.9"/>
        </expressionFields></ExpressionDataInterface></expressionInterface>
      </AbstractTransformation>
      <AbstractTransformation imx:id="T3" xsi:type="target:TargetTx" name="Write" dso="G1"/>
    </transformations>
    <instances>
      <Instance imx:id="I1" name="Read">
        <fromOutlineLinks><OutlineLink toInstance="I2"/></fromOutlineLinks>
        <ports><TransformationFieldPort imx:id="P0"><children><NestedPort imx:id="P1" structuralFeature="F1" toPorts="P2"/></children></TransformationFieldPort></ports>
      </Instance>
      <Instance imx:id="I2" name="Exp">
        <fromOutlineLinks><OutlineLink toInstance="I3"/></fromOutlineLinks>
        <ports>
          <TransformationFieldPort imx:id="P2" transformationField="F2" fromPort="P1"/>
          <TransformationFieldPort imx:id="P3" transformationField="F3" toPorts="P5"/>
        </ports>
      </Instance>
      <Instance imx:id="I3" name="Write">
        <ports><TransformationFieldPort imx:id="P4"><children><NestedPort imx:id="P5" structuralFeature="F4" fromPort="P3"/></children></TransformationFieldPort></ports>
      </Instance>
    </instances>
  </mapping:Mapping>
  <datasource:FlatByteDataSource name="net_file">
    <defaultGenerator imx:id="G1">
      <ownedCapabilityTypes><ComplexType><features><StructuralFeature imx:id="F4" name="TOTAL"/></features></ComplexType></ownedCapabilityTypes>
    </defaultGenerator>
    <defaultReaderConfig sourceFileName="in.csv" sourceFileDirectory.="/in"/>
    <defaultWriterConfig targetFileName="out.csv" targetFileDirectory.="/out"/>
  </datasource:FlatByteDataSource>
</imx:IMX>"""

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def pc_exports(spark, docs):
    """A pc_exports-shaped table from (doc_id, xml, exported_at, landed_at) tuples."""
    rows = [(d, f"/landing/{d}.xml", "R1", "f", e, l, x) for d, x, e, l in docs]
    return spark.createDataFrame(
        rows, "doc_id bigint, file_path string, repository string, folder_name string, exported_at timestamp, landed_at timestamp, xml string"
    )


def bdm_exports(spark, docs):
    rows = [(d, f"/landing/{d}.xml", "P1", "f", e, l, x) for d, x, e, l in docs]
    return spark.createDataFrame(
        rows, "doc_id bigint, file_path string, project string, folder_name string, exported_at timestamp, landed_at timestamp, xml string"
    )


def pc_workflows(spark, docs):
    rows = [(w, d, "wf", f"/landing/wf{w}.xml", T0, T0, x) for w, d, x in docs]
    return spark.createDataFrame(
        rows, "wf_doc_id bigint, doc_id bigint, workflow_name string, file_path string, exported_at timestamp, landed_at timestamp, xml string"
    )

# One transformation of each kind that the two exports above lack.
PC_KINDS = """<POWERMART><REPOSITORY NAME="R1"><FOLDER NAME="f"><MAPPING NAME="m_kinds">
  <TRANSFORMATION NAME="FIL" TYPE="Filter">
    <TABLEATTRIBUTE NAME="Filter Condition" VALUE="AMT &gt; 0&#xA;AND X = 'a, b'"/><TABLEATTRIBUTE NAME="Tracing Level" VALUE="Normal"/>
  </TRANSFORMATION>
  <TRANSFORMATION NAME="AGG" TYPE="Aggregator">
    <TRANSFORMFIELD NAME="REGION" PRECISION="10" EXPRESSIONTYPE="GROUPBY"/><TRANSFORMFIELD NAME="TOTAL" PRECISION="x" EXPRESSIONTYPE="GENERAL"/>
    <TRANSFORMFIELD NAME="TOTAL" EXPRESSIONTYPE="GENERAL"/>
  </TRANSFORMATION>
  <TRANSFORMATION NAME="SRT" TYPE="Sorter"><TRANSFORMFIELD NAME="REGION" SORTDIRECTION="DESCENDING"/><TRANSFORMFIELD NAME="AMT"/></TRANSFORMATION>
  <TRANSFORMATION NAME="JNR" TYPE="Joiner">
    <TABLEATTRIBUTE NAME="Join Condition" VALUE="A = B1 AND C = D"/><TABLEATTRIBUTE NAME="Join Type" VALUE="Normal Join"/>
    <TRANSFORMFIELD NAME="A" PORTTYPE="INPUT/OUTPUT/MASTER"/><TRANSFORMFIELD NAME="B1" PORTTYPE="INPUT/OUTPUT"/>
  </TRANSFORMATION>
  <TRANSFORMATION NAME="JNR2" TYPE="Joiner"><TABLEATTRIBUTE NAME="Join Condition" VALUE="none"/></TRANSFORMATION>
  <TRANSFORMATION NAME="JNR3" TYPE="Joiner"><TABLEATTRIBUTE NAME="Join Type" VALUE="Full"/></TRANSFORMATION>
</MAPPING></FOLDER></REPOSITORY></POWERMART>"""


def _interface(kind, field, names, fields, single=False):
    """A BDM transformation's ports: one interface per name, with the same fields in each."""
    outer = f"{kind}Interface" + ("" if single else "s")
    item = {"sequenceGen": "Sequence", "updateStrategy": "UpdateStrategy"}.get(kind, kind.capitalize())
    parts = "".join(
        f"""<{item}DataInterface name="{n}"{' dataCondition="AMT &gt; 1"' if n == 'BIG' else ''}><{kind}Fields>"""
        + "".join(f'<{field} imx:id="{kind}-{n}-{f}" name="{f}" type="t%2Fint" precision="9" input="true"/>' for f in fields)
        + f"</{kind}Fields></{item}DataInterface>"
        for n in names
    )
    return f"<{outer}>{parts}</{outer}>"


_KINDS = {
    ("Fil", "filter:FilterTx", 'filterCondition="AMT+%3E+0"'): _interface("filter", "FilterField", ["i"], ["A"], single=True),
    ("Sql", "sqltx:SqlTx", 'sqlQuery="SELECT 1" active="true" isContinueOnErrorSelected="false" maxOutRowCount="5"'): _interface("sql", "SqlField", ["Input", "Output"], ["Q"]),
    ("Jav", "javatx:JavaTx", 'active="true" scope="row" importPackagesSnippet="import a;&#xA;import b;" onInputRowMethodSnippet="x++;"'): _interface("java", "JavaField", ["Output", "Output2"], ["J"]),
    ("Lkp", "lookup:LookupTx", 'multipleMatchHandling="first" updateDynamicCacheCondition="true" returnPort="r1"'): (
        '<anonymousDso name="T" sqlQuery="SELECT 2" filterCondition="K=1"><defaultConfigs><DSORuntimeConfig connectionName="c1"/><DSORuntimeConfig connectionName="c2"/></defaultConfigs></anonymousDso>'
    ),
    ("Rtr", "router:RouterTx", ""): _interface("router", "RouterField", ["BIG", "DEFAULT"], ["A"]),
    ("Jnr", "joiner:JoinerTx", 'joinType="NORMAL" joinCondition="D.A+%3D+M.B"'): _interface("joiner", "JoinerField", ["Master", "Detail"], ["A"]),
    ("Agg", "aggregator:AggregatorTx", ""): _interface("aggregator", "AggregatorField", ["i"], ["A", "B"], single=True)
    + '<groupByFields><fields><TransformationFieldRef transformationField="aggregator-i-A"/></fields></groupByFields>',
    ("Srt", "sorter:SorterTx", ""): _interface("sorter", "SorterField", ["i"], ["A", "B"], single=True).replace("sorterInterface", "sorterDataInterface")
    + '<sortKeys><fieldRefs><SortKeyFieldRef direction="DESCENDING"><fieldRef transformationField="sorter-i-B"/></SortKeyFieldRef></fieldRefs></sortKeys>',
    ("Uni", "union:UnionTx", ""): _interface("union", "UnionField", ["U1"], ["A"]),
    ("Seq", "sequence:SequenceTx", ""): _interface("sequenceGen", "SequenceField", ["i"], ["NEXTVAL"]),
    ("Upd", "updatestrategy:UpdateStrategyTx", ""): _interface("updateStrategy", "UpdateStrategyField", ["i"], ["A"], single=True),
}
BDM_KINDS = (
    '<imx:IMX xmlns:imx="i" xmlns:xsi="x" xmlns:mapping="m"><mapping:Mapping imx:id="M" name="m_kinds"><transformations>'
    + "".join(f'<AbstractTransformation imx:id="{n}" xsi:type="{t}" name="{n}" {a}>{inner}</AbstractTransformation>' for (n, t, a), inner in _KINDS.items())
    + "</transformations></mapping:Mapping></imx:IMX>"
)
