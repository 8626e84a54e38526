from pyspark.sql import functions as F
from samples import PC_EXPORT, T0, pc_exports

from maplens.functions import after_first, datatype_of, first_word, kind_of, split_bdm_condition, split_pc_condition
from maplens.sources.pc import PcCorpus


def test_reject_reasons_and_copies(spark):
    # made up for the test: a truncated, an empty, a blank, a NULL and a mismatched document
    docs = [
        (1, PC_EXPORT, T0, T0),
        (1, PC_EXPORT, T0, T0),
        (2, PC_EXPORT[:500], T0, T0),
        (3, "", T0, T0),
        (4, " \n\t", T0, T0),
        (5, None, T0, T0),
        (6, "<POWERMART><REPOSITORY></POWERMART></REPOSITORY>", T0, T0),
        (7, "<POWERMART/>", T0, T0),
    ]
    pc = PcCorpus(pc_exports(spark, docs))
    got = sorted((r.file_id, r.reason) for r in pc.quarantine.collect())
    assert got == [(2, "malformed"), (3, "empty"), (4, "empty"), (5, "null"), (6, "malformed")]
    assert pc.mappings.count() == 1
    assert [r.xml for r in pc.quarantine.filter("file_id = 2").collect()] == [PC_EXPORT[:500]]


def test_what_follows_the_root_decides(spark):
    # made up for the test: end tags quoted inside, content behind the root, and roots of other forms
    sound = [
        PC_EXPORT.replace("</REPOSITORY>", "<!-- </POWERMART> --></REPOSITORY>"),
        PC_EXPORT.replace("</REPOSITORY>", "<![CDATA[</POWERMART>]]></REPOSITORY>"),
        PC_EXPORT + "\n<!-- end --> <?done?>\n",
        "<POWERMART/>",
        "<POWERMART><POWERMART></POWERMART></POWERMART>",
    ]
    broken = ["<POWERMART/>text", "<POWERMART></POWERMART><POWERMART></POWERMART>", "<html></html>junk", PC_EXPORT + "x", PC_EXPORT + "</POWERMART>"]
    pc = PcCorpus(pc_exports(spark, [(i, xml, T0, T0) for i, xml in enumerate(sound + broken)]))
    assert sorted((r.file_id, r.reason) for r in pc.quarantine.collect()) == [(i, "malformed") for i in range(len(sound), len(sound + broken))]


def test_merged_mapping_elements_number_across(spark):
    doc = PC_EXPORT.replace('<MAPPING NAME="m_orders ">', '<MAPPING NAME="m_orders"><INSTANCE NAME="X"/></MAPPING><MAPPING NAME=" m_orders">')
    pc = PcCorpus(pc_exports(spark, [(1, doc, T0, T0)]))
    m = pc.mappings.collect()
    assert len(m) == 1 and m[0].n_instances == 7
    pos = sorted((r.pos, r.instance_name) for r in pc.instances.collect())
    assert pos[0] == (1, "X") and pos[-1] == (7, "TGT")


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("source:SourceTx", "a = b = c", "A.X+%3D+B.Y", "types%2Fdecimal", "Source Qualifier"),
         ("plain", "noequals", "nocond", "decimal", "X Y"),
         (None, None, None, None, None)],
        "t string, c string, j string, u string, w string",
    )
    pm, pd_ = split_pc_condition("c")
    bm, bd = split_bdm_condition("j")
    got = df.select(kind_of("t"), pm, pd_, bm, bd, datatype_of("u"), first_word("w"), after_first("t", ":")).collect()
    assert tuple(got[0]) == ("source", "a ", " b = c", "B.Y", "A.X", "decimal", "Source", "SourceTx")
    assert tuple(got[1]) == ("", "", "noequals", "nd", "", "decimal", "X Y", "plain")
    assert tuple(got[2]) == (None,) * 8


def test_documents_of_one_file_block_are_parsed_by_many_tasks(spark):
    exports = pc_exports(spark, [(i, PC_EXPORT, T0, T0) for i in range(40)]).coalesce(1)
    parts = PcCorpus(exports).documents.groupBy(F.spark_partition_id()).count().collect()
    assert sum(p["count"] for p in parts) == 40
    assert len(parts) > 1 and max(p["count"] for p in parts) < 25
