"""Repository files cut into blocks of any size, and the census of elements.  All exports are made up for the tests."""

import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from samples import PC_EXPORT, T0, pc_exports

from maplens.plans.elements import count_elements, is_read

BODY = PC_EXPORT[PC_EXPORT.index("<SOURCE NAME") : PC_EXPORT.index("</FOLDER>")]
SHARED = '<TRANSFORMATION NAME="LKP" TYPE="Lookup Procedure"><!-- </MAPPING> --><TRANSFORMFIELD NAME="K"/></TRANSFORMATION>'
USES = '<MAPPING DESCRIPTION="a > b" NAME=" m_2"><INSTANCE NAME="L" TRANSFORMATION_NAME="LKP"/><MAPPINGVARIABLE NAME="$$A"/></MAPPING>'
QUOTED = """<!-- <FOLDER NAME="no"> <MAPPING NAME="no"> --><MAPPING
NAME='m&amp;3'><!-- </MAPPING><INSTANCE/> --><GROUP><TRANSFORMATION NAME="deep"><TRANSFORMFIELD/></TRANSFORMATION></GROUP>
<![CDATA[ <INSTANCE/> </MAPPING> <CONNECTOR/> ]]><INSTANCE NAME="x"/><TRANSFORMATION NAME="flat"/></MAPPING>"""
FILES = {
    "a": f'<?xml version="1.0"?><POWERMART><REPOSITORY NAME="R&lt;1"><FOLDER NAME="f">{BODY}</FOLDER>\n<FOLDER NAME="g">{SHARED}{USES}{QUOTED}<MAPPING NAME="e"/></FOLDER></REPOSITORY></POWERMART>',
    "b": f"<POWERMART><REPOSITORY><FOLDER>{BODY}{BODY}{USES}</FOLDER></REPOSITORY></POWERMART>",
}


def by_parser(source):
    """Counts per mapping with a parser that reads the whole file."""
    rows = {}
    for repository in ET.fromstring(source).iter("REPOSITORY"):
        for folder in repository.iter("FOLDER"):
            for mapping in folder.iter("MAPPING"):
                key = repository.get("NAME"), folder.get("NAME"), mapping.get("NAME").strip()
                counts = Counter(e.tag for e in mapping.iter())
                rows[key] = [a + counts[t] for a, t in zip(rows.get(key, [0] * 4), ("INSTANCE", "TRANSFORMATION", "TRANSFORMFIELD", "CONNECTOR"))]
    return rows


def test_census_of_elements(spark):
    nested = FILES["a"].replace("</GROUP>", "<TRANSFORMATION/></GROUP>")
    docs = pc_exports(spark, [(1, FILES["a"], T0, T0), (2, nested, T0, T0), (3, "<POWERMART><REPOSITORY>", T0, T0), (4, None, T0, T0)])
    got = {r.path: (r.n_elements, r.n_documents, r.is_read) for r in count_elements(docs).select("*", is_read("PC").alias("is_read")).collect()}

    def walk(element, path):
        path = [*path, element.tag]
        yield "/".join(path)
        for child in element:
            yield from walk(child, path)

    counts = [Counter(walk(ET.fromstring(d), [])) for d in (FILES["a"], nested)]
    assert {p: v[:2] for p, v in got.items()} == {p: (counts[0][p] + counts[1][p], (p in counts[0]) + 1) for p in counts[1]}
    inside = "POWERMART/REPOSITORY/FOLDER/MAPPING/"
    assert got[inside + "GROUP/TRANSFORMATION"] == (3, 2, False)
    assert got[inside + "TRANSFORMATION"][2] and got["POWERMART/REPOSITORY/FOLDER/TRANSFORMATION"][2]
    assert got[inside + "INSTANCE"][2] is None
