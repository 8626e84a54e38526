from types import SimpleNamespace

from pyspark.sql import functions as F

from maplens.plans.corpus import version_diff
from maplens.sources.documents import reject_reason


def test_content_after_the_root_is_malformed(spark):
    # Deliberately damaged documents, made up for the test.
    good = ["<POWERMART><A/></POWERMART>", "<POWERMART/>", "<POWERMART></POWERMART> \n<!-- end --><?x y?>\n", "<imx:IMX></imx:IMX>\n"]
    bad = ["<POWERMART></POWERMART>text", "<POWERMART></POWERMART><POWERMART>", "<imx:IMX></imx:IMX><!-- a -->b"]
    parsed = F.struct(F.lit(None).cast("string").alias("_corrupt_record"))
    rows = spark.createDataFrame([(x,) for x in good + bad], "xml string").withColumn("parsed", parsed)
    reasons = [r[0] for r in rows.select(reject_reason(F.col("xml"), F.col("parsed"))).collect()]
    assert reasons == [None] * len(good) + ["malformed"] * len(bad)


def test_versions_of_a_mapping_without_folder_are_compared(spark):
    mappings = spark.createDataFrame(
        [("BDM", "r", None, "m", d, f"2024-01-0{d}") for d in (1, 2)],
        "dialect string, repository string, folder string, mapping_name string, doc_id long, day string",
    ).withColumn("exported_at", F.to_timestamp("day")).withColumn("landed_at", F.col("exported_at"))
    ports = spark.createDataFrame(
        [("BDM", d, "m", "t", name, kind, 1) for d, name, kind in ((1, "a", "int"), (1, "b", "int"), (1, "e", "int"), (2, "a", "text"), (2, "c", "int"), (2, "e", "int"))],
        "dialect string, doc_id long, mapping_name string, tx_name string, port_name string, datatype string, ord int",
    ).withColumns({c: F.lit("x") for c in ("precision", "scale", "expression", "port_type")})
    rows = version_diff(SimpleNamespace(mappings=mappings, ports=ports)).collect()
    assert {(r.version_no, r.port_name, r.change) for r in rows} == {(2, "a", "changed"), (2, "b", "removed"), (2, "c", "added")}
