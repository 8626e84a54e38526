"""Reports kept up to date over several runs.  The exports are made up for the test."""

import datetime as dt
import json

from samples import PC_EXPORT, PC_WORKFLOW, T0, bdm_exports, pc_exports, pc_workflows

from maplens.plans.corpus import numbered_folders
from maplens.plans.refresh import current_report_rows, refresh_reports

DAY = dt.timedelta(days=1)


def test_only_changed_reports_are_written_again(spark, tmp_path):
    edited = PC_EXPORT.replace("GROSS * 0.9", "GROSS * 0.8")
    docs = [(1, PC_EXPORT, T0, T0), (2, edited, T0 + DAY, T0 + DAY), (3, PC_EXPORT, T0 - DAY, T0 + 2 * DAY)]
    folder = str(tmp_path / "reports")

    def run(n_docs, workflows, where=folder):
        rows = refresh_reports(pc_exports(spark, docs[:n_docs]), pc_workflows(spark, workflows), bdm_exports(spark, []), where).collect()
        assert len(rows) == 13 and {tuple(r)[:4] for r in rows} == {("PC", "R1", "f", "m_orders")}
        return {r.report: tuple(r)[5:] for r in rows}

    def written(n):
        return {r.report for r in spark.read.parquet(f"{folder}/run-{n}/current").collect()}

    first = run(1, [])
    assert len(written(1)) == 13 and first["expression"] == (1, 1, 1) and first["joiner"] == (1, 0, 1)

    second = run(2, [])
    assert written(2) == {"expression"}
    assert second["expression"] == (2, 1, 2) and second["router"] == (2, 1, 1)

    # An older export that lands late replaces nothing, and so does a run without new files.
    third = run(3, [])
    assert written(3) == set() and third["expression"] == (2, 1, 2) and third["router"] == (2, 1, 3)
    assert run(3, []) == third and sorted(numbered_folders(spark, f"{folder}/run-*")) == [1, 2, 3]

    # A late workflow brings the connections of the current version.
    workflow = [(9, 2, PC_WORKFLOW)]
    fourth = run(3, workflow)
    assert written(4) == {"source", "target"} and fourth["source"] == (2, 1, 2)
    assert [json.loads(r.row)["connection_name"] for r in current_report_rows(spark, folder, "source").collect()] == ["c_in"]
    assert [json.loads(r.row)["expression_text"] for r in current_report_rows(spark, folder, "expression").collect()] == ["GROSS * 0.8"]
    assert run(3, workflow, str(tmp_path / "at-once")) == fourth
