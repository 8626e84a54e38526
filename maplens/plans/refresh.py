"""Documentation reports of all current mappings, kept up to date as exports land.

Each run parses only what it hasn't seen: new exports, and known ones whose
session connections came with a new workflow file.  Of every version of a
mapping the state keeps a digest of each report, so later runs can tell
whether a report changed without making it again.  Rows are written only for
reports of current versions that differ from what was written last.

A run writes one numbered folder and counts once it is complete, so a run
that dies leaves the state as it was.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maplens.plans.corpus import NK, Corpora, numbered_folders
from maplens.plans.graph import MappingGraphs
from maplens.plans.reports import BDM_HEADERS, PC_HEADERS, bdm_reports, pc_reports
from maplens.session import configure, released_after, scratch_path
from maplens.sources.bdm import BdmCorpus
from maplens.sources.documents import read_table
from maplens.sources.pc import PcCorpus
from maplens.sources.workflows import PcWorkflows

VERSION = ["dialect", "doc_id", "mapping_name", "report"]
# Ids that may change with every export and say nothing about a mapping.
UNSTABLE = {"return_fields"}
NO_ROWS = "0"


def _report_rows(report: DataFrame) -> DataFrame:
    """Each row of a report as text, with hashes of what counts as a change."""
    values = [c for c in report.columns if c not in ("doc_id", "mapping_name")]
    as_text = lambda columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    stable = as_text([c for c in values if c not in UNSTABLE])
    return report.select(
        F.col("doc_id").cast("bigint"), "mapping_name", as_text(values).alias("row"),
        F.xxhash64(stable).alias("h1"), F.xxhash64(F.lit(1), stable).alias("h2"),
    )


class ReportState:
    """What earlier runs left below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.runs = sorted(numbered_folders(spark, f"{self.folder}/run-*/seen/_SUCCESS", up=2))
        self.next = f"{self.folder}/run-{max(numbered_folders(spark, f'{self.folder}/run-*'), default=0) + 1}"

    def read(self, table: str, schema: str) -> DataFrame:
        paths = [f"{self.folder}/run-{n}/{table}" for n in self.runs]
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        run = F.regexp_extract(F.col("_metadata.file_path"), r"/run-(\d+)/", 1).cast("int") if paths else F.lit(0)
        return rows.select("*", run.alias("run"))

    def seen(self) -> DataFrame:
        return self.read("seen", "kind string, id bigint")

    def versions(self) -> DataFrame:
        """One row per natural key and document that holds it."""
        rows = self.read("mappings", "dialect string, repository string, folder string, mapping_name string, doc_id bigint, exported_at timestamp, landed_at timestamp")
        return rows.groupBy(*NK, "doc_id").agg(F.max("exported_at").alias("exported_at"), F.min("landed_at").alias("landed_at"))

    def digests(self) -> DataFrame:
        """The latest digest of every report of every version that has rows in it."""
        rows = self.read("digests", "dialect string, doc_id bigint, mapping_name string, report string, n_rows bigint, digest string")
        return rows.groupBy(*VERSION).agg(F.max_by(F.struct("n_rows", "digest"), "run").alias("d")).select(*VERSION, "d.*")

    def written(self) -> DataFrame:
        """The rows written last for every current mapping and report."""
        schema = "dialect string, repository string, folder string, mapping_name string, report string, doc_id bigint, digest string, rows array<string>"
        last = F.max_by(F.struct("doc_id", "digest", "rows"), "run").alias("w")
        return self.read("current", schema).groupBy(*NK, "report").agg(last).select(*NK, "report", "w.*")

    def current(self) -> DataFrame:
        """Every current mapping and report, with its digest and how long it has been the same."""
        names = F.when(F.col("dialect") == "PC", F.array(*map(F.lit, PC_HEADERS))).otherwise(F.array(*map(F.lit, BDM_HEADERS)))
        every = self.versions().withColumn("report", F.explode(names)).join(self.digests(), VERSION, "left")
        every = every.fillna({"digest": NO_ROWS, "n_rows": 0})
        key = Window.partitionBy(*NK, "report")
        latest = key.orderBy(F.desc_nulls_last("exported_at"), F.desc("landed_at"), F.desc("doc_id"))
        ranked = every.withColumn("age", F.row_number().over(latest)).withColumn("now", F.first("digest").over(latest))
        # Versions are counted back from the current one, until the first that differs.
        differs = F.min(F.when(F.col("digest") != F.col("now"), F.col("age"))).over(key)
        same = ranked.withColumn("differs", differs).filter(F.col("differs").isNull() | (F.col("age") < F.col("differs")))
        return same.groupBy(*NK, "report").agg(
            F.min_by("doc_id", "age").alias("doc_id"), F.min_by("n_rows", "age").alias("n_rows"),
            F.max_by("doc_id", "age").alias("unchanged_since"), F.first("now").alias("digest"),
        )


def _write_new_versions(state: ReportState, pc_exports: DataFrame, workflows: DataFrame, bdm_exports: DataFrame, staged: str) -> None:
    """Make all reports of the given exports; keep their digests, and their rows below ``staged``."""
    spark = state.spark
    with released_after():
        corpora = Corpora(spark, "")
        corpora.pc, corpora.bdm = PcCorpus(pc_exports), BdmCorpus(bdm_exports)
        reports = {}
        if not pc_exports.isEmpty():
            made = pc_reports(corpora.pc, PcWorkflows(workflows).session_connections, MappingGraphs(corpora.pc, None))
            reports |= {("PC", name): report for name, report in made.items()}
        if not bdm_exports.isEmpty():
            reports |= {("BDM", name): report for name, report in bdm_reports(corpora.bdm, MappingGraphs(None, corpora.bdm)).items()}

        def write(key: tuple[str, str]) -> None:
            _report_rows(reports[key]).write.parquet(f"{staged}/dialect={key[0]}/report={key[1]}")

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(write, reports))
        corpora.mappings.write.parquet(f"{state.next}/mappings")
    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    counted = spark.read.parquet(staged).groupBy(*VERSION).agg(
        F.count("*").alias("n_rows"), F.concat_ws(":", F.count("*"), total("h1"), total("h2")).alias("digest")
    )
    # A version may have lost all rows of a report since it was last made.
    before = counted.select("dialect", "doc_id", "mapping_name").distinct().join(state.digests(), ["dialect", "doc_id", "mapping_name"])
    gone = before.join(counted, VERSION, "left_anti").select(*VERSION, F.lit(0).cast("bigint"), F.lit(NO_ROWS))
    counted.union(gone).write.parquet(f"{state.next}/digests")


def refresh_reports(pc_exports: DataFrame, pc_workflows: DataFrame, bdm_exports: DataFrame, folder: str) -> DataFrame:
    """Take in all exports and workflows not seen before; return the state of every current report.

    ``folder`` holds the reports between runs.  The result depends only on what
    has arrived, not on the order or the number of runs, and a run without new
    files writes nothing.
    """
    spark = configure(pc_exports.sparkSession)
    state = ReportState(spark, folder)
    ids = lambda rows, kind, column: rows.select(F.lit(kind).alias("kind"), F.col(column).cast("bigint").alias("id"))
    landed = ids(pc_exports, "PC", "doc_id").union(ids(pc_workflows, "workflow", "wf_doc_id")).union(ids(bdm_exports, "BDM", "doc_id"))
    new = landed.distinct().join(state.seen(), ["kind", "id"], "left_anti")
    if not new.isEmpty():
        of = lambda kind, column: new.filter(F.col("kind") == kind).select(F.col("id").alias(column))
        touched = of("PC", "doc_id").union(pc_workflows.join(of("workflow", "wf_doc_id"), "wf_doc_id").select("doc_id")).distinct()
        staged = scratch_path(spark, "report-rows")
        _write_new_versions(
            state, pc_exports.join(touched, "doc_id", "left_semi"), pc_workflows.join(touched, "doc_id", "left_semi"),
            bdm_exports.join(of("BDM", "doc_id"), "doc_id", "left_semi"), staged,
        )
        number = int(state.next.rsplit("-", 1)[1])
        written = state.written().select(*NK, "report", F.col("digest").alias("last"))
        state.runs.append(number)
        now = state.current()
        same = [now[c].eqNullSafe(written[c]) for c in (*NK, "report")]
        changed = now.join(written, [*same, now["digest"] == written["last"]], "left_anti")
        rows = spark.read.parquet(staged).groupBy(*VERSION).agg(F.sort_array(F.collect_list("row")).alias("rows"))
        changed.join(rows, VERSION, "left").select(*NK, "report", "doc_id", "digest", "rows").write.parquet(f"{state.next}/current")
        new.write.parquet(f"{state.next}/seen")
    return state.current().select(*NK, "report", "doc_id", "n_rows", "unchanged_since")


def current_report_rows(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """The written rows of one report for all current mappings, as JSON text in ``row``."""
    written = ReportState(spark, folder).written().filter(F.col("report") == report)
    return written.select(*NK, "doc_id", F.explode("rows").alias("row"))


def current_report_refresh(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the reports of all current mappings up to date with the landed exports."""
    tables = (read_table(spark, base_dir, t) for t in ("pc_exports", "pc_workflows", "bdm_exports"))
    return refresh_reports(*tables, folder or scratch_path(spark, "current_reports"))
