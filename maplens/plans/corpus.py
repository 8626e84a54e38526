"""Corpus-wide views: current versions, history, profiles and inventories.

The natural key of a mapping is ``(dialect, repository, folder,
mapping_name)``: for PC the REPOSITORY and FOLDER names written in the
document, for BDM the ``project`` and ``folder_name`` columns of the landed
row.  Many views restrict themselves to the *current* version of each key.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maplens.plans import bdm as bdm_plans
from maplens.plans import pc as pc_plans
from maplens.session import scratch_path
from maplens.sources.bdm import BdmCorpus
from maplens.sources.pc import PcCorpus
from maplens.sources.sinks import write_tables
from maplens.sources.workflows import PcWorkflows

NK = ["dialect", "repository", "folder", "mapping_name"]
MK = ["dialect", "doc_id", "mapping_name"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class Corpora:
    """Both dialects (and PC workflows) of one landing folder, loaded lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def pc(self) -> PcCorpus:
        return PcCorpus.load(self.spark, self.base_dir)

    @cached_property
    def bdm(self) -> BdmCorpus:
        return BdmCorpus.load(self.spark, self.base_dir)

    @cached_property
    def workflows(self) -> PcWorkflows:
        return PcWorkflows.load(self.spark, self.base_dir)

    # -- mappings and versions ------------------------------------------------------

    @cached_property
    def mappings(self) -> DataFrame:
        """Every accepted mapping of both dialects with its natural key."""
        pc = self.pc.mappings.select(
            F.lit("PC").alias("dialect"),
            F.col("repository"),
            F.col("folder_name").alias("folder"),
            "mapping_name",
            F.col("doc_id").cast("bigint"),
            "exported_at",
            "landed_at",
        )
        bdm = self.bdm.mappings.select(
            F.lit("BDM").alias("dialect"),
            F.col("project").alias("repository"),
            F.col("folder_name").alias("folder"),
            "mapping_name",
            F.col("doc_id").cast("bigint"),
            "exported_at",
            "landed_at",
        )
        return pc.unionByName(bdm)

    @cached_property
    def current(self) -> DataFrame:
        """The current version of every natural key (see ``current_versions``)."""
        return current_versions(self.mappings)

    @cached_property
    def current_keys(self) -> DataFrame:
        """``MK`` plus the natural key of current versions."""
        return self.current.select(*MK, "repository", "folder")

    # -- unified per-port view ------------------------------------------------------

    @cached_property
    def ports(self) -> DataFrame:
        """Ports of both dialects: PC transformation fields, BDM catalog fields."""
        pc = self.pc.ports.select(
            F.lit("PC").alias("dialect"),
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            "tx_name",
            "port_name",
            "datatype",
            "precision",
            "scale",
            "expression",
            "port_type",
            F.struct("m_idx", "tx_pos", "pos").alias("ord"),
        )
        io = F.concat_ws("/", F.when(F.col("is_input"), F.lit("INPUT")), F.when(F.col("is_output"), F.lit("OUTPUT")))
        bdm = self.bdm.port_catalog.select(
            F.lit("BDM").alias("dialect"),
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            "tx_name",
            "port_name",
            "datatype",
            "precision",
            "scale",
            "expression",
            io.alias("port_type"),
            F.struct(F.lit(0).alias("m_idx"), F.col("tx_pos"), F.col("field_pos").alias("pos")).alias("ord"),
        )
        return pc.unionByName(bdm)

    @cached_property
    def field_links(self) -> DataFrame:
        """Distinct field links (from instance/field to instance/field) of both dialects."""
        pc = pc_plans.port_lineage_of(self.pc).select(
            F.lit("PC").alias("dialect"), "doc_id", "mapping_name", "from_instance", "from_field", "to_instance", "to_field"
        )
        bdm = bdm_plans.port_neighbours_of(self.bdm).select(
            F.lit("BDM").alias("dialect"),
            "doc_id",
            "mapping_name",
            F.col("from_tx").alias("from_instance"),
            F.col("from_port").alias("from_field"),
            F.col("to_tx").alias("to_instance"),
            F.col("to_port").alias("to_field"),
        )
        return pc.unionByName(bdm).distinct()

    @cached_property
    def instance_kinds(self) -> DataFrame:
        """``MK + [instance_name, kind]`` per instance element (repeats kept)."""
        pc = self.pc.instances.select(
            F.lit("PC").alias("dialect"),
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            "instance_name",
            F.lower("transformation_type").alias("kind"),
        )
        bdm = self.bdm.instances.select(
            F.lit("BDM").alias("dialect"), F.col("doc_id").cast("bigint"), "mapping_name", "instance_name", "kind"
        )
        return pc.unionByName(bdm)


def current_versions(mappings: DataFrame) -> DataFrame:
    """Latest version per natural key, and how many documents hold the key.

    Latest means greatest exported_at (NULL below any time), then landed_at,
    then doc_id; ``max_by`` is a partial aggregate, so a key with very many
    versions is reduced map-side before the shuffle.
    """
    rank = F.struct(
        F.col("exported_at").isNotNull().alias("has_time"),
        F.col("exported_at"),
        F.col("landed_at"),
        F.col("doc_id"),
    )
    return mappings.groupBy(*NK).agg(
        F.max_by(F.struct("doc_id", "exported_at"), rank).alias("v"),
        F.countDistinct("doc_id").alias("n_versions"),
    ).select(*NK, F.col("v.doc_id").alias("doc_id"), F.col("v.exported_at").alias("exported_at"), "n_versions")


def merge_current(existing_versions: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge newly landed mapping versions into the version table.

    The table keeps one row per (natural key, doc_id); merging is a union
    followed by one row per pair, so re-running the same input changes
    nothing and the current version never depends on arrival order.
    """
    cols = [*NK, "doc_id", "exported_at", "landed_at"]
    merged = incoming.select(*cols) if existing_versions is None else existing_versions.select(*cols).unionByName(incoming.select(*cols))
    return merged.groupBy(*NK, "doc_id").agg(F.max("exported_at").alias("exported_at"), F.min("landed_at").alias("landed_at"))


def version_history(mappings: DataFrame) -> DataFrame:
    """Validity intervals of the versions of each natural key.

    Versions are the documents with an export time, ordered by exported_at,
    landed_at, doc_id.  The window is per natural key; its rows are the
    versions of one mapping, a handful of small rows per key.
    """
    v = mappings.filter(F.col("exported_at").isNotNull()).groupBy(*NK, "doc_id").agg(
        F.first("exported_at").alias("exported_at"), F.min("landed_at").alias("landed_at")
    )
    w = Window.partitionBy(*NK).orderBy("exported_at", "landed_at", "doc_id")
    return v.select(
        *NK,
        F.row_number().over(w).cast("int").alias("version_no"),
        "doc_id",
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(w).alias("valid_to"),
        F.lead("doc_id").over(w).isNull().alias("is_current"),
    )


def version_diff(corpora: Corpora) -> DataFrame:
    """Port-level changes between consecutive versions of each mapping."""
    hist = version_history(corpora.mappings)
    ports = corpora.ports.groupBy(*MK, "tx_name", "port_name").agg(
        F.min_by(F.struct("datatype", "precision", "scale", "expression", "port_type"), "ord").alias("a")
    )
    last = F.max("version_no").over(Window.partitionBy(*NK)).alias("max_v")
    pv = hist.select(*NK, "version_no", "doc_id", last).join(ports, ["dialect", "doc_id", "mapping_name"])
    new = pv.select(*NK, "version_no", "max_v", "tx_name", "port_name", F.col("a").alias("new_a"), F.lit(None).alias("old_a"))
    old = pv.select(*NK, F.col("version_no") + 1, "max_v", "tx_name", "port_name", F.lit(None), F.col("a"))
    # Grouping, unlike a join, also matches keys with a NULL folder.
    both = new.union(old).groupBy(*NK, "version_no", "tx_name", "port_name").agg(
        F.max("new_a").alias("new_a"), F.max("old_a").alias("old_a"), F.max("max_v").alias("max_v")
    )
    both = both.filter((F.col("version_no") >= 2) & (F.col("version_no") <= F.col("max_v")))
    change = (
        F.when(F.col("old_a").isNull(), F.lit("added"))
        .when(F.col("new_a").isNull(), F.lit("removed"))
        .when(~F.col("old_a").eqNullSafe(F.col("new_a")), F.lit("changed"))
    )
    return both.select(*NK, F.col("version_no").cast("int"), "tx_name", "port_name", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


def kind_profile(corpora: Corpora) -> DataFrame:
    return corpora.instance_kinds.groupBy(*MK, "kind").agg(F.count("*").alias("n_instances"))


def _current_only(corpora: Corpora, df: DataFrame) -> DataFrame:
    return df.join(corpora.current_keys, MK, "inner")


def datatype_profile(corpora: Corpora) -> DataFrame:
    p = _current_only(corpora, corpora.ports).withColumn("datatype", F.lower(F.trim("datatype")))
    return p.groupBy("dialect", "datatype").agg(
        F.count("*").alias("n_ports"),
        F.countDistinct("doc_id", "mapping_name").alias("n_mappings"),
        F.max("precision").alias("max_precision"),
    )


def approx_distinct_fields(corpora: Corpora) -> DataFrame:
    """HyperLogLog++ estimate (1% relative error) of distinct field names."""
    p = _current_only(corpora, corpora.ports).filter(F.col("port_name").isNotNull())
    return p.groupBy("dialect", "repository").agg(
        F.approx_count_distinct(F.upper(F.trim("port_name")), rsd=0.01).cast("double").alias("approx_distinct")
    )


def frequent_port_names(corpora: Corpora, top: int = 100) -> DataFrame:
    """The ``top`` most frequent field names with their counts.

    Counting is an exact, partially aggregated groupBy (a hot name is summed
    map-side); the final top-k keeps ``top`` rows per partition and merges.
    """
    p = _current_only(corpora, corpora.ports).filter(F.col("port_name").isNotNull())
    counts = p.groupBy(F.upper(F.trim("port_name")).alias("port_name")).agg(F.count("*").cast("double").alias("est_count"))
    best = counts.orderBy(F.col("est_count").desc(), F.col("port_name")).limit(top)
    w = Window.orderBy(F.col("est_count").desc(), F.col("port_name"))
    return best.select("port_name", "est_count", F.row_number().over(w).cast("int").alias("rank"))


def connection_inventory(corpora: Corpora) -> DataFrame:
    cur = corpora.current_keys
    pc = (
        corpora.workflows.session_extensions.filter(F.col("connection_name").isNotNull() & F.col("doc_id").isNotNull())
        .select(F.lit("PC").alias("dialect"), "doc_id", "mapping_name", "connection_name", F.col("connection_subtype").alias("system_type"))
    )
    bdm = bdm_plans.endpoints_of(corpora.bdm).filter(F.col("connection_name") != "").select(
        F.lit("BDM").alias("dialect"), "doc_id", "mapping_name", "connection_name", "system_type"
    )
    uses = pc.unionByName(bdm).join(cur, MK, "inner")
    return uses.groupBy("dialect", "repository", "connection_name", "system_type").agg(
        F.countDistinct("doc_id", "mapping_name").alias("n_mappings"), F.count("*").alias("n_uses")
    )


def unused_ports(corpora: Corpora) -> DataFrame:
    pc = corpora.pc
    used = pc_plans.resolved_connectors_of(pc).select(
        "doc_id", "mapping_name", F.col("from_tx").alias("tx_name"), F.col("from_field").alias("port_name")
    ).distinct()
    pc_unused = (
        pc.ports.filter(F.col("port_type").contains("OUTPUT"))
        .join(used, ["doc_id", "mapping_name", "tx_name", "port_name"], "left_anti")
        .select(F.lit("PC").alias("dialect"), F.col("doc_id").cast("bigint"), "mapping_name", "tx_name", "port_name")
    )
    links = bdm_plans.port_neighbours_of(corpora.bdm).select(
        F.col("doc_id").alias("d"), F.col("mapping_name").alias("m"), "from_tx", "from_group", "from_port"
    ).distinct()
    catalog = corpora.bdm.port_catalog.filter(F.col("is_output") & ~F.col("kind").eqNullSafe("target"))
    # Ports of different groups may share a name.
    same_port = (
        (F.col("doc_id") == F.col("d")) & (F.col("mapping_name") == F.col("m")) & (F.col("tx_name") == F.col("from_tx"))
        & (F.col("port_name") == F.col("from_port")) & F.col("group_name").eqNullSafe(F.col("from_group"))
    )
    bdm_unused = (
        catalog.withColumn("doc_id", F.col("doc_id").cast("bigint"))
        .join(links, same_port, "left_anti")
        .select(F.lit("BDM").alias("dialect"), "doc_id", "mapping_name", "tx_name", "port_name")
    )
    return pc_unused.unionByName(bdm_unused)


def orphan_instances(corpora: Corpora) -> DataFrame:
    pc = corpora.pc
    named = pc.connectors.select("doc_id", "mapping_name", F.col("from_instance").alias("instance_name")).unionByName(
        pc.connectors.select("doc_id", "mapping_name", F.col("to_instance").alias("instance_name"))
    ).distinct()
    pc_orphans = (
        pc.instances.join(named, ["doc_id", "mapping_name", "instance_name"], "left_anti")
        .select(F.lit("PC").alias("dialect"), F.col("doc_id").cast("bigint"), "mapping_name", "instance_name", F.col("transformation_type").alias("kind"))
    )
    links = corpora.bdm.outline_links.filter(F.col("to_id").isNotNull())
    has_out = links.select("doc_id", "mapping_name", F.col("from_id").alias("instance_id")).distinct()
    has_in = links.select("doc_id", "mapping_name", F.col("to_id").alias("instance_id")).distinct()
    inst = corpora.bdm.instances
    bdm_orphans = (
        inst.join(has_out, ["doc_id", "mapping_name", "instance_id"], "left_anti")
        .join(has_in, ["doc_id", "mapping_name", "instance_id"], "left_anti")
        .select(F.lit("BDM").alias("dialect"), F.col("doc_id").cast("bigint"), "mapping_name", "instance_name", "kind")
    )
    out = pc_orphans.unionByName(bdm_orphans)
    return out.groupBy(*MK, "instance_name").agg(F.first("kind").alias("kind"))


def _mapping_signature(corpora: Corpora) -> DataFrame:
    """Sorted distinct (instance, kind) pairs and field links of each current mapping."""
    nodes = corpora.instance_kinds.groupBy(*MK).agg(
        F.array_sort(F.collect_set(F.struct(F.col("instance_name"), F.col("kind")))).alias("nodes")
    )
    links = corpora.field_links.groupBy(*MK).agg(
        F.array_sort(F.collect_set(F.struct("from_instance", "from_field", "to_instance", "to_field"))).alias("links")
    )
    sig = corpora.current_keys.join(nodes, MK, "left").join(links, MK, "left")
    return sig.select(
        *MK,
        "repository",
        "folder",
        F.sha2(
            F.to_json(F.struct(F.coalesce("nodes", F.array().cast(nodes.schema["nodes"].dataType)).alias("n"),
                               F.coalesce("links", F.array().cast(links.schema["links"].dataType)).alias("l"))),
            256,
        ).alias("signature"),
    )


def duplicate_mappings(corpora: Corpora) -> DataFrame:
    """Current mappings whose instance set and link set equal another's.

    Equal sets give equal SHA-256 signatures of their sorted JSON form, so
    grouping by (dialect, signature) finds copies with one shuffle of
    small rows and without comparing mappings pairwise.
    """
    sig = _mapping_signature(corpora)
    label = F.concat(F.col("repository"), F.lit("/"), F.col("folder"), F.lit("/"), F.col("mapping_name"))
    groups = sig.groupBy("dialect", "signature").agg(F.min(label).alias("group_id"), F.count("*").alias("group_size"))
    return (
        sig.join(groups.filter(F.col("group_size") >= 2), ["dialect", "signature"])
        .select("dialect", "repository", "folder", "mapping_name", "doc_id", "group_id", "group_size")
    )


def reusable_transformation_usage(pc: PcCorpus) -> DataFrame:
    """How many instances and mappings of a document use each folder-level transformation."""
    shared = pc.folder_transformations.select("doc_id", "tx_name", "tx_type").distinct()
    elements = pc.mapping_elements
    inst = elements.select(
        "doc_id",
        "mapping_name",
        F.transform(F.coalesce(F.col("m.TRANSFORMATION"), F.array()), lambda t: t["_NAME"]).alias("inside"),
        F.explode(F.col("m.INSTANCE")).alias("i"),
    ).select("doc_id", "mapping_name", "inside", F.col("i._TRANSFORMATION_NAME").alias("tx_name"))
    inside_all = elements.groupBy("doc_id", "mapping_name").agg(
        F.flatten(F.collect_list(F.transform(F.coalesce(F.col("m.TRANSFORMATION"), F.array()), lambda t: t["_NAME"]))).alias("inside_all")
    )
    uses = inst.join(inside_all, ["doc_id", "mapping_name"]).filter(~F.coalesce(F.array_contains("inside_all", F.col("tx_name")), F.lit(False)))
    counts = uses.groupBy("doc_id", "tx_name").agg(
        F.count("*").alias("n_instances"), F.countDistinct("mapping_name").alias("n_mappings")
    )
    return shared.join(counts, ["doc_id", "tx_name"], "left").select(
        F.col("doc_id").cast("bigint"),
        "tx_name",
        "tx_type",
        F.coalesce("n_mappings", F.lit(0)).cast("bigint").alias("n_mappings"),
        F.coalesce("n_instances", F.lit(0)).cast("bigint").alias("n_instances"),
    )


PC_SQL_PROPERTIES = ["Sql Query", "User Defined Join", "Source Filter", "Lookup Sql Override"]


def embedded_sql(corpora: Corpora) -> DataFrame:
    pc = corpora.pc.properties.filter(F.col("name").isin(*PC_SQL_PROPERTIES)).select(
        F.lit("PC").alias("dialect"), F.col("doc_id").cast("bigint"), "mapping_name", "tx_name", F.col("name").alias("property"), F.col("value").alias("sql_text")
    )
    t = corpora.bdm.transformations.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    bdm_sql = t.filter(F.col("tx_type") == "sqltx:SqlTx").select(
        F.lit("BDM").alias("dialect"), "doc_id", "mapping_name", "tx_name", F.lit("sqlQuery").alias("property"), F.col("t._sqlQuery").alias("sql_text")
    )
    dso_sql = t.filter(F.col("t.anonymousDso").isNotNull()).select(
        F.lit("BDM").alias("dialect"), "doc_id", "mapping_name", "tx_name", F.lit("sqlQuery").alias("property"), F.col("t.anonymousDso._sqlQuery").alias("sql_text")
    )
    dso_filter = t.filter(F.col("t.anonymousDso").isNotNull()).select(
        F.lit("BDM").alias("dialect"), "doc_id", "mapping_name", "tx_name", F.lit("filterCondition").alias("property"), F.col("t.anonymousDso._filterCondition").alias("sql_text")
    )
    occ = _union([pc, bdm_sql, dso_sql, dso_filter]).filter(F.col("sql_text").isNotNull() & (F.trim(F.col("sql_text")) != ""))
    occ = occ.filter(~F.col("sql_text").rlike(r"^\s*$"))
    return _current_only(corpora, occ).select(
        "dialect", "repository", "folder", "mapping_name", "doc_id", "tx_name", "property", "sql_text",
        F.char_length("sql_text").cast("int").alias("n_chars"),
    )


# Strip single-quoted literals and line comments in one left-to-right pass,
# then find names followed by an opening parenthesis.
_NOT_CODE = r"'[^']*('|$)|--[^\n]*|//[^\n]*"
_CALL = r"(?<![A-Za-z0-9_])([A-Za-z][A-Za-z0-9_]*)\s*\("


def expression_function_usage(corpora: Corpora) -> DataFrame:
    p = _current_only(corpora, corpora.ports).filter(F.col("expression").isNotNull())
    code = F.regexp_replace(F.col("expression"), _NOT_CODE, " ")
    calls = p.select("dialect", "doc_id", "mapping_name", F.explode(F.regexp_extract_all(code, F.lit(_CALL), 1)).alias("fn"))
    return calls.groupBy("dialect", F.upper("fn").alias("function_name")).agg(
        F.count("*").alias("n_calls"), F.countDistinct("doc_id", "mapping_name").alias("n_mappings")
    )


def review_sample(corpora: Corpora, per_stratum: int = 5, seed: int = 42, buckets: int = 64) -> DataFrame:
    """Uniform random sample of up to ``per_stratum`` current mappings per stratum.

    Each mapping gets a seeded hash as its random draw; the sample is the
    ``per_stratum`` smallest draws, which makes every subset of that size
    equally likely.  A hot stratum is split over ``buckets`` sub-groups that
    each keep their smallest draws before the final pick per stratum, so no
    task sorts a whole stratum.
    """
    cur = corpora.current.select(*NK, "doc_id")
    draw = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in NK])
    c = cur.withColumn("u", draw).withColumn("b", F.pmod(F.xxhash64(F.lit(seed + 1), "u"), F.lit(buckets)))
    w1 = Window.partitionBy("dialect", "repository", "b").orderBy("u", *NK)
    pre = c.withColumn("r", F.row_number().over(w1)).filter(F.col("r") <= per_stratum)
    w2 = Window.partitionBy("dialect", "repository").orderBy("u", *NK)
    return pre.withColumn("r", F.row_number().over(w2)).filter(F.col("r") <= per_stratum).select(*NK, "doc_id")


# -- jobs ----------------------------------------------------------------------------


def current_mapping_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all landed exports into the version table and return current versions.

    ``table_dir`` holds the version table between runs; merging the same
    input again leaves its rows unchanged.  Each merge writes a new numbered
    copy and the last complete one counts, so a run that dies leaves the
    table readable.  Older copies are left for the owner to delete.
    """
    c = Corpora(spark, base_dir)
    root = f"{(table_dir or scratch_path(spark, 'current_mappings')).rstrip('/')}/versions"
    complete = numbered_folders(spark, f"{root}/merge-*/_SUCCESS", up=1)
    existing = spark.read.parquet(f"{root}/merge-{max(complete)}") if complete else None
    path = f"{root}/merge-{max(numbered_folders(spark, f'{root}/merge-*'), default=0) + 1}"
    merge_current(existing, c.mappings).write.parquet(path)
    return current_versions(spark.read.parquet(path)).select(*NK, "doc_id", "exported_at", "n_versions")


def numbered_folders(spark: SparkSession, pattern: str, up: int = 0) -> list[int]:
    """Numbers at the end of the folder names that match ``pattern``, or of those ``up`` levels above what matches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    numbers = []
    for status in found:
        folder = status.getPath()
        for _ in range(up):
            folder = folder.getParent()
        numbers.append(int(folder.getName().rsplit("-", 1)[1]))
    return numbers


def mapping_version_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history table, in which a newer export closes the version before it."""
    history = version_history(Corpora(spark, base_dir).mappings)
    return spark.read.parquet(write_tables({"history": history}, out_dir or scratch_path(spark, "history"))["history"])


def mapping_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return version_diff(Corpora(spark, base_dir))


def corpus_kind_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return kind_profile(Corpora(spark, base_dir))


def datatype_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return datatype_profile(Corpora(spark, base_dir))


def approx_distinct_fields_by_repository(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_fields(Corpora(spark, base_dir))


def frequent_port_names_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_port_names(Corpora(spark, base_dir))


def connection_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return connection_inventory(Corpora(spark, base_dir))


def unused_ports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unused_ports(Corpora(spark, base_dir))


def orphan_instances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_instances(Corpora(spark, base_dir))


def duplicate_mappings_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_mappings(Corpora(spark, base_dir))


def reusable_transformation_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reusable_transformation_usage(PcCorpus.load(spark, base_dir))


def embedded_sql_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return embedded_sql(Corpora(spark, base_dir))


def expression_function_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return expression_function_usage(Corpora(spark, base_dir))


def mapping_review_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_sample(Corpora(spark, base_dir))
