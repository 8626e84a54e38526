"""Migration planning analytics: complexity, near copies and effort prediction."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, MinHashLSH, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.plans.corpus import MK, NK, Corpora, embedded_sql
from maplens.plans.graph import MappingGraphs
from maplens.session import materialize

EFFORT_CLASSES = ["low", "medium", "high", "very_high"]

# Structural features the effort model uses: graph size and depth, field and
# expression counts, and the counts of the costlier transformation kinds.
EFFORT_FEATURES = [
    "n_nodes", "n_edges", "max_depth", "n_fields", "n_expressions",
    "joiner", "aggregator", "expression", "sqltx", "lookup", "lookup_procedure",
]


def complexity_metrics(corpora: Corpora) -> DataFrame:
    """Size and shape of every current mapping."""
    g = MappingGraphs(corpora.pc, corpora.bdm)
    cur = corpora.current.select(*NK, "doc_id")
    nodes = g.nodes.groupBy(*MK).agg(
        F.count("*").alias("n_nodes"),
        F.sum(F.col("is_start").cast("int")).alias("n_sources"),
        F.sum(F.col("is_target").cast("int")).alias("n_targets"),
    )
    edges = g.edges.groupBy(*MK).agg(F.count("*").alias("n_edges"))
    depth = g.step_order_complete().groupBy(*MK).agg(F.max("depth").alias("max_depth"))
    ports = corpora.ports.groupBy(*MK).agg(
        F.count("*").alias("n_fields"),
        F.sum((F.col("expression").isNotNull() & ~F.col("expression").eqNullSafe(F.col("port_name"))).cast("int")).alias("n_expressions"),
    )
    sql = embedded_sql(corpora).select(*MK).distinct().withColumn("has_sql", F.lit(True))
    out = cur
    for t in (nodes, edges, depth, ports, sql):
        out = out.join(t, MK, "left")
    return out.select(
        *NK,
        "doc_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("n_nodes", "n_edges", "n_fields", "n_expressions", "n_sources", "n_targets")],
        F.col("max_depth").cast("int"),
        F.coalesce("has_sql", F.lit(False)).alias("has_embedded_sql"),
    )


def similar_mappings(corpora: Corpora, threshold: float = 0.7, num_tables: int = 12) -> DataFrame:
    """Pairs of current mappings whose field-link sets have Jaccard >= ``threshold``.

    Each mapping's links become a sparse binary vector (feature hashing over
    2^24 slots); MinHash LSH joins only mappings that share a bucket in one
    of ``num_tables`` tables and reports the exact Jaccard distance of the
    vectors, so no pair of unrelated mappings is compared.
    """
    cur = corpora.current_keys
    links = corpora.field_links.join(cur.select(*MK), MK, "left_semi").select(
        *MK,
        F.upper(F.concat_ws("", "from_instance", F.lit("."), "from_field", F.lit("->"), "to_instance", F.lit("."), "to_field")).alias("link"),
    )
    sets = links.groupBy(*MK).agg(F.collect_set("link").alias("links")).join(cur, MK)
    tf = HashingTF(inputCol="links", outputCol="features", numFeatures=1 << 24, binary=True)
    vec = tf.transform(sets).filter(F.size("links") > 0)
    model = MinHashLSH(inputCol="features", outputCol="hashes", numHashTables=num_tables, seed=7).fit(vec)
    pairs = model.approxSimilarityJoin(vec, vec, 1.0 - threshold, distCol="distance")
    a, b = F.col("datasetA"), F.col("datasetB")
    key_a = F.struct(a["repository"], a["folder"], a["mapping_name"])
    key_b = F.struct(b["repository"], b["folder"], b["mapping_name"])
    return (
        pairs.filter((a["dialect"] == b["dialect"]) & (key_a < key_b))
        .select(
            a["dialect"].alias("dialect"),
            a["repository"].alias("a_repository"),
            a["folder"].alias("a_folder"),
            a["mapping_name"].alias("a_mapping_name"),
            b["repository"].alias("b_repository"),
            b["folder"].alias("b_folder"),
            b["mapping_name"].alias("b_mapping_name"),
            (1.0 - F.col("distance")).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def effort_features(corpora: Corpora) -> DataFrame:
    """Structural features of every accepted mapping (not only current ones)."""
    g = MappingGraphs(corpora.pc, corpora.bdm)
    kinds = corpora.instance_kinds.groupBy(*MK).pivot(
        "kind",
        [
            "source qualifier", "expression", "filter", "joiner", "aggregator", "sorter", "router", "union",
            "lookup procedure", "update strategy", "sequence", "source", "target", "lookup", "sqltx", "javatx",
        ],
    ).count()
    nodes = g.nodes.groupBy(*MK).agg(F.count("*").alias("n_nodes"))
    edges = g.edges.groupBy(*MK).agg(F.count("*").alias("n_edges"))
    depth = g._structure.groupBy(*MK).agg(F.max("depth").alias("max_depth"), F.max(F.col("cyclic").cast("int")).alias("cyclic"))
    ports = corpora.ports.groupBy(*MK).agg(
        F.count("*").alias("n_fields"),
        F.sum((F.col("expression").isNotNull() & ~F.col("expression").eqNullSafe(F.col("port_name"))).cast("int")).alias("n_expressions"),
        F.sum(F.coalesce(F.length("expression"), F.lit(0))).alias("expression_chars"),
    )
    base = corpora.mappings.select(*MK).distinct()
    out = base
    for t in (kinds, nodes, edges, depth, ports):
        out = out.join(t, MK, "left")
    feature_cols = [c for c in out.columns if c not in MK]
    out = out.fillna(0, subset=feature_cols)
    return out.select(
        *MK,
        *[F.col(f"`{c}`").cast("double").alias(c.replace(" ", "_")) for c in feature_cols],
        (F.col("dialect") == "PC").cast("double").alias("is_pc"),
    )


def effort_labels(corpora: Corpora, reviews: DataFrame) -> DataFrame:
    """Latest review per mapping (names trimmed, case ignored), matched to mappings."""
    r = reviews.select(
        "dialect",
        F.col("doc_id").cast("bigint"),
        F.lower(F.trim("mapping_name")).alias("name_key"),
        "effort_class",
        "reviewed_at",
        "review_id",
    )
    latest = r.groupBy("dialect", "doc_id", "name_key").agg(
        F.max_by("effort_class", F.struct("reviewed_at", "review_id")).alias("label")
    )
    m = corpora.mappings.select(*MK).distinct().withColumn("name_key", F.lower(F.trim("mapping_name")))
    return m.join(latest, ["dialect", "doc_id", "name_key"]).select(*MK, "label")


def effort_pipeline(feature_cols: list[str]) -> Pipeline:
    """Standardised features into a regularised multinomial logistic regression.

    Labels are few (about one mapping in six is reviewed), so a small linear
    model over a compact feature set generalises better than deep trees.
    """
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc", handleInvalid="keep"),
            VectorAssembler(inputCols=feature_cols, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(labelCol="y", featuresCol="features", maxIter=200, regParam=0.1),
        ]
    )


def effort_model(corpora: Corpora, reviews: DataFrame) -> DataFrame:
    """Train on labelled mappings, predict every current mapping without a label.

    Features are checkpointed first: model fitting runs many small jobs, and
    each would otherwise plan the whole parse-and-join lineage again.
    """
    feats = materialize(effort_features(corpora))
    labelled = materialize(feats.join(effort_labels(corpora, reviews), MK))
    model = effort_pipeline(EFFORT_FEATURES).fit(labelled)
    labels = model.stages[0].labels
    cur = corpora.current.select(*NK, "doc_id")
    todo = cur.join(labelled.select(*MK), MK, "left_anti").join(feats, MK)
    pred = model.transform(todo)
    probs = vector_to_array("probability")
    return pred.select(
        *NK,
        "doc_id",
        F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1).alias("predicted_class"),
        F.array_max(probs).alias("confidence"),
    )


def holdout_accuracy(corpora: Corpora, reviews: DataFrame, seed: int = 7) -> tuple[float, float]:
    """(accuracy, majority-class rate) on a random fifth of labelled mappings."""
    labelled = materialize(effort_features(corpora).join(effort_labels(corpora, reviews), MK))
    # a fifth chosen by a seeded hash of the mapping key: reproducible
    # whatever the row order of the input
    fold = F.pmod(F.xxhash64(F.lit(seed), *MK), F.lit(5))
    train, test = labelled.filter(fold != 0), labelled.filter(fold == 0)
    model = effort_pipeline(EFFORT_FEATURES).fit(train)
    labels = model.stages[0].labels
    pred = model.transform(test).withColumn(
        "predicted", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    )
    stats = pred.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc"), F.count("*").alias("n")).first()
    majority = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    base = test.agg(F.avg((F.col("label") == majority).cast("double"))).first()[0]
    return float(stats["acc"] or 0.0), float(base or 0.0)


# -- jobs ----------------------------------------------------------------------------


def mapping_complexity_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return complexity_metrics(Corpora(spark, base_dir))


def similar_mappings_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_mappings(Corpora(spark, base_dir))


def migration_effort_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from maplens.sources.documents import read_table

    return effort_model(Corpora(spark, base_dir), read_table(spark, base_dir, "migration_reviews"))
