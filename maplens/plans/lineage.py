"""Field and table lineage, within mappings and across the corpus.

Within a mapping (field closure, source-to-target table reachability) the
search runs per mapping in one task, as the mapping graph is bounded by one
document.  Across mappings (table closure, waves, clusters, column impact)
the graph spans the corpus, so the searches are Spark frontier loops in
which no step pairs up all members of a group.
"""

from __future__ import annotations

from collections import deque
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.operators.graph import reach
from maplens.operators.mapping_graph import per_mapping
from maplens.plans import bdm as bdm_plans
from maplens.plans import pc as pc_plans
from maplens.plans.corpus import NK, Corpora
from maplens.session import keep, materialize

MK = ["dialect", "doc_id", "mapping_name"]


def _norm(c):
    return F.upper(F.trim(c))


def closure_0_1(edges: list[tuple[tuple, tuple, int]], sources: list[tuple]) -> dict[tuple, dict[tuple, int]]:
    """Fewest weight-1 edges from each source to every node (0-1 BFS)."""
    adj: dict[tuple, list[tuple[tuple, int]]] = {}
    for a, b, w in edges:
        adj.setdefault(a, []).append((b, w))
    out = {}
    for s in sources:
        dist = {s: 0}
        dq = deque([s])
        while dq:
            u = dq.popleft()
            for v, w in adj.get(u, ()):
                d = dist[u] + w
                if v not in dist or d < dist[v]:
                    dist[v] = d
                    if w == 0:
                        dq.appendleft(v)
                    else:
                        dq.append(v)
        out[s] = dist
    return out


class Lineage:
    """Lineage views over the corpora of one landing folder."""

    def __init__(self, corpora: Corpora):
        self.c = corpora

    # -- field lineage within mappings -------------------------------------------------

    @cached_property
    def field_edges(self) -> DataFrame:
        """``MK + [a_inst, a_field, b_inst, b_field, w]``: links (w=1), router copies (w=0)."""
        links = self.c.field_links.select(
            *MK,
            F.col("from_instance").alias("a_inst"),
            F.col("from_field").alias("a_field"),
            F.col("to_instance").alias("b_inst"),
            F.col("to_field").alias("b_field"),
            F.lit(1).alias("w"),
        )
        pc = self.c.pc
        router_inst = pc.instances.select(
            "doc_id", "mapping_name", "instance_name", F.coalesce("transformation_name", "instance_name").alias("tx_name")
        ).distinct()
        refs = pc_plans.router_refs_of(pc).filter(F.col("ref_field").isNotNull())
        copies = refs.join(router_inst.withColumn("doc_id", F.col("doc_id").cast("bigint")), ["doc_id", "mapping_name", "tx_name"]).select(
            F.lit("PC").alias("dialect"),
            "doc_id",
            "mapping_name",
            F.col("instance_name").alias("a_inst"),
            F.col("ref_field").alias("a_field"),
            F.col("instance_name").alias("b_inst"),
            F.col("port_name").alias("b_field"),
            F.lit(0).alias("w"),
        )
        return links.unionByName(copies).filter(
            F.col("a_inst").isNotNull() & F.col("a_field").isNotNull() & F.col("b_inst").isNotNull() & F.col("b_field").isNotNull()
        )

    @cached_property
    def terminal_instances(self) -> DataFrame:
        """``MK + [instance, role, object]`` for source and target instances."""
        inst = self.c.pc.instances
        pc = inst.filter(F.col("instance_type").isin("SOURCE", "TARGET")).select(
            F.lit("PC").alias("dialect"),
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            F.col("instance_name").alias("instance"),
            F.when(F.col("instance_type") == "SOURCE", F.lit("source")).otherwise(F.lit("target")).alias("role"),
            F.col("transformation_name").alias("object"),
        )
        b = self.c.bdm.instances.filter(F.col("kind").isin("source", "target")).select(
            F.lit("BDM").alias("dialect"),
            F.col("doc_id").cast("bigint"),
            "mapping_name",
            F.col("instance_name").alias("instance"),
            F.col("kind").alias("role"),
        )
        ends = bdm_plans.endpoints_of(self.c.bdm).select("doc_id", "mapping_name", F.col("tx_name").alias("instance"), F.col("object_name").alias("object"))
        bdm = b.join(ends, ["doc_id", "mapping_name", "instance"], "left")
        return pc.unionByName(bdm).distinct()

    @cached_property
    def field_closure(self) -> DataFrame:
        def search(k, epdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
            edges = [((a, af), (b, bf), int(w)) for a, af, b, bf, w in zip(epdf["a_inst"], epdf["a_field"], epdf["b_inst"], epdf["b_field"], epdf["w"])]
            src_inst = set(tpdf.loc[tpdf["role"] == "source", "instance"])
            tgt_inst = set(tpdf.loc[tpdf["role"] == "target", "instance"])
            sources = sorted({a for a, _, _ in edges if a[0] in src_inst})
            rows = []
            for s, dist in closure_0_1(edges, sources).items():
                for node, d in dist.items():
                    if node[0] in tgt_inst and node != s:
                        rows.append((*k, s[0], s[1], node[0], node[1], d))
            return pd.DataFrame(rows, columns=[*MK, "source_instance", "source_field", "target_instance", "target_field", "min_links"])

        schema = (
            "dialect string, doc_id bigint, mapping_name string, source_instance string, source_field string, "
            "target_instance string, target_field string, min_links int"
        )
        t = self.terminal_instances.select(*MK, "instance", "role").distinct()
        return keep(per_mapping(self.field_edges, t, MK, search, schema))

    # -- table dependencies ---------------------------------------------------------------

    @cached_property
    def instance_edges(self) -> DataFrame:
        """All instance links: PC connectors (qualifiers included), BDM outline links."""
        pc = self.c.pc.connectors.select(
            F.lit("PC").alias("dialect"), F.col("doc_id").cast("bigint"), "mapping_name", F.col("from_instance").alias("src"), F.col("to_instance").alias("dst")
        )
        bdm = bdm_plans.instance_edges_of(self.c.bdm).select(
            F.lit("BDM").alias("dialect"), "doc_id", "mapping_name", F.col("from_instance").alias("src"), F.col("to_instance").alias("dst")
        )
        return pc.unionByName(bdm).filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()

    @cached_property
    def table_dependencies(self) -> DataFrame:
        cur = self.c.current_keys

        def search(k, epdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
            adj: dict[str, list[str]] = {}
            for a, b in zip(epdf["src"], epdf["dst"]):
                adj.setdefault(a, []).append(b)
            src = tpdf[tpdf["role"] == "source"]
            tgt = tpdf[tpdf["role"] == "target"]
            tgt_objects: dict[str, set] = {}
            for i, o in zip(tgt["instance"], tgt["object"]):
                if o is not None:
                    tgt_objects.setdefault(i, set()).add(o)
            rows = set()
            for s, so in zip(src["instance"], src["object"]):
                if so is None:
                    continue
                seen = {s}
                dq = deque([s])
                while dq:
                    u = dq.popleft()
                    for v in adj.get(u, ()):
                        if v not in seen:
                            seen.add(v)
                            dq.append(v)
                for v in seen:
                    if v != s or v in adj.get(s, ()):
                        for to in tgt_objects.get(v, ()):
                            rows.add((*k, so, to))
            return pd.DataFrame(sorted(rows), columns=[*MK, "source_object", "target_object"])

        t = self.terminal_instances.join(cur.select(*MK), MK, "left_semi").select(
            *MK, "instance", "role", _norm(F.col("object")).alias("object")
        )
        e = self.instance_edges.join(cur.select(*MK), MK, "left_semi")
        schema = "dialect string, doc_id bigint, mapping_name string, source_object string, target_object string"
        deps = per_mapping(e, t, MK, search, schema)
        return keep(
            deps.join(cur, MK).select("dialect", "repository", "folder", "mapping_name", "doc_id", "source_object", "target_object").distinct()
        )

    def table_closure(self) -> DataFrame:
        e = self.table_dependencies.select(F.col("source_object").alias("src"), F.col("target_object").alias("dst")).distinct()
        r = reach(e, e.select(F.col("src").alias("origin")).distinct(), [])
        return r.select(
            F.col("origin").alias("upstream_object"), F.col("node").alias("downstream_object"), F.col("dist").cast("int").alias("min_mappings")
        )

    def waves(self) -> DataFrame:
        """Migration wave per mapping by rounds of readiness, without pairing mappings.

        A mapping is ready once every other writer of each object it reads
        has a wave; its wave is one more than the largest such writer's.
        A mapping still waiting has no wave, so it never counts as its own
        largest writer.  Mappings never ready sit on or
        below a dependency cycle and get NULL.
        """
        deps = self.table_dependencies
        reads = deps.select(*NK, F.col("source_object").alias("o")).distinct()
        writes = deps.select(*NK, F.col("target_object").alias("o")).distinct()
        named = self.terminal_instances.filter(_norm(F.col("object")).isNotNull()).select(*MK)
        mappings = keep(named.join(self.c.current_keys, MK).select(*NK).distinct())
        mkey = F.struct(*NK)
        reads = keep(reads.select(mkey.alias("m"), "o"))
        writes = keep(writes.select(mkey.alias("m"), "o"))
        # does m write the objects it reads?
        reads = keep(reads.join(writes.withColumn("self_writes", F.lit(1)), ["m", "o"], "left").fillna(0, ["self_writes"]))
        assigned = None
        rounds = 0
        while True:
            rounds += 1
            if assigned is None:
                status = writes.withColumn("wave", F.lit(None).cast("int"))
            else:
                status = writes.join(assigned, "m", "left")
            best = status.groupBy("o").agg(
                F.sum(F.col("wave").isNull().cast("int")).alias("unassigned"),
                F.max("wave").alias("w1"),
            )
            cand = reads if assigned is None else reads.join(assigned, "m", "left_anti")
            r = cand.join(best, "o", "left").select(
                "m",
                (F.coalesce("unassigned", F.lit(0)) - F.col("self_writes")).alias("blocking"),
                F.col("w1").alias("upstream"),
            )
            ready = r.groupBy("m").agg(F.max("blocking").alias("blocking"), F.max("upstream").alias("upstream")).filter(
                F.col("blocking") <= 0
            )
            # mappings that read nothing are ready in the first round
            pending = mappings.select(mkey.alias("m"))
            if assigned is not None:
                pending = pending.join(assigned, "m", "left_anti")
            no_reads = pending.join(reads, "m", "left_anti").select("m", F.lit(0).alias("blocking"), F.lit(None).cast("int").alias("upstream"))
            ready = ready.unionByName(no_reads).select("m", (F.coalesce("upstream", F.lit(0)) + 1).cast("int").alias("wave"))
            ready = materialize(ready)
            if ready.isEmpty():
                break
            assigned = ready if assigned is None else materialize(assigned.unionByName(ready))
        out = mappings.select(mkey.alias("m"))
        if assigned is not None:
            out = out.join(assigned, "m", "left")
        else:
            out = out.withColumn("wave", F.lit(None).cast("int"))
        return out.select("m.*", "wave")

    def components(self) -> DataFrame:
        """Clusters of mappings sharing tables, labelled by their smallest table name."""
        deps = self.table_dependencies
        mkey = F.struct(*NK)
        member = deps.select(mkey.alias("m"), F.col("source_object").alias("o")).unionByName(
            deps.select(mkey.alias("m"), F.col("target_object").alias("o"))
        ).distinct()
        member = keep(member)
        m_label = materialize(member.groupBy("m").agg(F.min("o").alias("label")))
        while True:
            o_label = member.join(m_label, "m").groupBy("o").agg(F.min("label").alias("label"))
            new_m = member.join(o_label, "o").groupBy("m").agg(F.min("label").alias("new_label"))
            changed = materialize(
                new_m.join(m_label, "m").filter(F.col("new_label") < F.col("label")).select("m", "new_label")
            )
            if changed.isEmpty():
                break
            m_label = materialize(
                m_label.join(changed, "m", "left").select("m", F.coalesce("new_label", "label").alias("label"))
            )
        sizes = m_label.groupBy("label").agg(F.count("*").alias("component_size"))
        return m_label.join(sizes, "label").select("m.*", F.col("label").alias("component_id"), "component_size")

    def column_impact(self) -> DataFrame:
        cur = self.c.current_keys
        fc = self.field_closure.join(cur.select(*MK), MK, "left_semi")
        objects = self.terminal_instances.select(*MK, "instance", _norm(F.col("object")).alias("object"))
        steps = (
            fc.join(objects.withColumnRenamed("instance", "source_instance").withColumnRenamed("object", "so"), [*MK, "source_instance"])
            .join(objects.withColumnRenamed("instance", "target_instance").withColumnRenamed("object", "to"), [*MK, "target_instance"])
            .filter(F.col("so").isNotNull() & F.col("to").isNotNull())
            .select(
                F.struct(F.col("so").alias("object"), F.upper("source_field").alias("field")).alias("src"),
                F.struct(F.col("to").alias("object"), F.upper("target_field").alias("field")).alias("dst"),
            )
            .distinct()
        )
        r = reach(steps, steps.select(F.col("src").alias("origin")).distinct(), [])
        return r.select(
            F.col("origin.object").alias("upstream_object"),
            F.col("origin.field").alias("upstream_field"),
            F.col("node.object").alias("downstream_object"),
            F.col("node.field").alias("downstream_field"),
            F.col("dist").cast("int").alias("min_mappings"),
        )


# -- jobs ------------------------------------------------------------------------------


def field_lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source-field to target-field pairs joined by a chain of links, per mapping."""
    return Lineage(Corpora(spark, base_dir)).field_closure


def table_dependency_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source tables feeding target tables through each current mapping."""
    return Lineage(Corpora(spark, base_dir)).table_dependencies


def table_lineage_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transitive table-to-table dependencies across mappings."""
    return Lineage(Corpora(spark, base_dir)).table_closure()


def migration_wave_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Migration wave of every current mapping with a source or target table."""
    return Lineage(Corpora(spark, base_dir)).waves()


def mapping_dependency_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of mappings that share no table with other clusters."""
    return Lineage(Corpora(spark, base_dir)).components()


def column_impact_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every downstream table column each source column reaches."""
    return Lineage(Corpora(spark, base_dir)).column_impact()
