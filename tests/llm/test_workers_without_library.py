"""Jobs reach workers that cannot import this library."""

import os
import subprocess
import sys
from pathlib import Path

JOBS = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from maplens.llm import bpe, lexical_search, line_dedup, main_text, packing, pitman_yor, quality_rules, simhash_dedup, toxicity, turn_repair
spark = (
    SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
    .config("spark.checkpoint.dir", tempfile.mkdtemp()).config("spark.sql.warehouse.dir", tempfile.mkdtemp()).getOrCreate()
)
for job in (
    bpe.document_tokens, lexical_search.benchmark_matches, main_text.page_texts, packing.packed_documents, pitman_yor.document_probabilities,
    quality_rules.document_rules, simhash_dedup.document_near_copies, toxicity.document_toxicity,
):
    assert job(spark, sys.argv[2]).count() > 0, job
turns = spark.read.parquet(sys.argv[2] + "/conversations.parquet")
assert turn_repair.repair_summaries(turns).count() > 0
"""


def test_jobs_bring_their_code(data_dir, tmp_path):
    root = str(Path(__file__).resolve().parents[2])
    settings = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    path = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != Path(root)]
    run = subprocess.run(
        [sys.executable, "-c", JOBS, root, os.path.join(data_dir, "sf0.001")],
        cwd=tmp_path, env=settings | {"PYTHONPATH": os.pathsep.join(path)}, capture_output=True, text=True,
    )
    assert run.returncode == 0, run.stderr[-3000:]
