"""Session settings and materialisation helpers shared by every job."""

from __future__ import annotations

import sys
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for.  Applied only where the user has not
# chosen a value already.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

_CONFIGURED_FLAG = "spark.maplens.configured"


def configure(spark: SparkSession) -> SparkSession:
    """Apply DEFAULTS once per session, keeping values the user set.

    The package is also registered for by-value pickling, so the few
    Python functions that run inside tasks reach the workers with the job
    itself and the workers need no installed copy of this library.
    """
    cloudpickle.register_pickle_by_value(sys.modules["maplens"])
    if spark.conf.get(_CONFIGURED_FLAG, "false") == "true":
        return spark
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.conf.set(_CONFIGURED_FLAG, "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a written table.

    It lies below the shared checkpoint folder, or below the SQL warehouse
    folder when no checkpoint folder is set; both are cluster-wide locations.
    """
    root = checkpoint_root(spark)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/maplens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, reliable: bool = True) -> DataFrame:
    """Compute ``df`` once and keep the rows for the next steps.

    The rows are persisted (memory, then disk) and computed eagerly.  With
    ``reliable`` and a shared checkpoint folder, they are then written as a
    reliable checkpoint from the persisted blocks (so the plan runs once),
    which cuts the lineage and survives the loss of executors; the
    persisted copy is then released.  Iterative operators pass
    ``reliable=False`` for most rounds and checkpoint every few rounds.
    """
    spark = df.sparkSession
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    root = checkpoint_root(spark)
    if not reliable or root is None:
        kept.count()
        return kept
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    cut = kept.checkpoint(eager=True)
    kept.unpersist(blocking=False)
    return cut


_kept: list[list[DataFrame]] = []


@contextmanager
def released_after():
    """Release at the end of the block what ``keep`` persists inside it."""
    _kept.append([])
    try:
        yield
    finally:
        release(*_kept.pop())


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory, then disk) for reuse by later steps, lazily.

    For tables with short lineage (a parse, a projection of it): blocks lost
    with an executor are recomputed from that lineage, and no extra job runs
    until the first step that reads the table.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _kept:
        _kept[-1].append(kept)
    return kept


def release(*frames: DataFrame) -> None:
    """Drop persisted copies that later steps no longer read."""
    for f in frames:
        if f is not None and f.storageLevel.useMemory | f.storageLevel.useDisk:
            f.unpersist(blocking=False)
