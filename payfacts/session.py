"""Session settings and lineage helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the fact jobs rely on. AQE re-plans joins from runtime sizes (a
# dimension is broadcast only when its measured size is under the threshold)
# and splits skewed join partitions, e.g. the one wallet that receives a tenth
# of all withdrawals.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the UTC time zone and AQE options on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    When unset and the session runs in local mode (tests, a laptop), a fresh
    folder for this session is created and set; on a cluster an unset folder
    stays unset (None), and callers fall back to lineage or fail clearly.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="payfacts-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where one decoded table feeds several outputs, so the JSON decode runs
    once and a lost executor re-reads the checkpoint instead of the whole log.
    Without a configured checkpoint folder the frame is returned unchanged.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    # Persisted first so that writing the checkpoint reads the cached blocks
    # instead of computing the lineage a second time.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, or persist it when none is set.

    Keeps a frame that several branches of one plan read from being planned and
    computed once per branch.
    """
    if checkpoint_dir(df.sparkSession):
        return cut_lineage(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and return it as a table, or persist it when none is set.

    Unlike :func:`materialize`, each later reader loads only the columns and nested
    fields it asks for. The partitioning of ``df`` is not kept.
    """
    base = checkpoint_dir(df.sparkSession)
    if not base:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    folder = f"{base.rstrip('/')}/payfacts-runs/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
