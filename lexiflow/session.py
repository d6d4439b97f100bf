"""Session helpers: building a session, finding the shared scratch folder, cutting lineage."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lexiflow") -> SparkSession:
    """A session with adaptive execution on, UTC time and Arrow transfer enabled."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for tables a job writes itself."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return f"{base.rstrip('/')}/lexiflow-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before iterative or reused work.

    Uses a reliable checkpoint in the shared checkpoint folder when one is configured, so a lost executor
    does not force recomputation of the whole history; otherwise persists to memory and disk.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is not None:
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Cut lineage by a Parquet table in the shared scratch folder, for columns of text: a checkpoint writes them
    uncompressed. Without a scratch folder the rows are persisted."""
    if checkpoint_dir(df.sparkSession) is None:
        return materialize(df)
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
