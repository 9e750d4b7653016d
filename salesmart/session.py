"""Session helpers: the shared checkpoint folder and per-run scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and the working warehouses of the report jobs live
    here, so they survive the loss of any executor. The setting is read from
    the session and never invented: a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage", by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the shared
    checkpoint folder and read it back. With ``by``, each value of that column
    has a folder of its own, so that reading one value leaves out the others.

    This cuts the lineage in one job (a reliable ``checkpoint()`` computes
    the plan twice unless it is cached), and a lost executor only costs a
    re-read of the written files, never a replay of the plan.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.partitionBy(*([by] if by else [])).parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an input that arrives in fewer splits than the session has
    cores (a small file with one row group is read by a single task), so that
    the aggregations after the scan run on every core. A large table already
    has many splits and is returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
