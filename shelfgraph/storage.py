"""Shared storage locations taken from the Spark session.

Iterative operators cut their lineage with reliable checkpoints, and jobs write
their tables below the same shared folder. Both come from the session setting
``spark.checkpoint.dir``, which a cluster points at storage every executor can
reach; nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class MissingCheckpointDir(RuntimeError):
    """The session names no shared folder for checkpoints and job output."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (checked, not invented)."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir(
            f"set {CHECKPOINT_CONF} to a folder on storage shared by all executors"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/shelfgraph-out/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder below the shared root and read it back.

    Loops use this to keep plans short. A written table survives the loss of
    the executor that computed it, and, unlike ``Dataset.checkpoint``, which
    carries the size estimate of the plan it replaced, the read-back table is
    sized from its files. Inner-join estimates multiply, so inherited
    estimates would otherwise compound across iterations.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/shelfgraph-lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
