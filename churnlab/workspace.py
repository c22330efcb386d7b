"""Shared scratch space for jobs that write tables, models or checkpoints.

Jobs never pick a machine-local temporary folder: they write below the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a real cluster).  Each run takes a fresh, uniquely named sub-folder, so
reruns and concurrent jobs never collide and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write tables or checkpoints"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/churnlab/{purpose}/{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input only
    once (an RDD checkpoint recomputes an unpersisted input to write it), and
    later reads prune columns.  The files live on the shared checkpoint folder,
    so losing an executor does not lose them.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
