"""Where jobs put the folders they write: under the cluster's shared checkpoint folder.

Jobs that export, quarantine or merge write into fresh folders below the
directory named by ``spark.checkpoint.dir``, which on a cluster is shared
storage every executor can reach. A new folder is taken for every run, so no
job ever needs to delete anything.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints.

    When none is configured and Spark runs in local mode (tests, notebooks), a
    local folder is created and registered as the checkpoint folder. On a
    cluster a missing setting is an error, since a machine-local folder would
    not be visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="orderlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root, named after ``label``."""
    return f"{shared_root(spark)}/orderlens/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, label: str = "lineage") -> DataFrame:
    """Write an intermediate result as Parquet under the shared folder and read it back.

    The returned frame starts from files that survive the loss of executors,
    unlike cached blocks, and its plan no longer carries earlier iterations.
    Unlike ``checkpoint()``, which computes an uncached result twice, this
    runs one job and stores the rows in a columnar format.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
