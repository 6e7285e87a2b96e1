"""Session-level helpers: where jobs keep the files they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that stage, checkpoint or write intermediate tables put them under
    this folder, which every executor can reach.  When the setting is unset,
    the folder given to ``SparkContext.setCheckpointDir`` is used; in local
    mode (tests, a laptop) a fresh local folder is made for it.  On a cluster
    without either, this is an error, because a machine-local folder would
    not be visible to the executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cobasket-"))
    return context.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_and_reread(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and return the written table.

    Use it where a result is read more than once or where lineage should end:
    the files survive the loss of any executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
