"""Session-level helpers: where jobs keep state and outputs.

Jobs that persist state (streams, incremental refreshes, stores) write under
the shared folder named by the session's ``spark.checkpoint.dir``.  Only a
local session without that setting gets a fresh folder of its own; a
cluster session without it is an error, since a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions if unset."""
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a shared folder; jobs keep their state there"
        )
    root = tempfile.mkdtemp(prefix="changeviews-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR, root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, *by: str) -> DataFrame:
    """The same rows, computed once and read back from the shared folder by whatever uses them.

    With ``by``, filters on those columns read only the folders of the values they keep.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
