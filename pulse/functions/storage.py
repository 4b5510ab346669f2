"""Where jobs keep shared intermediate data.

Intermediate tables and lineage cuts live in the folder that the cluster
names in ``spark.checkpoint.dir``, which every executor can read.  Only a
local session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if a local session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        configured = tempfile.mkdtemp(prefix="pulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for intermediates that several report tables read.  The checkpoint
    is written to the shared folder, so it survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, *order: str) -> DataFrame:
    """Compute ``df`` once as a Parquet table in the shared folder, and read it from there.

    Unlike :func:`materialize`, readers open only the columns they need, and skip what a
    filter on the leading column of ``order`` rules out.
    """
    path = fresh_path(df.sparkSession, "table")
    rows = df.sortWithinPartitions(*order) if order else df
    rows.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
