"""Where a job keeps intermediate tables.

Jobs that cut lineage (iterative graph rounds), materialise a result before
writing it twice, or stage snapshots use the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  The folder is read from the session and
never invented here: on a cluster it must be shared storage that survives the
loss of an executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (shared storage) on the session")
    return d


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "adlens", *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the copy.

    A reliable checkpoint survives executor loss and cuts the lineage, so a
    result used twice (written and returned, or read by two sinks) is
    computed once.
    """
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as a Parquet table, whose size Spark knows:
    a join broadcasts it if it is small and shuffles it if it isn't."""
    path = work_path(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
