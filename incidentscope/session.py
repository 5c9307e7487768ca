"""Where jobs put intermediate tables.

Jobs that must write before they can read (round trips, lineage cuts, streaming
sinks and checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh, uniquely named subfolder so
runs never touch each other's files. When the setting is missing the job
refuses to run on a cluster; only a local session gets a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    A local-mode session without the setting gets a new folder under the
    system temporary directory, recorded in the session so later calls agree.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="incidentscope-"))
    return context.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate table once and cut its lineage.

    The rows are written to the shared checkpoint folder (reliable storage, so
    a lost executor does not lose them) and later uses read them back instead
    of recomputing the plan that produced them.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(spark))
    return df.checkpoint(eager=True)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, unique to this call, under the shared folder."""
    return os.path.join(shared_folder(spark), "incidentscope", f"{purpose}-{uuid.uuid4().hex}")
