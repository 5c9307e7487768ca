"""Publishing a complete result after each micro-batch.

Each batch writes its snapshot to its own folder, named after the batch id,
with an overwrite: replaying a batch rewrites the same snapshot. Readers take
the highest committed snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "batch="


def snapshot_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{SNAPSHOT_PREFIX}{batch_id:012d}")


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's complete result as its own Parquet snapshot."""
    df.write.mode("overwrite").parquet(snapshot_path(root, batch_id))


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest committed snapshot under ``root``, if any; with ``before``, of those from earlier batches."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    done = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(name)
    if before is not None:
        done = [name for name in done if int(name.removeprefix(SNAPSHOT_PREFIX)) < before]
    return os.path.join(root, max(done)) if done else None


def read_latest_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed snapshot, or an empty table with ``schema``."""
    path = latest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
