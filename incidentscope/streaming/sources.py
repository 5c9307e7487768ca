"""Streams of incident submission files, and running a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from incidentscope.sources.delimited import RAW_INCIDENT_SCHEMA
from incidentscope.sources.tables import INCIDENT_REPORTS, table_path


def submission_stream(spark: SparkSession, source: str, schema=None, fmt: str = "parquet",
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      sep: str = "\t") -> DataFrame:
    """Rows of the submission files arriving in ``source``.

    ``fmt`` is ``parquet`` (with ``schema``) or ``csv`` for raw tab-separated
    files with a header, read as text with the declared raw schema.
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "csv":
        reader = (reader.schema(schema or RAW_INCIDENT_SCHEMA).option("sep", sep)
                  .option("header", "true").option("enforceSchema", "false").option("mode", "FAILFAST")
                  .option("escape", '"').option("nullValue", "\u0000"))
    else:
        reader = reader.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def incident_table_stream(spark: SparkSession, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The incident table of a folder of Parquet tables, read as a file stream.

    A table stored as a directory of part files is streamed file by file; a
    table stored as one file is picked out of its folder by name.
    """
    path = table_path(folder, INCIDENT_REPORTS)
    schema = spark.read.parquet(path).schema
    if _is_directory(spark, path):
        return submission_stream(spark, path, schema, "parquet",
                                 max_files_per_trigger=max_files_per_trigger)
    return submission_stream(spark, folder, schema, "parquet",
                             file_glob=f"{INCIDENT_REPORTS}.parquet",
                             max_files_per_trigger=max_files_per_trigger)


def await_completion(query: StreamingQuery) -> None:
    """Wait for a stream started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
