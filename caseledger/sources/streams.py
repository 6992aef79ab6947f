"""Stored tables and delivered files as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table, whether ``path`` is a folder of part
    files (also by a pattern) or one file. Fails if there is nothing at ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(hadoop)
    if not found:
        raise FileNotFoundError(f"nothing to stream at {path}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(found) == 1 and found[0].isFile():
        # A file source lists folders, so one file is picked out of its own.
        return reader.option("pathGlobFilter", hadoop.getName()).parquet(str(hadoop.getParent()))
    return reader.parquet(path)
