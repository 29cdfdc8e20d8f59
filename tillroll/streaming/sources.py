"""Streaming readers of the landing tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.feeds import bind_by_name


def _is_file(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile()


def table_stream(spark: SparkSession, location: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table, bound by name to ``schema``.

    ``location`` is a folder of Parquet files, whatever its name, or one
    Parquet file, in which case its folder is watched for files of that name
    only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, location):
        folder, name = os.path.split(location.rstrip("/"))
        df = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        df = reader.parquet(location)
    return bind_by_name(df, schema)
