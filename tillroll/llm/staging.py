"""Tables written once and read again, in the folder all executors share.

A staged table cuts lineage: a lost executor costs a re-read, not a
recomputation, and values that depend on how rows were dealt out (partition
numbers, running offsets) stay fixed once they are written. The folders made
here are removed when the Python process ends.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import workspace

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the session's shared workspace, removed at exit."""
    path = f"{workspace(spark)}/staged/{purpose}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def remove() -> None:
        try:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
        except Exception:  # the JVM may already be gone; the folder is then left to the cluster
            pass

    atexit.register(remove)
    return path


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand texts to Python in batches of ``size`` while a table is written, so long texts need no more memory than short ones."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def staged(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the table read back."""
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    with small_batches(spark):
        df.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
