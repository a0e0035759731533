"""Intermediate tables that outlive executors, written to the session's shared folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_output_dir


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder; the file system removes it when the session ends."""
    path = new_output_dir(spark, name)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where the session found it.

    On a cluster the package is installed or shipped with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps neither recompute it nor depend on the executors that made it,
    so the shuffle files behind it are freed at once.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, name)}/table"
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """While this holds, the session's setting ``name`` is ``value``."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession, rows: int = 500) -> AbstractContextManager[None]:
    """While this holds, Python workers get whole texts in batches of at most ``rows``, which bounds their memory."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)
