"""Parquet sinks with run statistics.

Writes go through Spark's commit protocol, so a failed job leaves no partial
table behind.  Row counts come from an :class:`~pyspark.sql.Observation`
collected during the write itself, and byte sizes from a file-system summary
of the output folder, so no statistic costs a second pass over the data.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_output_dir


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteStats:
    """The report of one write; ``values`` counts the non-null values of chosen columns."""

    path: str
    rows: int
    columns: int
    bytes: int
    seconds: float
    values: dict[str, int] = field(default_factory=dict)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (0 when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    dynamic_overwrite: bool = False,
    count_values: Sequence[str] = (),
) -> WriteStats:
    """Write ``df`` as Parquet, and return and log rows, columns, bytes and seconds.

    ``partition_by`` writes one folder per value, readable together as one
    table.  ``dynamic_overwrite`` replaces only the partitions present in
    ``df`` and keeps the others.  ``max_records_per_file`` bounds the size of
    each part file.
    """
    spark = df.sparkSession
    obs = Observation("quarry_write")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in count_values])
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    start = time.perf_counter()
    writer.parquet(path)
    seconds = time.perf_counter() - start
    rows = int(obs.get.get("rows", 0) or 0)
    columns = len([c for c in df.columns if c not in partition_by]) + len(partition_by)
    stats = WriteStats(path, rows, columns, folder_bytes(spark, path), seconds, {c: int(obs.get.get(c, 0) or 0) for c in count_values})
    log.info("wrote %s", stats)
    return stats


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, for steps that use it several times."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
