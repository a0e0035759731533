"""Ingest in which each snapshot partition succeeds or fails by itself.

One bad file in a snapshot of hundreds of partitions should cost one partition,
not the run.  Each partition is its own Spark job with its own commit: a record
that ingest rejects fails that job, which leaves nothing behind, while the
other partitions are written in full.  The jobs are submitted from a few
threads and share the cluster.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import Spec
from quarry.functions.jsontext import record_bytes
from quarry.plans import ingest_jobs as IJ
from quarry.plans import tables as T
from quarry.session import new_output_dir
from quarry.sources import snapshot as S
from quarry.sources.outputs import PARTITION_COL

WRITTEN, FAILED = "written", "failed"
# The error class of a record that the decoder rejects.
_REJECTED = "USER_RAISED_EXCEPTION"


def rejected_record(error: PySparkException) -> str | None:
    """What the decoder said about the record that stopped a job; None if the job failed for another reason."""
    text = str(error)
    return text[text.index(_REJECTED) :].partition("]")[2].partition(" SQLSTATE")[0].strip() if _REJECTED in text else None


def ingest_each_partition(lines: DataFrame, spec: Spec, output: str) -> DataFrame:
    """Ingest the partitions of ``lines`` into ``output`` one by one and report each.

    One row per partition: ``status`` (``written`` or ``failed``),
    ``rows_written`` (0 when failed), ``largest_bytes`` (its largest record)
    and ``problem`` (the record that failed it).  A failed partition keeps the
    output it had before, if any.  Errors that no record caused, such as a full
    disk, are raised.
    """
    sizes = lines.groupBy(PARTITION_COL).agg(F.max(record_bytes(F.col("line"))).cast("bigint").alias("largest")).orderBy(PARTITION_COL).collect()

    def ingest(partition) -> tuple[str, str, int, int, str | None]:
        name, largest = partition
        try:
            stats = IJ.ingest_partitioned(lines.where(F.col(PARTITION_COL) == name), spec, output, replace_all=False)
        except PySparkException as error:
            problem = rejected_record(error)
            if problem is None:
                raise
            return name, FAILED, 0, largest, problem
        return name, WRITTEN, stats.rows, largest, None

    schema = f"{PARTITION_COL} string, status string, rows_written bigint, largest_bytes bigint, problem string"
    return lines.sparkSession.createDataFrame(IJ.run_concurrently(ingest, sizes), schema)


def record_size_guard_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the partitions of ``large_lines`` and show which fail at the record size cap."""
    lines = S.select_partitioned(T.lines(spark, data_dir, "large_lines"), "works")
    output = new_output_dir(spark, "works-large-records")
    return ingest_each_partition(lines, T.spec(spark, data_dir, "WORKS_SCHEMA"), output).drop("problem")
