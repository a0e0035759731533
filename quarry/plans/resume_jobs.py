"""Finishing an interrupted works run in its own output folders.

The run ingests each snapshot partition and then rebuilds its abstracts.  When
it is started again, only the output folders tell what is done: no manifest is
needed, and none can be out of step with the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.catalog import Spec
from quarry.plans import derive_jobs as DJ
from quarry.plans import ingest_jobs as IJ
from quarry.sources.outputs import PARTITION_COL, partition_state, read_partitioned

ABSTRACT_COLUMNS = StructType([StructField(c, StringType()) for c in ("work_id", "doi", "title", "abstract")])


@dataclass(frozen=True)
class ResumeReport:
    """How many partitions each step skipped and wrote, and a row per partition."""

    ingest_skipped: int
    ingest_processed: int
    abstracts_skipped: int
    abstracts_written: int
    partitions: DataFrame


def ingest_plan(partitions: DataFrame, ingested: DataFrame) -> DataFrame:
    """``ingest_action`` per input partition: ``skipped`` if its output is there and reads, else ``processed``."""
    action = F.when(F.col("reads"), F.lit("skipped")).otherwise(F.lit("processed"))
    return partitions.join(ingested, PARTITION_COL, "left").select(PARTITION_COL, action.alias("ingest_action"))


def abstracts_plan(ingest: DataFrame, ingested: DataFrame, abstracts: DataFrame) -> DataFrame:
    """``abstracts_action`` per partition, after the ingest step.

    Output is ``skipped`` if it reads, has a row for each ingested row and the
    rows were not ingested anew; other output is ``rebuilt``, missing output ``built``.
    """
    derived = abstracts.select(PARTITION_COL, F.col("rows").alias("derived_rows"), F.col("reads").alias("derived_reads"))
    whole = F.col("derived_reads") & (F.col("derived_rows") == F.col("rows")) & (F.col("ingest_action") == "skipped")
    action = F.when(F.col("derived_reads").isNull(), F.lit("built")).when(whole, F.lit("skipped")).otherwise(F.lit("rebuilt"))
    joined = ingest.join(ingested.drop("reads"), PARTITION_COL, "left").join(derived, PARTITION_COL, "left")
    return joined.select(PARTITION_COL, "ingest_action", action.alias("abstracts_action"))


def resume_works_run(lines: DataFrame, spec: Spec, ingested: str, abstracts: str, partitions: DataFrame | None = None) -> ResumeReport:
    """Bring the ingested works and their abstracts to the state of an uninterrupted run.

    ``lines`` carry ``snapshot_partition``; ``ingested`` and ``abstracts`` are
    the run's output folders.  ``partitions`` names the input's partitions if a
    file listing knows them already; otherwise they are taken from ``lines``.

    Only partitions that are missing or do not read are written.  Spark
    replaces their folders when the new output is complete and leaves all
    others alone, so a second interruption loses no finished partition.  The
    report has ``ingest_action``, ``abstracts_action``, ``rows`` and
    ``abstracts`` (those not null) for each partition.
    """
    spark = lines.sparkSession
    columns = spec.struct()
    names = (lines if partitions is None else partitions).select(PARTITION_COL).distinct()
    planned = {r[0]: r[1] for r in ingest_plan(names, partition_state(spark, columns, ingested)).collect()}  # a row per partition
    todo = [p for p, action in planned.items() if action == "processed"]
    if todo:
        IJ.ingest_partitioned(lines.where(F.col(PARTITION_COL).isin(todo)), spec, ingested, replace_all=False)

    ingest = spark.createDataFrame(list(planned.items()), f"{PARTITION_COL} string, ingest_action string")
    rows = IJ.partition_row_counts(spark, spec, ingested).withColumn("reads", F.lit(True))
    actions = abstracts_plan(ingest, rows, partition_state(spark, ABSTRACT_COLUMNS, abstracts)).collect()
    rebuild = [r[PARTITION_COL] for r in actions if r["abstracts_action"] != "skipped"]
    if rebuild:
        works = IJ.read_partitioned(spark, spec, ingested)
        DJ.abstracts_by_partition(works.where(F.col(PARTITION_COL).isin(rebuild)), abstracts)

    final = read_partitioned(spark, ABSTRACT_COLUMNS, abstracts).groupBy(PARTITION_COL).agg(F.count("abstract").alias("abstracts"))
    report = spark.createDataFrame(actions, f"{PARTITION_COL} string, ingest_action string, abstracts_action string")
    report = report.join(rows.drop("reads"), PARTITION_COL, "left").join(final, PARTITION_COL, "left").fillna(0, ["rows", "abstracts"])
    return ResumeReport(len(planned) - len(todo), len(todo), len(actions) - len(rebuild), len(rebuild), report)
