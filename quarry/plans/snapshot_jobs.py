"""Jobs that compare a new snapshot with the ingested works and check its consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import changes, links, same_works
from quarry.operators import ingest as I
from quarry.plans import ingest_jobs as IJ
from quarry.plans import refresh_jobs as RJ
from quarry.plans import tables as T


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which works of the new snapshot are new, changed, unchanged or older, and in which fields."""
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    snapshot = RJ.stage_snapshot(IJ.works_lines(spark, data_dir), spec)
    found = changes.record_changes(I.conform(T.works(spark, data_dir), spec), snapshot, spec, IJ.instant(F.col("updated_date")))
    return found.withColumnRenamed("id", "work_id")


def snapshot_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ids the snapshot's entities refer to, and how many of them exist nowhere."""
    records = {"works": T.works(spark, data_dir)}
    for entity in sorted({target for found in links.LINKS.values() for _, target, *_ in found} | set(links.LINKS)):
        if entity != "works":
            fields = ["id", *dict.fromkeys(field for _, _, field, _, _ in links.LINKS.get(entity, []))]
            lines = IJ.entity_lines(spark, data_dir, entity)
            records[entity] = lines.select(F.from_json("line", ", ".join(f"`{f}` string" for f in fields)).alias("r")).select("r.*")
    return links.check_links(records)


def same_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of work ids that stand for one work."""
    return same_works.same_work_groups(T.works(spark, data_dir))
