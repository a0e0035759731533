"""Bringing derived works tables up to date with a new snapshot, row by row.

A snapshot renews a small share of all works.  Only those are decoded and
flattened again; every other row of the derived tables is carried over as it
is.  The updated tables go to a new folder, so readers of the old ones are not
disturbed and a failed run leaves them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import Spec
from quarry.operators import ingest as I
from quarry.operators import works as W
from quarry.plans import derive_jobs as DJ
from quarry.plans import ingest_jobs as IJ
from quarry.sources.sinks import staged, write_parquet


def stage_snapshot(lines: DataFrame, spec: Spec) -> DataFrame:
    """The snapshot ingested once: the spec's columns, ``path``, ``line_no`` and ``row``, a number unique to each row."""
    typed = I.decode_records(lines, spec, keep=["path", "line_no"])
    return staged(typed.withColumn("row", F.monotonically_increasing_id()), "snapshot-works")


def renewals(works: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot rows that enter the works table, one per id, with the columns of ``snapshot``.

    An id's newest snapshot row has the latest ``updated_date``, then the
    greatest path and line number.  It enters unless ``works`` has a later row
    of that id.  Only ids and dates are shuffled to decide that.
    """
    when = IJ.instant(F.col("updated_date"))
    newest = snapshot.where("id is not null").groupBy("id").agg(F.max(F.struct(when.alias("at"), "path", "line_no", "row")).alias("newest"))
    current = works.select("id", when.alias("at")).groupBy("id").agg(F.max("at").alias("current"))
    enters = F.col("current").isNull() | F.coalesce(F.col("newest.at") >= F.col("current"), F.lit(False))
    chosen = newest.join(current, "id", "left").where(enters).select("newest.row")
    return snapshot.join(chosen, "row", "left_semi")


def replace_works(table: DataFrame, renewed_ids: DataFrame, new_rows: DataFrame, id_col: str) -> DataFrame:
    """``table`` without the rows of ``renewed_ids`` (column ``id``), plus ``new_rows``."""
    kept = table.join(renewed_ids.select(F.col("id").alias(id_col)), id_col, "left_anti").select(*table.columns)
    return kept.unionByName(new_rows.select(*table.columns))


def refresh_table(spark: SparkSession, name: str, renewed: DataFrame, current: str, output: str) -> tuple[str, int, int, int, int]:
    """Write one derived table with the rows of renewed works replaced: its name, and its rows before, removed, added and after."""
    table, added = spark.read.parquet(current), Observation(f"added to {name}")
    rows = W.derived_table(renewed, name).observe(added, F.count(F.lit(1)).alias("rows"))
    per_file = DJ.ABSTRACT_ROWS_PER_FILE if name == "work_title_abstracts" else None
    after = write_parquet(replace_works(table, renewed.select("id"), rows, "work_id"), output, max_records_per_file=per_file).rows
    before, n_added = table.count(), int(added.get["rows"])
    return name, before, before - (after - n_added), n_added, after


def refresh_derived(works: DataFrame, snapshot: DataFrame, current_root: str, output_root: str) -> DataFrame:
    """Refresh the eight derived tables under ``current_root`` into ``output_root``.

    ``works`` is the table they were derived from and ``snapshot`` comes from
    :func:`stage_snapshot`.  One row per table with its row counts.  The result
    equals tables derived afresh from the updated works, and the same snapshot
    applied again changes nothing.
    """
    spark = works.sparkSession
    renewed = staged(renewals(works, snapshot), "renewed-works")
    rows = IJ.run_concurrently(lambda name: refresh_table(spark, name, renewed, f"{current_root}/{name}", f"{output_root}/{name}"), W.DERIVED_TABLES)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint")
