"""Derive jobs: flat works tables written as Parquet.

:func:`derive_table` writes one derived table from a works table;
:func:`derive_all` writes all eight and reports the rows each received.  The
``(spark, data_dir)`` functions are the runnable jobs over a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.functions.abstract import with_rebuilt_abstract
from quarry.operators import works as W
from quarry.plans import ingest_jobs as IJ
from quarry.plans import tables as T
from quarry.session import new_output_dir
from quarry.sources.sinks import WriteStats, write_parquet

PARTITION_COL = IJ.PARTITION_COL

# Abstract parts hold at most this many rows each, bounding file and task memory.
ABSTRACT_ROWS_PER_FILE = 1_000_000


def derive_table(works: DataFrame, name: str, output: str) -> WriteStats:
    """Write one derived table in place of the one at ``output``.

    Abstracts go out in parts of bounded size, and the report counts those not null.
    """
    df = W.derived_table(works, name)
    if name == "work_title_abstracts":
        return write_parquet(df, output, max_records_per_file=ABSTRACT_ROWS_PER_FILE, count_values=["abstract"])
    return write_parquet(df, output)


def derive_all(works: DataFrame, root: str) -> list[tuple[str, int]]:
    """Write the eight derived tables under ``root/<name>``; ``(name, rows)`` each.

    Each table is its own narrow job over the works scan, which reads only
    the columns that table needs; the eight jobs are submitted together.
    """
    return IJ.run_concurrently(lambda name: (name, derive_table(works, name, f"{root}/{name}").rows), W.DERIVED_TABLES)


def _written(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    out = new_output_dir(spark, name)
    derive_table(T.works(spark, data_dir), name, out)
    return spark.read.parquet(out)


def work_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat one-row-per-work table, written and read back."""
    return _written(spark, data_dir, "work_base")


def work_title_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstracts rebuilt from inverted indexes, written in bounded parts."""
    return _written(spark, data_dir, "work_title_abstracts")


def work_author_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "work_author_affiliations")


def work_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "work_topics")


def work_referenced_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "work_referenced_works")


def work_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "work_counts_by_year")


def work_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "work_locations")


def work_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "work_ids")


def work_author_first_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work x author with only the first listed institution (not written)."""
    return W.work_author_first_institution(T.works(spark, data_dir))


def derive_all_work_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight derived tables; one row per table with its row count."""
    rows = derive_all(T.works(spark, data_dir), new_output_dir(spark, "derived"))
    schema = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])
    return spark.createDataFrame(rows, schema)


def abstracts_by_partition(works_partitioned: DataFrame, output: str) -> WriteStats:
    """Rebuild abstracts of a partitioned works table into one folder per partition."""
    base = works_partitioned.select(
        F.col("id").alias("work_id"), "doi", "title", "abstract_inverted_index", PARTITION_COL
    )
    rebuilt = with_rebuilt_abstract(base, "abstract_inverted_index", "abstract").select(
        "work_id", "doi", "title", "abstract", PARTITION_COL
    )
    return write_parquet(
        rebuilt,
        output,
        partition_by=[PARTITION_COL],
        max_records_per_file=ABSTRACT_ROWS_PER_FILE,
        dynamic_overwrite=True,
    )


def coverage(abstracts: DataFrame) -> DataFrame:
    """Rows and non-null abstracts per partition plus one overall row (partition NULL)."""
    agg = abstracts.rollup(PARTITION_COL).agg(
        F.count(F.lit(1)).alias("rows"), F.count("abstract").alias("with_abstract")
    )
    return agg.select(
        PARTITION_COL,
        "rows",
        "with_abstract",
        F.when(F.col("rows") > 0, F.col("with_abstract") / F.col("rows") * 100.0)
        .otherwise(F.lit(0.0))
        .alias("pct"),
    )


def abstract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstract coverage per works partition and overall, after the partitioned
    ingest and the per-partition abstract rebuild."""
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    ingested = new_output_dir(spark, "works-partitioned")
    IJ.ingest_partitioned(IJ.works_partition_lines(spark, data_dir), spec, ingested)
    derived = new_output_dir(spark, "work_title_abstracts")
    abstracts_by_partition(IJ.read_partitioned(spark, spec, ingested), derived)
    return coverage(spark.read.schema(
        "work_id string, doi string, title string, abstract string, snapshot_partition string"
    ).parquet(derived))


def abstract_resume_plan(prior: DataFrame) -> DataFrame:
    """``(snapshot_partition, action)`` for the abstract rebuild from an output manifest.

    Inputs are partitions with a readable ingest output.  Of a partition's
    derived files only the first by path is tested: readable means
    ``skipped``, otherwise ``rebuilt`` (its files are replaced); a partition
    without derived files is ``built``.
    """
    inputs = (
        prior.where((F.col("job") == "ingest_works") & F.col("row_count").isNotNull())
        .select(PARTITION_COL)
        .distinct()
    )
    derived = (
        prior.where(F.col("job") == "work_title_abstracts")
        .groupBy(PARTITION_COL)
        .agg(F.min_by(F.col("row_count").isNotNull(), F.col("path")).alias("__first_ok"))
    )
    return inputs.join(derived, PARTITION_COL, "left").select(
        PARTITION_COL,
        F.when(F.col("__first_ok").isNull(), F.lit("built"))
        .when(F.col("__first_ok"), F.lit("skipped"))
        .otherwise(F.lit("rebuilt"))
        .alias("action"),
    )


def work_title_abstracts_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the abstract rebuild from the manifest of an earlier run.

    Partitions to build or rebuild are ingested from the raw lines and their
    abstracts written with dynamic partition overwrite, so Spark replaces the
    unreadable output of exactly those partitions and leaves the rest.
    """
    plan = abstract_resume_plan(T.table(spark, data_dir, "prior_outputs"))
    todo = [r[0] for r in plan.where(F.col("action") != "skipped").select(PARTITION_COL).collect()]
    if todo:
        spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
        lines = IJ.works_partition_lines(spark, data_dir).where(F.col(PARTITION_COL).isin(*todo))
        ingested = new_output_dir(spark, "works-partitioned")
        IJ.ingest_partitioned(lines, spec, ingested)
        abstracts_by_partition(
            IJ.read_partitioned(spark, spec, ingested), output or new_output_dir(spark, "work_title_abstracts")
        )
    return plan


def work_title_abstracts_parts(spark: SparkSession, data_dir: str, rows_per_part: int = 1_000_000) -> DataFrame:
    """Write the rebuilt abstracts in parts of at most ``rows_per_part`` rows and
    report each part file with the rows it holds."""
    out = new_output_dir(spark, "work_title_abstracts-parts")
    write_parquet(W.work_title_abstracts(T.works(spark, data_dir)), out, max_records_per_file=rows_per_part)
    parts = spark.read.parquet(out).select(F.col("_metadata.file_name").alias("part"))
    return parts.groupBy("part").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
