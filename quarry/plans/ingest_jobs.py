"""Ingest jobs: raw snapshot lines to typed Parquet tables.

The building blocks take a lines DataFrame and an output path:

* :func:`ingest_table` writes one table (every ``*.gz`` line at any depth);
* :func:`ingest_partitioned` writes one output folder per snapshot partition,
  readable together as one table with a ``snapshot_partition`` column;
* :func:`partition_report` turns a partitioned output into per-partition rows,
  bytes and running totals.

The ``(spark, data_dir)`` functions below them are the runnable jobs: they
read the lines and spec tables of a data folder, write under the session's
shared folder and return the written table as it is read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, DoubleType

from quarry import catalog
from quarry.catalog import Spec
from quarry.operators import ingest as I
from quarry.plans import tables as T
from quarry.session import new_output_dir
from quarry.sources import outputs
from quarry.sources import snapshot as S
from quarry.sources.outputs import PARTITION_COL
from quarry.sources.sinks import WriteStats, staged, write_parquet


# ---------------------------------------------------------------- building blocks


def run_concurrently(fn, items, max_jobs: int = 8) -> list:
    """``[fn(item) for item in items]`` with the Spark jobs submitted from a few
    threads, so independent small tables share the cluster instead of queueing.
    Results keep the order of ``items``; the first failure is raised."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(items))) as pool:
        return list(pool.map(fn, items))


def chosen_lines(lines: DataFrame, limit: int, spread: bool) -> DataFrame:
    """The lines to decode.  A limit gathers them in one task, so they are dealt out again whatever the input's splits."""
    if limit:
        chosen = I.limit_records(lines, limit)
        return chosen.repartition(lines.sparkSession.sparkContext.defaultParallelism) if spread else chosen
    return I.spread_small_input(lines) if spread else lines


def chosen_partition_lines(lines: DataFrame, limit: int, spread: bool) -> DataFrame:
    """The same for a limit per partition, whose ranking leaves the lines dealt over the shuffle's tasks."""
    if limit:
        return I.limit_per_partition(lines, limit, partition_col=PARTITION_COL)
    return I.spread_small_input(lines, "path") if spread else lines


def ingest_table(
    lines: DataFrame,
    spec: Spec,
    output: str,
    *,
    limit: int = 0,
    max_records_per_file: int | None = None,
    spread: bool = True,
) -> WriteStats:
    """Decode ``lines`` under ``spec`` and replace the table at ``output``.

    ``limit`` (0 = none) keeps at most that many lines, taken before decoding
    so only they must convert.
    ``spread`` lets an input with fewer splits than task slots be
    repartitioned before decoding (see :func:`~quarry.operators.ingest.spread_small_input`).
    """
    catalog.validate(spec)
    typed = I.decode_records(chosen_lines(lines, limit, spread), spec)
    return write_parquet(typed, output, max_records_per_file=max_records_per_file)


def ingest_partitioned(
    lines: DataFrame,
    spec: Spec,
    output: str,
    *,
    limit_per_partition: int = 0,
    replace_all: bool = True,
    spread: bool = True,
) -> WriteStats:
    """Decode lines that carry ``snapshot_partition`` into one folder per partition.

    Input files belong to exactly one partition, so each task writes the
    folders of the files it reads; a hot partition spreads over as many
    tasks as it has files.  With ``spread``, an input with fewer splits than
    task slots is first hashed by file path over all slots.  ``replace_all=False``
    replaces only the partitions present in ``lines`` (dynamic overwrite) and
    keeps the other folders of ``output``.
    """
    catalog.validate(spec)
    typed = I.decode_records(chosen_partition_lines(lines, limit_per_partition, spread), spec, keep=[PARTITION_COL])
    ordered = typed.select(*spec.names, PARTITION_COL)
    return write_parquet(
        ordered, output, partition_by=[PARTITION_COL], dynamic_overwrite=not replace_all
    )


def read_partitioned(spark: SparkSession, spec: Spec, output: str) -> DataFrame:
    """A partitioned ingest output as one table; the partition name stays text."""
    return outputs.read_partitioned(spark, spec.struct(), output)


def _partition_bytes(spark: SparkSession, output: str) -> DataFrame:
    """Bytes per partition folder of a partitioned output, from a file listing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    sizes: dict[str, int] = {}
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{PARTITION_COL}="):
                value = unescape(name[len(PARTITION_COL) + 1:])
                sizes[value] = int(fs.getContentSummary(status.getPath()).getLength())
    schema = StructType([StructField(PARTITION_COL, StringType()), StructField("bytes", LongType())])
    return spark.createDataFrame(sorted(sizes.items()), schema)


def partition_row_counts(spark: SparkSession, spec: Spec, output: str) -> DataFrame:
    """Rows per partition of a partitioned output."""
    return read_partitioned(spark, spec, output).groupBy(PARTITION_COL).agg(
        F.count(F.lit(1)).alias("rows")
    )


def partition_report(spark: SparkSession, spec: Spec, output: str, seconds: float) -> DataFrame:
    """Per-partition ``rows``, ``running_rows`` (in partition name order), ``bytes``,
    ``seconds`` (wall time of the write that produced the partition) and
    ``rows_per_second``.  The result has one row per partition folder."""
    counts = partition_row_counts(spark, spec, output)
    sizes = _partition_bytes(spark, output)
    running = Window.orderBy(PARTITION_COL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    secs = F.lit(float(seconds)).cast(DoubleType())
    return (
        counts.join(sizes, PARTITION_COL, "left")
        .select(
            PARTITION_COL,
            F.col("rows").cast("bigint").alias("rows"),
            F.sum("rows").over(running).cast("bigint").alias("running_rows"),
            F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
            secs.alias("seconds"),
            F.when(secs > 0, F.col("rows") / secs).otherwise(F.lit(0.0)).alias("rows_per_second"),
        )
    )


# ---------------------------------------------------------------- jobs over a data folder


def works_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.select_any_depth(T.lines(spark, data_dir, "work_lines"), "works")


def works_partition_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.select_partitioned(T.lines(spark, data_dir, "work_lines"), "works")


def ingest_works(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Convert the raw works snapshot into one typed table under ``WORKS_SCHEMA``.

    The table at ``output`` is replaced; without a path it goes to a new
    folder.  Returns the written table as scalar columns plus ``json_fields``.
    """
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    out = output or new_output_dir(spark, "works")
    ingest_table(works_lines(spark, data_dir), spec, out)
    return I.scalars_and_json_map(spark.read.parquet(out), spec)


def ingest_works_limit(spark: SparkSession, data_dir: str, n: int = 0) -> DataFrame:
    """Ingest at most ``n`` works records overall (0 = all) for a quick trial."""
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    out = new_output_dir(spark, "works-limit")
    ingest_table(works_lines(spark, data_dir), spec, out, limit=n)
    return I.scalars_and_json_map(spark.read.parquet(out), spec)


def ingest_works_partitioned(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One output per works partition, read back together with ``snapshot_partition``; replaces ``output`` if given."""
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    out = output or new_output_dir(spark, "works-partitioned")
    ingest_partitioned(works_partition_lines(spark, data_dir), spec, out)
    return I.scalars_and_json_map(read_partitioned(spark, spec, out), spec, extra=[PARTITION_COL])


def ingest_works_limit_per_partition(spark: SparkSession, data_dir: str, n: int = 0) -> DataFrame:
    """At most the first ``n`` lines (by path, then line number) of each works partition."""
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    out = new_output_dir(spark, "works-limit-per-partition")
    ingest_partitioned(works_partition_lines(spark, data_dir), spec, out, limit_per_partition=n)
    return I.scalars_and_json_map(read_partitioned(spark, spec, out), spec, extra=[PARTITION_COL])


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, bytes and seconds per works partition of the partitioned ingest, with running totals."""
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    out = new_output_dir(spark, "works-partitioned")
    stats = ingest_partitioned(works_partition_lines(spark, data_dir), spec, out)
    return partition_report(spark, spec, out, stats.seconds)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, bytes and seconds of the table the works ingest writes."""
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    out = new_output_dir(spark, "works")
    stats = ingest_table(works_lines(spark, data_dir), spec, out)
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("rows", LongType()),
            StructField("columns", LongType()),
            StructField("bytes", LongType()),
            StructField("seconds", DoubleType()),
        ]
    )
    return spark.createDataFrame(
        [("works", stats.rows, stats.columns, stats.bytes, max(stats.seconds, 1e-6))], schema
    )


def ingest_minimal_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the works snapshot under the small user spec ``MINIMAL_SCHEMA``."""
    spec = T.spec(spark, data_dir, "MINIMAL_SCHEMA")
    out = new_output_dir(spark, "works-minimal")
    ingest_table(works_lines(spark, data_dir), spec, out)
    return spark.read.parquet(out)


def entity_lines(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """``*.gz`` lines of one entity at any depth, from whichever lines table holds them."""
    if entity == "works":
        return S.select_any_depth(T.lines(spark, data_dir), entity)
    tagged = T.lines(spark, data_dir, "entity_lines").unionByName(T.lines(spark, data_dir, "catalog_lines"))
    return tagged.where((F.col("entity") == entity) & S.is_gz(F.col("path")))


def ingest_entity_to(
    spark: SparkSession, data_dir: str, entity: str, output: str, spec_name: str | None = None
) -> WriteStats:
    spec = T.spec(spark, data_dir, spec_name or catalog.spec_name_for(entity))
    return ingest_table(entity_lines(spark, data_dir, entity), spec, output)


def ingest_entity(
    spark: SparkSession, data_dir: str, entity: str = "authors", spec_name: str | None = None
) -> DataFrame:
    """Ingest one entity's raw lines under its declared spec, or a named user spec."""
    out = new_output_dir(spark, entity)
    ingest_entity_to(spark, data_dir, entity, out, spec_name)
    return spark.read.parquet(out)


def ingest_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_entity(spark, data_dir, "authors")


def ingest_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_entity(spark, data_dir, "awards")


def ingest_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_entity(spark, data_dir, "institutions")


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_entity(spark, data_dir, "sources")


def ingest_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_entity(spark, data_dir, "concepts")


def ingest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_entity(spark, data_dir, "topics")


def ingest_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_entity(spark, data_dir, "publishers")


def ingest_funders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_entity(spark, data_dir, "funders")


# The four catalog entities whose specs share one seven-field layout.
SMALL_CATALOGS = ("institution_types", "keywords", "languages", "source_types")


def ingest_small_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four small catalogs into one table tagged by ``entity``.

    Each entity is decoded under its own spec; the specs must agree on the
    field list so the rows can share one table.
    """
    specs = catalog.specs_from_table(T.specs(spark, data_dir), [catalog.spec_name_for(e) for e in SMALL_CATALOGS])
    for s in specs.values():
        catalog.validate(s)
    layouts = {s.fields for s in specs.values()}
    if len(layouts) != 1:
        raise catalog.SpecError("small catalog specs do not share one layout")
    path = F.col("path")
    lines = T.lines(spark, data_dir, "catalog_lines").where(
        F.col("entity").isin(*SMALL_CATALOGS) & S.is_gz(path)
    )
    spec = next(iter(specs.values()))
    out = new_output_dir(spark, "small-catalogs")
    typed = I.decode_records(lines, spec, keep=["entity"])
    write_parquet(typed, out)
    return spark.read.parquet(out)


def all_entities(spark: SparkSession, data_dir: str) -> list[str]:
    """Entity names present in the lines tables (a handful of values)."""
    names = {"works"}
    for source in ("entity_lines", "catalog_lines"):
        names |= {r[0] for r in T.table(spark, data_dir, source).select("entity").distinct().collect()}
    return sorted(names)


def ingest_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every entity under its own spec and report rows written per entity.

    Every spec is loaded and validated before any table is read.
    """
    entities = all_entities(spark, data_dir)
    specs = catalog.specs_from_table(T.specs(spark, data_dir), [catalog.spec_name_for(e) for e in entities])
    for s in specs.values():
        catalog.validate(s)
    root = new_output_dir(spark, "entities")

    def one(entity: str) -> tuple[str, int]:
        spec = specs[catalog.spec_name_for(entity)]
        return entity, ingest_table(entity_lines(spark, data_dir, entity), spec, f"{root}/{entity}").rows

    rows = run_concurrently(one, entities)
    schema = StructType([StructField("entity", StringType()), StructField("rows_written", LongType())])
    return spark.createDataFrame(rows, schema)


def works_snapshot_partitions(files: DataFrame) -> DataFrame:
    """``updated_date=...`` folders directly under ``works/`` named in a file listing."""
    p = F.col("path")
    return (
        files.where(p.startswith("works/"))
        .select(S.partition_segment(p).alias(PARTITION_COL))
        .where(F.col(PARTITION_COL).isNotNull())
        .distinct()
    )


def resume_plan(files: DataFrame, prior: DataFrame, job: str = "ingest_works") -> DataFrame:
    """``(snapshot_partition, status)``: ``skipped`` when an earlier run left any
    output file for the partition, else ``processed``."""
    done = (
        prior.where(F.col("job") == job)
        .select(PARTITION_COL)
        .distinct()
        .withColumn("__done", F.lit(True))
    )
    return works_snapshot_partitions(files).join(done, PARTITION_COL, "left").select(
        PARTITION_COL,
        F.when(F.col("__done"), F.lit("skipped")).otherwise(F.lit("processed")).alias("status"),
    )


def ingest_works_resume(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rerun the partitioned works ingest, skipping partitions that already have output.

    Only the partitions left to do are read: their names (one per partition
    folder) are pushed into the scan as a filter.  One row per input
    partition with ``status`` and ``rows_written``.
    """
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    plan = resume_plan(T.table(spark, data_dir, "snapshot_files"), T.table(spark, data_dir, "prior_outputs"))
    todo = [r[0] for r in plan.where(F.col("status") == "processed").select(PARTITION_COL).collect()]
    out = output or new_output_dir(spark, "works-partitioned")
    if todo:
        lines = works_partition_lines(spark, data_dir).where(F.col(PARTITION_COL).isin(*todo))
        ingest_partitioned(lines, spec, out, replace_all=False)
        written = partition_row_counts(spark, spec, out).where(F.col(PARTITION_COL).isin(*todo))
    else:
        written = spark.createDataFrame([], f"{PARTITION_COL} string, rows bigint")
    return plan.join(written, PARTITION_COL, "left").select(
        PARTITION_COL,
        "status",
        F.when(F.col("status") == "skipped", F.lit(0))
        .otherwise(F.coalesce(F.col("rows"), F.lit(0)))
        .cast("bigint")
        .alias("rows_written"),
    )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested works table plus the newly ingested snapshot, under one spec, all rows kept."""
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    out = new_output_dir(spark, "works")
    ingest_table(works_lines(spark, data_dir), spec, out)
    both = I.conform(T.works(spark, data_dir), spec).unionByName(spark.read.parquet(out))
    return I.scalars_and_json_map(both, spec)


def filter_head(spark: SparkSession, data_dir: str, y: int = 2024, n: int = 10) -> DataFrame:
    """Works rows of publication year ``y``, first ``n`` by id (a top-n, not a full sort)."""
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    works = I.conform(T.works(spark, data_dir), spec)
    return I.scalars_and_json_map(
        works.where(F.col("publication_year") == y).orderBy("id").limit(n), spec
    )


DEFAULT_SCAN_COLUMNS = ("id", "publication_year", "cited_by_count")


def scan_works_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = DEFAULT_SCAN_COLUMNS
) -> DataFrame:
    """Only the named works columns; the Parquet scan reads just those."""
    works = T.works(spark, data_dir)
    unknown = [c for c in columns if c not in works.columns]
    if unknown:
        raise ValueError(f"unknown works column(s): {', '.join(unknown)}")
    return works.select(*columns)


def instant(text: Column) -> Column:
    """The instant an ISO date or time names: midnight for a bare date, UTC unless it has an offset; NULL if unreadable."""
    in_utc = F.concat(text, F.when(text.contains(":"), "Z").otherwise("T00:00:00Z"))
    # A time of day alone would be read as today's.
    return F.when(text.rlike(r"^\s*[0-9]{4}"), F.coalesce(in_utc.try_cast("timestamp"), text.try_cast("timestamp")))


def latest_versions(table: DataFrame, snapshot: DataFrame, spec: Spec) -> DataFrame:
    """One current row per work id from an ingested table and a newly ingested snapshot.

    The winner has the latest ``updated_date`` instant (a bare date is
    midnight; NULL or unreadable text is older than any date).  On equal
    instants a snapshot row beats a table row, then the greater partition,
    path and line number win.  ``snapshot`` carries ``snapshot_partition``,
    ``path`` and ``line_no``.  The choice is a ``max_by`` aggregate per id, so
    repeated ids are reduced map-side before the shuffle on ``id``.
    """
    cols = spec.names
    from_table = I.conform(table, spec).select(
        *cols,
        F.lit("table").alias("origin"),
        F.lit(None).cast("string").alias("__part"),
        F.lit(None).cast("string").alias("__path"),
        F.lit(None).cast("bigint").alias("__line"),
    )
    from_snapshot = snapshot.select(
        *cols,
        F.lit("snapshot").alias("origin"),
        F.col(PARTITION_COL).alias("__part"),
        F.col("path").alias("__path"),
        F.col("line_no").alias("__line"),
    )
    both = from_table.unionByName(from_snapshot)
    rank = F.struct(
        instant(F.col("updated_date")).alias("t"),
        (F.col("origin") == "snapshot").cast("int").alias("o"),
        F.col("__part").alias("p"),
        F.col("__path").alias("f"),
        F.col("__line").alias("l"),
    )
    best = both.groupBy("id").agg(F.max_by(F.struct(*cols, "origin"), rank).alias("w"))
    return best.select(*[F.col(f"w.{c}").alias(c) for c in cols], F.col("w.origin").alias("origin"))


def latest_work_versions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge the new works snapshot into the works table, one current row per id.

    The merged table has exactly the spec's columns and replaces the one at
    ``output``, or goes to a new folder.  It is returned as scalar columns and
    ``json_fields``, with the ``origin`` of each row.
    """
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA")
    lines = works_lines(spark, data_dir).withColumn(PARTITION_COL, S.partition_segment(F.col("path")))
    snapshot = I.decode_records(I.spread_small_input(lines), spec, keep=[PARTITION_COL, "path", "line_no"])
    merged = staged(latest_versions(T.works(spark, data_dir), snapshot, spec), "works-merged")
    out = output or new_output_dir(spark, "works-latest")
    write_parquet(merged.select(*spec.names), out)
    return I.scalars_and_json_map(merged, spec, extra=["origin"])
