"""Runnable profiling jobs over a data folder's raw lines tables.

The works records are the lines of ``*.gz`` files directly inside
``works/updated_date=*/`` folders, in read order partition, path, line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import catalog
from quarry.operators import profile as P
from quarry.plans import tables as T
from quarry.session import new_output_dir
from quarry.sources import snapshot as S
from quarry.sources.sinks import write_parquet

DEFAULT_SAMPLE = 1000


def works_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.select_partitioned(T.lines(spark, data_dir, "work_lines"), "works")


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.field_profile(works_records(spark, data_dir))


def type_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.type_histogram(works_records(spark, data_dir))


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.field_types(works_records(spark, data_dir))


def schema_diff(spark: SparkSession, data_dir: str, spec_name: str = "WORKS_SCHEMA") -> DataFrame:
    spec = T.spec(spark, data_dir, spec_name, check=False)
    return P.schema_diff(P.observed_fields(works_records(spark, data_dir)), spec)


COVERAGE_SPECS = ("WORKS_SCHEMA", "WORKS_LEGACY_SCHEMA", "MINIMAL_SCHEMA")


def schema_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = catalog.specs_from_table(T.specs(spark, data_dir), COVERAGE_SPECS)
    observed = works_records(spark, data_dir).transform(P.key_values).select("field").distinct()
    return P.schema_coverage(observed, [specs[n] for n in COVERAGE_SPECS])


def latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_partition(works_records(spark, data_dir))


def _latest_name(records: DataFrame) -> str | None:
    row = P.latest_partition(records).first()
    return row["snapshot_partition"] if row else None


def sample_head(spark: SparkSession, data_dir: str, partition: str | None = None, n: int = DEFAULT_SAMPLE) -> DataFrame:
    """The first ``n`` lines of one works partition (default: the latest holding records)."""
    records = works_records(spark, data_dir)
    name = partition or _latest_name(records)
    if name is None:
        return records.select("path", "line_no", "line").limit(0)
    return P.first_lines(records, name, n).select("path", "line_no", "line")


def candidate_names(records: DataFrame) -> list[str]:
    """Names of partitions holding records (one value per partition folder)."""
    return [r[0] for r in P.candidate_partitions(records).select("snapshot_partition").collect()]


def sample_early_late(spark: SparkSession, data_dir: str, n: int = DEFAULT_SAMPLE) -> DataFrame:
    """The profiling sample over the latest and up to three earliest works partitions."""
    records = works_records(spark, data_dir)
    return P.sample_early_late(records, candidate_names(records), n)


def generate_schema(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Propose a works spec from the early/late sample and write it as a spec table.

    The spec is validated before it is written; the sampled partitions are
    written beside it, under ``sampled_partitions``.
    """
    records = works_records(spark, data_dir)
    partitions = candidate_names(records)
    sample = P.sample_early_late(records, partitions, DEFAULT_SAMPLE)
    rows = P.generate_spec_rows(sample, "works")
    collected = rows.orderBy("position").collect()
    spec = catalog.Spec(catalog.spec_name_for("works"), tuple((r["field"], r["type"]) for r in collected))
    catalog.validate(spec)
    out = output or new_output_dir(spark, "generated-spec")
    write_parquet(rows, f"{out}/spec")
    sampled = [(p, q) for p, q in P.sample_quotas(partitions, DEFAULT_SAMPLE)]
    write_parquet(spark.createDataFrame(sampled, "snapshot_partition string, quota bigint"), f"{out}/sampled_partitions")
    return spark.read.parquet(f"{out}/spec")


def profile_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and top-level key: frequency, null count and inferred type."""
    cols = ["entity", "path", "line_no", "line"]
    others = (
        T.lines(spark, data_dir, "entity_lines").select(*cols)
        .unionByName(T.lines(spark, data_dir, "catalog_lines").select(*cols))
        .where(S.is_gz(F.col("path")))
    )
    works = works_records(spark, data_dir).select(F.lit("works").alias("entity"), "path", "line_no", "line")
    rows = P.labelled(others.unionByName(works), carry=("entity", "path", "line_no"))
    counts = rows.groupBy("entity", "field").agg(
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.count_if(F.col("is_null")).cast("bigint").alias("null_count"),
        F.collect_set(F.when(F.col("label") != "null", F.col("label"))).alias("labels"),
    )
    return counts.select("entity", "field", "frequency", "null_count", P.inferred_type(F.col("labels")).alias("inferred_type"))


def schema_drift_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drift_by_partition(works_records(spark, data_dir))


def profile_latest_sample(spark: SparkSession, data_dir: str, n: int = DEFAULT_SAMPLE) -> DataFrame:
    """Default schema detection: the first ``n`` lines of the latest partition, profiled."""
    records = works_records(spark, data_dir)
    name = _latest_name(records)
    sample = P.first_lines(records, name, n) if name else records.limit(0)
    return P.profile_with_types(sample)
