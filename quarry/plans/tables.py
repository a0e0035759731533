"""Named input tables of a data folder.

Jobs take a folder of Parquet tables (``<folder>/<name>.parquet``): the
ingested works, raw snapshot lines (``work_lines``, ``entity_lines``,
``catalog_lines``), ingest specs (``schema_specs``), the snapshot file
listing (``snapshot_files``) and the output manifest of earlier runs
(``prior_outputs``).  Reading is lazy, so each job's projection and filters
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import catalog
from quarry.session import allow_duplicate_json_keys


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def works(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "works")


def lines(spark: SparkSession, data_dir: str, name: str = "work_lines") -> DataFrame:
    """A raw lines table, with the JSON settings the decoders rely on."""
    allow_duplicate_json_keys(spark)
    return table(spark, data_dir, name)


def specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "schema_specs")


def spec(spark: SparkSession, data_dir: str, name: str, *, check: bool = True) -> catalog.Spec:
    """One spec from the folder's spec table, validated unless ``check`` is false
    (diagnostics that only compare names or known types accept invalid specs)."""
    return catalog.load_spec(specs(spark, data_dir), name, check=check)
