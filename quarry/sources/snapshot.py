"""Snapshot sources: raw gzip NDJSON files as a DataFrame of lines, and path rules.

A snapshot folder holds one folder per entity.  Inside it, records sit in
``*.gz`` files either directly or in ``updated_date=YYYY-MM-DD`` partition
folders; other files (manifests, notes, ``_SUCCESS``) are never read.

Every reader here returns the same shape as a lines table:

``path``     the file's path relative to the snapshot root,
             e.g. ``works/updated_date=2024-09-16/part_000.gz``;
``line_no``  1-based line within that file (only when asked for: numbering needs a shuffle);
``line``     the line's text.

The path helpers classify a relative path the same way for a lines table and
for a file listing, so the same selection runs on either.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTITION_PREFIX = "updated_date="

# entity/updated_date=<date>/<file>: a file directly inside a partition folder.
_PARTITION_FILE = r"^[^/]+/(updated_date=[^/]+)/[^/]+$"


def entity_of(path: Column) -> Column:
    """First path segment: the entity folder."""
    return F.regexp_extract(path, r"^([^/]*)", 1)


def partition_segment(path: Column) -> Column:
    """The segment after the entity when it starts with ``updated_date=``, else NULL."""
    seg = F.regexp_extract(path, r"^[^/]+/([^/]+)/", 1)
    return F.when(seg.startswith(PARTITION_PREFIX), seg)


def is_gz(path: Column) -> Column:
    return path.endswith(".gz")


def partition_of_file(path: Column) -> Column:
    """Partition folder name of a file sitting directly inside one, else NULL."""
    return F.nullif(F.regexp_extract(path, _PARTITION_FILE, 1), F.lit(""))


def partition_date(partition: Column) -> Column:
    """The date text after ``updated_date=``."""
    return F.substring(partition, len(PARTITION_PREFIX) + 1, 1 << 20)


def select_any_depth(lines: DataFrame, entity: str) -> DataFrame:
    """Lines of the entity's ``*.gz`` files at any folder depth (single-table ingest)."""
    p = F.col("path")
    return lines.where(p.startswith(f"{entity}/") & is_gz(p))


def select_partitioned(lines: DataFrame, entity: str) -> DataFrame:
    """Lines of ``*.gz`` files directly inside ``entity/updated_date=*/``, with
    ``snapshot_partition`` (the folder name, as text)."""
    p = F.col("path")
    return (
        lines.where(p.startswith(f"{entity}/") & is_gz(p))
        .withColumn("snapshot_partition", partition_of_file(p))
        .where(F.col("snapshot_partition").isNotNull())
    )


_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*"


def strip_scheme(uri: Column) -> Column:
    """A file URI as a plain absolute path (``file:///a/b`` -> ``/a/b``)."""
    return F.regexp_replace(uri, _SCHEME, "/")


def strip_scheme_text(uri: str) -> str:
    return re.sub(_SCHEME, "/", uri)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI of its file system (``file:/...``, ``s3a://...``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def has_files(spark: SparkSession, glob: str) -> bool:
    """Whether any file or folder matches ``glob``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(glob)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return bool(found) and len(found) > 0


def read_snapshot_lines(
    spark: SparkSession,
    root: str,
    *,
    entity: str | None = None,
    partitioned: bool = False,
    line_numbers: bool = False,
) -> DataFrame:
    """Lines of a snapshot's gzip NDJSON files.

    ``entity`` limits the read to one entity folder.  ``partitioned`` reads only
    files directly inside ``updated_date=*`` folders and adds
    ``snapshot_partition``; otherwise every ``*.gz`` at any depth is read.
    A folder without partition folders is read as one partition named after
    it.  Records keep their own ``updated_date``: the reader never turns
    folder names into columns.  A folder with no ``*.gz`` file is an error.

    A gzip file is not splittable, so each file is read by one task in order;
    ``line_numbers`` numbers lines from that order with a window over the
    file path, which costs one shuffle and is needed only for sampling and
    diagnostics.
    """
    base = qualified(spark, root).rstrip("/")
    target = f"{base}/{entity}" if entity else base
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz")
    flat_partition = None
    if partitioned:
        glob = f"{target}/{PARTITION_PREFIX}*/*.gz" if entity else f"{target}/*/{PARTITION_PREFIX}*/*.gz"
        if has_files(spark, glob):
            raw = spark.read.option("recursiveFileLookup", "true").text(glob)
        else:
            # No partition folders: the folder itself is the one partition.
            flat_partition = target.rsplit("/", 1)[-1]
            raw = spark.read.option("pathGlobFilter", "*.gz").text(target)
    else:
        raw = reader.text(target)
    if not raw.inputFiles():
        raise FileNotFoundError(f"no *.gz files under {target}")
    prefix = strip_scheme_text(base) + "/"
    rel = F.substring(strip_scheme(F.col("_metadata.file_path")), len(prefix) + 1, 1 << 20)
    lines = raw.select(
        rel.alias("path"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("__order"),
    )
    if partitioned:
        name = F.lit(flat_partition) if flat_partition else partition_of_file(F.col("path"))
        lines = lines.withColumn("snapshot_partition", name)
    if line_numbers:
        w = Window.partitionBy("path").orderBy("__order")
        lines = lines.withColumn("line_no", F.row_number().over(w).cast("bigint"))
    cols = ["path"] + (["line_no"] if line_numbers else []) + ["line"]
    if partitioned:
        cols.append("snapshot_partition")
    return lines.select(*cols)


def list_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the snapshot root, as ``(path, size_bytes, modified_at)``.

    The listing reads file metadata only (no content), so it scales with the
    number of files rather than their size.
    """
    base = qualified(spark, root).rstrip("/")
    prefix = strip_scheme_text(base) + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.substring(strip_scheme(F.col("path")), len(prefix) + 1, 1 << 20).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
