"""What a partitioned output folder really holds, partition by partition.

A run that stopped half-way leaves a folder in which some partitions are
finished, some are missing and some files may be damaged.  The folder alone
tells which: every data file is opened and decoded, so a file that is cut off
or damaged anywhere is found, not only one whose first bytes are wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.sources.snapshot import has_files

PARTITION_COL = "snapshot_partition"

# Damaged files are left out of a read instead of failing it, and page checksums are verified.
_TOLERANT = {"ignoreCorruptFiles": "true", "parquet.page.verify-checksum.enabled": "true"}


def read_partitioned(spark: SparkSession, columns: StructType, output: str) -> DataFrame:
    """A partitioned output as one table; the partition name stays text."""
    return spark.read.schema(StructType(columns.fields + [StructField(PARTITION_COL, StringType(), True)])).parquet(output)


def partition_state(spark: SparkSession, columns: StructType, output: str) -> DataFrame:
    """``(snapshot_partition, rows, reads)`` for every partition with data files under ``output``.

    ``reads`` is true when each file yields all the rows that its footer
    announces.  Footers cost no data; decoding is one pass in which only a row
    per file is shuffled.  A folder that does not exist holds no partition.
    """
    if not has_files(spark, f"{output}/{PARTITION_COL}=*/*.parquet"):
        return spark.createDataFrame([], f"{PARTITION_COL} string, rows bigint, reads boolean")
    file = [F.col(PARTITION_COL).cast("string").alias(PARTITION_COL), F.col("_metadata.file_name").alias("file")]
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(output).select(*file)
    table = spark.read.schema(StructType(columns.fields + [StructField(PARTITION_COL, StringType(), True)])).options(**_TOLERANT).parquet(output)
    announced = table.select(*file).groupBy(PARTITION_COL, "file").agg(F.count("*").alias("announced"))
    # The result depends on a hash over all columns, so the reader has to decode every page.
    decoded_rows = F.when(F.bit_xor("content").isNotNull(), F.count("*"))
    decoded = table.select(*file, F.xxhash64(*columns.names).alias("content")).groupBy(PARTITION_COL, "file").agg(decoded_rows.alias("decoded"))
    files = listed.join(announced, [PARTITION_COL, "file"], "left").join(decoded, [PARTITION_COL, "file"], "left")
    return files.groupBy(PARTITION_COL).agg(
        F.coalesce(F.sum("decoded"), F.lit(0)).alias("rows"), F.bool_and(F.coalesce(F.col("announced") == F.col("decoded"), F.lit(False))).alias("reads")
    )
