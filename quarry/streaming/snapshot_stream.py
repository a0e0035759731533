"""Structured Streaming over a snapshot: files are taken once, tracked in a checkpoint.

The file source records every file it has handed to a micro-batch in the
checkpoint, and the Parquet sink records every committed batch, so a query
that is stopped and started again reads only files it has not processed and
never writes a batch twice.  Each run uses ``trigger(availableNow=True)``:
it processes every file present when it starts, in bounded micro-batches,
and then ends.  Files rewritten in place under an already seen name are not
read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import Spec, validate
from quarry.operators import ingest as I
from quarry.operators import works as W
from quarry.sources import snapshot as S

PARTITION_COL = "snapshot_partition"


def partition_file_stream(spark: SparkSession, root: str, entity: str = "works") -> DataFrame:
    """A stream of the lines of ``*.gz`` files directly inside
    ``<root>/<entity>/updated_date=*/``, with ``path`` (relative to ``root``)
    and ``snapshot_partition``."""
    base = S.qualified(spark, root).rstrip("/")
    raw = (
        spark.readStream.format("text")
        .load(f"{base}/{entity}/{S.PARTITION_PREFIX}*/*.gz")
    )
    prefix = S.strip_scheme_text(base) + "/"
    rel = F.substring(S.strip_scheme(F.col("_metadata.file_path")), len(prefix) + 1, 1 << 20)
    return raw.select(rel.alias("path"), F.col("value").alias("line")).withColumn(
        PARTITION_COL, S.partition_of_file(F.col("path"))
    )


def ingest_stream(
    spark: SparkSession,
    root: str,
    spec: Spec,
    output: str,
    checkpoint: str,
    *,
    entity: str = "works",
) -> None:
    """Ingest the partition files of ``entity`` into a partitioned Parquet table.

    Runs until every file present at the start is committed, then returns.
    A malformed line or unconvertible value stops the stream with an error,
    as in the batch ingest.
    """
    validate(spec)
    lines = partition_file_stream(spark, root, entity)
    typed = I.decode_records(lines, spec, keep=[PARTITION_COL]).select(*spec.names, PARTITION_COL)
    query = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(PARTITION_COL)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()


def stream_table(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    transform,
) -> None:
    """Stream appended Parquet files of a table through ``transform`` into ``output``.

    ``source`` is the table's folder or a pattern of files and folders; the
    schema is taken from the files present now.
    """
    rows = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    query = (
        transform(rows).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()


def work_base_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
    """Keep ``work_base`` current as works Parquet files are appended to ``source``."""
    stream_table(spark, source, output, checkpoint, W.work_base)


def _committed_batches(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """One committed attempt folder per batch id under ``state_dir``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen: dict[int, str] = {}
    if not fs.exists(root):
        return chosen
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        batch = int(name[len("batch="):].split("-", 1)[0])
        path = status.getPath().toString()
        if batch not in chosen or path < chosen[batch]:
            chosen[batch] = path
    return chosen


def partition_counts_stream(spark: SparkSession, root: str, state_dir: str, checkpoint: str, entity: str = "works") -> None:
    """Fold streamed partition files into per-batch partial counts under ``state_dir``.

    Each micro-batch is reduced to one row per ``(snapshot_partition, id)``
    with its record count and latest ``updated_date`` and written to a fresh
    folder named by batch id and attempt.  A batch replayed after a restart
    finds a committed attempt and writes nothing; an attempt cut short leaves
    no commit marker and is never read.  Nothing is deleted, and no file is
    counted twice.  The running totals are :func:`partition_counts`.
    """
    spec = Spec.of("PARTITION_COUNT_FIELDS", [("id", "str"), ("updated_date", "str")])
    lines = partition_file_stream(spark, root, entity)
    records = I.decode_records(lines, spec, keep=[PARTITION_COL])

    def commit(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _committed_batches(batch.sparkSession, state_dir):
            return
        partial = batch.groupBy(PARTITION_COL, "id").agg(
            F.count(F.lit(1)).alias("records"), F.max("updated_date").alias("latest_updated_date")
        )
        partial.write.mode("errorifexists").parquet(f"{state_dir}/batch={batch_id}-{uuid.uuid4().hex[:12]}")

    query = (
        records.writeStream.foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def partition_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per partition: records, distinct ids and the greatest ``updated_date`` text,
    over one committed attempt of every batch."""
    schema = f"{PARTITION_COL} string, id string, records bigint, latest_updated_date string"
    folders = sorted(_committed_batches(spark, state_dir).values())
    if not folders:
        return spark.createDataFrame([], f"{PARTITION_COL} string, records bigint, distinct_ids bigint, latest_updated_date string")
    partial = spark.read.schema(schema).parquet(*folders)
    return partial.groupBy(PARTITION_COL).agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count_distinct("id").cast("bigint").alias("distinct_ids"),
        F.max("latest_updated_date").alias("latest_updated_date"),
    )
