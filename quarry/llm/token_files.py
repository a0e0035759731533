"""Token ids as Parquet list columns that can be read selectively.

Files hold documents in ascending id order, one row each: ``doc_id``,
``n_tokens`` and ``tokens``.  Token values are dictionary encoded, or delta
encoded where a dictionary would not pay; small row groups and pages with
page indexes let a reader fetch a range of ids, or the counts alone, without
touching other tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.encoding import encoder, text_slices
from quarry.llm.staging import small_batches

ROW_GROUP_BYTES = 16 << 20
PAGE_ROWS = 1000


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` and write them to the new folder ``path``.

    Every document ends with ``end_id``; a null or empty text is that token
    alone.  Null ids come first; rows that repeat an id stand side by side.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *T._parse_datatype_string("n_tokens int, tokens array<int>").fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                ids, starts = encoder(tokenizer_path).token_ids(part.column(1), end_id)
                lengths = np.diff(starts).astype("i4")
                tokens = pa.ListArray.from_arrays(pa.array(starts.astype("i4")), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths), tokens], names=["doc_id", "n_tokens", "tokens"])

    with small_batches(docs.sparkSession):
        (
            docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(encode, schema)
            .write.option("compression", "zstd")
            .option("parquet.writer.version", "v2")
            .option("parquet.enable.dictionary", "true")
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .option("parquet.page.row.count.limit", PAGE_ROWS)
            .parquet(path)
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder with their place: ``file``, ``row``, ``doc_id``, ``n_tokens``, ``tokens``."""
    return spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "doc_id", "n_tokens", "tokens")


def token_starts(stored: DataFrame) -> DataFrame:
    """``start`` of every stored row: the tokens of all rows before it, over all files by their smallest id.

    Reads only the counts unless ``stored`` carries more columns, which stay.
    """
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("in_file"), F.min("doc_id").alias("first_id"))
    by_id = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("in_file").over(by_id), F.lit(0)).alias("before_file"))
    in_file = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before_file") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))
    return stored.join(files, "file").withColumn("start", start).drop("before_file")


def checksums(stored: DataFrame) -> DataFrame:
    """``stored`` with ``ids_crc32`` in place of ``tokens``: the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [f for f in stored.schema.fields if f.name != "tokens"]
    at = stored.columns.index("tokens")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            lists = batch.column(at)
            values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
            offsets = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=[*[f.name for f in kept], "ids_crc32"])

    return stored.mapInArrow(digest, T.StructType([*kept, T.StructField("ids_crc32", T.LongType())]))
