"""Runnable streaming jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_output_dir
from quarry.streaming import snapshot_stream as SS


def stream_work_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the works table's Parquet files through ``work_base`` into a
    checkpointed sink, then return the sink's committed rows.

    The table may be one file or a folder of files: the stream takes either
    when it is named by a pattern, hence the braces in its path.
    """
    out = new_output_dir(spark, "work_base-stream")
    checkpoint = new_output_dir(spark, "work_base-stream-checkpoint")
    SS.work_base_stream(spark, f"{data_dir}/{{works}}.parquet", out, checkpoint)
    return spark.read.parquet(out)
