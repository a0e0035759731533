"""Exact deduplication that stays even when one text makes up much of the corpus.

Copies are combined three times, each time comparing the whole text: within
the task that read them, within a salted slice of their digest, and over all
slices.  A text with a billion copies reaches the last step as at most
``salts`` rows.

Null texts count as empty.  Of equal texts the row with the largest id stays;
null ids lose to any other.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16


def _text_groups(docs: DataFrame, id_col: str, text_col: str, salts: int) -> DataFrame:
    """One row per distinct text: ``text_sha256`` and a second hash, ``check``, ``keep_id`` and ``group_size``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    slices = (
        docs.select(F.col(id_col).alias("id"), text.alias("body"))
        .groupBy(F.sha2("body", 256).alias("text_sha256"), F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"), "body")
        .agg(F.max("id").alias("id"), F.count("*").alias("copies"))
    )
    return (
        slices.groupBy("text_sha256", F.xxhash64("body").alias("check"), "body")
        .agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .drop("body")
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Rows that repeat both id and text are all marked as the kept one;
    :func:`deduplicate` leaves a single row of them.
    """
    groups = _text_groups(docs, id_col, text_col, salts)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("check"))
    return rows.join(groups, ["text_sha256", "check"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Among rows equal in both id and text any one may stay.
    """
    def id_key(column: str):
        return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))

    winners = _text_groups(docs, id_col, text_col, salts).select("text_sha256", id_key("keep_id").alias("id_key"))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
        id_key(id_col).alias("id_key"),
    )
    same = Window.partitionBy("text_sha256", "id_key").orderBy("id_key")
    return (
        rows.join(winners, ["text_sha256", "id_key"], "left_semi")
        .withColumn("nth", F.row_number().over(same))
        .where("nth = 1")
        .select("row.*")
    )
