"""Snapshot diagnostics: find what would make an ingest fail, before it runs.

Each check is a narrow scan over a lines table or a file listing and returns
only the offending rows, so it can run over a whole snapshot at the cost of
one read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.catalog import Spec
from quarry.functions import jsontext as J
from quarry.sources import snapshot as S


def malformed_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no)`` of lines that are not exactly one strict JSON object.

    Leading and trailing white space is allowed; empty lines, truncated text,
    single quotes, trailing commas, NaN, trailing text, two objects, bare
    arrays, strings or null and a byte-order mark are not.  ``{}`` and
    objects with a repeated key are well formed.
    """
    return lines.where(~J.well_formed_object(F.col("line"))).select("path", "line_no")


def oversized_records(lines: DataFrame, cap: int = J.MAX_RECORD_BYTES) -> DataFrame:
    """Lines above ``cap`` bytes of UTF-8 text (line break excluded)."""
    size = J.record_bytes(F.col("line"))
    return lines.select("path", "line_no", size.cast("bigint").alias("bytes")).where(F.col("bytes") > cap)


def scalar_cast_errors(lines: DataFrame, spec: Spec) -> DataFrame:
    """``(path, line_no, field, value)`` for every int, float or bool value of a
    well-formed record that its declared type rejects; ``value`` is its JSON text."""
    checked = [(f, t) for f, t in spec.fields if t in ("int", "float", "bool")]
    decoded = lines.select(
        "path", "line_no", F.col("line").alias("__line"),
        J.decode_struct(F.col("line"), [f for f, _ in checked]).alias("__rec"),
    ).where(J.is_well_formed(F.col("__line"), F.col("__rec")))
    line = F.col("__line")
    failures = F.array(
        *[
            F.when(
                J.coercion_failed(F.col("__rec").getField(f), J.coerce(F.col("__rec").getField(f), t, line, f)),
                F.struct(F.lit(f).alias("field"), F.to_json(J.variant_value(line, f)).alias("value")),
            )
            for f, t in checked
        ]
    )
    return decoded.select("path", "line_no", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("bad")).select(
        "path", "line_no", F.col("bad.field").alias("field"), F.col("bad.value").alias("value")
    )


def updated_date_mismatch(partition_lines: DataFrame) -> DataFrame:
    """Records whose ``updated_date`` text starts with another day than their folder.

    ``partition_lines`` are lines with ``snapshot_partition``; records whose
    ``updated_date`` is NULL, absent or not a string are not listed.
    """
    rec = F.from_json(F.col("line"), "struct<id:string, updated_date:variant>")
    decoded = partition_lines.select("snapshot_partition", "path", "line_no", rec.alias("r"))
    ud = F.col("r.updated_date")
    is_text = F.schema_of_variant(ud) == "STRING"
    text = F.variant_get(ud, "$", "string")
    return (
        decoded.where(ud.isNotNull() & is_text)
        .select("snapshot_partition", "path", "line_no", F.col("r.id").alias("id"), text.alias("updated_date"))
        .where(F.substring("updated_date", 1, 10) != S.partition_date(F.col("snapshot_partition")))
    )


def file_inventory(files: DataFrame) -> DataFrame:
    """Classify each listed file by entity and partition, and say which ingest
    modes read it: any-depth single-table ingest reads every ``*.gz``; the
    partitioned ingest only those directly inside ``entity/updated_date=*/``."""
    p = F.col("path")
    gz = S.is_gz(p)
    return files.select(
        "path",
        S.entity_of(p).alias("entity"),
        S.partition_segment(p).alias("snapshot_partition"),
        gz.alias("is_gz"),
        gz.alias("read_single"),
        (gz & S.partition_of_file(p).isNotNull()).alias("read_partitioned"),
        "size_bytes",
    )
