"""Typed ingest of raw JSON lines under a declared spec.

The input is a DataFrame with one raw JSON record per row (a ``line`` column,
plus optional ``path`` and ``line_no`` that locate it), as produced by
:func:`quarry.sources.snapshot.read_snapshot_lines` or kept in a lines table.
The output has one row per input row, in spec column order: declared keys are
taken from the record's top level, missing keys and JSON nulls become NULL,
undeclared keys are dropped, scalars are coerced by the rules in
:mod:`quarry.functions.jsontext`, and objects and arrays stay JSON text.

The decode is a single narrow projection: one strict ``from_json`` per line,
no shuffle and no Python, so a snapshot of any size streams through one stage
with one task per input file.  A line that is not one JSON object, a value
that cannot take its declared type, or a record above the size cap stops the
job with an error that names the file, line and field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.catalog import Spec, validate
from quarry.functions import jsontext as J


def _location(df: DataFrame) -> Column:
    parts = []
    if "path" in df.columns:
        parts.append(F.coalesce(F.col("path"), F.lit("?")))
    if "line_no" in df.columns:
        parts.append(F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
    if not parts:
        return F.lit("record")
    return F.concat_ws(":", *parts)


def decode_records(
    lines: DataFrame,
    spec: Spec,
    *,
    line_col: str = "line",
    keep: Sequence[str] = (),
    strict: bool = True,
    max_record_bytes: int | None = J.MAX_RECORD_BYTES,
) -> DataFrame:
    """Typed records of ``spec`` from raw JSON lines, failing on invalid input.

    ``keep`` names input columns carried in front of the spec columns (for
    instance ``snapshot_partition``).  With ``strict`` the job fails on a
    malformed line, an unconvertible value or a record above
    ``max_record_bytes``; without it such values become NULL.

    The plan is four projections that Catalyst keeps apart: the line is
    parsed once, the values are coerced once, one problem text is derived
    from them, and every output column raises that problem if there is one.
    The check therefore runs wherever a spec column is computed, and no
    filter is pushed below the parse to evaluate it a second time.
    """
    validate(spec)
    carried = [F.col(c) for c in keep]
    decoded = lines.select(
        *carried,
        F.col(line_col).alias("__line"),
        _location(lines).alias("__where"),
        J.decode_struct(F.col(line_col), spec.names).alias("__rec"),
    )
    rec, raw_line = F.col("__rec"), F.col("__line")
    raw = {f: f"__raw_{i}" for i, f in enumerate(spec.names)}
    typed = decoded.select(
        *carried,
        "__line",
        "__where",
        J.is_well_formed(raw_line, rec).alias("__shape_ok"),
        *[rec.getField(f).alias(raw[f]) for f in spec.names],
        *[J.coerce(rec.getField(f), t, raw_line, f).alias(f) for f, t in spec.fields],
    )
    if not strict:
        return typed.select(*carried, *spec.names)

    failed_field = F.coalesce(
        *[
            F.when(J.coercion_failed(F.col(raw[f]), F.col(f)), F.lit(f))
            for f, t in spec.fields
            if t in ("int", "float", "bool")
        ],
        F.lit(None).cast("string"),
    )
    where = F.col("__where")
    problem = F.when(~F.col("__shape_ok"), F.concat(F.lit("malformed JSON line at "), where))
    if max_record_bytes is not None:
        problem = problem.when(
            J.record_bytes(F.col("__line")) > F.lit(max_record_bytes),
            F.concat(F.lit(f"record above {max_record_bytes} bytes at "), where),
        )
    problem = problem.when(
        failed_field.isNotNull(),
        F.concat(F.lit("value of "), failed_field, F.lit(" cannot take its declared type at "), where),
    )
    flagged = typed.select(*carried, problem.alias("__problem"), *spec.names)
    guard = F.col("__problem")
    return flagged.select(
        *carried,
        *[F.when(guard.isNull(), F.col(f)).otherwise(F.raise_error(guard)).alias(f) for f in spec.names],
    )


def spread_small_input(lines: DataFrame, *by: str) -> DataFrame:
    """Spread an input with fewer splits than task slots over all of them.

    A gzip file is read by one task, so a snapshot with fewer files than the
    cluster has slots (or a lines table of one row group) would decode on a
    few cores.  Such an input is repartitioned into one partition per slot:
    a shuffle of the raw text, which pays off because parsing costs far more
    CPU per byte than moving it.  An input with at least one split per slot
    is returned unchanged.  ``by`` hashes rows by those columns (keeping each
    file's lines together), otherwise rows are dealt round-robin.
    """
    slots = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= slots:
        return lines
    return lines.repartition(slots, *by) if by else lines.repartition(slots)


def conform(df: DataFrame, spec: Spec, *, keep: Sequence[str] = ()) -> DataFrame:
    """Give an existing table the spec's columns and types, in spec order.

    Declared columns that the table lacks become typed NULLs, undeclared ones
    are dropped, and present ones are cast to the declared type.
    """
    typed = spec.struct()
    have = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in typed.fields
    ]
    return df.select(*[F.col(c) for c in keep], *cols)


def json_fields_map(spec: Spec) -> Column:
    """``map<string,string>`` from each json field name to its text or NULL."""
    pairs: list[Column] = []
    for f in spec.names_of("json"):
        pairs += [F.lit(f), F.col(f)]
    return F.create_map(*pairs).alias("json_fields")


def scalars_and_json_map(df: DataFrame, spec: Spec, *, extra: Sequence[str] = ()) -> DataFrame:
    """The spec's scalar columns in order, then ``json_fields``, then ``extra``."""
    return df.select(
        *[F.col(f) for f in spec.names_of("str", "int", "float", "bool")],
        json_fields_map(spec),
        *[F.col(c) for c in extra],
    )


def limit_records(lines: DataFrame, n: int) -> DataFrame:
    """At most ``n`` lines overall, with no ordering; ``0`` means no limit."""
    return lines.limit(n) if n else lines


def limit_per_partition(
    lines: DataFrame,
    n: int,
    *,
    partition_col: str = "snapshot_partition",
    order: Sequence[str] = ("path", "line_no"),
) -> DataFrame:
    """The first ``n`` lines of each partition by ``order``; ``0`` means no limit.

    Spark plans a ranked window with ``row_number() <= n`` as a group limit,
    so each task keeps only ``n`` candidates per partition before the shuffle.
    Ties on ``order`` are broken by the line text, so the choice is stable.
    """
    if not n:
        return lines
    w = Window.partitionBy(partition_col).orderBy(*[F.col(c) for c in order], F.col("line"))
    return (
        lines.withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") <= n)
        .drop("__rank")
    )
